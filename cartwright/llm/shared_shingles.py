"""Group documents that share most of their word shingles (MinHash).

A document's set holds its distinct word shingles. Two documents link when the
shingles they share are at least ``similarity`` percent of those either has.

Candidates come from one-permutation hashing: every shingle is hashed once, the
hash range is cut into bins, and each bin keeps its smallest hash. An empty bin
copies a filled one, which it looks up in a random order of its own, so equal
bins stay as likely as the sets are similar (optimal densification). A few bins
make a band; documents that agree on a whole band share a bucket.

A bucket of n documents gives n - 1 candidate edges, a star around its smallest
member, instead of all pairs. Every edge is checked on the full sets. A star can
miss a link between two of its leaves, so buckets whose members are still in
different groups are then compared exactly, tile by tile: one matrix product
counts what all members of two tiles share, and only links leave the task.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.components import broadcast_if_few, connect, settle, star_links
from cartwright.llm.texts import RollingWords, mix, per_text, spaced_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS = 5  # bins that make a band
MISSED = 1e-6  # share of links at the very threshold that may agree on no band
TILE = 250_000  # hashes in a tile; a document counts SHORTEST at least
SHORTEST = 250
LOOKUPS = 4096  # filled bins that an empty bin looks for before it takes the first


def bands_for(similarity: int) -> int:
    """How many bands let at most a share MISSED of the links go by."""
    return math.ceil(math.log(MISSED) / math.log(1 - (similarity / 100) ** ROWS))


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``shingle`` words; a text with fewer
    words has one run, all its words."""
    words = spaced_words(text, lower=True)
    return np.unique(RollingWords(words).runs(min(shingle, len(words)))) if words else np.zeros(0, np.uint64)


def digest(hashes: np.ndarray) -> int:
    """A signed number that names a set of hashes."""
    places = np.arange(1, len(hashes) + 1, dtype=np.uint64)
    return int(mix(hashes + places).sum(dtype=np.uint64).astype(np.int64))


class Densifier:
    """The smallest hash of each bin, with empty bins filled from others."""

    def __init__(self, bins: int):
        self.bins = bins
        self.places = np.random.default_rng(0).integers(0, bins, (LOOKUPS, bins))

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """One hash per bin; ``hashes`` are sorted, distinct and at least one."""
        bins = ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(bins, prepend=-1))
        least, filled = np.zeros(self.bins, np.uint64), np.zeros(self.bins, bool)
        least[bins[firsts]], filled[bins[firsts]] = hashes[firsts], True
        empty, source = np.flatnonzero(~filled), np.arange(self.bins)
        for start, end in ((0, 16), (16, 256), (256, LOOKUPS)):
            if not len(empty):
                return least[source]
            places = self.places[start:end, empty]
            hits = filled[places]
            found = hits.any(axis=0)
            source[empty[found]] = places[hits.argmax(axis=0), np.arange(len(empty))][found]
            empty = empty[~found]
        source[empty] = bins[0]
        return least[source]


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One signed number per band of ROWS bins."""
    bands = signature.reshape(-1, ROWS)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys ^ column)
    return keys.view(np.int64)


def _shares_enough(common, left, right, similarity: int):
    """Whether sets of these sizes are similar enough; numbers, arrays or columns."""
    return 100 * common >= similarity * (left + right - common)


def _common_counts(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of n sets share; ``rows`` names the set of each value."""
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    order = np.argsort(columns[shared], kind="stable")
    columns, rows = np.unique(columns[shared][order], return_inverse=True)[1], rows[shared][order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, columns[-1] + 1 if len(columns) else 0, 4096):
        start, end = np.searchsorted(columns, (first, first + 4096))
        holds = np.zeros((n, 4096), np.float32)
        holds[rows[start:end], columns[start:end] - first] = 1
        common += holds @ holds.T
    return common


def _compare_groups(similarity: int):
    def compare(members: pa.Table) -> pa.Table:
        members = members.combine_chunks()
        item, root = (members.column(c).to_numpy() for c in ("item", "root"))
        sets = members.column("hashes").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        rows = np.repeat(np.arange(len(item)), sizes)
        common = _common_counts(sets.flatten().to_numpy(), rows, len(item))
        near = _shares_enough(common, sizes[:, None], sizes, similarity) & (root[:, None] != root)
        i, j = np.nonzero(near)
        return pa.table([pa.array(x) for x in star_links(item[i], item[j])], ["a", "b"])

    return compare


def _full_sets(documents: DataFrame, items: DataFrame, firsts: DataFrame, shingle: int) -> DataFrame:
    """(item, hashes, size) of ``items``, recomputed from the document that ``firsts`` names."""
    places = broadcast_if_few(firsts.join(items, "item", "left_semi").select(F.col("first").alias("place")).distinct())
    texts = documents.select("doc_id", "text").join(places, F.col("doc_id").eqNullSafe(F.col("place")), "left_semi")

    def measure(text: str | None) -> tuple:
        hashes = shingle_hashes(text, shingle)
        return digest(hashes), hashes.view(np.int64)

    sets = per_text(texts, measure, "item bigint, hashes array<bigint>").drop("doc_id")
    # Rows that share a doc_id may hold other texts, or the same one again.
    return settle(sets.join(items, "item", "left_semi").dropDuplicates(["item"]).withColumn("size", F.size("hashes")))


def _across_groups(met: DataFrame, links: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between members of one bucket that ``links`` leave in different groups."""
    roots = connect(links)
    grouped = met.join(roots, "item", "left").select("bucket", "item", F.coalesce("root", "item").alias("root"))
    grouped = grouped.join(sets.select("item", "size"), "item")
    weight = F.greatest("size", F.lit(SHORTEST))
    mixed = (
        grouped.groupBy("bucket")
        .agg(
            F.count("*").alias("members"), F.bit_xor(F.xxhash64("item")).alias("who"),
            F.ceil(F.sum(weight) / TILE).alias("tiles"), (F.min("root") != F.max("root")).alias("apart"),
        )
        # The star has compared buckets of two. Bands with the same members count once.
        .where("apart and members > 2")
        .groupBy("members", "who").agg(F.min_by(F.struct("bucket", "tiles"), "bucket").alias("b")).select("b.*")
    )
    tile, tiles = F.pmod(F.xxhash64("item"), "tiles"), F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)
    pair = F.transform(tiles, lambda other: F.struct(F.least(tile, other).alias("low"), F.greatest(tile, other).alias("high")))
    placed = grouped.drop("size").join(mixed, "bucket").select("bucket", "item", "root", F.explode(pair).alias("pair"))
    members = placed.join(sets.select("item", "hashes"), "item")
    return members.groupBy("bucket", "pair").applyInArrow(_compare_groups(similarity), "a bigint, b bigint")


def _links(documents: DataFrame, marked: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Links (a, b) that connect all sets similar enough."""
    # n of n + 1 shingles is the most that unequal sets can share.
    sets = marked.where(F.col("n_shingles") * (100 - similarity) >= similarity)
    firsts = settle(sets.groupBy("item").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")))
    members = firsts.select("item", F.explode("bands").alias("bucket"))
    stars = members.groupBy("bucket").agg(F.min("item").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = settle(members.join(stars, "bucket"))
    edges = met.where("item != center").select("item", "center").distinct()
    full = _full_sets(documents, met.select("item").distinct(), firsts, shingle)
    ends = edges.join(full, "item").join(full.toDF("center", "center_hashes", "center_size"), "center")
    common = F.size(F.array_intersect("hashes", "center_hashes"))
    near = ends.where(_shares_enough(common, F.col("size"), F.col("center_size"), similarity))
    links = settle(near.select(F.col("item").alias("a"), F.col("center").alias("b")))
    return links.union(_across_groups(met, links, full, similarity))


def group_by_shared_shingles(documents: DataFrame, shingle: int = 5, similarity: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    component_id is the smallest doc_id that links reach, the document's own
    included; kept is true for that document alone. One row per input row.
    Null, empty and blank texts have no shingles and link with nothing. Rows
    without doc_id never name a group: alone they have no component_id and are
    kept. Texts of any length count whole. Further columns are not read.

    A link at the very threshold is missed with a chance of one in a million,
    more similar texts more rarely.
    """
    densifier = Densifier(ROWS * bands_for(similarity))

    def measure(text: str | None) -> tuple:
        hashes = shingle_hashes(text, shingle)
        if not len(hashes):
            return 0, None, None
        return len(hashes), digest(hashes), band_keys(densifier.signature(hashes))

    marked = settle(per_text(documents, measure, "n_shingles bigint, item bigint, bands array<bigint>"))
    roots = connect(_links(documents, marked, shingle, similarity)).toDF("item", "root")
    sets = marked.where("item is not null").groupBy("item").agg(F.min("doc_id").alias("first"))
    groups = sets.join(roots, "item", "left").select("item", "first", F.coalesce("root", "item").alias("root"))
    named = groups.join(groups.groupBy("root").agg(F.min("first").alias("least")), "root").select("item", "least")
    component = F.when(F.col("item").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    # Texts without words share no key, so they are not joined as one hot group.
    key: Column = F.coalesce("item", F.xxhash64(F.lit("none"), "doc_id"))
    found = marked.drop("bands").withColumn("key", key).join(named.withColumnRenamed("item", "key"), "key", "left")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
