"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles. Documents link when their fingerprints differ in at most a few bits;
linked documents form groups.

All fingerprints are compared exactly, tile by tile, with exclusive-or and
bit counts. A tile holds fingerprints with equal population counts in each
quarter. One differing bit changes one of these counts by one, so two tiles
whose counts differ by more than the radius in sum hold no link and are never
compared.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.components import connect, settle, star_links
from cartwright.llm.texts import per_text, spaced_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE = 2048  # fingerprints per tile at most, on average
PIECE = 1 << 16  # shingles hashed together, which bounds the memory for a long text


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    A text with fewer words than a shingle has one shingle, all its words.
    """
    words = spaced_words(text, lower=True)
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    k = min(shingle, len(words))
    starts, ends = np.concatenate([[0], ends[: len(words) - k]]), ends[k - 1 :] - 1
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), PIECE):
        places = zip(starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in places], np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    majority = ones * 2 > len(starts)
    return int(np.packbits(majority).view(">i8")[0])


def _compare_tiles(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for a, b in zip(batch.column(0), batch.column(1)):
                left, right = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                close = np.bitwise_count(left[:, None] ^ right) <= distance
                i, j = np.nonzero(close)
                if len(i):
                    found.append(np.array([left[i].view(np.int64), right[j].view(np.int64)]))
            left, right = np.concatenate(found, axis=1)
            differ = left != right
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in star_links(left[differ], right[differ])], ["a", "b"])

    return compare


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` has one column of distinct signed 64-bit numbers. Chains
    of links join whatever is within the distance; pairs that other links
    already connect may be left out.
    """
    (name,) = fingerprints.columns
    quarters = [F.bit_count(F.shiftrightunsigned(name, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    cells = fingerprints.select(F.col(name).alias("f"), sum(q * 32**i for i, q in enumerate(quarters)).alias("cell"))
    # 17**4 cells at most; crowded ones are cut into several tiles.
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("slots"))
    tiles = settle(
        cells.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("f"), "slots").alias("slot"))
        .agg(F.collect_list("f").alias("tile"))
    )
    # Of two neighbouring cells, only one looks at the other.
    near = [s for s in itertools.product(range(-distance, distance + 1), repeat=4) if sum(map(abs, s)) <= distance]
    steps = sorted({step for s in near if (step := sum(x * 32**i for i, x in enumerate(s))) >= 0})
    seekers = tiles.select(
        F.explode(F.array(*map(F.lit, steps))).alias("step"), (F.col("cell") + F.col("step")).alias("cell"),
        F.col("slot").alias("seeker_slot"), F.col("tile").alias("seeker"),
    )
    pairs = seekers.join(tiles, "cell").where("step > 0 or seeker_slot <= slot").select("seeker", "tile")
    return pairs.mapInArrow(_compare_tiles(distance), "a bigint, b bigint")


def group_near_duplicates(documents: DataFrame, shingle: int = 5, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest doc_id that links reach, the document's own
    included. One row per input row. Null and empty texts have fingerprint
    zero and link like any other; rows without doc_id never name a group.
    """
    marked = settle(per_text(documents, lambda text: (simhash(text, shingle),), "f bigint"))
    firsts = marked.groupBy("f").agg(F.min("doc_id").alias("first"))
    roots = connect(fingerprint_links(firsts.select("f"), distance)).withColumnRenamed("item", "f")
    groups = firsts.join(roots, "f", "left").select("f", "first", F.coalesce("root", "f").alias("root"))
    named = groups.join(groups.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(named.select("f", "component_id"), "f").select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )
