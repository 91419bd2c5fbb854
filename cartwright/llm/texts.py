"""Words, word hashes and corpus tables shared by the text operators.

Words are cut on UTF-8 bytes: only ASCII letters change case and only ASCII
characters separate words, so every other script passes through unchanged.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Workers get this module by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Anything but ASCII letters, digits and non-ASCII bytes becomes a space.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation; no words for a null text."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def spaced_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space, optionally with A-Z lower-cased."""
    raw = (text or "").encode("utf-8", "replace")
    return (raw.lower() if lower else raw).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def _powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next text."""
    if len(_POWERS.get(base, ())) < n:
        powers = np.full(max(1 << 16, 2 * n), base, np.uint64)
        powers[0] = 1
        _POWERS[base] = np.cumprod(powers, dtype=np.uint64)
    return _POWERS[base][:n]


class RollingWords:
    """64-bit hashes of every run of k consecutive words of many texts.

    One polynomial prefix hash over the joined bytes gives the hash of any
    byte range in constant time, so no k-word string is ever built.
    """

    def __init__(self, words: list[bytes]):
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self.n = len(words)
        self.ends = np.flatnonzero(data == 32) if words else np.zeros(0, np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]).astype(np.int64)[: self.n]
        terms = (data.astype(np.uint64) + np.uint64(1)) * _powers(len(data), _BASE)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.unshift = _powers(len(data), _INVERSE)

    def runs(self, k: int) -> np.ndarray:
        """Hash of words i..i+k-1 for every i that has k words."""
        if self.n < k:
            return np.zeros(0, np.uint64)
        starts, ends = self.starts[: self.n - k + 1], self.ends[k - 1 :]
        return mix((self.prefix[ends] - self.prefix[starts]) * self.unshift[starts])


def per_text(
    documents: DataFrame, measure: Callable[[str | None], tuple], fields: str, key: str = "doc_id"
) -> DataFrame:
    """The ``key`` column and what ``measure(text)`` returns, one row per input row.

    Only ``key`` and text are read, so further columns, whatever their names,
    don't matter. ``fields`` names and types what ``measure`` returns.
    """
    added = StructType.fromDDL(fields)
    types = [f.type for f in to_arrow_schema(added)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text) for text in batch.column(1).to_pylist()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, *added.names])

    return documents.select(key, "text").mapInArrow(apply, StructType([documents.schema[key], *added]))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def remainder(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key`` (all, if there are fewer).

    The choice depends on the rows alone, so a rerun task picks the same ones.
    """
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))


def block_number(documents: DataFrame, blocks: int) -> Column:
    """Numbers that rise with doc_id and split the rows about evenly.

    Quantiles cut the ids into at most 256 slices; each slice is cut into
    blocks of equal width.
    """
    slices = max(1, min(256, blocks))
    share = [i / slices for i in range(slices + 1)]
    edges = documents.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, share)), 100 * slices)).first()[0]
    edges = sorted(set(edges or []))
    if len(edges) < 2:
        return F.lit(0).cast("bigint")
    edges[0], per_slice, doc_id = edges[0] - 1, -(-blocks // slices), F.col("doc_id")
    inner, every = F.array(*map(F.lit, edges[1:-1])), F.array(*map(F.lit, edges))
    part = F.size(F.filter(inner, lambda edge: edge < doc_id)) if edges[1:-1] else F.lit(0)
    low, high = F.get(every, part), F.get(every, part + 1)
    return F.coalesce(part * per_slice + F.floor((doc_id - low - 1) * per_slice / (high - low)), F.lit(0)).cast("bigint")
