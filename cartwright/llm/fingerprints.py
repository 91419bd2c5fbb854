"""Fingerprint documents by winnowing.

Every run of ``gram`` words is hashed. Of each window of ``window`` consecutive
hashes the smallest is kept, the rightmost if several are equal, together with
its position. Two texts that share ``gram + window - 1`` consecutive words
therefore always share a kept hash, and its positions say where.

Everything is a column expression. A hash and its position share one number,
the hash in front, so that ``least`` compares the hash first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 4, 4  # words in a run, hashes in a window
_HASH = 39  # bits of a kept number that hold the hash; the others hold the place
_LAST = (1 << (63 - _HASH)) - 1


def winnow(texts: DataFrame, text: str, into: str) -> DataFrame:
    """Add the column ``into``: the kept hashes of ``text``, in order.

    Each is one number, read by ``hash_of`` and ``position_of``. Words are what
    single spaces separate, lower-cased, and positions count them from 0. The
    last runs and windows are shorter, so any text with words has a
    fingerprint. A null text has none.
    """

    def following(i: Column, n: int) -> list[Column]:
        return [F.get(into, i + k) for k in range(1, n)]  # null, and so ignored, past the end

    def run(first: Column, i: Column) -> Column:
        # Counting places down makes the rightmost of equal hashes the smallest.
        high = F.shiftrightunsigned(F.xxhash64(first, *following(i, GRAM)), 64 - _HASH)
        return F.shiftleft(high, 63 - _HASH) + (F.lit(_LAST) - i.bitwiseAND(F.lit(_LAST)))

    words = F.split(F.lower(text), " ")
    rows = texts.withColumn(into, F.transform(words, lambda word: F.xxhash64(word)))
    rows = rows.withColumn(into, F.transform(into, run))
    return rows.withColumn(
        into, F.array_distinct(F.transform(into, lambda first, i: F.least(first, *following(i, WINDOW))))
    )


def hash_of(kept: Column) -> Column:
    return F.shiftright(kept, 63 - _HASH)


def position_of(kept: Column) -> Column:
    return F.lit(_LAST) - kept.bitwiseAND(F.lit(_LAST))


def likeness(left: Column, right: Column) -> Column:
    """Shared part of two arrays of hashes (0 to 1); 1 if both are empty."""
    both, either = F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    return F.when(either == 0, 1.0).otherwise(F.coalesce(both / F.nullif(either, F.lit(0)), F.lit(0.0)))


def fingerprint_text(kept: str) -> Column:
    """A fingerprint as text: each hash in hexadecimal and its position."""
    return F.array_join(F.transform(kept, lambda k: F.concat(F.hex(hash_of(k)), F.lit("@"), position_of(k))), " ")
