"""Set aside the stored rows that break the keys, required values or foreign keys.

Tables are repaired parents first, because a row is an orphan also when its parent
is set aside. Of rows that share a key and are otherwise sound, the first in column
order stays, so a repeated run keeps the same one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.model import TableSpec


def judge_rows(rows: DataFrame, spec: TableSpec, kept_parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with reason: 'null' if a required column is null, 'orphan' if a foreign
    key has no row in ``kept_parents`` (per table its kept keys), else null."""
    found = []
    for fk in spec.foreign_keys:
        has = f"_{fk.column}_found"
        keys = kept_parents[fk.parent].select(F.col(kept_parents[fk.parent].columns[0]).alias(fk.column), F.lit(True).alias(has))
        rows, found = rows.join(keys, fk.column, "left"), [*found, F.col(has).isNull()]
    null = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in (spec.key, *spec.required)))
    orphan = reduce(lambda a, b: a | b, found, F.lit(False))
    return rows.select(*spec.columns, F.when(null, "null").when(orphan, "orphan").alias("reason"))


def first_per_key(sound: DataFrame, spec: TableSpec) -> DataFrame:
    """One row of each key, and n, how many rows have it."""
    row = F.min(F.struct(*spec.columns)).alias("row")
    return sound.groupBy(spec.key).agg(row, F.count("*").alias("n")).select("row.*", "n")


def rows_set_aside(judged: DataFrame, firsts: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct rows not kept, with their reason and copies, how often each occurs."""
    broken = judged.where("reason is not null").groupBy(*spec.columns, "reason").agg(F.count("*").alias("copies"))
    shared = firsts.where("n > 1").select(spec.key, F.struct(*spec.columns).alias("kept"))
    repeated = judged.where("reason is null").join(shared, spec.key).groupBy(*spec.columns, "kept").agg(F.count("*").alias("copies"))
    left = F.col("copies") - F.col("kept").eqNullSafe(F.struct(*spec.columns)).cast("int")
    others = repeated.select(*spec.columns, F.lit("duplicate").alias("reason"), left.alias("copies")).where("copies > 0")
    return broken.unionByName(others)
