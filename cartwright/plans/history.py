"""What each requested load changed in the stored tables.

A successful load replaces a key's rows by one row that depends on its date alone. So
the states of a key are its stored rows, then one row per successful run whose date
holds the key. They follow from the batches of all dates and the run log; no table is
replayed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.model import TABLES, TableSpec
from cartwright.operators.normalize import batches_by_day


def _stored_states(stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key: n stored rows, one value of each column and the columns whose values
    vary. A key with many rows is combined before the shuffle."""
    count = F.count("*")
    varied = [F.when((F.min(c) != F.max(c)) | F.count(c).between(1, count - 1), F.lit(c)) for c in spec.attributes]
    row = F.struct(F.col(spec.key), *(F.min(c).alias(c) for c in spec.attributes))
    return stored.groupBy(spec.key).agg(count.alias("n"), row.alias("stored"), F.array_compact(F.array(*varied)).alias("varied"))


def _differing(old: str, new: str, spec: TableSpec) -> Column:
    names = [F.when(~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")), F.lit(c)) for c in spec.attributes]
    return F.array_compact(F.array(*names))


def table_history(lines: DataFrame, stored: DataFrame, runs: DataFrame, spec: TableSpec) -> DataFrame:
    """One table's part of ``load_history``."""
    # One row per run, so it is broadcast.
    applied = F.broadcast(runs.select("run_id", "position", F.col("run_date").alias("slice_date")))
    rows = batches_by_day(spec, lines).select("slice_date", F.col(spec.key).alias("key_value"), F.struct(*spec.columns).alias("row"))
    states = rows.join(applied, "slice_date")
    key = Window.partitionBy("key_value")
    # A key has a state per run at most, so these windows stay small.
    states = states.withColumn("before", F.lag("row").over(key.orderBy("position")))
    states = states.withColumn("first_seen", F.min("position").over(Window.partitionBy("key_value", "row")))
    base = _stored_states(stored, spec).withColumnRenamed(spec.key, "key_value")
    states = states.join(base, "key_value", "left")

    first, known = F.col("before").isNull(), F.col("n").isNotNull()
    # False for a key without stored rows; repeated rows are another state than one.
    as_stored = F.coalesce((F.col("n") == 1) & F.col("stored").eqNullSafe(F.col("row")), F.lit(False))
    columns = F.when(~first, _differing("before", "row", spec)).when(
        known, F.array_union("varied", _differing("stored", "row", spec))
    ).otherwise(F.array().cast("array<string>"))
    same = F.when(first, as_stored).otherwise(F.col("before").eqNullSafe(F.col("row")))
    again = as_stored | (F.col("first_seen") < F.col("position"))
    return states.where(~same).select(
        "run_id", F.lit(spec.name).alias("table_name"), "key_value",
        F.when(first & ~known, "inserted").otherwise("updated").alias("change"),
        F.array_sort(columns).alias("columns"), again.alias("restored"),
    )


def load_history(lines: DataFrame, stored: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """Every key whose rows a run changed: run_id, table_name, key_value, change,
    columns and restored.

    ``lines`` are typed, ``runs`` the successful runs (run_id, position, run_date).
    columns lists where the new row differs from any row that the key had before.
    restored tells that the key had this very state at an earlier time.
    """
    return reduce(DataFrame.unionByName, (table_history(lines, stored[t.name], runs, t) for t in TABLES))
