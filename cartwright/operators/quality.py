"""Line-level quality checks: late arrivals, split sales, re-sent lines,
attribute changes and stored rows that a reload would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.model import EXPORT_COLUMNS
from cartwright.operators.conform import is_rejected
from cartwright.operators.profile import with_item_total_calc
from cartwright.functions import parse_percent_strict


def scheduled_run_time(sale_date: Column) -> Column:
    """The scheduled load of day D runs at D + 1 day, 02:00:00."""
    return F.to_timestamp_ntz(F.date_add(sale_date, 1)) + F.expr("INTERVAL 2 HOURS")


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines that landed after the scheduled load of their sale date ran."""
    run_at = scheduled_run_time(F.col("sale_date"))
    return lines.where(F.col("sale_date").isNotNull() & (F.col("landed_at") > run_at)).select(
        "src_file",
        "src_row",
        "item_id",
        "sale_date",
        "landed_at",
        (F.timestamp_diff("MICROSECOND", run_at, F.col("landed_at")) / F.lit(3.6e9)).alias("delay_hours"),
    )


def rerun_dates_needed(lines: DataFrame) -> DataFrame:
    """Sale dates with late lines: their count, latest arrival and files."""
    return (
        late_lines(lines)
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_distinct("src_file").alias("late_files"),
        )
    )


def multi_day_sales(lines: DataFrame) -> DataFrame:
    """Sales whose lines carry more than one sale date."""
    return (
        lines.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count_distinct("sale_date").alias("dates"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("dates") >= 2)
    )


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Item ids present on several raw rows: rows, distinct versions over the
    export columns (raw text, nulls equal), files and arrival span.

    A version is told by 128 bits of hashes, so no line is moved whole. Repeated
    ids are found first, so only their lines are compared.
    """
    repeated = raw.groupBy(F.col("item_id").alias("repeated_id")).count().where("count > 1")
    texts = [c for c in EXPORT_COLUMNS if c != "item_id"]
    # A hash skips nulls, so their places are hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in texts])
    version = F.struct(*[F.xxhash64(F.lit(seed), nulls, *texts).alias(f"h{seed}") for seed in (0, 1)])
    return (
        raw.select("item_id", "src_file", "landed_at", version.alias("version"))
        .join(repeated, F.col("item_id").eqNullSafe(F.col("repeated_id")), "left_semi")
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("version").alias("versions"),
            F.count_distinct("src_file").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def change_log(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each change of a keyed attribute across the lines in file order.

    For every non-null key and column, rows with a non-null value are walked
    in file order (landed_at, src_file, src_row); a change is a row whose
    value differs from the previous such row's. The walk runs in two levels
    so no window holds a hot key whole: within each (key, column, file) a
    lag over the file's rows, and across files a lag over one summary row
    per file (its last value), which is bounded by the number of files.
    """
    part = [key, "column_name", "landed_at", "src_file"]
    long = lines.where(F.col(key).isNotNull()).select(
        key,
        "landed_at",
        "src_file",
        "src_row",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias(
            "p"
        ),
    ).select(key, "landed_at", "src_file", "src_row", "p.column_name", "p.value").where(F.col("value").isNotNull())
    in_file = long.withColumn("prev", F.lag("value").over(Window.partitionBy(*part).orderBy("src_row")))
    per_file = long.groupBy(*part).agg(F.max_by("value", "src_row").alias("last_value"))
    across = Window.partitionBy(key, "column_name").orderBy("landed_at", "src_file")
    per_file = per_file.select(*part, F.lag("last_value").over(across).alias("prev_file_value"))
    j = in_file.join(per_file, part, "left")
    old = F.coalesce(F.col("prev"), F.col("prev_file_value"))
    return j.where(old.isNotNull() & (old != F.col("value"))).select(
        key, "column_name", old.alias("old_value"), F.col("value").alias("new_value"), "src_file", "src_row"
    )


def stale_rows(stored: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Stored rows whose attributes differ from the current variant of their key.

    One row per key with any difference: the sorted distinct names of the
    differing columns over its stored rows (null against value differs,
    null against null does not).
    """
    attrs = [c for c in stored.columns if c != key]
    s = stored.alias("s")
    c = current.alias("c")
    j = s.join(c, F.col(f"s.{key}") == F.col(f"c.{key}"), "inner")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"s.{a}").eqNullSafe(F.col(f"c.{a}")), F.lit(a)) for a in attrs])
    )
    return (
        j.select(F.col(f"s.{key}").alias(key), F.explode(diffs).alias("column_name"))
        .groupBy(key)
        .agg(F.array_sort(F.collect_set("column_name")).alias("columns"))
    )


def daily_quality_scorecard(lines: DataFrame) -> DataFrame:
    """Per sale date, how many lines break each rule, and whether the day loads."""
    d = with_item_total_calc(lines).withColumn("_rejected", is_rejected())
    gap = F.abs(F.col("item_total") - F.col("item_total_calc"))
    amount = (
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("item_total").isNotNull()
        & (gap > F.lit("0.01").cast("decimal(10,2)"))
    )
    pct = parse_percent_strict("discount_percent")
    flag = ((pct > 0) & (F.col("discounted") == 0)) | ((pct == 0) & (F.col("discounted") == 1))
    return (
        d.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("_rejected").alias("rejected_rows"),
            F.count_if(F.coalesce(amount, F.lit(False))).alias("amount_mismatches"),
            F.count_if(F.coalesce(flag, F.lit(False))).alias("flag_mismatches"),
            F.count_if(F.col("first_name").isNull()).alias("missing_first_name"),
            F.count_if(F.col("email").isNull()).alias("missing_email"),
        )
        .withColumn("loadable", F.col("rejected_rows") == 0)
    )
