"""Quality jobs over the landed lines and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions import compact_date_key, format_iso_date, parse_compact_date
from cartwright.model import CUSTOMERS, PRODUCTS
from cartwright.operators import normalize as N
from cartwright.operators import quality as Q
from cartwright.operators.conform import conform_lines
from cartwright.sources.tables import read_dataset, read_lines, read_stored


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return conform_lines(read_lines(spark, root))


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines landed after the scheduled load of their date had run."""
    return Q.late_lines(_lines(spark, root))


def rerun_dates_needed(spark: SparkSession, root: str) -> DataFrame:
    """Sale dates to reload because lines arrived after their scheduled load."""
    return Q.rerun_dates_needed(_lines(spark, root))


def multi_day_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose lines carry more than one sale date."""
    return Q.multi_day_sales(_lines(spark, root))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines that arrived more than once."""
    return Q.repeated_lines(read_lines(spark, root))


def customer_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a customer's email or country in file order."""
    return Q.change_log(_lines(spark, root), "customer_id", ["email", "country"])


def stale_customers(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers that a reload of the lines would change."""
    current = N.extract_customers(_lines(spark, root))
    return Q.stale_rows(read_stored(spark, root)["customers"].select(*CUSTOMERS.columns), current, "customer_id")


def stale_products(spark: SparkSession, root: str) -> DataFrame:
    """Stored products that a reload of the lines would change."""
    current = N.extract_products(_lines(spark, root))
    return Q.stale_rows(read_stored(spark, root)["products"].select(*PRODUCTS.columns), current, "product_id")


def stale_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales that a reload of the lines would change."""
    current = N.build_sales(_lines(spark, root))
    return Q.stale_rows(read_stored(spark, root)["sales"].select(*current.columns), current, "sale_id")


def daily_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, lines breaking each rule and whether the day loads."""
    return Q.daily_quality_scorecard(_lines(spark, root))


def validate_run_dates(spark: SparkSession, root: str) -> DataFrame:
    """Requested load-date arguments checked and converted."""
    runs = read_dataset(spark, root, "load_runs")
    day = parse_compact_date("run_date")
    iso = format_iso_date(day)
    return runs.select(
        "run_id",
        "run_date",
        day.isNotNull().alias("valid"),
        day.alias("run_day"),
        iso.alias("iso_date"),
        compact_date_key(iso).alias("date_key"),
    )


def day_status(spark: SparkSession, root: str) -> DataFrame:
    """For every valid requested date, its slice size and whether a load
    would succeed or end as no data."""
    runs = read_dataset(spark, root, "load_runs")
    days = runs.select(parse_compact_date("run_date").alias("run_date")).where(F.col("run_date").isNotNull()).distinct()
    counts = (
        _lines(spark, root)
        .where(F.col("sale_date").isNotNull())
        .groupBy(F.col("sale_date").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("slice_rows"))
    )
    j = days.join(counts, "run_date", "left")
    n = F.coalesce(F.col("slice_rows"), F.lit(0)).cast("bigint")
    return j.select("run_date", n.alias("slice_rows"), F.when(n > 0, "success").otherwise("no_data").alias("status"))
