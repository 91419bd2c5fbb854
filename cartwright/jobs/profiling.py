"""Profiling jobs over the landed sale lines (flat_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions import parse_percent, parse_sale_date, sale_date_has_time, missing_to_null
from cartwright.model import EXPORT_COLUMNS
from cartwright.operators import profile as P
from cartwright.operators import conform as C
from cartwright.operators.dependencies import column_dependencies as find_dependencies
from cartwright.sources.tables import read_lines


def lines(spark: SparkSession, root: str) -> DataFrame:
    """All conformed lines, repeats included."""
    return C.conform_lines(read_lines(spark, root))


def conform_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line typed to the target schema, with its unparsed columns."""
    return lines(spark, root)


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows beside distinct items, sales, products and customers: the grain."""
    return P.entity_counts(lines(spark, root))


def fd_violations_products(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Products whose lines disagree on name or category (any column if strict)."""
    return P.fd_violations_products(lines(spark, root), strict)


def fd_violations_customers(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Customers whose lines disagree on email or country (or age range if strict)."""
    return P.fd_violations_customers(lines(spark, root), strict)


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """For every two export columns, whether the first determines the second."""
    return find_dependencies(lines(spark, root).select(*EXPORT_COLUMNS))


def channel_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Distinct channel and campaign pairs with their line counts."""
    return P.channel_campaigns(lines(spark, root))


def column_match_rate(spark: SparkSession, root: str, a: str = "original_price", b: str = "catalog_price") -> DataFrame:
    """Share of lines where the list price equals the catalog price."""
    return P.column_match_rate(lines(spark, root), a, b)


def amount_mismatches(spark: SparkSession, root: str, tol: str = "0.01") -> DataFrame:
    """Lines whose total is more than a cent off quantity x unit price."""
    return P.amount_mismatches(lines(spark, root), tol)


def discount_flag_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose discounted flag contradicts their discount percent."""
    return P.discount_flag_mismatches(lines(spark, root))


def entity_redundancy(spark: SparkSession, root: str) -> DataFrame:
    """Share of flat rows repeating an entity, per entity key."""
    return P.entity_redundancy(lines(spark, root))


def recompute_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every line's stored total beside quantity x unit price."""
    return P.recompute_item_totals(lines(spark, root))


def parse_discount_percent(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct discount-percent text read as percent points."""
    raw = read_lines(spark, root).select("discount_percent").distinct()
    pct = parse_percent("discount_percent")
    return raw.select("discount_percent", pct.alias("percent"), pct.isNotNull().alias("is_valid"))


def parse_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale-date text read as a calendar day."""
    raw = read_lines(spark, root).select(F.col("sale_date").alias("sale_date_text")).distinct()
    text = missing_to_null("sale_date_text")
    return raw.select(
        "sale_date_text",
        parse_sale_date(text).alias("sale_day"),
        sale_date_has_time(text).alias("has_time"),
    )


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per export column, without exact counting."""
    return P.approx_column_cardinality(lines(spark, root))


def normalization_savings(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the flat file against the four normalized tables."""
    return P.normalization_savings(read_lines(spark, root))


def profile_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every export column profiled in one pass."""
    return P.profile_lines(lines(spark, root))


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and export-column counts of the landed lines."""
    return P.dataset_shape(read_lines(spark, root))


def column_types(spark: SparkSession, root: str) -> DataFrame:
    """Name and Spark type of each export column after conforming."""
    return P.column_types(lines(spark, root))


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Position, type and filled count of each export column."""
    return P.column_info(lines(spark, root))


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per export column and their share of rows."""
    return P.column_cardinality(lines(spark, root)).drop("non_null", "rows")


def high_cardinality_columns(spark: SparkSession, root: str, pct: float = 90.0) -> DataFrame:
    """Columns above pct percent distinct; candidate keys at 100 percent."""
    return P.high_cardinality_columns(lines(spark, root), pct)


def low_cardinality_columns(spark: SparkSession, root: str, pct: float = 10.0) -> DataFrame:
    """Columns below pct percent distinct."""
    return P.low_cardinality_columns(lines(spark, root), pct)


def rank_by_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Export columns ranked by distinct count."""
    return P.rank_by_cardinality(lines(spark, root))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share per column having nulls."""
    return P.missing_values(lines(spark, root))


def rank_by_missing(spark: SparkSession, root: str) -> DataFrame:
    """Columns with nulls ranked by null count."""
    return P.rank_by_missing(lines(spark, root))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns holding a single value."""
    return P.constant_columns(lines(spark, root))


def preview_lines(spark: SparkSession, root: str) -> DataFrame:
    """The first five lines in landing order; only these are typed."""
    first = P.preview(read_lines(spark, root), 5).drop("rank")
    return P.preview(C.conform_lines(first).drop("bad"), 5)
