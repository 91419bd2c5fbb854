"""Split conformed sale lines into customers, products, sales and sale items.

Sequential upserts leave, per key, the batch row written last. For the
distinct-variant tables (customers, products, sales) the batch is the
distinct variants in order of first occurrence, so the winner is the variant
whose first occurrence is latest (values A, B, A store B). Sale items skip
the distinct, so the winner is simply the last line (A, B, A stores A).

Both are written as two aggregations rather than windows: the first collapses
each (key, variant) pair with a partial, map-side aggregate, the second picks
the winner per key with ``max_by``. A key that holds a third of all lines is
reduced to one row per map task before any shuffle, so no task receives a
hot key whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.model import CUSTOMERS, FILE_ORDER, PRODUCTS, SALE_HEADER_COLUMNS, SALE_ITEMS, SALES, TableSpec

MONEY_SUM = "decimal(10,2)"


def file_order() -> Column:
    """Sortable position of a line: landed_at, then src_file, then src_row."""
    return F.struct(*[F.col(c) for c in FILE_ORDER])


def latest_variant(
    df: DataFrame,
    key: str,
    columns: list[str] | tuple[str, ...],
    seq: str | None = None,
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Per non-null key, the variant of ``columns`` whose first occurrence
    comes latest in file order; with ``seq``, the latest seq wins first and
    file order decides within it.

    ``extra_aggs`` are summed-up aggregates computed per (key, seq) from the
    lines of the winning seq (for instance a total), returned beside it.
    """
    columns = list(columns)
    group = columns + ([seq] if seq else [])
    aggs = [F.min(file_order()).alias("_first")]
    extra_aggs = extra_aggs or {}
    aggs += [e.alias(name) for name, e in extra_aggs.items()]
    variants = df.where(F.col(key).isNotNull()).groupBy(*group).agg(*aggs)
    rank = F.struct(*([F.col(seq)] if seq else []), F.col("_first"))
    payload = F.struct(*[F.col(c) for c in columns])
    if not extra_aggs:
        best = variants.groupBy(key).agg(F.max_by(payload, rank).alias("_w"))
        return best.select("_w.*")
    # Totals belong to the winning seq: first re-aggregate them per (key, seq).
    per_seq_key = [key] + ([seq] if seq else [])
    per_seq = variants.groupBy(*per_seq_key).agg(
        F.max_by(payload, F.col("_first")).alias("_v"),
        *[F.sum(name).alias(name) for name in extra_aggs],
    )
    rank2 = F.col(seq) if seq else F.lit(0)
    best = per_seq.groupBy(key).agg(
        F.max_by(F.struct(F.col("_v"), *[F.col(n) for n in extra_aggs]), rank2).alias("_w")
    )
    return best.select("_w._v.*", *[F.col(f"_w.{n}").alias(n) for n in extra_aggs])


def last_row(df: DataFrame, key: str, columns: list[str] | tuple[str, ...], seq: str | None = None) -> DataFrame:
    """Per non-null key, the row that comes last (latest seq, then file order)."""
    rank = F.struct(*([F.col(seq)] if seq else []), file_order())
    payload = F.struct(*[F.col(c) for c in columns])
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(payload, rank).alias("_w")).select("_w.*")


def sale_totals(df: DataFrame) -> DataFrame:
    """Per non-null sale_id, the sum of item_total over all its lines (nulls
    skipped, 0.00 when none) and its line count."""
    return (
        df.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(
            F.coalesce(F.sum("item_total"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def extract_customers(df: DataFrame, seq: str | None = None) -> DataFrame:
    return latest_variant(df, CUSTOMERS.key, CUSTOMERS.columns, seq)


def extract_products(df: DataFrame, seq: str | None = None) -> DataFrame:
    return latest_variant(df, PRODUCTS.key, PRODUCTS.columns, seq)


def build_sales(df: DataFrame, seq: str | None = None) -> DataFrame:
    """One header per sale, the latest variant, with the total summed over
    the lines of the winning seq (all lines when there is no seq)."""
    v = latest_variant(
        df,
        SALES.key,
        SALE_HEADER_COLUMNS,
        seq,
        extra_aggs={"total_amount": F.sum("item_total")},
    )
    return v.select(
        *SALE_HEADER_COLUMNS,
        F.coalesce(F.col("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
    )


def extract_sale_items(df: DataFrame, seq: str | None = None) -> DataFrame:
    return last_row(df, SALE_ITEMS.key, SALE_ITEMS.columns, seq)


def batch_for(spec: TableSpec, df: DataFrame, seq: str | None = None) -> DataFrame:
    """The upsert batch of one table from conformed lines, one row per key."""
    if spec is CUSTOMERS:
        return extract_customers(df, seq)
    if spec is PRODUCTS:
        return extract_products(df, seq)
    if spec is SALES:
        return build_sales(df, seq)
    return extract_sale_items(df, seq)


def batches_by_day(spec: TableSpec, df: DataFrame) -> DataFrame:
    """The upsert batches of one table for every sale date by itself: slice_date and
    the table's columns, one row per date and key."""
    day = df.where(F.col("sale_date").isNotNull() & F.col(spec.key).isNotNull()).withColumn("slice_date", F.col("sale_date"))
    if not spec.distinct_batch:
        best = day.groupBy("slice_date", spec.key).agg(F.max_by(F.struct(*spec.columns), file_order()).alias("_w"))
        return best.select("slice_date", "_w.*")
    columns = SALE_HEADER_COLUMNS if spec is SALES else spec.columns
    variants = day.groupBy("slice_date", *columns).agg(F.min(file_order()).alias("_first"), F.sum("item_total").alias("_total"))
    best = variants.groupBy("slice_date", F.col(spec.key).alias("_key")).agg(
        F.max_by(F.struct(*columns), "_first").alias("_w"),
        F.coalesce(F.sum("_total"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
    )
    return best.select("slice_date", "_w.*", "total_amount").select("slice_date", *spec.columns)


def variant_counts(df: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``, the distinct variant rows of the customer, product and
    sale-header columns (what an upsert of that slice processes)."""
    out = None
    for name, cols in (
        ("customers", CUSTOMERS.columns),
        ("products", PRODUCTS.columns),
        ("sales", SALE_HEADER_COLUMNS),
    ):
        c = df.groupBy(by, *cols).agg(F.lit(1).alias("_one")).groupBy(by).agg(F.count(F.lit(1)).alias(name))
        out = c if out is None else out.join(c, by, "full")
    return out


def merge_upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert new keys, replace every stored row of a known key by the batch
    row (nulls included); untouched rows, duplicates and null keys stay."""
    keys = batch.select(key)
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
