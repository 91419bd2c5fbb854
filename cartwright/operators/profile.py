"""Profiling of the conformed sale lines: shape, types, cardinality, missing
values, constant columns, functional dependencies and business-rule checks.

Column measures come from one pass: every row is unpivoted into
(column_name, value-as-text) pairs and aggregated by pair, which gives
distinct and non-null counts for all columns at once. Text keeps the exact
value of strings and the canonical text of numbers and dates, so '49.9' and
'49.90' (both DECIMAL 49.90 after conforming) are one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import parse_percent_strict, recompute_item_total
from cartwright.model import EXPORT_COLUMNS

_ROWS = "\u0000rows"  # marker entry carrying the row count through the same pass


def column_types(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Position, name and Spark SQL type name of each column (from the schema)."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(i + 1, c, fields[c]) for i, c in enumerate(columns)]
    schema = "position int, column_name string, data_type string"
    return df.sparkSession.createDataFrame(rows, schema)


def dataset_shape(df: DataFrame, n_columns: int = len(EXPORT_COLUMNS)) -> DataFrame:
    """Row count and export column count."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(n_columns).cast("int").alias("columns"))


def column_stats(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """One pass over the lines: per column non_null, distinct_values, a sample
    value (the only one when the column is constant) and the row count N."""
    pairs = F.explode(
        F.array(
            F.struct(F.lit(_ROWS).alias("c"), F.lit(None).cast("string").alias("v")),
            *[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns],
        )
    ).alias("p")
    per_value = (
        df.select(pairs)
        .where(F.col("p.v").isNotNull() | (F.col("p.c") == _ROWS))
        .groupBy(F.col("p.c").alias("column_name"), F.col("p.v").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = per_value.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.sum("n").alias("non_null"),
        F.min("value").alias("value"),
    )
    # The stats frame holds one row per column (29 + 1), so an unpartitioned
    # window to spread the row count is bounded by the column count.
    total = F.max(F.when(F.col("column_name") == _ROWS, F.col("non_null"))).over(Window.partitionBy())
    return per_column.withColumn("rows", total).where(F.col("column_name") != _ROWS)


def _pct(n: Column, total: Column) -> Column:
    return F.try_divide(n * F.lit(100.0), total).cast("double")


def _with_positions(stats: DataFrame, df: DataFrame, columns: list[str]) -> DataFrame:
    types = column_types(df, columns)
    return stats.join(F.broadcast(types), "column_name", "right")


def profile_lines(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """All column measures in one job: type, filled count, cardinality,
    missing share, constancy and cardinality band."""
    stats = _with_positions(_stats_or_empty(df, columns), df, columns)
    n = F.col("rows")
    distinct_pct = _pct(F.col("distinct_values"), n)
    missing = n - F.col("non_null")
    return stats.select(
        "position",
        "column_name",
        "data_type",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        distinct_pct.alias("distinct_pct"),
        missing.cast("bigint").alias("missing"),
        _pct(missing, n).alias("missing_pct"),
        (F.col("distinct_values") == 1).alias("is_constant"),
        F.when(distinct_pct > 90, "high").when(distinct_pct < 10, "low").otherwise("mid").alias("band"),
    )


def _stats_or_empty(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_stats with a row for every column, also one without any value."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    stats = column_stats(df, columns)
    # One row per column, so the window that fills in the row count is bounded.
    rows = F.coalesce(F.max("rows").over(Window.partitionBy()), F.lit(0))
    return F.broadcast(names).join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce("non_null", F.lit(0)).alias("non_null"),
        "value",
        rows.alias("rows"),
    )


def column_info(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Position, type and non-null count per column."""
    p = profile_lines(df, columns)
    return p.select("position", "column_name", "data_type", "non_null")


def column_cardinality(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Distinct non-null values per column and their percent of all rows."""
    s = _stats_or_empty(df, columns)
    return s.select(
        "column_name",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        _pct(F.col("distinct_values"), F.col("rows")).alias("distinct_pct"),
        F.col("non_null"),
        F.col("rows"),
    )


def high_cardinality_columns(df: DataFrame, pct: float = 90.0, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Columns whose distinct share is strictly above pct; candidate keys at 100 %."""
    c = column_cardinality(df, columns)
    return c.where(F.col("distinct_pct") > pct).select(
        "column_name",
        "distinct_values",
        "distinct_pct",
        ((F.col("distinct_values") == F.col("rows")) & (F.col("non_null") == F.col("rows"))).alias("is_key_candidate"),
    )


def low_cardinality_columns(df: DataFrame, pct: float = 10.0, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Columns whose distinct share is strictly below pct."""
    c = column_cardinality(df, columns)
    return c.where(F.col("distinct_pct") < pct).select("column_name", "distinct_values", "distinct_pct")


def rank_by_cardinality(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """column_cardinality ranked by distinct count, ties by column name."""
    c = column_cardinality(df, columns)
    # Ranking the profile (one row per column) is bounded by the column count.
    w = Window.orderBy(F.desc("distinct_values"), F.asc("column_name"))
    return c.select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name", "distinct_values", "distinct_pct"
    )


def missing_values(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Null count and percent per column, only columns with some nulls."""
    s = _stats_or_empty(df, columns)
    missing = F.col("rows") - F.col("non_null")
    return s.where(missing > 0).select(
        "column_name", missing.cast("bigint").alias("missing"), _pct(missing, F.col("rows")).alias("missing_pct")
    )


def rank_by_missing(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """missing_values ranked by null count, ties by column name."""
    m = missing_values(df, columns)
    w = Window.orderBy(F.desc("missing"), F.asc("column_name"))
    return m.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "missing", "missing_pct")


def constant_columns(df: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Columns with exactly one distinct non-null value, and that value as text."""
    s = column_stats(df, columns)
    return s.where(F.col("distinct_values") == 1).select("column_name", "value")


def approx_column_cardinality(df: DataFrame, columns: list[str] = EXPORT_COLUMNS, lg_k: int = 14) -> DataFrame:
    """Distinct estimates per column from HLL sketches, in one aggregation.

    One mergeable sketch per column and task (2^lg_k buckets, about 0.8 %
    relative error at lg_k=14, near exact while a column is small) instead of
    an exact distinct that shuffles every (column, value) pair.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)).alias(c) for c in columns],
    )
    long = agg.unpivot("_rows", columns, "column_name", "estimate")
    return long.select(
        "column_name",
        F.col("estimate").cast("double").alias("estimate"),
        _pct(F.col("estimate"), F.col("_rows")).alias("estimate_pct"),
    )


def entity_counts(df: DataFrame) -> DataFrame:
    """Distinct sales, products, customers and items beside the row count."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("sale_id").alias("sales"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return agg.select(
        "rows", "items", "sales", "products", "customers",
        F.try_divide(F.col("rows").cast("double"), F.col("sales")).alias("lines_per_sale"),
    )


def entity_redundancy(df: DataFrame, keys: tuple[str, ...] = ("customer_id", "product_id", "sale_id")) -> DataFrame:
    """Per key column, share of rows that only repeat an entity already present."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_distinct(k).alias(k) for k in keys])
    long = agg.unpivot("rows", list(keys), "key_column", "distinct_keys")
    return long.select(
        "key_column",
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        "rows",
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("distinct_keys").cast("double"), F.col("rows")))).alias(
            "redundancy_pct"
        ),
    )


def normalization_savings(df: DataFrame) -> DataFrame:
    """Cells of the flat file against the cells of the four normalized tables."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("c"),
        F.count_distinct("product_id").alias("p"),
        F.count_distinct("sale_id").alias("s"),
        F.count_distinct("item_id").alias("i"),
    )
    flat = F.col("rows") * F.lit(len(EXPORT_COLUMNS))
    norm = F.col("c") * 8 + F.col("p") * 8 + F.col("s") * 6 + F.col("i") * 9
    return agg.select(
        flat.cast("bigint").alias("flat_cells"),
        norm.cast("bigint").alias("normalized_cells"),
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(norm.cast("double"), flat))).alias("savings_pct"),
    )


def fd_violations(df: DataFrame, key: str, report: list[str], test: list[str], names: list[str]) -> DataFrame:
    """Keys whose rows disagree on a dependent column.

    Per non-null key, distinct non-null counts of each ``report`` column
    (output as ``names``); keeps keys where a ``test`` column has several values.
    Partial aggregation combines each key map-side, so a hot key does not land
    whole in one task.
    """
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.count_distinct(c).alias(n) for c, n in zip(report, names)])
    )
    by_col = dict(zip(report, names))
    cond = None
    for c in test:
        term = F.col(by_col[c]) > 1
        cond = term if cond is None else cond | term
    return per_key.where(cond)


def fd_violations_products(df: DataFrame, strict: bool = False) -> DataFrame:
    report = ["product_name", "category", "brand", "color", "size"]
    names = ["names", "categories", "brands", "colors", "sizes"]
    test = report if strict else ["product_name", "category"]
    return fd_violations(df, "product_id", report, test, names)


def fd_violations_customers(df: DataFrame, strict: bool = False) -> DataFrame:
    report = ["email", "country", "age_range"]
    names = ["emails", "countries", "age_ranges"]
    test = report if strict else ["email", "country"]
    return fd_violations(df, "customer_id", report, test, names)


def channel_campaigns(df: DataFrame) -> DataFrame:
    """Distinct (channel, campaign) pairs with their line counts; null is a value."""
    return df.groupBy("channel", "channel_campaigns").agg(F.count(F.lit(1)).alias("rows"))


def column_match_rate(df: DataFrame, a: str = "original_price", b: str = "catalog_price") -> DataFrame:
    """Percent of all rows where two columns are non-null and equal."""
    agg = df.agg(
        F.count_if(F.coalesce(F.col(a) == F.col(b), F.lit(False))).alias("matches"),
        F.count(F.lit(1)).alias("rows"),
    )
    pct = F.try_divide(F.col("matches") * F.lit(100.0), F.col("rows"))
    return agg.select("matches", "rows", pct.alias("match_pct"), F.bround(pct, 0).alias("match_pct_rounded"))


def with_item_total_calc(df: DataFrame) -> DataFrame:
    return df.withColumn("item_total_calc", recompute_item_total())


def recompute_item_totals(df: DataFrame) -> DataFrame:
    """Every line with its stored and its recomputed total."""
    return with_item_total_calc(df).select("src_file", "src_row", "item_id", "item_total", "item_total_calc")


def amount_mismatches(df: DataFrame, tol: str = "0.01") -> DataFrame:
    """Lines whose total differs from quantity x unit price by more than tol."""
    d = with_item_total_calc(df).withColumn("gap", F.col("item_total") - F.col("item_total_calc"))
    return d.where(
        F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("item_total").isNotNull()
        & (F.abs("gap") > F.lit(tol).cast("decimal(10,2)"))
    ).select("src_file", "src_row", "item_id", "quantity", "unit_price", "item_total", "item_total_calc", "gap")


def discount_flag_mismatches(df: DataFrame) -> DataFrame:
    """Lines whose discounted flag contradicts their discount percent.

    Present percent text that is not a number fails the job.
    """
    d = df.withColumn("percent", parse_percent_strict("discount_percent"))
    p, flag = F.col("percent"), F.col("discounted")
    return d.where(((p > 0) & (flag == 0)) | ((p == 0) & (flag == 1))).select(
        "src_file", "src_row", "item_id", "discount_percent", "percent", "discounted"
    )


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first n rows in file order, ranked 1..n (a top-n, not a full sort)."""
    order = order or ["landed_at", "src_file", "src_row"]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)

