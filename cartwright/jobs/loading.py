"""Normalization and load jobs: from the landed lines to the four keyed tables.

Jobs that write (loads, staging, partitioned copies) work in a new folder
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model import CONFORMED_SCHEMA, CUSTOMERS, FILE_ORDER, PRODUCTS, SPECS, TableSpec
from cartwright.operators import normalize as N
from cartwright.operators.conform import conform_lines, is_rejected
from cartwright.operators.history import dimension_versions, products_together
from cartwright.operators.rebuild import normalization_differences, sales_margin
from cartwright.plans import loads as L
from cartwright.plans.history import load_history
from cartwright.plans.quarantine import split_by_rules
from cartwright.plans.store import TableStore
from cartwright.session import split_wide_code, work_dir
from cartwright.sources.staging import stage_slice
from cartwright.sources.tables import read_dataset, read_lines, read_stored, stored_paths

DEFAULT_DAY = _dt.date(2025, 6, 16)
DEFAULT_RUN_DATE = "20250616"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return conform_lines(read_lines(spark, root))


def new_store(spark: SparkSession, root: str, name: str) -> TableStore:
    """A table store in a fresh work folder, starting from the stored tables."""
    return TableStore(spark, work_dir(spark, name), base=stored_paths(root))


def sale_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total of each sale summed from all its lines, with its line count."""
    return N.sale_totals(_lines(spark, root))


def build_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales normalized from the whole file: latest header variant, summed total."""
    return N.build_sales(_lines(spark, root))


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers normalized from the whole file, latest variant each."""
    return N.extract_customers(_lines(spark, root))


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """Products normalized from the whole file, latest variant each."""
    return N.extract_products(_lines(spark, root))


def dedupe_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every sale line: the last one in file order."""
    c = _lines(spark, root)
    return N.last_row(c, "item_id", c.columns)


def _typed_once(spark: SparkSession, root: str) -> DataFrame:
    """The typed lines as a written table, for jobs that read them several times."""
    path = f"{work_dir(spark, 'typed-lines')}/lines"
    with split_wide_code(spark):
        _lines(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def normalization_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Every value of the sale lines that the normalized tables don't give back."""
    return normalization_differences(_typed_once(spark, root))


def sales_margin_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units, revenue and margin per day, channel and product category."""
    return sales_margin(_typed_once(spark, root))


def _accepted_current(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The current line of every item unless a load rejects it, with no more columns
    than the versions of one table are made of."""
    judged = lines.withColumn("rejected", is_rejected())
    return N.last_row(judged, "item_id", (*spec.columns, "sale_date", *FILE_ORDER, "rejected")).where("not rejected")


def build_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer and product with the days it was valid, written as
    one table each and returned together."""
    lines, work = _typed_once(spark, root), work_dir(spark, "dimension-history")
    found = []
    for spec in (CUSTOMERS, PRODUCTS):
        dimension_versions(_accepted_current(lines, spec), spec).write.parquet(f"{work}/{spec.name}")
        versions = spark.read.parquet(f"{work}/{spec.name}").withColumnRenamed(spec.key, "key_value")
        found.append(versions.select(F.lit(spec.name).alias("table_name"), "*"))
    return found[0].unionByName(found[1], allowMissingColumns=True)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that are in the same baskets, and how much more often than by chance."""
    columns = ("item_id", "sale_id", "product_id")
    return products_together(N.last_row(read_lines(spark, root), "item_id", columns))


def trace_line_fates(spark: SparkSession, root: str) -> DataFrame:
    """What the nightly loads did with every landed line."""
    return L.line_fates(L.type_once(new_store(spark, root, "line-fates"), read_lines(spark, root)))


def day_slice(spark: SparkSession, root: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    """The conformed lines of one calendar sale date (time of day ignored)."""
    raw = read_lines(spark, root).where(F.col("sale_date").startswith(day.isoformat()))
    return conform_lines(raw).where(F.col("sale_date") == F.lit(day))


def stage_day_slice(spark: SparkSession, root: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    """One date's lines staged as files for a separate load task, read back
    with the declared schema."""
    staged = stage_slice(day_slice(spark, root, day), work_dir(spark, "staging"), day)
    return staged.frame


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines a load would reject, with their reasons; accepted lines are
    written as a typed table and quarantined ones beside them."""
    return split_by_rules(_lines(spark, root), work_dir(spark, "quarantine")).quarantined


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and quarantined line counts (one pass)."""
    flagged = _lines(spark, root).select(is_rejected().alias("r"))
    return flagged.agg(F.count_if(~F.col("r")).alias("accepted"), F.count_if("r").alias("quarantined"))


def ingest_day(spark: SparkSession, root: str, run_date: str | None = DEFAULT_RUN_DATE, on_empty: str = "skip") -> DataFrame:
    """Load one date into the four tables and report the run."""
    store = new_store(spark, root, "ingest-day")
    return L.ingest_day(spark, read_lines(spark, root), store, run_date, on_empty)


def _after_day_load(spark: SparkSession, root: str, table: str, recompute: bool = False) -> DataFrame:
    store = new_store(spark, root, "ingest-day")
    L.run_day_load(spark, read_lines(spark, root), store, DEFAULT_RUN_DATE, recompute=recompute, tables=[SPECS[table]])
    return store.read(table)


def ingest_day_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers table after loading 2025-06-16."""
    return _after_day_load(spark, root, "customers")


def ingest_day_products(spark: SparkSession, root: str) -> DataFrame:
    """Products table after loading 2025-06-16."""
    return _after_day_load(spark, root, "products")


def ingest_day_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales table after loading 2025-06-16."""
    return _after_day_load(spark, root, "sales")


def ingest_day_sale_items(spark: SparkSession, root: str) -> DataFrame:
    """Sale-items table after loading 2025-06-16."""
    return _after_day_load(spark, root, "sale_items")


def ingest_day_recomputed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales table after loading 2025-06-16 with line totals recomputed."""
    return _after_day_load(spark, root, "sales", recompute=True)


def _after_range(spark: SparkSession, root: str, table: str) -> DataFrame:
    store = new_store(spark, root, "ingest-range")
    L.ingest_range(spark, read_lines(spark, root), store, tables=[SPECS[table]])
    return store.read(table)


def ingest_range_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales table after daily loads of 2025-05-01..2025-07-31 in one pass."""
    return _after_range(spark, root, "sales")


def ingest_range_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers table after daily loads of the whole span in one pass."""
    return _after_range(spark, root, "customers")


def ingest_range_products(spark: SparkSession, root: str) -> DataFrame:
    """Products table after daily loads of the whole span in one pass."""
    return _after_range(spark, root, "products")


def ingest_range_sale_items(spark: SparkSession, root: str) -> DataFrame:
    """Sale-items table after daily loads of the whole span in one pass."""
    return _after_range(spark, root, "sale_items")


def ingest_as_landed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales table as the nightly schedule leaves it, each run seeing only
    the files landed before it started."""
    store = new_store(spark, root, "ingest-as-landed")
    L.ingest_as_landed(spark, read_lines(spark, root), store, tables=[SPECS["sales"]])
    return store.read("sales")


def run_requested_loads(spark: SparkSession, root: str) -> DataFrame:
    """Requested daily loads replayed in request order, one report row per run."""
    store = new_store(spark, root, "requested-loads")
    runs = read_dataset(spark, root, "load_runs")
    return L.run_requested_loads(spark, read_lines(spark, root), runs, store)


def ingest_day_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows that each requested load changed, and whether it brought an
    earlier state back."""
    lines = L.type_once(new_store(spark, root, "load-history"), read_lines(spark, root))
    runs = L.run_outcomes(lines, read_dataset(spark, root, "load_runs"), 0).where("status = 'success'")
    return load_history(lines, read_stored(spark, root), runs.select("run_id", F.col("_pos").alias("position"), "run_date"))


def idempotence_check(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Load one date twice; compare every table after each load, whole rows
    with duplicates counted (exceptAll both ways)."""
    store = new_store(spark, root, "idempotence")
    raw = read_lines(spark, root)
    versions = []
    for _ in range(2):
        L.run_day_load(spark, raw, store, run_date)
        versions.append(store.version())
    out = None
    for name in SPECS:
        a, b = (store.read(name, version) for version in versions)
        row = spark.range(1).select(
            F.lit(name).alias("table_name"),
            F.lit(a.count()).alias("rows_first"),
            F.lit(b.count()).alias("rows_second"),
            F.lit(a.exceptAll(b).count()).alias("only_first"),
            F.lit(b.exceptAll(a).count()).alias("only_second"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def write_lines_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Store the conformed lines partitioned by sale date and count each
    partition of the table read back."""
    from cartwright.sources.partitioned import write_by_date

    path = f"{work_dir(spark, 'lines-by-date')}/lines"
    write_by_date(_lines(spark, root), path)
    back = spark.read.schema(CONFORMED_SCHEMA).parquet(path)
    return back.groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"))
