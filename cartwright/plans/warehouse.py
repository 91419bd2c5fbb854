"""Set up the four keyed tables from a folder of CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model import TABLES
from cartwright.plans.loads import ingest_range
from cartwright.plans.store import TableStore, init_tables
from cartwright.sources.csv_drops import as_flat_lines, parse_records, read_records


def build_warehouse(spark: SparkSession, csv_path: str, root: str) -> TableStore:
    """Create the tables under ``root`` and load every sale date of the CSV files.

    The tables become what daily loads in date order would leave; a date with a line
    that breaks a rule is left out whole. Lines are ordered by file path, then record
    number. Malformed records go to ``<root>/malformed`` with their file and number.
    """
    store = init_tables(spark, root)
    records = parse_records(read_records(spark, csv_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        broken = records.where("fields != header_fields").select("file_key", "record_no", "fields", "header_fields")
        broken.write.parquet(f"{root}/malformed")
        # Copying a folder changes file times, so they don't order the lines.
        lines = as_flat_lines(records).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
        ingest_range(spark, lines, store, start=None, end=None)
    finally:
        records.unpersist()
    return store


def all_rows(store: TableStore) -> DataFrame:
    """The rows of all tables in one: table_name and every table's columns, null where
    a table lacks them."""
    named = [store.read(t.name).select(F.lit(t.name).alias("table_name"), "*") for t in TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
