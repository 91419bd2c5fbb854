"""Remove the personal data of customers wherever it is kept; their sales stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwright.functions import missing_to_null
from cartwright.model import CUSTOMERS
from cartwright.sources.csv_drops import as_flat_lines, malformed_records, parse_drops, replace_fields

PERSONAL = CUSTOMERS.attributes


def _known(rows: DataFrame) -> Column:
    """How many personal values of a row are not missing."""
    types = {f.name: f.dataType for f in rows.schema}
    values = [missing_to_null(c) if isinstance(types[c], StringType) else F.col(c) for c in PERSONAL]
    return reduce(lambda a, b: a + b, (v.isNotNull().cast("int") for v in values))


def _found(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Per customer of ``ids``: how many rows there are, and how many values to erase."""
    theirs = rows.withColumn("known", _known(rows)).join(ids, "customer_id", "left_semi")
    return theirs.groupBy("customer_id").agg(F.count("*").alias(name), F.sum("known").alias(f"{name}_values"))


def without_personal_data(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with nulls for the personal values of the customers in ``ids``."""
    marked = rows.join(ids.withColumn("erased", F.lit(True)), "customer_id", "left")
    return marked.select(*(F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns))


def erase_customers(ids: DataFrame, customers: DataFrame, lines: DataFrame, drops: DataFrame, out: str) -> DataFrame:
    """Write both tables and the CSV files to ``out`` without the personal data of ``ids``
    (distinct customer_id), and report what was found of every customer.

    Malformed CSV records are listed in ``<out>/malformed``: nobody can tell whose they
    are, so a person has to look at them.
    """
    spark = ids.sparkSession
    without_personal_data(customers, ids).write.parquet(f"{out}/customers")
    without_personal_data(lines, ids).write.parquet(f"{out}/lines")
    records = as_flat_lines(parse_drops(drops))
    theirs = records.join(ids, "customer_id", "left_semi").select(F.col("src_file").alias("file_key"), F.col("src_row").alias("record_no"))
    replace_fields(drops, theirs, PERSONAL).write.parquet(f"{out}/csv_files")
    malformed_records(drops).write.parquet(f"{out}/malformed")

    report, names = ids, ("customer_rows", "line_rows", "csv_records")
    for name, rows in zip(names, (customers, lines, records)):
        report = report.join(_found(rows, ids, name), "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    counts = [F.coalesce(name, zero).alias(name) for name in names]
    values = reduce(lambda a, b: a + b, (F.coalesce(f"{name}_values", zero) for name in names))
    report.select("customer_id", *counts, values.alias("values_erased")).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
