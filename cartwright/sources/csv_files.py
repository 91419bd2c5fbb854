"""Read sale-line exports stored as CSV files at any Hadoop path (local,
HDFS, object stores).

The export dialect: a header line, comma separated, fields in double quotes
when they hold a comma, quote or line break, quotes doubled inside. Columns
are bound by header name, so their order and any extra column do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.sources.csv_drops import as_flat_lines, parse_records, read_records


def _reader(spark: SparkSession, multiline: bool):
    # multiLine keeps quoted line breaks inside one record but stops a file
    # from being split across tasks, so it is opt-in.
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read with inferred column types, for profiling a file as it is."""
    return _reader(spark, multiline).option("inferSchema", True).csv(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Sale lines of the CSV files at a path, in the landed line layout, ready
    to be typed and loaded.

    Large files are read in parallel splits. Each file's columns are bound by
    its own header. src_file is the file's path, src_row its record number and
    landed_at its modification time.
    """
    return as_flat_lines(parse_records(read_records(spark, path)))
