"""Jobs over the raw CSV drops (csv_files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.session import work_dir
from cartwright.sources import csv_drops as C
from cartwright.sources.tables import read_dataset


def _drops(spark: SparkSession, root: str) -> DataFrame:
    return read_dataset(spark, root, "csv_files")


def scan_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    """Parse the CSV drops into sale lines bound by header name."""
    return C.scan_drops(_drops(spark, root))


def land_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    """Land the drops into a landed line table, quarantining malformed
    records."""
    return C.Landing(spark, work_dir(spark, "land-drops")).land(_drops(spark, root))


def infer_csv_types(spark: SparkSession, root: str) -> DataFrame:
    """Infer a type per export column from the well-formed drop records."""
    return C.infer_types(C.scan_drops(_drops(spark, root)))
