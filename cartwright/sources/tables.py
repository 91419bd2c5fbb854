"""Read the landed line table and the stored keyed tables from a folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
The stored keyed tables go by their warehouse names there; STORED_NAMES maps
the library's table names to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Library table name -> dataset name of the stored table.
STORED_NAMES = {
    "customers": "dim_customer",
    "products": "dim_product",
    "sales": "fact_sale",
    "sale_items": "fact_sale_item",
}


def dataset_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(root, name))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw landed sale lines (flat_lines)."""
    return read_dataset(spark, root, "flat_lines")


def read_stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four stored keyed tables, by library table name."""
    return {name: read_dataset(spark, root, ds) for name, ds in STORED_NAMES.items()}


def stored_paths(root: str) -> dict[str, str]:
    return {name: dataset_path(root, ds) for name, ds in STORED_NAMES.items()}
