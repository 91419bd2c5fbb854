"""Write conformed lines as a Parquet table partitioned by sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_by_date(df: DataFrame, path: str) -> None:
    """Partition by sale_date; rows without a date go to a partition of their
    own. Dynamic partition overwrite makes a rewrite of some dates replace
    only those partitions, so a daily reload touches only its own date."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # Range-partition by date and file position: each task writes few date
        # folders, and a date holding a large share of rows is split over
        # several tasks by the sampled range bounds instead of one hash bucket.
        df.repartitionByRange("sale_date", "landed_at", "src_file", "src_row").write.mode("overwrite").partitionBy("sale_date").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
