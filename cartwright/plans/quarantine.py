"""Write typed lines as two tables: those a load accepts and those it refuses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartwright.operators.conform import is_rejected, quarantine


class SplitLines(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame  # src_file, src_row, item_id and reasons
    counts: dict[str, int]  # of accepted and quarantined lines


def split_by_rules(lines: DataFrame, path: str) -> SplitLines:
    """Type and judge every line once, and count both kinds while they are written."""
    spark, counts = lines.sparkSession, Observation()
    flagged = lines.withColumn("refused", is_rejected())
    seen = flagged.observe(counts, F.count_if(~F.col("refused")).alias("accepted"), F.count_if("refused").alias("quarantined"))
    seen.write.partitionBy("refused").parquet(f"{path}/lines")
    stored = spark.read.schema(flagged.schema).parquet(f"{path}/lines")
    quarantine(stored.where("refused")).write.parquet(f"{path}/reasons")
    return SplitLines(stored.where("not refused").drop("refused"), spark.read.parquet(f"{path}/reasons"), counts.get)
