"""Write the stored tables anew without the rows that don't fit their schema."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cartwright.model import SPECS, TABLES
from cartwright.operators.repair import first_per_key, judge_rows, rows_set_aside
from cartwright.plans.store import TableStore


def repair_tables(tables: dict[str, DataFrame], store: TableStore, aside: str) -> dict[str, DataFrame]:
    """Write the rows that fit into ``store``, all four tables together, and the others
    to ``<aside>/<table>`` with their reason and number of copies. Returns the latter.

    The kept rows have unique keys, all required values and all parents, so repairing
    them again sets nothing aside.
    """
    spark, change, parents = store.spark, store.change(), {}
    for spec in TABLES:
        judged = judge_rows(tables[spec.name], spec, parents).persist(StorageLevel.MEMORY_AND_DISK)
        firsts = first_per_key(judged.where("reason is null"), spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            change.write(spec.name, firsts)
            rows_set_aside(judged, firsts, spec).write.parquet(f"{aside}/{spec.name}")
        finally:
            firsts.unpersist()
            judged.unpersist()
        parents[spec.name] = change.read(spec.name).select(spec.key)
    change.commit()
    return {name: spark.read.parquet(f"{aside}/{name}") for name in SPECS}
