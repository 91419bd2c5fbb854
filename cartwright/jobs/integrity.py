"""Integrity jobs over the stored keyed tables and the landed lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model import SPECS
from cartwright.operators import integrity as I
from cartwright.operators.conform import conform_keeping_raw, domain_violations as _domain
from cartwright.plans.repair import repair_tables
from cartwright.plans.store import TableStore
from cartwright.session import work_dir
from cartwright.sources.tables import read_lines, read_stored


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored table."""
    return I.table_counts(read_stored(spark, root))


def pk_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values stored more than once."""
    return I.pk_violations(read_stored(spark, root))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with nulls in key or required columns."""
    return I.not_null_violations(read_stored(spark, root))


def fk_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored child rows whose foreign key has no parent."""
    return I.fk_violations(read_stored(spark, root))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Count of stored sales pointing to no stored customer."""
    t = read_stored(spark, root)
    return I.orphan_sales(t["sales"], t["customers"])


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per stored table."""
    return I.integrity_audit(read_stored(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw line values that cannot enter the target tables."""
    return _domain(conform_keeping_raw(read_lines(spark, root)))


def reconcile_stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales whose total differs from their stored items."""
    t = read_stored(spark, root)
    return I.reconcile_stored_totals(t["sales"], t["sale_items"])


def repair_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored tables without the rows that break their keys, required values
    or foreign keys, and count those rows by table, key and reason."""
    work = work_dir(spark, "repair")
    aside = repair_tables(read_stored(spark, root), TableStore(spark, f"{work}/tables"), f"{work}/aside")
    counts = [
        rows.groupBy(F.col(SPECS[name].key).alias("key_value"), "reason").agg(F.sum("copies").alias("rows"))
        .select(F.lit(name).alias("table_name"), "key_value", "reason", "rows")
        for name, rows in aside.items()
    ]
    return reduce(DataFrame.unionByName, counts)
