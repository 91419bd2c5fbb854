"""Key and referential integrity of the four keyed tables.

Parquet enforces no key, NOT NULL or foreign key, so these checks are the
constraint layer: each is one scan (or one anti join) per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.model import SPECS, TABLES


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, all rows included."""
    return _union_all(
        [tables[t.name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t.name).alias("table_name"), "row_count") for t in TABLES]
    )


def pk_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring on more than one row (null keys excluded)."""
    out = []
    for t in TABLES:
        df = tables[t.name]
        out.append(
            df.where(F.col(t.key).isNotNull())
            .groupBy(F.col(t.key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(t.name).alias("table_name"), "key_value", "occurrences")
        )
    return _union_all(out)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row and required column that is null."""
    out = []
    for t in TABLES:
        required = [t.key, *t.required]
        df = tables[t.name]
        failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
        out.append(
            df.select(F.col(t.key).alias("key_value"), F.explode(failed).alias("column_name")).select(
                F.lit(t.name).alias("table_name"), "key_value", "column_name"
            )
        )
    return _union_all(out)


def _missing_parents(tables: dict[str, DataFrame], child: str, column: str, parent: str) -> DataFrame:
    """Foreign key values without a parent, and how many child rows hold each.

    Children are counted per value first, so a value that many of them share
    is combined map-side and meets the parent keys once.
    """
    values = tables[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_value"))
    keys = tables[parent].select(F.col(SPECS[parent].key).alias("missing_value"))
    return values.agg(F.count(F.lit(1)).alias("children")).join(keys, "missing_value", "left_anti")


def fk_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key."""
    out = []
    for t in TABLES:
        for fk in t.foreign_keys:
            missing = _missing_parents(tables, t.name, fk.column, fk.parent)
            children = tables[t.name].select(F.col(t.key).alias("child_key"), F.col(fk.column).alias("missing_value"))
            out.append(
                children.join(missing, "missing_value", "left_semi").select(
                    F.lit(t.name).alias("table_name"), F.lit(fk.column).alias("fk_column"), "child_key", "missing_value"
                )
            )
    return _union_all(out)


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose customer_id is null or matches no customer.

    Sales are counted per customer first (a partial aggregate, so a customer
    holding a large share of all sales is combined map-side), and only the
    per-customer counts meet the customer keys in the anti join.
    """
    keys = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    per_customer = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_customer.join(keys, "customer_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphaned_sales"))


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, repeated keys, missing required values and orphans.

    One aggregation per table, by key and then in total, gives everything but
    the orphans with a value, which take one more per foreign key.
    """
    counts, orphans = [], []
    for t in TABLES:
        nulls = sum((F.col(c).isNull().cast("bigint") for c in [t.key, *t.required]), F.lit(0).cast("bigint"))
        per_key = tables[t.name].groupBy(F.col(t.key).alias("key")).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(nulls).alias("nulls"),
            F.count_if(_any_null([fk.column for fk in t.foreign_keys])).alias("null_fk"),
        )
        counts.append(
            per_key.agg(
                F.sum("n").alias("rows"),
                F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
                F.sum("nulls").alias("null_required"),
                F.sum("null_fk").alias("null_fk"),
            ).withColumn("table_name", F.lit(t.name))
        )
        for fk in t.foreign_keys:
            missing = _missing_parents(tables, t.name, fk.column, fk.parent)
            orphans.append(missing.agg(F.sum("children").alias("orphans")).withColumn("table_name", F.lit(t.name)))
    without_parent = _union_all(orphans).groupBy("table_name").agg(F.sum("orphans").alias("without_parent"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    found = _union_all(counts).join(without_parent, "table_name", "left").select(
        "table_name",
        z("rows").alias("rows"),
        z("duplicate_keys").alias("duplicate_keys"),
        z("null_required").alias("null_required"),
        (z("without_parent") + z("null_fk")).alias("orphans"),
    )
    return found.withColumn("ok", (F.col("duplicate_keys") == 0) & (F.col("null_required") == 0) & (F.col("orphans") == 0))


def _any_null(columns: list[str]):
    if not columns:
        return F.lit(False)
    cond = None
    for c in columns:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond


def reconcile_stored_totals(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Stored sales whose total is missing or not the sum of their stored items.

    Repeated rows count as they are stored; a sale without items sums to 0.
    """
    sums = items.groupBy("sale_id").agg(F.sum("item_total").alias("total"), F.count(F.lit(1)).alias("n"))
    joined = sales.select("sale_id", "total_amount").join(sums, "sale_id", "left").select(
        "sale_id",
        "total_amount",
        F.coalesce("total", F.lit(0)).cast("decimal(20,2)").alias("items_total"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("items"),
    )
    return joined.where(~F.col("total_amount").eqNullSafe(F.col("items_total")))
