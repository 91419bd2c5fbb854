"""What the sale lines tell beyond the current tables: earlier versions of customers and
products, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.model import TableSpec
from cartwright.operators.normalize import file_order


def dimension_versions(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Every version of a table's entities: the key, valid_from, valid_to (its last day,
    null for the latest) and the attributes.

    ``lines`` are typed, one per item, and all have a sale date. An attribute keeps its
    last known value until a line brings another one. Lines are first reduced to one
    row per entity and day, so no window holds all lines of a popular product.
    """
    last_known = [F.max_by(c, F.when(F.col(c).isNotNull(), file_order())).alias(c) for c in spec.attributes]
    daily = lines.where(F.col(spec.key).isNotNull()).groupBy(spec.key, "sale_date").agg(*last_known)
    days = Window.partitionBy(spec.key).orderBy("sale_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = daily.select(spec.key, "sale_date", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in spec.attributes))
    state = F.struct(*spec.attributes)
    changes = known.withColumn("before", F.lag(state).over(days)).where(~state.eqNullSafe(F.col("before")))
    ends = F.date_sub(F.lead("sale_date").over(days), 1)
    return changes.select(spec.key, F.col("sale_date").alias("valid_from"), ends.alias("valid_to"), *spec.attributes)


def products_together(lines: DataFrame) -> DataFrame:
    """Every two products that share a basket: in how many baskets they are, together and
    alone, and how much more often together than by chance (lift).

    ``lines`` holds one row per item. A basket is the set of products of a sale.
    """
    baskets = lines.select("sale_id", "product_id").dropna().distinct()
    total = baskets.select("sale_id").distinct().count()
    a, b = (baskets.select("sale_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "sale_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    each = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    for x in "ab":
        pairs = pairs.join(each.toDF(f"product_{x}", f"baskets_{x}"), f"product_{x}")
    return pairs.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
        (F.col("baskets") / F.col("baskets_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("baskets_b")).alias("confidence_ba"),
        (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )
