"""Put the normalized tables together again: sale lines and sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.model import CUSTOMERS, PRODUCTS, SALE_HEADER_COLUMNS, SALE_ITEMS, SALES
from cartwright.operators.normalize import build_sales, extract_customers, extract_products, last_row

# No normalized table keeps these two.
LOST_COLUMNS = ("discounted", "total_amount")


def _compared(rows: DataFrame, table: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with the table's values compared, found by ``new_<key>``.

    Differences are added to ``found``. The compared columns have done their work and
    go, so that the next join moves less; a sale's customer stays as ``new_customer_id``.
    The table has one row per key, so rows never multiply. A product on a large share
    of the lines fills one partition of the join, which adaptive execution splits.
    """
    values = [c for c in columns if c != key]
    renamed = table.select(*(F.col(c).alias(f"new_{c}") for c in columns))
    found = F.array_compact(F.array(*(_difference(c) for c in values)))
    left = [c for c in rows.columns if c not in (*values, f"new_{key}", "found")]
    reference = [f"new_{CUSTOMERS.key}"] if CUSTOMERS.key in values else []
    return rows.join(renamed, f"new_{key}", "left").select(*left, *reference, F.concat("found", found).alias("found"))


def _difference(c: str) -> Column:
    """What a line and the tables hold in a column, null if they agree."""
    old, new = F.col(c), F.col(f"new_{c}")
    pair = F.struct(F.lit(c).alias("column_name"), old.cast("string").alias("line_value"), new.cast("string").alias("rebuilt_value"))
    return F.when(~old.eqNullSafe(new), pair)


def normalization_differences(lines: DataFrame) -> DataFrame:
    """Values of typed lines that don't come back from the normalized tables: item_id,
    column_name, line_value and rebuilt_value.

    The lines are normalized, and one line per item is rebuilt through its keys. An
    item's own columns come from that very line, so only the others are compared.
    LOST_COLUMNS are in no table.
    """
    none = F.array().cast("array<struct<column_name:string,line_value:string,rebuilt_value:string>>")

    def current(key: str, columns: tuple[str, ...]) -> DataFrame:
        rows = last_row(lines, SALE_ITEMS.key, tuple(dict.fromkeys((SALE_ITEMS.key, *columns))))
        return rows.withColumnRenamed(key, f"new_{key}").withColumn("found", none)

    # Products are compared by themselves, so that their texts don't pass the other joins.
    products = _compared(current(PRODUCTS.key, PRODUCTS.columns), extract_products(lines), PRODUCTS.key, PRODUCTS.columns)
    sales = current(SALES.key, (*SALE_HEADER_COLUMNS, *CUSTOMERS.columns))
    # The customer's own columns are compared with those of the sale's customer.
    sales = _compared(sales, build_sales(lines), SALES.key, SALE_HEADER_COLUMNS)
    sales = _compared(sales, extract_customers(lines), CUSTOMERS.key, CUSTOMERS.columns)
    found = products.select("item_id", "found").unionByName(sales.select("item_id", "found"))
    return found.select("item_id", F.explode("found").alias("d")).select("item_id", "d.*")


def sales_margin(lines: DataFrame) -> DataFrame:
    """Sales, units, revenue and margin per sale date, channel and product category.

    Date and channel are those of the item's sale, category and cost those of its
    product. Case and outer spaces of channel and category don't matter. An item
    without sale or product counts under null.
    """
    items = last_row(lines, SALE_ITEMS.key, ("item_id", "sale_id", "product_id", "quantity", "item_total"))
    sales = build_sales(lines).select("sale_id", "sale_date", F.lower(F.trim("channel")).alias("channel"))
    products = extract_products(lines).select("product_id", F.lower(F.trim("category")).alias("category"), "cost_price")
    joined = items.join(sales, "sale_id", "left").join(products, "product_id", "left")
    group = ("sale_date", "channel", "category")
    margin = F.col("item_total") - F.col("quantity") * F.col("cost_price")
    # First per sale, so that counting sales needs no set of them.
    per_sale = joined.groupBy(*group, "sale_id").agg(
        F.sum("quantity").alias("units"), F.sum("item_total").alias("revenue"), F.sum(margin).alias("margin")
    )
    zero = F.lit(0)
    return per_sale.groupBy(*group).agg(
        F.count("sale_id").alias("sales"),
        F.coalesce(F.sum("units"), zero).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), zero).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("margin"), zero).cast("decimal(24,2)").alias("margin"),
    )
