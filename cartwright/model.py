"""Table specifications: the flat export layout and the four target tables.

One spec drives typing, normalization, upserts and integrity checks, so the
column lists, length limits, required columns and foreign keys live here
and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 29 columns of the sale-line export, in profile order.
EXPORT_COLUMNS = [
    "item_id", "sale_id", "sale_date", "customer_id", "first_name", "last_name",
    "email", "gender", "age_range", "country", "signup_date", "product_id",
    "product_name", "category", "brand", "color", "size", "catalog_price",
    "cost_price", "channel", "channel_campaigns", "quantity", "unit_price",
    "original_price", "discount_applied", "discount_percent", "discounted",
    "item_total", "total_amount",
]

# Columns added when a file lands: its path, the 1-based line number and arrival time.
LANDING_COLUMNS = ["src_file", "src_row", "landed_at"]

# File order of landed lines: arrival time, then file path, then line number.
FILE_ORDER = ["landed_at", "src_file", "src_row"]

# Text that a CSV export writes for a missing value (matched exactly, untrimmed).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"]

# Integer columns of the export, kept as numbers when landed.
ID_COLUMNS = ["item_id", "sale_id", "customer_id", "product_id"]
INT_COLUMNS = ["quantity", "discounted"]

# Money columns: decimal text typed as DECIMAL(10,2).
MONEY_COLUMNS = [
    "catalog_price", "cost_price", "unit_price", "original_price",
    "discount_applied", "item_total", "total_amount",
]

# Absolute money values from this bound on do not fit DECIMAL(10,2).
MONEY_LIMIT = 100000000

# Maximum text length in characters, from the VARCHAR(n) of the target tables.
LENGTH_LIMITS = {
    "first_name": 100, "last_name": 100, "email": 150, "gender": 50,
    "age_range": 20, "country": 100, "product_name": 255, "category": 100,
    "brand": 100, "color": 50, "size": 20, "channel": 100,
    "channel_campaigns": 100, "discount_percent": 10,
}

# Columns a load needs on every line of its slice.
REQUIRED_LINE_COLUMNS = [
    "item_id", "sale_id", "sale_date", "customer_id", "product_id",
    "quantity", "unit_price", "item_total",
]

MONEY = T.DecimalType(10, 2)

# Types of the conformed export columns.
CONFORMED_TYPES: dict[str, T.DataType] = {
    "item_id": T.LongType(), "sale_id": T.LongType(), "sale_date": T.DateType(),
    "customer_id": T.LongType(), "first_name": T.StringType(),
    "last_name": T.StringType(), "email": T.StringType(), "gender": T.StringType(),
    "age_range": T.StringType(), "country": T.StringType(),
    "signup_date": T.DateType(), "product_id": T.LongType(),
    "product_name": T.StringType(), "category": T.StringType(),
    "brand": T.StringType(), "color": T.StringType(), "size": T.StringType(),
    "catalog_price": MONEY, "cost_price": MONEY, "channel": T.StringType(),
    "channel_campaigns": T.StringType(), "quantity": T.IntegerType(),
    "unit_price": MONEY, "original_price": MONEY, "discount_applied": MONEY,
    "discount_percent": T.StringType(), "discounted": T.IntegerType(),
    "item_total": MONEY, "total_amount": MONEY,
}

# Layout of the raw landed line table: ids and integers typed, the rest text.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.LongType() if c in ID_COLUMNS else T.IntegerType() if c in INT_COLUMNS else T.StringType(),
        )
        for c in EXPORT_COLUMNS
    ]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_row", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

CONFORMED_SCHEMA = T.StructType(
    [T.StructField(c, CONFORMED_TYPES[c]) for c in EXPORT_COLUMNS]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_row", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("bad", T.ArrayType(T.StringType())),
    ]
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    on_delete: str  # "restrict" or "cascade"


@dataclass(frozen=True)
class TableSpec:
    """A keyed target table: columns, key, NOT NULL columns and foreign keys."""

    name: str
    key: str
    columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    # True when the batch is the distinct variants of the columns (one row per
    # variant); False when every line is its own batch row.
    distinct_batch: bool = True

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, CONFORMED_TYPES[c]) for c in self.columns])


CUSTOMERS = TableSpec(
    name="customers",
    key="customer_id",
    columns=("customer_id", "first_name", "last_name", "email", "gender",
             "age_range", "country", "signup_date"),
)

PRODUCTS = TableSpec(
    name="products",
    key="product_id",
    columns=("product_id", "product_name", "category", "brand", "color", "size",
             "catalog_price", "cost_price"),
)

SALES = TableSpec(
    name="sales",
    key="sale_id",
    columns=("sale_id", "sale_date", "customer_id", "channel", "channel_campaigns",
             "total_amount"),
    required=("sale_date", "customer_id"),
    foreign_keys=(ForeignKey("customer_id", "customers", "restrict"),),
)

SALE_ITEMS = TableSpec(
    name="sale_items",
    key="item_id",
    columns=("item_id", "sale_id", "product_id", "quantity", "unit_price",
             "original_price", "discount_applied", "discount_percent", "item_total"),
    required=("sale_id", "product_id", "quantity", "unit_price", "item_total"),
    foreign_keys=(
        ForeignKey("sale_id", "sales", "cascade"),
        ForeignKey("product_id", "products", "restrict"),
    ),
    distinct_batch=False,
)

# Parents before children: the order in which loads publish tables.
TABLES = (CUSTOMERS, PRODUCTS, SALES, SALE_ITEMS)
SPECS = {t.name: t for t in TABLES}

# Header columns of a sale as taken from the lines (the total is summed separately).
SALE_HEADER_COLUMNS = ("sale_id", "sale_date", "customer_id", "channel", "channel_campaigns")
