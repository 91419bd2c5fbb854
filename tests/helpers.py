"""Builders of small sale-line frames for tests."""

from __future__ import annotations

import datetime as dt

from cartwright.model import EXPORT_COLUMNS, RAW_LINE_SCHEMA

BASE = {
    "item_id": 1, "sale_id": 10, "sale_date": "2025-06-16", "customer_id": 100,
    "first_name": "Ann", "last_name": "Lee", "email": "ann@example.test", "gender": "Female",
    "age_range": "25-34", "country": "France", "signup_date": "2024-01-01", "product_id": 500,
    "product_name": "Tee", "category": "Tops", "brand": "House", "color": "Navy", "size": "M",
    "catalog_price": "10.00", "cost_price": "6.00", "channel": "web", "channel_campaigns": "none",
    "quantity": 1, "unit_price": "10.00", "original_price": "10.00", "discount_applied": "0.00",
    "discount_percent": "0.00%", "discounted": 0, "item_total": "10.00", "total_amount": "10.00",
}


def line(n: int, landed: dt.datetime | None = None, src_file: str = "f1.csv", **over) -> tuple:
    """One raw line; ``n`` is its row number in the file, ``over`` replaces fields."""
    values = dict(BASE, **over)
    landed = landed or dt.datetime(2025, 6, 17, 1, 0)
    return tuple(values[c] for c in EXPORT_COLUMNS) + (src_file, n, landed)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)
