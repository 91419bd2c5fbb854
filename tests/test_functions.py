"""Column parsers on hand-picked text, odd forms included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwright.functions import (
    compact_date_key,
    format_iso_date,
    missing_to_null,
    parse_compact_date,
    parse_money,
    parse_percent,
    parse_sale_date,
    sale_date_has_time,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_rounds_half_up_from_text(spark):
    got = one_col(spark, ["2.675", "2.665", "-2.675", " 49.90", "49.900", "49,90", "1e5", "100000000",
                          "99999999.99", "99999999.995", "0.004999", "NA"], parse_money)
    assert got == [Decimal("2.68"), Decimal("2.67"), Decimal("-2.68"), Decimal("49.90"), Decimal("49.90"),
                   None, None, None, Decimal("99999999.99"), None, Decimal("0.00"), None]


def test_sale_date_drops_time_and_rejects_impossible(spark):
    vals = ["2025-06-16", "2025-06-16 23:59:59", "2025-02-30", "2025-06-16 24:00:00", "2025-6-16",
            "06/16/2025", None, "2025-06-16T10:00:00"]
    assert one_col(spark, vals, parse_sale_date) == [
        dt.date(2025, 6, 16), dt.date(2025, 6, 16), None, None, None, None, None, None]
    assert one_col(spark, vals, sale_date_has_time) == [False, True, False, False, False, False, False, False]


def test_compact_run_date(spark):
    vals = ["20250616", "20250230", "2025616", "2025-06-16", " 20250616", "2O250611", None]
    days = one_col(spark, vals, parse_compact_date)
    assert days == [dt.date(2025, 6, 16), None, None, None, None, None, None]
    keys = one_col(spark, ["20250616"], lambda c: compact_date_key(format_iso_date(parse_compact_date(c))))
    assert keys == ["20250616"]


def test_percent_points_not_fraction(spark):
    assert one_col(spark, ["10.00%", "10%", "12.50000000%", "abc%", "NA", None], parse_percent) == [
        10.0, 10.0, 12.5, None, None, None]


def test_missing_tokens_exact_untrimmed(spark):
    vals = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A", " NA", "na", "x"]
    assert one_col(spark, vals, missing_to_null) == [None] * 11 + [" NA", "na", "x"]
