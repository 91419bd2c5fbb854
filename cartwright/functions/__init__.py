"""Column functions: parsing and formatting of the text fields of sale lines.

Every function returns a built-in Spark column expression, so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from cartwright.functions.parsing import (
    compact_date_key,
    format_iso_date,
    missing_to_null,
    parse_compact_date,
    parse_money,
    parse_percent,
    parse_percent_strict,
    parse_sale_date,
    parse_signup_date,
    recompute_item_total,
    sale_date_has_time,
)

__all__ = [
    "compact_date_key",
    "format_iso_date",
    "missing_to_null",
    "parse_compact_date",
    "parse_money",
    "parse_percent",
    "parse_percent_strict",
    "parse_sale_date",
    "parse_signup_date",
    "recompute_item_total",
    "sale_date_has_time",
]
