"""Parsers for the text forms found in sale-line exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.model import MISSING_TOKENS, MONEY

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
_COMPACT_RE = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null for a missing-value token (exact, untrimmed match), else the text."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_money(c: Column | str) -> Column:
    """Decimal text to DECIMAL(10,2), rounding half up; null when not a number
    or when the absolute value reaches the DECIMAL(10,2) limit.

    The cast rounds the exact decimal text once; no float is involved. The pattern
    keeps out exponents, which the cast would read.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_RE), t.try_cast(MONEY))


def parse_sale_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' to its calendar day; null otherwise.

    The time of day, when present, must itself be valid but is dropped.
    """
    c = _col(c)
    # The patterns fix the layout, so a plain cast only has to check the
    # calendar and the clock (an impossible day or time gives null).
    return (
        F.when(c.rlike(_DATE_RE), c.try_cast("date"))
        .when(c.rlike(_DATE_TIME_RE), F.to_date(c.try_cast("timestamp_ntz")))
    )


def sale_date_has_time(c: Column | str) -> Column:
    """True when the text carries a valid time of day after the date."""
    c = _col(c)
    return F.coalesce(
        c.rlike(_DATE_TIME_RE) & c.try_cast("timestamp_ntz").isNotNull(),
        F.lit(False),
    )


def parse_signup_date(c: Column | str) -> Column:
    """Exactly 'YYYY-MM-DD' forming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(_DATE_RE), c.try_cast("date"))


def parse_compact_date(c: Column | str) -> Column:
    """Exactly eight ASCII digits YYYYMMDD forming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(_COMPACT_RE), F.try_to_date(c, "yyyyMMdd"))


def format_iso_date(c: Column | str) -> Column:
    """A date as 'YYYY-MM-DD'."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def compact_date_key(c: Column | str) -> Column:
    """'YYYY-MM-DD' text to the compact key 'YYYYMMDD'."""
    return F.replace(_col(c), F.lit("-"), F.lit(""))


def _percent_text(c: Column) -> Column:
    return F.trim(F.replace(c, F.lit("%"), F.lit("")))


def parse_percent(c: Column | str) -> Column:
    """Percent text to percent points: every '%' removed, the trimmed rest read
    as a decimal number ('10.00%' gives 10.0). Null when missing or not a number.
    """
    c = _col(c)
    t = _percent_text(c)
    return F.when(missing_to_null(c).isNotNull() & t.rlike(_DECIMAL_RE), t.cast("double"))


def parse_percent_strict(c: Column | str) -> Column:
    """As parse_percent, but text that is present and not a number fails the job."""
    c = _col(c)
    t = _percent_text(c)
    present = missing_to_null(c).isNotNull()
    return (
        F.when(~present, F.lit(None).cast("double"))
        .when(t.rlike(_DECIMAL_RE), t.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("discount_percent is not a number: "), c)).cast("double"))
    )


def recompute_item_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity x unit_price, exact in decimals; null when either is null."""
    return _col(quantity).cast("decimal(10,0)") * _col(unit_price)
