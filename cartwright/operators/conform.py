"""Type raw sale lines to the target schema and find the rows a load rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions import missing_to_null, parse_money, parse_sale_date, parse_signup_date
from cartwright.model import (
    EXPORT_COLUMNS,
    FILE_ORDER,
    ID_COLUMNS,
    INT_COLUMNS,
    LANDING_COLUMNS,
    LENGTH_LIMITS,
    MONEY_COLUMNS,
    REQUIRED_LINE_COLUMNS,
)

_PARSED = {"sale_date": parse_sale_date, "signup_date": parse_signup_date}
_PARSED.update({c: parse_money for c in MONEY_COLUMNS})

# Columns whose raw text is kept for violation reports.
RAW_CHECKED = sorted(set(_PARSED) | set(LENGTH_LIMITS))


def names_where(items: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in name order.

    ``array_except`` against [null] drops the names whose condition failed
    and keeps the order; unlike array_compact or filter it takes no lambda,
    so it stays inside whole-stage code generation.
    """
    items = sorted(items, key=lambda x: x[0])
    listed = F.array(*[F.when(cond, F.lit(name)) for name, cond in items])
    return F.array_except(listed, F.array(F.lit(None).cast("string")))


def _staged(raw: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Type the lines in three projections: missing text to null, parse,
    then flag. Each expensive expression is computed once and referenced by
    name, which keeps every projection small enough for whole-stage code
    generation (Catalyst does not re-inline an expensive alias used twice)."""
    extra = extra or []
    texts = [
        F.col(c) if c in ID_COLUMNS or c in INT_COLUMNS else missing_to_null(c).alias(c) for c in EXPORT_COLUMNS
    ]
    stage1 = raw.select(*texts, *[F.col(c) for c in LANDING_COLUMNS], *extra)
    parsed = [_PARSED[c](F.col(c)).alias(f"_p_{c}") for c in _PARSED]
    stage2 = stage1.select("*", *parsed)
    bad = names_where([(c, F.col(c).isNotNull() & F.col(f"_p_{c}").isNull()) for c in _PARSED])
    out = [F.col(f"_p_{c}").alias(c) if c in _PARSED else F.col(c) for c in EXPORT_COLUMNS]
    keep = [e for e in stage1.columns if e not in EXPORT_COLUMNS and e not in LANDING_COLUMNS]
    return stage2.select(*out, *[F.col(c) for c in LANDING_COLUMNS], bad.alias("bad"), *keep)


def conform_lines(raw: DataFrame) -> DataFrame:
    """Type every raw line; keeps every row, repeats included.

    Missing-value text becomes null in every text column; dates and money are
    parsed; ``bad`` lists (sorted) the columns whose present text did not parse.
    """
    return _staged(raw)


def rejection_reasons() -> Column:
    """Sorted distinct reason codes of a conformed line: 'null:C', 'type:C', 'length:C'."""
    codes = [(f"null:{c}", F.col(c).isNull()) for c in REQUIRED_LINE_COLUMNS]
    codes += [(f"length:{c}", F.length(c) > n) for c, n in LENGTH_LIMITS.items()]
    codes += [(f"type:{c}", F.array_contains("bad", c)) for c in _PARSED]
    return names_where(codes)


def is_rejected() -> Column:
    """True when a load would refuse the conformed line (any reason at all).

    A plain OR of the checks: far less generated code than the sorted reason
    list, for the places that only need to know whether a line is refused.
    """
    cond = F.size("bad") > 0
    for c in REQUIRED_LINE_COLUMNS:
        cond = cond | F.col(c).isNull()
    for c, n in LENGTH_LIMITS.items():
        cond = cond | F.coalesce(F.length(c) > n, F.lit(False))
    return cond


def with_reasons(conformed: DataFrame) -> DataFrame:
    return conformed.withColumn("reasons", rejection_reasons())


def quarantine(conformed: DataFrame) -> DataFrame:
    """Rows a load would reject, with their reasons.

    Refused rows are found with the plain flag, then moved (round-robin, a
    small share of all rows) before the reason list is built: that keeps
    the typing and the reason list in separate generated code, each within
    the JVM's method size limit.
    """
    refused = conformed.where(is_rejected()).select(
        "src_file", "src_row", "item_id", "bad", *REQUIRED_LINE_COLUMNS[1:], *LENGTH_LIMITS
    )
    spread = refused.repartition(conformed.sparkSession.sparkContext.defaultParallelism)
    return spread.select("src_file", "src_row", "item_id", rejection_reasons().alias("reasons"))


def domain_violations(conformed: DataFrame) -> DataFrame:
    """One row per line and column whose value cannot enter the target tables.

    rule 'type' for unparseable or out-of-range values, 'length' for text over
    its limit. ``value`` is the raw text, so the conformed frame must carry the
    raw columns under ``raw_<name>`` (see :func:`conform_keeping_raw`).
    """
    checks = [(f"type:{c}", F.array_contains("bad", c)) for c in _PARSED]
    checks += [(f"length:{c}", F.length(c) > n) for c, n in LENGTH_LIMITS.items()]
    failed = conformed.select(
        "src_file", "src_row", "item_id", *[F.col(f"raw_{c}") for c in RAW_CHECKED],
        F.explode(names_where(checks)).alias("code"),
    )
    rule = F.split_part("code", F.lit(":"), F.lit(1))
    column = F.split_part("code", F.lit(":"), F.lit(2))
    raw_value = F.coalesce(*[F.when(column == c, F.col(f"raw_{c}")) for c in RAW_CHECKED])
    return failed.select("src_file", "src_row", "item_id", column.alias("column_name"), rule.alias("rule"), raw_value.alias("value"))


def conform_keeping_raw(raw: DataFrame) -> DataFrame:
    """conform_lines plus the raw text of the checked columns as raw_<name>."""
    return _staged(raw, [F.col(c).alias(f"raw_{c}") for c in RAW_CHECKED])


def file_order() -> Column:
    """Sortable position of a line: landed_at, then src_file, then src_row."""
    return F.struct(*[F.col(c) for c in FILE_ORDER])
