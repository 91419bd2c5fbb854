"""Property tests: money parsing against Python decimals, profile measures
against direct counts, and the distinct estimate's error bound."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.functions import parse_money
from cartwright.model import EXPORT_COLUMNS
from cartwright.operators import profile as P
from cartwright.operators.conform import conform_lines
from cartwright.sources.tables import read_lines

money_text = st.builds(
    lambda neg, whole, frac: ("-" if neg else "") + str(whole) + ("." + frac if frac else ""),
    st.booleans(),
    st.integers(min_value=0, max_value=10**12),
    st.text(alphabet="0123456789", max_size=6),
)


def expected_money(text: str):
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(100000000) else None


@settings(max_examples=1, deadline=None)
@given(st.lists(money_text, min_size=200, max_size=200))
def test_money_matches_python_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_money("v")).collect()]
    assert got == [expected_money(t) for t in texts]


def test_profile_counts_match_direct_counts(spark, data_dir):
    lines = conform_lines(read_lines(spark, os.path.join(data_dir, "odd"))).cache()
    prof = {r.column_name: r for r in P.profile_lines(lines).collect()}
    n = lines.count()
    direct = lines.agg(
        *[F.count(c).alias(f"nn_{c}") for c in EXPORT_COLUMNS],
        *[F.count_distinct(c).alias(f"d_{c}") for c in EXPORT_COLUMNS],
    ).first()
    for c in EXPORT_COLUMNS:
        r = prof[c]
        assert r.non_null == direct[f"nn_{c}"] and r.missing == n - direct[f"nn_{c}"]
        assert r.distinct_values == direct[f"d_{c}"]
        assert r.is_constant == (direct[f"d_{c}"] == 1)
    lines.unpersist()


def test_distinct_estimates_within_bounds(spark, data_dir):
    lines = conform_lines(read_lines(spark, os.path.join(data_dir, "sf0.01")))
    exact = {r.column_name: r.distinct_values for r in P.column_cardinality(lines).collect()}
    for r in P.approx_column_cardinality(lines).collect():
        e = exact[r.column_name]
        bound = 1 if e < 100 else 0.05 * e
        assert abs(r.estimate - e) <= bound, (r.column_name, e, r.estimate)
