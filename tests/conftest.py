"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 (and odd).
"""

from __future__ import annotations

import os
import sys
from decimal import Decimal

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from cartwright.session import local_session

    s = local_session(cores="4", shuffle_partitions=4, app="tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def canonical_rows(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values (decimals as floats)."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected, rel=1e-6):
    a, e = canonical_rows(actual), canonical_rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= rel * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)
