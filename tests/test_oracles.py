"""Each job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import duckdb
import pytest

from cartwright import sql
from cartwright.jobs import integrity, landing, loading, profiling, quality, requests
from tests.conftest import assert_same_rows

TABLES = [
    "flat_lines", "dim_customer", "dim_product", "fact_sale", "fact_sale_item",
    "csv_files", "entity_requests", "load_runs",
]

MODULES = [profiling, quality, integrity, loading, requests, landing]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and getattr(fn, "__module__", None) == m.__name__:
            return fn
    raise KeyError(name)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_duckdb(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = job(name)(spark, root)
    con = duck(root)
    res = con.execute(sql.statement(name))
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert cols == df.columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)
