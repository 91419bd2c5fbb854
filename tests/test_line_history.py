"""Versions, baskets and fates of sale lines against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwright.jobs import loading
from cartwright.model import CUSTOMERS, FILE_ORDER, PRODUCTS, SALE_ITEMS
from cartwright.operators.conform import conform_lines
from cartwright.operators.history import dimension_versions
from cartwright.plans.loads import line_fates, type_once
from cartwright.plans.store import TableStore
from cartwright.session import split_wide_code, work_dir
from cartwright.sources.tables import read_lines
from tests.helpers import line, raw_frame


def test_versions_keep_known_values_and_come_back(spark):
    days = ["2025-06-10", "2025-06-11", "2025-06-14", "2025-06-14", "2025-06-20", "2025-06-21"]
    emails = ["a", "b", None, "a", None, "a"]
    lines = [line(n, item_id=n, sale_date=d, email=e, gender=None if n else "x") for n, (d, e) in enumerate(zip(days, emails))]
    found = dimension_versions(conform_lines(raw_frame(spark, lines)), CUSTOMERS).orderBy("valid_from").collect()
    assert [(r.email, r.gender, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        ("a", "x", 10, 10), ("b", "x", 11, 13), ("a", "x", 14, None)
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_dimension_history_matches_a_walk_over_the_days(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    refused = {(r.src_file, r.src_row) for r in loading.quarantine_bad_lines(spark, root).collect()}
    lines = [r for r in loading.dedupe_lines(spark, root).collect() if (r.src_file, r.src_row) not in refused]
    lines.sort(key=lambda r: (r.sale_date, r.landed_at, r.src_file, r.src_row))
    expected = set()
    for spec in (CUSTOMERS, PRODUCTS):
        walks = defaultdict(dict)
        for r in lines:
            states = walks[r[spec.key]]
            state = dict(list(states.values())[-1]) if states else dict.fromkeys(spec.attributes)
            states[r.sale_date] = state | {c: r[c] for c in spec.attributes if r[c] is not None}
        for key, states in walks.items():
            starts = [d for d, before in zip(states, [None, *states]) if before is None or states[d] != states[before]]
            for start, after in zip(starts, [*starts[1:], None]):
                expected.add((spec.name, key, start, after and after - dt.timedelta(1), *states[start].values()))
    found = loading.build_dimension_history(spark, root).collect()
    got = {(r.table_name, r.key_value, r.valid_from, r.valid_to, *(r[c] for c in (CUSTOMERS if r.table_name == "customers" else PRODUCTS).attributes)) for r in found}
    assert got == expected and len(found) == len(expected)


def test_pairs_of_products_match_counted_baskets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    baskets = defaultdict(set)
    for r in loading.dedupe_lines(spark, root).where("sale_id is not null and product_id is not null").collect():
        baskets[r.sale_id].add(r.product_id)
    each = Counter(p for basket in baskets.values() for p in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    found = {(r.product_a, r.product_b): r for r in loading.products_bought_together(spark, root).collect()}
    assert {k: r.baskets for k, r in found.items()} == pairs
    for (a, b), r in found.items():
        assert (r.baskets_a, r.baskets_b, r.confidence_ab, r.confidence_ba) == (each[a], each[b], r.baskets / each[a], r.baskets / each[b])
        assert r.lift == pytest.approx(r.baskets * len(baskets) / (each[a] * each[b]))


def test_every_line_has_one_fate(spark):
    soon = {d: dt.datetime(2025, 6, d + 1, 1) for d in (14, 15, 16)}
    lines = [
        line(1, soon[14], item_id=1, sale_date="2025-06-14"),
        line(2, soon[14], item_id=1, sale_date="2025-06-14", quantity=2),
        line(2, soon[14], item_id=1, sale_date="2025-06-14", quantity=2),
        line(3, soon[16], item_id=1, sale_date="2025-06-14"),
        line(4, soon[15], item_id=2, sale_date="2025-06-15"),
        line(5, soon[15], item_id=3, sale_date="2025-06-15", quantity=None),
        line(6, soon[16], item_id=4, sale_date=None),
        line(7, soon[16], item_id=5, sale_date="2024-06-16"),
    ]
    store = TableStore(spark, work_dir(spark, "fates"))
    found = {r.src_row: (r.fate, r.stored_row) for r in line_fates(type_once(store, raw_frame(spark, lines))).collect()}
    assert found == {
        1: ("replaced", 2), 2: ("stored", 2), 3: ("late", 2), 4: ("rejected", None), 5: ("rejected", None), 6: ("undated", None), 7: ("unscheduled", None)
    }


def test_stored_lines_are_those_of_the_nightly_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    fates = loading.trace_line_fates(spark, root).persist()
    assert fates.count() == read_lines(spark, root).select("src_file", "src_row").distinct().count()
    stored = fates.where("fate = 'stored'")
    assert stored.count() == stored.select("item_id").distinct().count() > 0
    assert stored.where((F.col("stored_file") != F.col("src_file")) | (F.col("stored_row") != F.col("src_row"))).isEmpty()


def test_lines_typed_for_one_table_keep_every_check(spark):
    store = TableStore(spark, work_dir(spark, "typed"))
    lines = [line(1, item_id=1), line(2, item_id=2, first_name="x" * 101), line(3, item_id=3, cost_price="none")]
    typed = type_once(store, raw_frame(spark, lines), tables=(SALE_ITEMS,))
    assert set(typed.columns) == {*SALE_ITEMS.columns, *FILE_ORDER, "sale_date", "_rejected"}
    assert {r.item_id: r._rejected for r in typed.collect()} == {1: False, 2: True, 3: True}


def test_split_code_setting_is_restored(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), split_wide_code(spark):
        assert spark.conf.get(name) == "8000"
        raise ValueError
    assert spark.conf.get(name) == before
