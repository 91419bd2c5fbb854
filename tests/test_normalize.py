"""Upsert semantics on small frames: variant order, repeats, null overwrite,
rejected batches and sales spread over two days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwright.model import SPECS
from cartwright.operators.conform import conform_lines, quarantine
from cartwright.operators.normalize import build_sales, extract_customers, extract_sale_items, merge_upsert
from cartwright.plans import loads as L
from cartwright.plans.store import TableStore
from cartwright.session import work_dir
from tests.helpers import line, raw_frame


def t(h):
    return dt.datetime(2025, 6, 17, h, 0)


def test_variant_order_a_b_a_keeps_b_for_customers_and_a_for_items(spark):
    rows = [
        line(1, t(1), item_id=1, country="A", item_total="10.00"),
        line(2, t(1), item_id=1, country="B", item_total="20.00"),
        line(3, t(1), item_id=1, country="A", item_total="10.00"),
    ]
    c = conform_lines(raw_frame(spark, rows))
    cust = extract_customers(c).collect()
    assert [r.country for r in cust] == ["B"]
    items = extract_sale_items(c).collect()
    assert [r.item_total for r in items] == [Decimal("10.00")]
    sales = build_sales(c).collect()
    assert sales[0].total_amount == Decimal("40.00")


def test_file_order_is_landing_time_then_file_then_row(spark):
    rows = [
        line(9, t(3), "a.csv", country="late"),
        line(1, t(2), "z.csv", country="middle"),
        line(5, t(1), "b.csv", country="early"),
    ]
    c = conform_lines(raw_frame(spark, rows))
    assert extract_customers(c).first().country == "late"


def test_merge_replaces_every_stored_row_of_a_key_and_overwrites_with_null(spark):
    target = spark.createDataFrame(
        [(100, "Ann", "old@x", "FR"), (100, "Ann", "OLD@X", "FR"), (200, "Bob", "b@x", "ES"), (None, "N", None, None)],
        "customer_id bigint, first_name string, email string, country string",
    )
    batch = spark.createDataFrame([(100, "Ann", None, "DE"), (300, "Cy", "c@x", "IT")], target.schema)
    got = sorted(merge_upsert(target, batch, "customer_id").collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == [
        (100, "Ann", None, "DE"), (200, "Bob", "b@x", "ES"), (300, "Cy", "c@x", "IT"), (None, "N", None, None)]


def _store(spark, tables):
    root = work_dir(spark, "test-store")
    store = TableStore(spark, root)
    for name, rows in tables.items():
        store.write(name, spark.createDataFrame(rows, SPECS[name].schema()))
    return store


def test_rejected_day_changes_nothing_and_rerun_is_idempotent(spark):
    store = _store(spark, {"customers": [], "products": [], "sales": [], "sale_items": []})
    bad = raw_frame(spark, [line(1, t(1)), line(2, t(1), item_id=2, quantity=None)])
    report = L.ingest_day(spark, bad, store, "20250616").first()
    assert report.status == "rejected" and report.slice_rows == 2 and report.customers is None
    assert store.read("customers").count() == 0
    good = raw_frame(spark, [line(1, t(1)), line(2, t(1), item_id=2, item_total="5.00")])
    first = L.ingest_day(spark, good, store, "20250616").first()
    assert (first.status, first.customers, first.products, first.sales, first.items) == ("success", 1, 1, 1, 2)
    snap = {n: sorted(map(tuple, store.read(n).collect()), key=str) for n in SPECS}
    L.ingest_day(spark, good, store, "20250616")
    assert {n: sorted(map(tuple, store.read(n).collect()), key=str) for n in SPECS} == snap
    assert store.read("sales").first().total_amount == Decimal("15.00")


def test_invalid_and_empty_dates(spark):
    store = _store(spark, {"customers": [], "products": [], "sales": [], "sale_items": []})
    raw = raw_frame(spark, [line(1, t(1))])
    for arg in ["20250230", "2025616", "2025-06-16", None]:
        assert L.ingest_day(spark, raw, store, arg).first().status == "invalid_date"
    assert L.ingest_day(spark, raw, store, "20250617").first().status == "no_data"
    try:
        L.ingest_day(spark, raw, store, "20250617", on_empty="error")
        raise AssertionError("an empty day under on_empty='error' must fail")
    except L.EmptySliceError:
        pass


def test_sale_over_two_days_keeps_later_day_and_partial_total(spark):
    rows = [
        line(1, dt.datetime(2025, 6, 16, 1), item_id=1, sale_date="2025-06-15", item_total="10.00"),
        line(1, dt.datetime(2025, 6, 17, 1), "g.csv", item_id=2, sale_date="2025-06-16", item_total="5.00"),
    ]
    store = _store(spark, {"customers": [], "products": [], "sales": [], "sale_items": []})
    L.ingest_range(spark, raw_frame(spark, rows), store, dt.date(2025, 6, 1), dt.date(2025, 6, 30))
    sale = store.read("sales").first()
    assert sale.sale_date == dt.date(2025, 6, 16) and sale.total_amount == Decimal("5.00")
    assert store.read("sale_items").count() == 2


def test_range_equals_daily_loads_in_order(spark):
    rows = [
        line(1, dt.datetime(2025, 6, 16, 1), item_id=1, sale_date="2025-06-15", country="A"),
        line(2, dt.datetime(2025, 6, 16, 1), item_id=2, sale_id=11, sale_date="2025-06-15", country="B"),
        line(1, dt.datetime(2025, 6, 17, 1), "d2.csv", item_id=3, sale_id=12, sale_date="2025-06-16", country="C"),
        line(2, dt.datetime(2025, 6, 17, 1), "d2.csv", item_id=4, sale_id=13, sale_date="2025-06-16",
             customer_id=101, quantity=None),
        line(1, dt.datetime(2025, 6, 18, 1), "d3.csv", item_id=5, sale_id=14, sale_date="2025-06-17", country="D",
             product_name="Tee v2"),
    ]
    raw = raw_frame(spark, rows)
    empty = {"customers": [], "products": [], "sales": [], "sale_items": []}
    one = _store(spark, empty)
    L.ingest_range(spark, raw, one, dt.date(2025, 6, 15), dt.date(2025, 6, 17))
    seq = _store(spark, empty)
    for d in ["20250615", "20250616", "20250617"]:
        L.ingest_day(spark, raw, seq, d)
    for n in SPECS:
        assert sorted(map(tuple, one.read(n).collect()), key=str) == sorted(map(tuple, seq.read(n).collect()), key=str)
    assert one.read("customers").first().country == "D"


def test_quarantine_reasons_sorted(spark):
    rows = [
        line(1, quantity=None, unit_price="1,50", discount_percent="12.50000000%"),
        line(2, item_id=2),
    ]
    q = quarantine(conform_lines(raw_frame(spark, rows))).collect()
    assert len(q) == 1
    assert q[0].reasons == ["length:discount_percent", "null:quantity", "null:unit_price", "type:unit_price"]
    c = conform_lines(raw_frame(spark, rows)).where(F.col("item_id") == 1).first()
    assert c.bad == ["unit_price"]


def test_requested_runs_equal_sequential_daily_loads(spark):
    rows = [
        line(1, dt.datetime(2025, 6, 16, 1), "a.csv", item_id=1, sale_date="2025-06-15", country="A"),
        line(1, dt.datetime(2025, 6, 17, 1), "b.csv", item_id=2, sale_id=11, sale_date="2025-06-16", country="B"),
        line(1, dt.datetime(2025, 6, 18, 1), "c.csv", item_id=3, sale_id=12, sale_date="2025-06-17",
             country="C", quantity=None),
    ]
    raw = raw_frame(spark, rows)
    at = dt.datetime(2025, 6, 20)
    runs = spark.createDataFrame(
        [
            (1, at, "20250615", "skip", "scheduled"),
            (2, at + dt.timedelta(hours=1), "20250616", "skip", "scheduled"),
            (3, at + dt.timedelta(hours=2), "20250617", "skip", "scheduled"),
            (4, at + dt.timedelta(hours=3), "20250615", "skip", "manual"),
            (5, at + dt.timedelta(hours=4), "20250618", "error", "manual"),
            (6, at + dt.timedelta(hours=5), "2025061", "skip", "manual"),
        ],
        "run_id bigint, requested_at timestamp_ntz, run_date string, on_empty string, run_trigger string",
    )
    empty = {"customers": [], "products": [], "sales": [], "sale_items": []}
    replayed = _store(spark, empty)
    report = {r.run_id: r.status for r in L.run_requested_loads(spark, raw, runs, replayed).collect()}
    assert report == {1: "success", 2: "success", 3: "rejected", 4: "success", 5: "failed", 6: "invalid_date"}
    seq = _store(spark, empty)
    for d in ["20250615", "20250616", "20250617", "20250615"]:
        L.ingest_day(spark, raw, seq, d)
    for n in SPECS:
        assert sorted(map(tuple, replayed.read(n).collect()), key=str) == sorted(map(tuple, seq.read(n).collect()), key=str)
    # The rerun of 2025-06-15 restores its variant over the later date's.
    assert replayed.read("customers").first().country == "A"
