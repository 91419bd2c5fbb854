"""Inputs that are valid but rare: empty columns, long fields, colliding keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwright.functions.parsing import parse_sale_date
from cartwright.model import EXPORT_COLUMNS
from cartwright.operators import profile, requests
from cartwright.operators.conform import conform_lines
from cartwright.operators.integrity import reconcile_stored_totals
from cartwright.plans.loads import ingest_day
from cartwright.plans.store import TableStore
from cartwright.session import work_dir
from cartwright.sources import csv_drops
from cartwright.sources.csv_files import read_csv_lines
from cartwright.sources.staging import stage_slice
from tests.helpers import BASE, line, raw_frame

DROPS = "file_key string, landed_at timestamp_ntz, content string"


def test_a_column_without_values_keeps_its_place(spark):
    df = raw_frame(spark, [line(1, brand=None), line(2, brand=None)])
    ranks = profile.rank_by_cardinality(df).collect()
    assert sorted(r["rank"] for r in ranks) == list(range(1, 30))
    assert {r.column_name: r.distinct_values for r in ranks}["brand"] == 0
    assert "brand" in {r.column_name for r in profile.low_cardinality_columns(df, 60.0).collect()}
    brand = profile.profile_lines(df).where("column_name = 'brand'").first()
    assert (brand.non_null, brand.missing, brand.band) == (0, 2, "low")


def test_a_date_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2025-06-16\n",), ("2025-06-16",)], "d string").select(parse_sale_date("d").alias("d")).collect()
    assert [r.d for r in rows] == [None, dt.date(2025, 6, 16)]


def test_staging_keeps_microseconds(spark):
    landed = dt.datetime(2025, 6, 17, 1, 0, 0, 123456)
    staged = stage_slice(conform_lines(raw_frame(spark, [line(1, landed)])), work_dir(spark, "stage"), dt.date(2025, 6, 16))
    assert staged.frame.first().landed_at == landed


def test_long_fields_and_bare_line_feeds_survive(spark):
    long = "x" * 200_000
    # Made-up file for the test.
    text = f'item_id,store_note,first_name\r\n1,"{long}",Ann\r\n2,a\nb,"{long}"\r\n'
    drops = spark.createDataFrame([("f", dt.datetime(2025, 6, 1), text), ("empty", None, "")], DROPS)
    rows = csv_drops.scan_drops(drops).orderBy("record_no").collect()
    assert [(r.record_no, r.item_id, len(r.first_name)) for r in rows] == [(1, "1", 3), (2, "2", 200_000)]
    assert "Python" not in csv_drops.scan_drops(drops)._jdf.queryExecution().toString()


def test_landing_again_adds_neither_lines_nor_refused_records(spark):
    drops = spark.createDataFrame([("bad", dt.datetime(2025, 6, 1), "item_id,brand\r\n1\r\n"), ("ok", dt.datetime(2025, 6, 1), "item_id\r\n7\r\n")], DROPS)
    landing = csv_drops.Landing(spark, work_dir(spark, "landing"))
    assert [landing.land(drops).count() for _ in range(3)] == [1, 0, 0]
    assert landing.read("malformed").count() == landing.read("lines").count() == 1


def test_a_landing_that_stops_half_way_loses_no_refused_record(spark, monkeypatch):
    text = "item_id,brand\r\n1\r\n2,House\r\n"
    drops = spark.createDataFrame([("f", dt.datetime(2025, 6, 1), text)], DROPS)
    landing = csv_drops.Landing(spark, work_dir(spark, "landing"))

    def stop(run):
        raise RuntimeError("stopped")

    monkeypatch.setattr(landing, "_finish", stop)
    with pytest.raises(RuntimeError):
        landing.land(drops)
    assert landing.read("lines").isEmpty()
    monkeypatch.undo()
    assert landing.land(drops).count() == 1
    assert [(r.file_key, r.record_no, r.fields) for r in landing.read("malformed").collect()] == [("f", 1, 1)]


def test_csv_files_with_different_column_orders_load(spark, tmp_path):
    for n, columns in enumerate((EXPORT_COLUMNS, EXPORT_COLUMNS[::-1])):
        values = dict(BASE, item_id=n + 1, sale_id=n + 10)
        text = ",".join(columns) + "\n" + ",".join(str(values[c]) for c in columns) + "\n"
        (tmp_path / f"{n}.csv").write_text(text)
    store = TableStore(spark, work_dir(spark, "csv-load"))
    report = ingest_day(spark, read_csv_lines(spark, str(tmp_path)), store, "20250616").first()
    assert (report.status, report.items) == ("success", 2)
    assert {(r.item_id, r.sale_id) for r in store.read("sale_items").collect()} == {(1, 10), (2, 11)}
    assert {r.country for r in store.read("customers").collect()} == {"France"}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_csv_file_is_read_in_splits(spark, tmp_path, end):
    # Made-up names for the test: some hold line breaks, commas and quotes.
    names = [('Ann', 'Bo\nB', 'C, "x"\r\n\nC', "Di")[n % 4] + str(n) for n in range(300)]
    names = [name.replace("\r", "") if end == "\n" else name for name in names]
    quoted = [name.replace('"', '""') for name in names]
    text = end.join(["item_id,first_name", *(f'{n},"{name}"' for n, name in enumerate(quoted)), "7", 'x,5" tall', ""])
    (tmp_path / "large.csv").write_text(text, newline="")
    settings = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(c) for c in settings]
    try:
        for c in settings:
            spark.conf.set(c, "500")
        assert csv_drops.split_lines(spark, str(tmp_path)).select("split").distinct().count() > 5
        rows = read_csv_lines(spark, str(tmp_path)).orderBy("src_row").collect()
    finally:
        for c, value in zip(settings, before):
            spark.conf.set(c, value)
    found = [(r.src_row, r.item_id, r.first_name) for r in rows]
    assert found == [*((n + 1, n, name) for n, name in enumerate(names)), (302, None, '5" tall')]


def test_a_sale_total_out_of_range_rejects_the_load_before_any_write(spark):
    lines = [line(n, item_id=n, unit_price="60000000.00", item_total="60000000.00") for n in (1, 2)]
    store = TableStore(spark, work_dir(spark, "large-total"))
    assert ingest_day(spark, raw_frame(spark, lines), store, "20250616").first().status == "rejected"
    assert not store.initialized("customers")


def test_colliding_rekeys_leave_keys_unique(spark):
    at = dt.datetime(2025, 6, 1)
    pairs = [(1, 9), (2, 9), (3, 7), (3, 8), (2, 6), (4, 8), (5, 6)]
    rows = [(n, at, target, new) for n, (target, new) in enumerate(pairs)]
    schema = "request_id bigint, requested_at timestamp_ntz, target_id bigint, new_id bigint"
    judged = spark.createDataFrame(rows, schema).withColumns({"outcome": F.lit("applied"), "entity": F.lit("customer")})
    taken = {(r.target_id, r.new_id) for r in requests.without_collisions(judged).collect()}
    # 2 may still become 6, because 1 was first to take 9.
    assert taken == {(1, 9), (3, 7), (2, 6), (4, 8)}
    assert requests.without_collisions(judged.withColumn("outcome", F.lit("conflict"))).count() == len(pairs)


def test_stored_totals_are_compared_with_their_items(spark):
    sales = spark.createDataFrame([(1, 3), (2, 5), (3, None), (4, 0)], "sale_id int, total_amount int")
    items = spark.createDataFrame([(1, 1), (1, 2), (2, 4), (3, 1)], "sale_id int, item_total int")
    found = reconcile_stored_totals(sales, items).collect()
    assert sorted((r.sale_id, int(r.items_total), r["items"]) for r in found) == [(2, 4, 1), (3, 1, 1)]
