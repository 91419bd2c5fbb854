"""Personal data goes from both tables and the CSV files; everything else stays."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from cartwright.jobs import requests
from cartwright.model import CUSTOMERS, EXPORT_COLUMNS
from cartwright.plans.erasure import PERSONAL, erase_customers
from cartwright.session import work_dir
from cartwright.sources.tables import read_dataset
from tests.helpers import BASE, line, raw_frame


def test_only_listed_customers_lose_their_data(spark):
    # Made-up customers and files for the test.
    columns = [c for c in reversed(EXPORT_COLUMNS)]
    people = [dict(BASE, customer_id=k, email="NA", last_name='"Lee, ""J""\r\n"') for k in (1, 2, "1x", 1)]
    body = [",".join(str(p[c]) for c in columns) for p in people]
    text = "\r\n".join([",".join(columns), *body, "1,2"])
    drops = spark.createDataFrame([("a", dt.datetime(2025, 6, 1), text), ("b", None, text + "\r\n"), ("c", None, "")], "file_key string, landed_at timestamp_ntz, content string")
    lines = raw_frame(spark, [line(1, customer_id=1), line(2, customer_id=2), line(3, customer_id=1, first_name="None"), line(4, customer_id=None)])
    customers = spark.createDataFrame([(1, "A", None, "a", "x", "y", "z", dt.date(2024, 1, 1)), (2, *["B"] * 6, None)], CUSTOMERS.schema())
    ids = spark.createDataFrame([(1,), (9,)], "customer_id bigint")

    out = work_dir(spark, "erased")
    report = {tuple(r) for r in erase_customers(ids, customers, lines, drops, out).collect()}
    assert report == {(1, 1, 2, 4, 6 + 13 + 4 * 6), (9, 0, 0, 0, 0)}
    kept = {r.customer_id: r for r in spark.read.parquet(f"{out}/customers").collect()}
    assert all(kept[1][c] is None for c in PERSONAL) and kept[2].first_name == "B"
    after = spark.read.parquet(f"{out}/lines")
    assert after.where("customer_id = 1 and (email is not null or item_total is null)").isEmpty()
    assert after.exceptAll(lines).count() == 2 and after.count() == 4

    files = {r.file_key: r.content for r in spark.read.parquet(f"{out}/csv_files").collect()}
    assert files["c"] == "" and files["b"] == files["a"] + "\r\n"
    old, new = (list(csv.DictReader(io.StringIO(t, newline=""))) for t in (text, files["a"]))
    for before, now in zip(old, new, strict=True):
        gone = PERSONAL if before["customer_id"] == "1" else []
        assert now == {c: "" if c in gone else v for c, v in before.items()}
    assert spark.read.parquet(f"{out}/malformed").count() == 2

    again = erase_customers(ids, *(spark.read.parquet(f"{out}/{t}") for t in ("customers", "lines", "csv_files")), work_dir(spark, "again"))
    assert {tuple(r) for r in again.collect()} == {(*r[:4], 0) for r in report}


def test_every_requested_customer_is_reported(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    asked = read_dataset(spark, root, "entity_requests").where("action = 'delete' and entity = 'customer'")
    report = requests.erase_customer_data(spark, root).collect()
    assert {r.customer_id for r in report} == {r.target_id for r in asked.collect()} and len(report) == len({r.customer_id for r in report})
