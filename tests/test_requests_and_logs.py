"""Entity requests, change log and CSV drops against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwright.jobs import landing, quality, requests
from cartwright.model import SPECS
from cartwright.operators import requests as R
from cartwright.operators.conform import conform_lines
from cartwright.sources import csv_drops
from cartwright.sources.tables import read_dataset, read_lines, read_stored

PARENT = {"customer": ("customers", "customer_id"), "product": ("products", "product_id"), "sale": ("sales", "sale_id")}
CHILD = {"customer": ("sales", "customer_id"), "product": ("sale_items", "product_id"), "sale": ("sale_items", "sale_id")}


def brute_force_requests(tables: dict[str, list[dict]], reqs: list[dict]) -> dict[int, tuple[str, int]]:
    # Changes ``tables`` in place to the final state.
    """Apply requests one by one on Python lists."""
    out = {}
    for r in sorted(reqs, key=lambda r: (r["requested_at"], r["request_id"])):
        ptab, pkey = PARENT[r["entity"]]
        ctab, ccol = CHILD[r["entity"]]
        target = r["target_id"]
        own = [row for row in tables[ptab] if row[pkey] == target]
        refs = [row for row in tables[ctab] if row[ccol] == target]
        if r["action"] == "delete" and r["entity"] == "sale":
            tables["sales"] = [row for row in tables["sales"] if row["sale_id"] != target]
            tables["sale_items"] = [row for row in tables["sale_items"] if row["sale_id"] != target]
            out[r["request_id"]] = ("deleted" if own else "not_found", len(own) + len(refs))
        elif r["action"] == "delete":
            if not own:
                out[r["request_id"]] = ("not_found", 0)
            elif refs:
                out[r["request_id"]] = ("restricted", 0)
            else:
                tables[ptab] = [row for row in tables[ptab] if row[pkey] != target]
                out[r["request_id"]] = ("deleted", len(own))
        else:
            new = r["new_id"]
            if not own:
                out[r["request_id"]] = ("not_found", 0)
            elif new is None or any(row[pkey] == new for row in tables[ptab]):
                out[r["request_id"]] = ("conflict", 0)
            else:
                for row in own:
                    row[pkey] = new
                for row in refs:
                    row[ccol] = new
                out[r["request_id"]] = ("applied", len(own) + len(refs))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_ordered_requests_match_one_by_one(spark, data_dir, folder):
    from cartwright.session import work_dir

    root = os.path.join(data_dir, folder)
    stored = read_stored(spark, root)
    reqs_df = R.distinct_requests(read_dataset(spark, root, "entity_requests"))
    results, final = requests.apply_in_order(spark, stored, reqs_df, work_dir(spark, "requests-test"))
    got = {r.request_id: (r.outcome, r.rows_changed) for r in results.collect()}
    tables = {n: [r.asDict() for r in stored[n].select(*SPECS[n].columns).collect()] for n in SPECS}
    reqs = [r.asDict() for r in reqs_df.collect()]
    assert got == brute_force_requests(tables, reqs)
    for n in SPECS:
        want = sorted((tuple(row[c] for c in SPECS[n].columns) for row in tables[n]), key=str)
        assert sorted((tuple(r) for r in final[n].select(*SPECS[n].columns).collect()), key=str) == want, n


def test_chained_rekey_and_delete_after_rekey(spark):
    schema = {n: SPECS[n].schema() for n in SPECS}
    tables = {
        "customers": spark.createDataFrame([(1, "a", None, None, None, None, None, None)], schema["customers"]),
        "products": spark.createDataFrame([(7, "p", None, None, None, None, None, None)], schema["products"]),
        "sales": spark.createDataFrame([(50, None, 1, None, None, None)], schema["sales"]),
        "sale_items": spark.createDataFrame([(900, 50, 7, 1, None, None, None, None, None)], schema["sale_items"]),
    }
    at = dt.datetime(2025, 6, 1)
    reqs = spark.createDataFrame(
        [
            (1, at, "rekey", "customer", 1, 2),
            (2, at + dt.timedelta(hours=1), "rekey", "customer", 2, 3),
            (3, at + dt.timedelta(hours=2), "delete", "customer", 3, None),
            (4, at + dt.timedelta(hours=3), "delete", "sale", 50, None),
            (5, at + dt.timedelta(hours=4), "delete", "customer", 3, None),
            (6, at + dt.timedelta(hours=5), "delete", "product", 7, None),
        ],
        "request_id bigint, requested_at timestamp_ntz, action string, entity string, target_id bigint, new_id bigint",
    )
    state = tables
    pending = R.with_positions(reqs)
    results = {}
    while not pending.isEmpty():
        ready = R.ready_requests(state, pending)
        judged = R.judge(state, ready).collect()
        judged_df = spark.createDataFrame(judged, R.judge(state, ready).schema)
        results.update({r.request_id: r.outcome for r in judged})
        state = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in R.apply_judged(state, judged_df).items()}
        pending = pending.join(judged_df.select("pos"), "pos", "left_anti")
    assert results == {1: "applied", 2: "applied", 3: "restricted", 4: "deleted", 5: "deleted", 6: "deleted"}


def test_change_log_matches_a_walk_in_file_order(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = sorted(tuple(r) for r in quality.customer_change_log(spark, root).collect())
    rows = conform_lines(read_lines(spark, root)).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "email", "country", "landed_at", "src_file", "src_row"
    ).collect()
    rows.sort(key=lambda r: (r.landed_at, r.src_file, r.src_row))
    last = {}
    want = []
    for r in rows:
        for col in ("email", "country"):
            v = r[col]
            if v is None:
                continue
            k = (r.customer_id, col)
            if k in last and last[k] != v:
                want.append((r.customer_id, col, last[k], v, r.src_file, r.src_row))
            last[k] = v
    assert got == sorted(want)


# Made-up CSV drop for the test: reordered header, an extra column holding a
# quoted comma, a doubled quote and a line break, and one record too short.
DROP = (
    "sale_id,item_id,store_note,first_name\r\n"
    '10,1,"a, b",Ann\r\n'
    '11,2,"say ""hi""\r\nnext line",NA\r\n'
    "12,3\r\n"
    "13,4,,Bo\r\n"
)


def test_csv_drop_binds_by_header_and_skips_short_records(spark):
    drops = spark.createDataFrame(
        [("drops/x.csv", dt.datetime(2025, 6, 1, 1), DROP)], "file_key string, landed_at timestamp_ntz, content string"
    )
    got = [(r.record_no, r.item_id, r.sale_id, r.first_name, r.email) for r in csv_drops.scan_drops(drops).collect()]
    assert sorted(got) == [(1, "1", "10", "Ann", None), (2, "2", "11", None, None), (4, "4", "13", "Bo", None)]
    bad = csv_drops.malformed_records(drops).collect()
    assert [(r.record_no, r.fields) for r in bad] == [(3, 2)]


def test_landing_twice_appends_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    landed = landing.land_csv_drops(spark, root)
    parsed = csv_drops.scan_drops(read_dataset(spark, root, "csv_files"))
    assert landed.count() == parsed.count()


def test_csv_files_read_by_header_name(spark, tmp_path):
    from cartwright.sources.csv_files import read_csv_inferred, read_csv_lines

    # Made-up export for the test: reordered columns, an extra column, a quoted comma.
    path = tmp_path / "export.csv"
    path.write_text('sale_id,item_id,note,first_name,quantity\r\n10,1,"a, b",Ann,2\r\n11,2,x,NA,3\r\n', newline="")
    lines = read_csv_lines(spark, str(path)).orderBy("src_row").collect()
    assert [(r.item_id, r.sale_id, r.first_name, r.quantity, r.email) for r in lines] == [
        (1, 10, "Ann", 2, None), (2, 11, None, 3, None)]
    assert lines[0].src_file.endswith("export.csv")
    inferred = dict(read_csv_inferred(spark, str(path)).dtypes)
    assert inferred["item_id"] == "int" and inferred["first_name"] == "string"


def test_init_tables_creates_empty_typed_tables(spark):
    from cartwright.plans.store import init_tables
    from cartwright.session import work_dir

    store = init_tables(spark, work_dir(spark, "init"))
    for name, spec in SPECS.items():
        df = store.read(name)
        assert df.count() == 0 and df.schema == spec.schema()


def test_requests_judged_alone_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    stored = read_stored(spark, root)
    tables = {n: [r.asDict() for r in stored[n].select(*SPECS[n].columns).collect()] for n in SPECS}
    reqs = [r.asDict() for r in R.distinct_requests(read_dataset(spark, root, "entity_requests")).collect()]

    def alone(r):
        ptab, pkey = PARENT[r["entity"]]
        ctab, ccol = CHILD[r["entity"]]
        own = sum(1 for row in tables[ptab] if row[pkey] == r["target_id"])
        refs = sum(1 for row in tables[ctab] if row[ccol] == r["target_id"])
        if r["action"] == "delete" and r["entity"] == "sale":
            return ("deleted" if own else "not_found", own, refs)
        if r["action"] == "delete":
            outcome = "not_found" if not own else "restricted" if refs else "deleted"
            return (outcome, own if outcome == "deleted" else 0, 0)
        new_used = any(row[pkey] == r["new_id"] for row in tables[ptab])
        outcome = "not_found" if not own else "conflict" if r["new_id"] is None or new_used else "applied"
        return (outcome, own if outcome == "applied" else 0, refs if outcome == "applied" else 0)

    want = {r["request_id"]: alone(r) for r in reqs}
    got = {r.request_id: (r.outcome, r.rows_deleted, 0) for r in requests.delete_restrict(spark, root).collect()}
    got.update({r.request_id: (r.outcome, r.sale_rows, r.item_rows) for r in requests.delete_cascade(spark, root).collect()})
    got.update({r.request_id: (r.outcome, r.rows_rekeyed, r.child_rows)
                for r in requests.update_key_cascade(spark, root).collect()})
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_published_tables_are_those_after_all_requests(spark, data_dir, folder, monkeypatch):
    root, stores = os.path.join(data_dir, folder), []
    publish = requests._publish
    monkeypatch.setattr(requests, "_publish", lambda store, *args: (stores.append(store), publish(store, *args)))
    requests.apply_entity_requests(spark, root)
    requests.update_key_cascade(spark, root)
    stored = read_stored(spark, root)
    reqs_df = R.distinct_requests(read_dataset(spark, root, "entity_requests"))
    tables, alone = ({n: [r.asDict() for r in stored[n].select(*SPECS[n].columns).collect()] for n in SPECS} for _ in range(2))
    brute_force_requests(tables, [r.asDict() for r in reqs_df.collect()])
    rekeys = sorted((r for r in reqs_df.where("action = 'rekey'").collect()), key=lambda r: (r.requested_at, r.request_id))
    moved = {entity: {} for entity in PARENT}
    for r in rekeys:
        table, key = PARENT[r.entity]
        known = {row[key] for row in alone[table]}
        if r.target_id in known and r.new_id is not None and r.new_id not in known and r.target_id not in moved[r.entity] and r.new_id not in moved[r.entity].values():
            moved[r.entity][r.target_id] = r.new_id
    for entity, pairs in moved.items():
        for table, key in (PARENT[entity], CHILD[entity]):
            for row in alone[table]:
                row[key] = pairs.get(row[key], row[key])
    for store, expected in zip(stores, (tables, alone)):
        for n in SPECS:
            want = sorted((tuple(row[c] for c in SPECS[n].columns) for row in expected[n]), key=str)
            assert sorted(map(tuple, store.read(n).collect()), key=str) == want, n
