"""The table store and the jobs that fill, repair and explain the four tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright.jobs import integrity, loading
from cartwright.model import EXPORT_COLUMNS, SALE_ITEMS, SPECS
from cartwright.operators.conform import conform_lines
from cartwright.operators.dependencies import column_dependencies
from cartwright.operators.integrity import integrity_audit
from cartwright.operators.rebuild import LOST_COLUMNS, normalization_differences, sales_margin
from cartwright.plans import loads
from cartwright.plans.history import load_history
from cartwright.plans.repair import repair_tables
from cartwright.plans.store import ConcurrentChange, TableStore, init_tables
from cartwright.plans.warehouse import all_rows, build_warehouse
from cartwright.session import work_dir
from cartwright.sources.tables import read_lines, read_stored
from tests.helpers import BASE, line, raw_frame

JUNE = dt.datetime(2025, 6, 17, 1)


def contents(store: TableStore, version: int | None = None) -> dict[str, list]:
    return {name: sorted(map(tuple, store.read(name, version).collect()), key=str) for name in SPECS}


def customers(spark, *rows):
    return spark.createDataFrame([(k, name, *[None] * 6) for k, name in rows], SPECS["customers"].schema())


def test_a_change_is_seen_whole_or_not_at_all(spark):
    store = TableStore(spark, work_dir(spark, "store"), width=10)
    store.write("customers", customers(spark, (1, "a"), (1, "b"), (15, "c"), (25, "d"), (None, "e")))
    before = store.folders(1)["customers"]
    change = store.change()
    change.upsert("customers", customers(spark, (15, "new"), (31, "f")))
    change.upsert("products", spark.createDataFrame([], SPECS["products"].schema()))
    assert store.read("customers").count() == 5 and not store.initialized("products")
    change.commit()
    names = Counter((r.customer_id, r.first_name) for r in store.read("customers").collect())
    assert names == Counter([(1, "a"), (1, "b"), (15, "new"), (25, "d"), (None, "e"), (31, "f")])
    after = store.folders(2)["customers"]
    assert {k for k in before if before[k] == after[k]} == {"key_range=0", "key_range=2", "key_range=__HIVE_DEFAULT_PARTITION__"}
    assert store.read("customers", 1).count() == 5 and store.initialized("products")
    with pytest.raises(ConcurrentChange):
        change.commit()


def test_a_load_that_stops_half_way_leaves_all_old_tables(spark, monkeypatch):
    store = init_tables(spark, work_dir(spark, "stopped"))
    raw = raw_frame(spark, [line(1)])
    loads.run_day_load(spark, raw, store, "20250616")
    old = contents(store)
    batch_for = loads.batch_for

    def stop(spec, *args):
        if spec is SALE_ITEMS:
            raise RuntimeError("stopped")
        return batch_for(spec, *args)

    monkeypatch.setattr(loads, "batch_for", stop)
    later = raw_frame(spark, [line(1, first_name="Eve", quantity=2)])
    with pytest.raises(RuntimeError, match="stopped"):
        loads.run_day_load(spark, later, store, "20250616")
    assert contents(TableStore(spark, store.root)) == old
    monkeypatch.undo()
    loads.run_day_load(spark, later, store, "20250616")
    assert store.read("customers").first().first_name == "Eve"


def large_total_lines():
    """Three days; the sale of the second day sums to more than a money column holds."""
    large = {"unit_price": "60000000.00", "item_total": "60000000.00"}
    return [
        line(1, item_id=1, sale_id=1, sale_date="2025-06-14"),
        line(2, item_id=2, sale_id=2, sale_date="2025-06-15", first_name="Eve", **large),
        line(3, item_id=3, sale_id=2, sale_date="2025-06-15", **large),
        line(4, item_id=4, sale_id=3, sale_date="2025-06-16", product_name="Cap"),
    ]


def test_range_and_requested_loads_skip_a_date_with_too_large_a_total(spark):
    raw = raw_frame(spark, large_total_lines())
    daily = init_tables(spark, work_dir(spark, "daily"))
    statuses = [loads.run_day_load(spark, raw, daily, day).status for day in ("20250614", "20250615", "20250616")]
    assert statuses == ["success", "rejected", "success"]
    for fill in (loads.ingest_range, loads.ingest_as_landed):
        store = init_tables(spark, work_dir(spark, "range"))
        fill(spark, raw.withColumn("landed_at", F.lit(dt.datetime(2025, 6, 15, 1)).cast("timestamp_ntz")), store)
        assert contents(store) == contents(daily)
    runs = [(n, dt.datetime(2025, 7, n), f"202506{13 + n}", "skip", "manual") for n in (1, 2, 3)]
    runs = spark.createDataFrame(runs, "run_id bigint, requested_at timestamp_ntz, run_date string, on_empty string, run_trigger string")
    store = init_tables(spark, work_dir(spark, "requested"))
    report = loads.run_requested_loads(spark, raw, runs, store).orderBy("run_id").collect()
    assert [r.status for r in report] == statuses and contents(store) == contents(daily)


def write_csv(path, rows, columns=EXPORT_COLUMNS, extra=()):
    text = [",".join(columns)] + [",".join(str(r.get(c, "")) for c in columns) for r in rows] + list(extra)
    path.write_text("\r\n".join(text) + "\r\n", newline="")


def test_a_warehouse_from_csv_files_equals_daily_loads(spark, tmp_path):
    def row(n, **over):
        return dict(BASE, item_id=n, sale_id=n // 2, customer_id=n % 3, product_id=n % 5, **over)

    # Made-up files for the test: columns in two orders, a short record, a bad price.
    (tmp_path / "in/b").mkdir(parents=True)
    write_csv(tmp_path / "in/a.csv", [row(n, sale_date=f"2025-0{1 + n % 3}-10", first_name=f"A{n}") for n in range(12)], extra=["1,2"])
    write_csv(tmp_path / "in/b/b.csv", [row(n, sale_date=f"2025-0{1 + n % 4}-10", first_name=f"B{n}") for n in range(6, 18)], EXPORT_COLUMNS[::-1])
    write_csv(tmp_path / "in/c.csv", [row(90, sale_date="2025-04-10", unit_price="4,5"), row(91, sale_date="2026-01-01")])
    store = build_warehouse(spark, str(tmp_path / "in"), work_dir(spark, "built"))
    broken = spark.read.parquet(f"{store.root}/malformed").collect()
    assert sorted((os.path.basename(r.file_key), r.record_no, r.fields) for r in broken) == [("a.csv", 13, 2), ("c.csv", 1, 30)]

    from cartwright.sources.csv_files import read_csv_lines

    lines = read_csv_lines(spark, str(tmp_path / "in")).withColumn("landed_at", F.lit(JUNE).cast("timestamp_ntz")).persist()
    daily = init_tables(spark, work_dir(spark, "daily"))
    for day in ("20250110", "20250210", "20250310", "20250410", "20260101"):
        loads.run_day_load(spark, lines, daily, day)
    assert contents(store) == contents(daily)
    rows = all_rows(store)
    assert rows.count() == sum(map(len, contents(daily).values())) and len(rows.columns) == 29
    assert rows.where("table_name = 'products' and sale_id is null").count() == 5


def test_dependencies_match_brute_force(spark, data_dir):
    hand = spark.createDataFrame(
        [(1, "a", None, Decimal("1.50")), (1, "a", None, Decimal("1.50")), (2, "a", None, None), (2, "b", None, Decimal("2.50")), (None, "c", None, Decimal("2.50"))],
        "id int, name string, empty string, price decimal(10,2)",
    )
    lines = conform_lines(read_lines(spark, os.path.join(data_dir, "odd"))).select(*EXPORT_COLUMNS)
    for df in (hand, lines):
        rows, expected = df.collect(), {}
        for i, a in enumerate(df.columns):
            for j, b in enumerate(df.columns):
                groups = defaultdict(set)
                for r in rows:
                    if r[i] is not None:
                        groups[r[i]].add(r[j])
                several = sum(len(values - {None}) > 1 for values in groups.values())
                if i != j:
                    expected[a, b] = (len(groups), several, several == 0)
        got = {(r.determinant, r.dependent): (r.groups, r.violations, r.holds) for r in column_dependencies(df).collect()}
        assert got == expected


def test_dependencies_keep_one_number_for_each_column(spark):
    values = [(1, 0, "a"), (1, 1, "a"), (2, 1, "b"), (2, 3, None), (3, -1, "c"), (3, -1, "c"), (4, 1 << 62, "d"), (4, -(1 << 62), "d"), (5, None, "e")]
    found = column_dependencies(spark.createDataFrame(values, "k bigint, n bigint, t string"))
    assert {(r.determinant, r.dependent): (r.groups, r.violations) for r in found.collect()} == {
        ("k", "n"): (5, 3), ("k", "t"): (5, 0), ("n", "k"): (6, 1), ("n", "t"): (6, 1), ("t", "k"): (5, 0), ("t", "n"): (5, 2),
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert max(step.count("partial_") for step in plan.splitlines()) <= 1 + 3


def repaired(tables: dict[str, list[dict]]) -> tuple[dict, Counter]:
    """Keys kept and rows set aside, row by row."""
    kept, aside = {}, Counter()
    for name, spec in SPECS.items():
        kept[name] = set()
        for r in tables[name]:
            if any(r[c] is None for c in (spec.key, *spec.required)):
                reason = "null"
            elif any(r[fk.column] not in kept[fk.parent] for fk in spec.foreign_keys):
                reason = "orphan"
            elif r[spec.key] in kept[name]:
                reason = "duplicate"
            else:
                kept[name].add(r[spec.key])
                continue
            aside[name, r[spec.key], reason] += 1
    return kept, aside


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repaired_tables_pass_the_audit(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    stored = read_stored(spark, root)
    # Repeated rows, and a customer without whom sales and their items go.
    stored["sale_items"] = stored["sale_items"].union(stored["sale_items"].limit(20))
    gone = stored["sales"].where("customer_id is not null").first().customer_id
    stored["customers"] = stored["customers"].where(F.col("customer_id") != gone)
    store = TableStore(spark, work_dir(spark, "repaired"))
    aside = repair_tables(stored, store, f"{store.root}/aside")
    kept, expected = repaired({n: [r.asDict() for r in t.collect()] for n, t in stored.items()})
    found = Counter()
    for name, rows in aside.items():
        for r in rows.collect():
            found[name, r[SPECS[name].key], r.reason] += r.copies
    assert found == expected and any(reason == "orphan" for _, _, reason in found)
    assert {n: {r[0] for r in store.read(n).select(SPECS[n].key).collect()} for n in SPECS} == kept
    assert all(r.ok for r in integrity_audit(store.tables()).collect())
    again = repair_tables(store.tables(), TableStore(spark, work_dir(spark, "again")), f"{store.root}/again")
    assert all(rows.isEmpty() for rows in again.values())


def test_repair_counts_rows_by_reason(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    _, expected = repaired({n: [r.asDict() for r in t.collect()] for n, t in read_stored(spark, root).items()})
    assert {(r.table_name, r.key_value, r.reason): r["rows"] for r in integrity.repair_stored_tables(spark, root).collect()} == expected


def sequential_history(spark, raw, stored, runs) -> list[tuple]:
    """The history from loads run one after another and compared key by key."""
    store = TableStore(spark, work_dir(spark, "sequential"))
    change = store.change()
    for name, rows in stored.items():
        change.write(name, rows)
    change.commit()

    def state():
        keyed = {name: defaultdict(list) for name in SPECS}
        for name, rows in contents(store).items():
            for r in rows:
                keyed[name][r[0]].append(r)
        return keyed

    states, found = [state()], []
    for run_id, day in runs:
        loads.run_day_load(spark, raw, store, day)
        now = state()
        for name, spec in SPECS.items():
            for key, rows in now[name].items():
                old = states[-1][name].get(key, [])
                if rows != old:
                    columns = sorted({c for r in old for c, a, b in zip(spec.columns, r, rows[0]) if a != b})
                    restored = any(s[name].get(key) == rows for s in states)
                    found.append((run_id, name, key, "updated" if old else "inserted", columns, restored))
        states.append(now)
    return sorted(found, key=str)


def test_history_equals_loads_run_one_after_another(spark):
    days = ("2025-06-14", "2025-06-15", "2025-06-16")
    lines = [
        line(10 * d + n, item_id=n + 2 * d, sale_id=n % 4 + d, sale_date=day, customer_id=n % 3, product_id=n % 2,
             email=f"{n % 2 + d // 2}@example.test", brand=None if d == 1 else "House")
        for d, day in enumerate(days) for n in range(6)
    ]
    raw = raw_frame(spark, lines)
    base = conform_lines(raw)
    stored = {name: spark.createDataFrame([], spec.schema()) for name, spec in SPECS.items()}
    one = base.where("customer_id = 1 and sale_date = '2025-06-14'").select(*SPECS["customers"].columns).limit(1)
    other = one.withColumns({"customer_id": F.lit(2).cast("bigint"), "gender": F.lit(None).cast("string")})
    repeated = one.withColumn("customer_id", F.lit(0).cast("bigint"))
    stored["customers"] = one.union(other).union(other.withColumn("gender", F.lit("x"))).union(repeated).union(repeated)
    requested = [(1, "20250614"), (2, "20250616"), (3, "20250614"), (4, "20250615"), (5, "20250614"), (6, "20250614")]
    runs = spark.createDataFrame([(i, i, dt.date(2025, 6, int(d[-2:]))) for i, d in requested], "run_id bigint, position int, run_date date")
    got = sorted((tuple(r) for r in load_history(base, stored, runs).collect()), key=str)
    expected = sequential_history(spark, raw, stored, requested)
    assert got == expected
    assert {(change, restored) for _, _, _, change, _, restored in got} == {("inserted", False), ("updated", False), ("updated", True)}


def test_history_job_agrees_with_the_run_log(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = loading.ingest_day_report_history(spark, root).persist()
    assert found.where("change = 'inserted' and (restored or size(columns) > 0)").isEmpty()
    loaded = {r.run_id for r in loading.run_requested_loads(spark, root).where("status = 'success'").collect()}
    assert {r.run_id for r in found.select("run_id").distinct().collect()} <= loaded


def test_values_lost_by_normalizing(spark):
    lines = [
        line(1, item_id=1, sale_id=1, email="old@example.test"),
        line(2, item_id=2, sale_id=1, email="new@example.test", channel="Web", catalog_price="12.00"),
        line(3, item_id=3, sale_id=None, customer_id=200, product_id=None, brand=None),
        line(4, item_id=1, sale_id=1, email="old@example.test", quantity=3),
    ]
    got = {(r.item_id, r.column_name): (r.line_value, r.rebuilt_value) for r in normalization_differences(conform_lines(raw_frame(spark, lines))).collect()}
    assert got[1, "email"] == ("old@example.test", "new@example.test")
    assert got[1, "channel"] == ("web", "Web") and got[1, "catalog_price"] == ("10.00", "12.00")
    assert {k for k in got if k[0] == 1} == {(1, "email"), (1, "channel"), (1, "catalog_price")}
    assert not [k for k in got if k[0] == 2]
    lost = {c for i, c in got if i == 3}
    kept = {*SALE_ITEMS.columns, *LOST_COLUMNS, "brand"}
    assert lost == set(EXPORT_COLUMNS) - kept
    assert got[3, "sale_date"] == ("2025-06-16", None)


def test_products_and_customers_are_compared_apart(spark):
    found = normalization_differences(conform_lines(raw_frame(spark, [line(1)])))
    name = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(name)
    spark.conf.set(name, "200")
    try:
        steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.set(name, before)
    moved = [s for s in steps if "Aggregate" in s]
    assert any("brand#" in s for s in moved) and any("email#" in s for s in moved)
    assert not [s for s in moved if "brand#" in s and "email#" in s]


def test_margin_counts_every_item_once(spark):
    lines = [
        line(1, item_id=1, sale_id=1, channel=" Web", category="Tops ", quantity=2, item_total="20.00"),
        line(2, item_id=2, sale_id=1, channel=" Web", category="Tops ", quantity=1, item_total=None),
        line(3, item_id=3, sale_id=2, channel="web", product_id=501, category="tops", cost_price=None, item_total="5.00"),
        line(4, item_id=4, sale_id=None, product_id=None, quantity=None, item_total="1.00"),
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sales_margin(conform_lines(raw_frame(spark, lines))).collect()}
    day = dt.date(2025, 6, 16)
    assert got == {
        (day, "web", "tops"): (2, 4, Decimal("25.00"), Decimal("8.00")),
        (None, None, None): (0, 0, Decimal("1.00"), Decimal("0.00")),
    }


def test_reports_on_odd_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    items = loading.dedupe_lines(spark, root)
    report = loading.sales_margin_report(spark, root).agg(F.sum("revenue"), F.sum("units")).first()
    assert tuple(report) == tuple(items.agg(F.sum("item_total"), F.sum("quantity")).first())
    lost = loading.normalization_roundtrip(spark, root)
    assert lost.where(F.col("column_name").isin(*SALE_ITEMS.columns)).isEmpty()
