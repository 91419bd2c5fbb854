"""Results of small jobs on rows written by hand."""

from __future__ import annotations

from cartwright.jobs import landing, loading, profiling, quality
from cartwright.model import EXPORT_COLUMNS, RAW_LINE_SCHEMA, SPECS
from cartwright.operators.conform import conform_keeping_raw, domain_violations
from cartwright.plans.quarantine import split_by_rules
from cartwright.session import work_dir
from cartwright.sources.csv_drops import infer_types
from tests.helpers import line, raw_frame


def tables(spark, lines, **stored) -> str:
    """A folder of tables with these lines and stored rows."""
    root = work_dir(spark, "tables")
    raw_frame(spark, lines).write.parquet(f"{root}/flat_lines.parquet")
    for name, dataset in (("customers", "dim_customer"), ("products", "dim_product"), ("sales", "fact_sale"), ("sale_items", "fact_sale_item")):
        rows = stored.get(name) or spark.createDataFrame([], SPECS[name].schema())
        rows.write.parquet(f"{root}/{dataset}.parquet")
    return root


def test_column_types_are_those_of_typed_lines(spark):
    found = [(r.position, r.column_name, r.data_type) for r in profiling.column_types(spark, tables(spark, [line(1)])).collect()]
    types = {name: kind for _, name, kind in found}
    assert [name for _, name, _ in found] == EXPORT_COLUMNS and [n for n, _, _ in found] == list(range(1, 30))
    assert (types["item_id"], types["sale_date"], types["unit_price"], types["quantity"]) == ("bigint", "date", "decimal(10,2)", "int")


def test_inferred_types_take_the_narrowest_that_fits(spark):
    columns = {"a": "1 -2 3", "b": "1 2.5 3", "c": "2025-01-01 2025-02-28 2025-03-01", "d": "1 x 2", "f": "2025-01-01 2025-02-30 2025-03-01"}
    values = [*zip(*(text.split() for text in columns.values())), (None,) * 5]
    rows = spark.createDataFrame([(*r, None, "2025-01-01 10:00:00") for r in values], ", ".join(f"{c} string" for c in "abcdfeg"))
    found = {r.column_name: r.inferred_type for r in infer_types(rows, list("abcdefg")).collect()}
    assert found == {"a": "bigint", "b": "double", "c": "date", "d": "string", "e": "string", "f": "string", "g": "timestamp"}


def test_domain_violations_name_the_raw_value(spark):
    raw = raw_frame(spark, [line(1), line(2, unit_price="4,5", brand="b" * 101), line(3, sale_date="NA", item_total="100000000")])
    found = {(r.src_row, r.column_name, r.rule, r.value) for r in domain_violations(conform_keeping_raw(raw)).collect()}
    assert found == {(2, "unit_price", "type", "4,5"), (2, "brand", "length", "b" * 101), (3, "item_total", "type", "100000000")}


def test_lines_are_counted_while_they_are_split(spark):
    lines = [line(1), line(2, quantity=None), line(3, email="e" * 151), line(4)]
    split = split_by_rules(conform_keeping_raw(raw_frame(spark, lines)), work_dir(spark, "split"))
    assert split.counts == {"accepted": 2, "quarantined": 2} and split.accepted.count() == 2
    assert {(r.src_row, *r.reasons) for r in split.quarantined.collect()} == {(2, "null:quantity"), (3, "length:email")}
    assert tuple(loading.quarantine_counts(spark, tables(spark, lines)).first()) == (2, 2)


def test_stale_products_differ_from_their_latest_variant(spark):
    lines = [line(1, product_id=1), line(2, product_id=2, brand="New"), line(3, product_id=3)]
    current = loading.current_products(spark, tables(spark, lines))
    stored = current.where("product_id < 3").replace("New", "Old", "brand")
    found = quality.stale_products(spark, tables(spark, lines, products=stored)).collect()
    assert [r.product_id for r in found] == [2]


def test_loading_a_day_twice_changes_nothing_more(spark):
    root = tables(spark, [line(1), line(2, item_id=2, first_name="Eve")])
    found = {r.table_name: tuple(r)[1:] for r in loading.idempotence_check(spark, root).collect()}
    assert found == {"customers": (1, 1, 0, 0), "products": (1, 1, 0, 0), "sales": (1, 1, 0, 0), "sale_items": (2, 2, 0, 0)}


def test_drop_columns_are_inferred_over_all_files(spark, data_dir):
    found = {r.column_name: r.inferred_type for r in landing.infer_csv_types(spark, f"{data_dir}/sf0.001").collect()}
    assert found.keys() == set(EXPORT_COLUMNS) <= set(RAW_LINE_SCHEMA.names)
    assert (found["item_id"], found["unit_price"], found["brand"]) == ("bigint", "double", "string")
