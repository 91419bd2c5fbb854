"""Physical plans: no Python in the typing path, no cartesian products,
filters pushed to the scan and partition pruning on date-partitioned lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwright.jobs import integrity, loading, profiling, quality
from cartwright.model import CONFORMED_SCHEMA, CUSTOMERS, PRODUCTS, TABLES
from cartwright.operators.conform import conform_lines
from cartwright.session import work_dir
from cartwright.sources.partitioned import write_by_date
from cartwright.sources.tables import read_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BAD_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

JOBS = [
    profiling.profile_lines, profiling.column_cardinality, profiling.fd_violations_products,
    profiling.entity_counts, profiling.amount_mismatches, profiling.discount_flag_mismatches,
    quality.customer_change_log, quality.stale_customers, quality.daily_quality_scorecard,
    quality.repeated_lines, quality.day_status, integrity.integrity_audit, integrity.fk_violations,
    integrity.domain_violations, loading.build_sales, loading.dedupe_lines, loading.current_customers,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_nodes(spark, data_dir, job):
    p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in BAD_NODES:
        assert node not in p, node


def test_audit_reads_each_table_once_and_twice_more_per_reference(spark, data_dir):
    p = plan(integrity.integrity_audit(spark, os.path.join(data_dir, "sf0.001")))
    references = sum(len(t.foreign_keys) for t in TABLES)
    assert p.count("FileScan parquet") == len(TABLES) + 2 * references


def test_daily_slice_pushes_prefix_filter_and_prunes_columns(spark, data_dir):
    df = loading.day_slice(spark, os.path.join(data_dir, "sf0.001")).select("item_id")
    p = plan(df)
    assert "StringStartsWith(sale_date,2025-06-16)" in p
    assert "ReadSchema: struct<item_id:bigint,sale_date:string>" in p


def test_typing_stays_in_generated_code(spark, data_dir):
    df = conform_lines(read_lines(spark, os.path.join(data_dir, "sf0.001")))
    df.collect()  # an adaptive plan is split into code-generated stages when run
    text = df._jdf.queryExecution().executedPlan().toString()
    # Every projection of the typing runs inside whole-stage code generation.
    final = text.split("== Initial Plan ==")[0]
    projects = [line for line in final.splitlines() if "Project [" in line]
    assert projects
    for line in projects:
        assert line.lstrip(" +-:").startswith("*("), line


def test_date_partitioned_lines_prune_to_one_date(spark, data_dir):
    path = f"{work_dir(spark, 'plan-check')}/lines"
    write_by_date(conform_lines(read_lines(spark, os.path.join(data_dir, "sf0.001"))), path)
    back = spark.read.schema(CONFORMED_SCHEMA).parquet(path).where(F.col("sale_date") == F.lit(dt.date(2025, 6, 16)))
    p = plan(back)
    assert "PartitionFilters: [isnotnull(sale_date" in p and "2025-06-16" in p


def test_repeated_lines_move_hashes_instead_of_texts(spark, data_dir):
    p = plan(quality.repeated_lines(spark, os.path.join(data_dir, "sf0.001")))
    # What is grouped and joined follows the only projection that reads the texts.
    readers = [line for line in p.splitlines() if "first_name" in line and "FileScan" not in line]
    assert readers and all("xxhash64" in line for line in readers)


def test_dimension_history_moves_only_the_columns_of_its_table(spark, data_dir):
    lines = conform_lines(read_lines(spark, os.path.join(data_dir, "sf0.001")))
    for spec, other in ((CUSTOMERS, "brand#"), (PRODUCTS, "email#")):
        p = plan(loading._accepted_current(lines, spec))
        grouped = [line for line in p.splitlines() if "Aggregate(" in line]
        assert grouped and not any(other in line for line in grouped)
