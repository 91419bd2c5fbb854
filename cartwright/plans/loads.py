"""Upsert loads of sale lines into the four keyed tables.

Every load variant reduces to one replay. A successful daily load of date D
replaces, per key, the stored rows by the batch row that D's slice yields.
Loads applied one after another therefore leave, per key, the batch row of
the latest successful load that touched it. So each line is tagged with the
sequence number of the load that applies it (``_seq``), lines of rejected
or empty loads are dropped, and each table is computed in one pass: the
batch winner per key by (``_seq``, file order), merged into the stored table.

Loads of many dates type the lines once, into a table of their own. Checks run
on every line of a load before anything is written, and all tables of a load are
published together.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions import parse_compact_date, recompute_item_total
from cartwright.model import CUSTOMERS, FILE_ORDER, MONEY_LIMIT, PRODUCTS, SALE_HEADER_COLUMNS, TABLES, TableSpec
from cartwright.operators.conform import conform_lines, is_rejected
from cartwright.operators.normalize import batch_for, variant_counts
from cartwright.plans.store import TableStore
from cartwright.session import checkpoint_root, split_wide_code

SEQ = "_seq"

REPORT_SCHEMA = (
    "run_date date, status string, rows_read bigint, slice_rows bigint, "
    "customers bigint, products bigint, sales bigint, items bigint"
)


def loaded_columns(tables: Sequence[TableSpec]) -> list[str]:
    """What loads of some tables read of a typed line."""
    return sorted({c for t in tables for c in t.columns} | {"sale_id", "sale_date", "item_total", *FILE_ORDER, "_rejected"})


LOADED_COLUMNS = loaded_columns(TABLES)


class EmptySliceError(RuntimeError):
    """A load run under on_empty='error' found no lines for its date."""


def validate_run_date(run_date: str | None) -> _dt.date | None:
    """Exactly eight ASCII digits YYYYMMDD forming a real day, else None."""
    if run_date is None or not re.fullmatch(r"[0-9]{8}", run_date):
        return None
    try:
        return _dt.datetime.strptime(run_date, "%Y%m%d").date()
    except ValueError:
        return None


def checked_lines(raw: DataFrame, recompute: bool = False) -> DataFrame:
    """Conformed lines with a ``_rejected`` flag (any reason a load refuses).

    With ``recompute`` the item total is replaced by quantity x unit price
    before anything is checked, summed or stored.
    """
    c = conform_lines(raw)
    if recompute:
        c = c.withColumn("item_total", recompute_item_total().try_cast("decimal(10,2)"))
    return c.withColumn("_rejected", is_rejected())


def type_once(store: TableStore, raw: DataFrame, recompute: bool = False, tables: Sequence[TableSpec] = TABLES) -> DataFrame:
    """``checked_lines`` written beside the store's tables and read back, so that
    judging the dates and filling each table don't type the lines again. Every column is
    checked; only those that the dates and ``tables`` need are written."""
    path = f"{store.root}/_lines/{uuid.uuid4().hex[:12]}"
    with split_wide_code(raw.sparkSession):
        checked_lines(raw, recompute).select(*loaded_columns(tables)).write.parquet(path)
    return store.spark.read.parquet(path)


def apply_batches(store: TableStore, lines: DataFrame, seq: str | None = SEQ, tables: Sequence[TableSpec] = TABLES) -> None:
    """Upsert the batch of every table and publish all tables together; each
    table rewrites only the key ranges its batch touches."""
    change = store.change()
    for spec in tables:
        change.upsert(spec.name, batch_for(spec, lines, seq))
    change.commit()


def _report(spark: SparkSession, **values) -> DataFrame:
    cols = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(values.get(c) for c in cols)], REPORT_SCHEMA)


@dataclass
class DayLoad:
    run_date: _dt.date | None
    status: str
    rows_read: int | None = None
    slice_rows: int | None = None
    customers: int | None = None
    products: int | None = None
    sales: int | None = None
    items: int | None = None


def ingest_day(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    run_date: str | None = "20250616",
    on_empty: str = "skip",
    recompute: bool = False,
) -> DataFrame:
    """Load one sale date into the four tables as an idempotent upsert.

    Returns a one-row report: run_date, status ('invalid_date', 'no_data',
    'rejected' or 'success'), rows_read, slice_rows and the variant rows
    processed per table. Raises EmptySliceError for an empty day under
    on_empty='error'.
    """
    load = run_day_load(spark, raw, store, run_date, on_empty, recompute)
    return _report(spark, **load.__dict__)


def run_day_load(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    run_date: str | None,
    on_empty: str = "skip",
    recompute: bool = False,
    tables: Sequence[TableSpec] = TABLES,
) -> DayLoad:
    day = validate_run_date(run_date)
    if day is None:
        return DayLoad(None, "invalid_date")
    iso = day.isoformat()
    # Only the day's lines are typed: a line whose sale_date is the day has
    # raw text starting with it, a prefix test Parquet pushes to the scan.
    # rows_read is a plain count, which Parquet answers from its metadata.
    day_slice = (
        checked_lines(raw.where(F.col("sale_date").startswith(iso)), recompute)
        .where(F.col("sale_date") == F.lit(day))
        .withColumn(SEQ, F.lit(0))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        rows_read, outcome = raw.count(), date_outcomes(day_slice).first()
        if outcome is None:
            if on_empty == "error":
                raise EmptySliceError(f"no lines for {iso}")
            return DayLoad(day, "no_data", rows_read, 0)
        slice_rows = outcome["slice_rows"]
        if outcome["refusals"]:
            return DayLoad(day, "rejected", rows_read, slice_rows)
        counts = {
            "customers": day_slice.select(*CUSTOMERS.columns).distinct().count(),
            "products": day_slice.select(*PRODUCTS.columns).distinct().count(),
            "sales": day_slice.select(*SALE_HEADER_COLUMNS).distinct().count(),
        }
        apply_batches(store, day_slice, tables=tables)
    finally:
        day_slice.unpersist()
    return DayLoad(day, "success", rows_read, slice_rows, items=slice_rows, **counts)


def date_outcomes(lines: DataFrame) -> DataFrame:
    """Per non-null sale date: slice_rows and refusals, the number of rejected rows and
    of sales whose total no money column holds (one row per day)."""
    sales = lines.where(F.col("sale_date").isNotNull()).groupBy("sale_date", "sale_id")
    sales = sales.agg(F.count(F.lit(1)).alias("n"), F.count_if("_rejected").alias("rejected"), F.sum("item_total").alias("total"))
    refusals = F.sum("rejected") + F.count_if(F.abs("total") >= MONEY_LIMIT)
    return sales.groupBy("sale_date").agg(F.sum("n").alias("slice_rows"), refusals.alias("refusals"))


def replay(store: TableStore, lines: DataFrame, load_seq: DataFrame, tables: Sequence[TableSpec] = TABLES) -> None:
    """Apply, in one pass per table, the loads listed in ``load_seq``
    (sale_date, _seq: one row per date that loads successfully, _seq its
    latest position). The frame has one row per day, so it is broadcast;
    it is checkpointed once so the tables do not each recompute the
    scan that judged the dates."""
    checkpoint_root(store.spark)
    load_seq = load_seq.checkpoint()
    tagged = lines.join(F.broadcast(load_seq), "sale_date", "inner")
    apply_batches(store, tagged, SEQ, tables)


def successful_dates(lines: DataFrame) -> DataFrame:
    """Dates whose slice a load accepts, seq = date."""
    return date_outcomes(lines).where("refusals = 0").select("sale_date", F.col("sale_date").alias(SEQ))


def ingest_range(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    start: _dt.date | None = _dt.date(2025, 5, 1),
    end: _dt.date | None = _dt.date(2025, 7, 31),
    recompute: bool = False,
    tables: Sequence[TableSpec] = TABLES,
) -> None:
    """State left by daily loads of every date from start to end in date order,
    computed in one pass per table. Rejected dates change nothing. Without start
    or end the span is open there. ``tables`` limits what is written."""
    lines = _in_span(type_once(store, raw, recompute, tables), start, end)
    replay(store, lines, successful_dates(lines), tables)


def _in_span(lines: DataFrame, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    if start is not None:
        lines = lines.where(F.col("sale_date") >= F.lit(start))
    return lines if end is None else lines.where(F.col("sale_date") <= F.lit(end))


def _run_start() -> Column:
    return F.to_timestamp_ntz(F.date_add("sale_date", 1)) + F.expr("INTERVAL 2 HOURS")


def as_landed_lines(lines: DataFrame) -> DataFrame:
    """Lines visible to the scheduled run of their date, which starts at
    D + 1 day, 02:00 and sees only files landed by then."""
    return lines.where(F.col("landed_at") <= _run_start())


def ingest_as_landed(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    start: _dt.date = _dt.date(2025, 5, 1),
    end: _dt.date = _dt.date(2025, 7, 31),
    tables: Sequence[TableSpec] = TABLES,
) -> None:
    """State the nightly schedule leaves when each daily run sees only the
    files landed before it started; later lines are never loaded."""
    lines = as_landed_lines(_in_span(type_once(store, raw, tables=tables), start, end))
    replay(store, lines, successful_dates(lines), tables)


def line_fates(
    lines: DataFrame, start: _dt.date = _dt.date(2025, 5, 1), end: _dt.date = _dt.date(2025, 7, 31)
) -> DataFrame:
    """What ``ingest_as_landed`` did with every line of ``type_once``: src_file, src_row,
    item_id, sale_date, fate, stored_file and stored_row.

    fate is 'undated', 'unscheduled' (outside the span), 'late' (landed after its run
    began), 'rejected' (with its date), 'stored' or 'replaced'. The last two columns name
    the line that the item's stored row comes from. Copies of a line count once.
    """
    seen = as_landed_lines(_in_span(lines, start, end))
    # One row per day, so it is broadcast.
    loaded = F.broadcast(successful_dates(seen).select(F.col("sale_date").alias("loaded_date")))
    taken = seen.join(loaded, F.col("sale_date") == F.col("loaded_date"), "left_semi")
    place = F.struct("src_file", "src_row")
    winners = taken.groupBy("item_id").agg(F.max_by(place, F.struct("sale_date", *FILE_ORDER)).alias("stored"))
    judged = lines.dropDuplicates(["src_file", "src_row"]).join(winners, "item_id", "left")
    judged = judged.join(loaded, F.col("sale_date") == F.col("loaded_date"), "left")
    fate = (
        F.when(F.col("sale_date").isNull(), "undated")
        .when(~F.col("sale_date").between(F.lit(start), F.lit(end)), "unscheduled")
        .when(F.col("landed_at") > _run_start(), "late")
        .when(F.col("loaded_date").isNull(), "rejected")
        .when(place == F.col("stored"), "stored")
        .otherwise("replaced")
    )
    stored = (F.col("stored.src_file").alias("stored_file"), F.col("stored.src_row").alias("stored_row"))
    return judged.select("src_file", "src_row", "item_id", "sale_date", fate.alias("fate"), *stored)


def validated_runs(runs: DataFrame) -> DataFrame:
    """load_runs with run_day (null when invalid) and the run's position in
    request order (requested_at, then run_id).

    The run log holds one row per requested run, so ordering it in a single
    window partition is bounded by the number of runs, not by the lines.
    """
    order = Window.orderBy("requested_at", "run_id")
    return runs.select(
        "*",
        parse_compact_date("run_date").alias("run_day"),
        F.row_number().over(order).alias("_pos"),
    )


def run_outcomes(lines: DataFrame, runs: DataFrame, rows_read: int) -> DataFrame:
    """Per run: status, slice and variant counts, as sequential daily loads
    would report them. A run's outcome does not depend on earlier runs, only
    on its date's lines, so all runs are judged in one pass."""
    dates = date_outcomes(lines)
    variants = variant_counts(lines.where(F.col("sale_date").isNotNull()), "sale_date")
    v = validated_runs(runs)
    # dates and variants hold one row per sale date, so they are broadcast.
    j = v.join(F.broadcast(dates), v["run_day"] == dates["sale_date"], "left").join(
        F.broadcast(variants), "sale_date", "left"
    )
    slice_rows = F.coalesce("slice_rows", F.lit(0))
    status = (
        F.when(F.col("run_day").isNull(), "invalid_date")
        .when((slice_rows == 0) & (F.col("on_empty") == "error"), "failed")
        .when(slice_rows == 0, "no_data")
        .when(F.col("refusals") > 0, "rejected")
        .otherwise("success")
    )
    valid = F.col("run_day").isNotNull()
    ok = status == "success"
    return j.select(
        "run_id",
        "_pos",
        F.col("run_day").alias("run_date"),
        status.alias("status"),
        F.when(valid, F.lit(rows_read).cast("bigint")).alias("rows_read"),
        F.when(valid, slice_rows).alias("slice_rows"),
        F.when(ok, F.col("customers")).alias("customers"),
        F.when(ok, F.col("products")).alias("products"),
        F.when(ok, F.col("sales")).alias("sales"),
        F.when(ok, slice_rows).alias("items"),
    )


def run_requested_loads(
    spark: SparkSession, raw: DataFrame, runs: DataFrame, store: TableStore
) -> DataFrame:
    """Replay the requested daily loads in request order and report each run.

    All runs of one date upsert the same batch, so only the date's last
    successful run decides what it leaves: that run's position is the date's
    ``_seq`` in the one-pass replay.
    """
    lines = type_once(store, raw)
    outcomes = run_outcomes(lines, runs, raw.count()).persist(StorageLevel.MEMORY_AND_DISK)
    seq = (
        outcomes.where(F.col("status") == "success")
        .groupBy(F.col("run_date").alias("sale_date"))
        .agg(F.max("_pos").alias(SEQ))
    )
    replay(store, lines, seq)
    return outcomes.drop("_pos")
