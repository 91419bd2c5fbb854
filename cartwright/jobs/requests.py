"""Jobs applying delete and re-key requests to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.model import SPECS
from cartwright.operators import requests as R
from cartwright.plans.erasure import erase_customers
from cartwright.plans.store import TableStore
from cartwright.session import work_dir
from cartwright.sources.tables import read_dataset, read_stored, stored_paths


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_requests(read_dataset(spark, root, "entity_requests"))


def _publish(store: TableStore, names: list[str], keys: dict[str, DataFrame], rows: dict[str, DataFrame]) -> None:
    """Replace all rows that have ``keys`` by ``rows``, in all tables together. Only the
    key ranges of these rows are rewritten."""
    change = store.change()
    for name in names:
        change.upsert(name, rows[name], replace_keys=keys[name])
    change.commit()


def _apply(spark: SparkSession, root: str, judged: DataFrame, names: list[str]) -> TableStore:
    """Apply requests that were each judged alone to the stored tables."""
    store = TableStore(spark, work_dir(spark, "requests"), base=stored_paths(root))
    tables = store.tables()
    keys = R.changed_keys(tables, judged)
    rows = R.apply_judged({name: R.with_keys(tables[name], keys[name]) for name in SPECS}, judged)
    _publish(store, names, keys, rows)
    return store


def delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested customers and products unless still referenced; each
    request judged alone against the stored tables."""
    tables = read_stored(spark, root)
    reqs = _requests(spark, root).where((F.col("action") == "delete") & F.col("entity").isin("customer", "product"))
    judged = R.judge(tables, reqs).persist()
    _apply(spark, root, judged, ["customers", "products"])
    return judged.select(
        "request_id", "entity", "target_id", "outcome", F.col("rows_main").alias("rows_deleted")
    )


def delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested sales together with all their sale items."""
    tables = read_stored(spark, root)
    reqs = _requests(spark, root).where((F.col("action") == "delete") & (F.col("entity") == "sale"))
    judged = R.judge(tables, reqs).persist()
    _apply(spark, root, judged, ["sales", "sale_items"])
    return judged.select(
        "request_id", "target_id", "outcome", F.col("rows_main").alias("sale_rows"), F.col("rows_child").alias("item_rows")
    )


def update_key_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Re-key customers, products and sales and carry the new key into children."""
    tables = read_stored(spark, root)
    reqs = _requests(spark, root).where(F.col("action") == "rekey")
    judged = R.judge(tables, reqs).persist()
    _apply(spark, root, R.without_collisions(judged), list(SPECS))
    return judged.select(
        "request_id", "entity", "target_id", "new_id", "outcome",
        F.col("rows_main").alias("rows_rekeyed"), F.col("rows_child").alias("child_rows"),
    )


def erase_customer_data(spark: SparkSession, root: str) -> DataFrame:
    """Erase the personal data of all customers whose deletion was asked for, and report
    what was found of each."""
    asked = read_dataset(spark, root, "entity_requests").where("action = 'delete' and entity = 'customer'")
    ids = asked.select(F.col("target_id").alias("customer_id")).distinct()
    tables = [read_dataset(spark, root, name) for name in ("dim_customer", "flat_lines", "csv_files")]
    return erase_customers(ids, *tables, work_dir(spark, "erasure"))


def apply_in_order(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame,
                   work: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply requests in request order, each against the state the earlier
    ones left; returns (request_id, outcome, rows_changed) and the tables.

    Only the rows some request can read or change (its footprint) take part:
    the requests are played on that slice in rounds, and the slice is merged
    back with the untouched rest at the end. Each round applies every
    pending request that conflicts with no earlier pending one (see
    ``operators.requests.ready_requests``); such requests commute, so the
    number of rounds is the longest chain of conflicting requests, not the
    number of requests. Each round's slice is written under ``work``, which
    cuts the lineage.
    """
    requests.write.parquet(f"{work}/requests")
    reqs = spark.read.parquet(f"{work}/requests")
    inside, outside = R.split_footprint(tables, R.footprint_keys(reqs))
    state = inside
    pending = R.with_positions(reqs)
    done = []
    n = 0
    while True:
        n += 1
        path = f"{work}/round{n:04d}"
        pending.write.parquet(f"{path}/pending")
        pending = spark.read.parquet(f"{path}/pending")
        if pending.isEmpty():
            break
        ready = R.ready_requests(state, pending)
        judged_path = f"{path}/judged"
        R.judge(state, ready).write.parquet(judged_path)
        judged = spark.read.parquet(judged_path)
        done.append(judged_path)
        for t, df in R.apply_judged(state, judged).items():
            df.write.parquet(f"{path}/{t}")
        state = {t: spark.read.schema(SPECS[t].schema()).parquet(f"{path}/{t}") for t in SPECS}
        pending = pending.join(judged.select("pos"), "pos", "left_anti")
    final = {t: outside[t].unionByName(state[t]) for t in SPECS}
    if not done:
        return spark.createDataFrame([], "request_id bigint, outcome string, rows_changed bigint"), final
    results = spark.read.parquet(*done).select(
        "request_id", "outcome", (F.col("rows_main") + F.col("rows_child")).alias("rows_changed")
    )
    return results, final


def apply_entity_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply all delete and re-key requests in request order, each against
    the state the earlier ones left, and publish the four tables once."""
    work = work_dir(spark, "entity-requests")
    requests = _requests(spark, root)
    store = TableStore(spark, f"{work}/tables", base=stored_paths(root))
    tables = store.tables()
    results, final = apply_in_order(spark, tables, requests, work)
    inside, _ = R.split_footprint(tables, R.footprint_keys(requests))
    keys = {name: inside[name].select(SPECS[name].key).distinct() for name in SPECS}
    # A re-keyed row has a key that no row had before.
    new = requests.where("new_id is not null")
    for entity, (name, key) in R.PARENTS.items():
        keys[name] = keys[name].union(new.where(F.col("entity") == entity).select(F.col("new_id").alias(key))).distinct()
    _publish(store, list(SPECS), keys, {name: R.with_keys(final[name], keys[name]) for name in SPECS})
    return results
