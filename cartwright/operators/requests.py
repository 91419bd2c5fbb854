"""Referential actions on the keyed tables: delete with RESTRICT, delete with
CASCADE, and key updates carried into child rows (ON UPDATE CASCADE).

Requests are judged with joins against per-key counts of the tables (rows
holding the key, child rows referring to it), then applied with anti joins
(deletes) and left joins to an old-to-new key mapping (re-keys). Nothing
is collected: the request list can be as large as the tables allow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.model import SPECS
from cartwright.session import checkpoint_root

# entity -> (table, key column); child references: entity -> (table, column)
PARENTS = {"customer": ("customers", "customer_id"), "product": ("products", "product_id"), "sale": ("sales", "sale_id")}
CHILDREN = {"customer": ("sales", "customer_id"), "product": ("sale_items", "product_id"), "sale": ("sale_items", "sale_id")}


def distinct_requests(requests: DataFrame) -> DataFrame:
    """A request sent twice counts once."""
    return requests.select("request_id", "requested_at", "action", "entity", "target_id", "new_id").distinct()


def _key_counts(tables: dict[str, DataFrame], wanted: DataFrame, refs: dict) -> DataFrame:
    """(entity, k, n): rows of ``refs[entity]`` table whose column equals k,
    for the (entity, k) pairs in ``wanted`` only."""
    parts = []
    for entity, (table, col) in refs.items():
        keys = wanted.where(F.col("entity") == entity).select(F.col("k").alias(col)).distinct()
        counts = (
            tables[table].join(keys, col, "left_semi")
            .groupBy(F.col(col).alias("k"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(entity).alias("entity"), "k", "n")
        )
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def judge(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Outcome of each request against ``tables`` taken alone.

    Adds: outcome, rows_main (rows of the entity deleted or re-keyed, or
    sale rows of a sale delete) and rows_child (child rows removed or
    following the new key, item rows of a sale delete).
    """
    r = requests
    wanted = r.select("entity", F.col("target_id").alias("k")).unionByName(
        r.where(F.col("new_id").isNotNull()).select("entity", F.col("new_id").alias("k"))
    )
    own = _key_counts(tables, wanted, PARENTS)
    refs = _key_counts(tables, wanted.select("entity", "k"), CHILDREN)
    t = own.select("entity", F.col("k").alias("target_id"), F.col("n").alias("target_rows"))
    c = refs.select("entity", F.col("k").alias("target_id"), F.col("n").alias("refs"))
    nw = own.select("entity", F.col("k").alias("new_id"), F.col("n").alias("new_rows"))
    j = r.join(t, ["entity", "target_id"], "left").join(c, ["entity", "target_id"], "left").join(
        nw, ["entity", "new_id"], "left"
    )
    target_rows = F.coalesce("target_rows", F.lit(0))
    refs_n = F.coalesce("refs", F.lit(0))
    new_rows = F.coalesce("new_rows", F.lit(0))
    is_delete = F.col("action") == "delete"
    is_sale = F.col("entity") == "sale"
    outcome = (
        F.when(is_delete & is_sale, F.when(target_rows > 0, "deleted").otherwise("not_found"))
        .when(is_delete, F.when(target_rows == 0, "not_found").when(refs_n > 0, "restricted").otherwise("deleted"))
        .when(F.col("action") == "rekey",
              F.when(target_rows == 0, "not_found")
              .when(F.col("new_id").isNull() | (new_rows > 0), "conflict")
              .otherwise("applied"))
    )
    changes = (outcome == "applied") | (outcome == "deleted") | (is_delete & is_sale)
    return j.select(
        *r.columns,
        outcome.alias("outcome"),
        F.when(changes, target_rows).otherwise(0).cast("bigint").alias("rows_main"),
        F.when(changes, refs_n).otherwise(0).cast("bigint").alias("rows_child"),
    )


def without_collisions(judged: DataFrame) -> DataFrame:
    """``judged`` without the re-keys that would give two entities one key.

    Applied re-keys are taken in request order; one is left out if another taken before
    it, of the same entity, has the same target or the same new key. Each round takes
    the re-keys that come first for both their keys, and drops what they rule out.
    """
    checkpoint_root(judged.sparkSession)
    rekeys = judged.where("outcome = 'applied'")
    pending, taken = rekeys.select("request_id", "requested_at", "entity", "target_id", "new_id").checkpoint(), []
    order = F.struct("requested_at", "request_id")
    while not pending.isEmpty():
        firsts = [F.min(order).over(Window.partitionBy("entity", key)) for key in ("target_id", "new_id")]
        ranked = pending.withColumns({"by_target": firsts[0], "by_new": firsts[1]})
        ready = ranked.where((order == F.col("by_target")) & (order == F.col("by_new"))).select(*pending.columns).checkpoint()
        taken.append(ready.select("request_id"))
        for key in ("target_id", "new_id"):
            pending = pending.join(ready.select("entity", key), ["entity", key], "left_anti")
        pending = pending.checkpoint()
    others = judged.where("outcome != 'applied'")
    return others.unionByName(rekeys.join(reduce(DataFrame.union, taken), "request_id", "left_semi")) if taken else others


def _mapping(judged: DataFrame, entity: str, col: str) -> DataFrame:
    """Old and new key of each applied re-key."""
    applied = judged.where((F.col("outcome") == "applied") & (F.col("entity") == entity))
    return applied.select(F.col("target_id").alias(col), F.col("new_id").alias(f"_new_{col}"))


def _deleted(judged: DataFrame, entity: str, col: str, outcomes: tuple[str, ...]) -> DataFrame:
    return judged.where(
        (F.col("action") == "delete") & (F.col("entity") == entity) & F.col("outcome").isin(*outcomes)
    ).select(F.col("target_id").alias(col))


def _rekey(df: DataFrame, mapping: DataFrame, col: str) -> DataFrame:
    j = df.join(mapping, col, "left")
    return j.select(*[F.coalesce(F.col(f"_new_{col}"), F.col(col)).alias(col) if c == col else F.col(c) for c in df.columns])


def apply_judged(tables: dict[str, DataFrame], judged: DataFrame) -> dict[str, DataFrame]:
    """Apply judged requests at once; the caller guarantees that no two re-keys
    share a target or a new key (see ``without_collisions``)."""
    customers = tables["customers"].join(_deleted(judged, "customer", "customer_id", ("deleted",)), "customer_id", "left_anti")
    products = tables["products"].join(_deleted(judged, "product", "product_id", ("deleted",)), "product_id", "left_anti")
    dead_sales = _deleted(judged, "sale", "sale_id", ("deleted", "not_found"))
    sales = tables["sales"].join(dead_sales, "sale_id", "left_anti")
    items = tables["sale_items"].join(dead_sales, "sale_id", "left_anti")
    cmap = _mapping(judged, "customer", "customer_id")
    pmap = _mapping(judged, "product", "product_id")
    smap = _mapping(judged, "sale", "sale_id")
    return {
        "customers": _rekey(customers, cmap, "customer_id"),
        "products": _rekey(products, pmap, "product_id"),
        "sales": _rekey(_rekey(sales, smap, "sale_id"), cmap, "customer_id"),
        "sale_items": _rekey(_rekey(items, smap, "sale_id"), pmap, "product_id"),
    }


def changed_keys(tables: dict[str, DataFrame], judged: DataFrame) -> dict[str, DataFrame]:
    """Per table, the keys of the rows that applying ``judged`` deletes or changes."""
    named = {}
    for entity, (_, key) in PARENTS.items():
        outcomes = ("applied", "deleted", "not_found") if entity == "sale" else ("applied", "deleted")
        named[key] = judged.where((F.col("entity") == entity) & F.col("outcome").isin(*outcomes)).select(F.col("target_id").alias(key)).distinct()
    found = {}
    for name, rows in tables.items():
        key = SPECS[name].key
        parts = [rows.join(keys, column, "left_semi").select(key) for column, keys in named.items() if column in rows.columns]
        found[name] = reduce(DataFrame.union, parts).distinct()
    return found


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key ``keys`` lists; a null key stands for rows without one."""
    (key,) = keys.columns
    return rows.join(keys.toDF("listed"), F.col(key).eqNullSafe(F.col("listed")), "left_semi")


def request_keys(tables: dict[str, DataFrame], pending: DataFrame) -> DataFrame:
    """(pos, entity, k, exclusive): every key whose state a pending request
    reads or changes in the current tables.

    A request holds its own target and new key exclusively. A sale delete
    also lowers the reference counts of the customers of its sale rows and
    the products of its items; lowering counts commutes with other sale
    deletes, so it holds those keys shared. A customer or product that is
    on a large share of all sales (a hot key) then does not serialize the
    sale deletes that touch it.
    """
    base = pending.select("pos", "entity", F.col("target_id").alias("k")).unionByName(
        pending.where(F.col("new_id").isNotNull()).select("pos", "entity", F.col("new_id").alias("k"))
    ).withColumn("exclusive", F.lit(True))
    sale_deletes = pending.where((F.col("action") == "delete") & (F.col("entity") == "sale")).select(
        "pos", F.col("target_id").alias("sale_id")
    )
    cust = sale_deletes.join(tables["sales"].select("sale_id", "customer_id"), "sale_id").select(
        "pos", F.lit("customer").alias("entity"), F.col("customer_id").alias("k"), F.lit(False).alias("exclusive")
    )
    prod = sale_deletes.join(tables["sale_items"].select("sale_id", "product_id"), "sale_id").select(
        "pos", F.lit("product").alias("entity"), F.col("product_id").alias("k"), F.lit(False).alias("exclusive")
    )
    keys = base.unionByName(cust).unionByName(prod).where(F.col("k").isNotNull())
    return keys.groupBy("pos", "entity", "k").agg(F.max("exclusive").alias("exclusive"))


def ready_requests(tables: dict[str, DataFrame], pending: DataFrame) -> DataFrame:
    """Pending requests that no earlier pending request conflicts with: on
    every key they hold, no earlier request holds it exclusively, and where
    they hold it exclusively no earlier request holds it at all. Such
    requests commute, so they can be applied together."""
    keys = request_keys(tables, pending)
    first = keys.groupBy("entity", "k").agg(
        F.min("pos").alias("first_any"),
        F.min(F.when(F.col("exclusive"), F.col("pos"))).alias("first_excl"),
    )
    j = keys.join(first, ["entity", "k"])
    conflict = (F.col("first_excl") < F.col("pos")) | (F.col("exclusive") & (F.col("first_any") < F.col("pos")))
    blocked = j.where(conflict).select("pos").distinct()
    return pending.join(blocked, "pos", "left_anti")


def with_positions(requests: DataFrame) -> DataFrame:
    """Request order: requested_at, then request_id.

    A global order needs one sorted sequence; ``row_number`` over an
    unpartitioned window would run in one task, so the position is the
    pair itself, compared as a struct.
    """
    return requests.withColumn("pos", F.struct("requested_at", "request_id"))



def footprint_keys(requests: DataFrame) -> dict[str, DataFrame]:
    """Per entity, every key a request names (targets and new keys)."""
    named = requests.select("entity", F.col("target_id").alias("k")).unionByName(
        requests.where(F.col("new_id").isNotNull()).select("entity", F.col("new_id").alias("k"))
    )
    return {
        e: named.where(F.col("entity") == e).select(F.col("k").alias(col)).distinct()
        for e, (_, col) in PARENTS.items()
    }


def split_footprint(tables: dict[str, DataFrame], keys: dict[str, DataFrame]) -> tuple[dict, dict]:
    """Split the tables into the rows the requests can read or change and the rest.

    Inside: customers and products with a named key; sales with a named
    sale_id or customer_id; sale items with a named sale_id or product_id.
    Every judgement and every change of a request only looks at such rows
    (a re-key to a new key names that key too), so the requests can be
    played on the inside alone and the outside stays untouched.
    """
    c, p, s = keys["customer"], keys["product"], keys["sale"]

    def split_by(df: DataFrame, pairs: list[tuple[str, DataFrame]]) -> tuple[DataFrame, DataFrame]:
        # Disjoint pieces: rows matching the first key set, then rows matching
        # the second but not the first; stored duplicates stay duplicates.
        rest = df
        inside = None
        for col, k in pairs:
            part = rest.join(k, col, "left_semi")
            inside = part if inside is None else inside.unionByName(part)
            rest = rest.join(k, col, "left_anti")
        return inside, rest

    parts = {
        "customers": split_by(tables["customers"], [("customer_id", c)]),
        "products": split_by(tables["products"], [("product_id", p)]),
        "sales": split_by(tables["sales"], [("sale_id", s), ("customer_id", c)]),
        "sale_items": split_by(tables["sale_items"], [("sale_id", s), ("product_id", p)]),
    }
    return {k: v[0] for k, v in parts.items()}, {k: v[1] for k, v in parts.items()}
