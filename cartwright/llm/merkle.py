"""A manifest that proves which documents a dataset holds (Merkle tree).

Every document has a digest. The digests of one group, such as a language, are
leaves of a tree in a fixed order: each run of FANOUT nodes is hashed to their
parent until one node, the subroot, is left. The subroots form one more tree,
whose top is the root. A document's siblings on the way up are its proof: with
them anyone can fold the document to the root and so check it alone, without the
other documents. A changed document folds to something else.

A level is a table with a row per node. Lag and lead over fixed offsets, masked by
the node's slot and the length of its run, give its siblings; the row of a run's
first child hashes the parent. Windows hold SPAN nodes, so a group of any size is
spread over many tasks, and each level has an eighth of the rows of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.components import settle

FANOUT = 8
SPAN = FANOUT**4


def sha256(*parts: Column | str) -> Column:
    """Lowercase hex digest of the parts, joined."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row: ``-`` for a null, else the value's length in bytes, a colon
    and the value. So no two rows of different values are hashed alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return sha256(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(digest: Column | str, siblings: Column | str) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(siblings, start, lambda node, s: sha256(s["before"], node, s["after"]))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, order, digest, more) with place, from 0 in each tree, and nodes,
    the tree's number of leaves."""
    # Equal rows take any order; a number of their own lets them go to several tasks.
    key = ("tree", "order", "digest", "copy")
    dealt = leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*key)
    rows = settle(dealt.sortWithinPartitions(*key).drop("order", "copy").withColumn("at", F.monotonically_increasing_id()))
    # The upper bits of these numbers hold the partition, the lower 33 count its rows.
    part = F.shiftright("at", 33)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("start")
    parts = parts.select(F.col("tree").alias("of"), "part", before.alias("shift"), F.sum("n").over(tree).alias("nodes"))
    placed = rows.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "of", "part", "shift")


def _with_siblings(level: DataFrame) -> DataFrame:
    """A level's nodes with the joined digests of their siblings before and after them."""
    near = Window.partitionBy("tree", F.floor(F.col("place") / SPAN)).orderBy("place")
    slot = F.col("place") % FANOUT
    run_length = F.least(F.lit(FANOUT), F.col("nodes") - F.col("place") + slot)
    before = [F.when(slot >= i, F.lag("digest", i).over(near)) for i in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + i < run_length, F.lead("digest", i).over(near)) for i in range(1, FANOUT)]
    return level.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels, from the leaves to one row per tree. A finished tree stays as it is."""
    levels = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 1
    while most > 1:
        firsts = _with_siblings(levels[-1]).where(F.col("place") % FANOUT == 0)
        parent = F.when(F.col("nodes") > 1, sha256("digest", "after")).otherwise(F.col("digest"))
        place, nodes = F.floor(F.col("place") / FANOUT), F.ceil(F.col("nodes") / FANOUT)
        levels.append(settle(firsts.select("tree", place.alias("place"), nodes.alias("nodes"), parent.alias("digest"))))
        most = -(-most // FANOUT)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with what ``tops`` (tree, siblings, more) holds for their tree and
    their siblings on every level, from the leaf upwards."""
    above = tops.withColumnRenamed("tree", "of").withColumn("up", F.lit(0).cast("bigint"))
    more = [c for c in tops.columns if c not in ("tree", "siblings")]
    for depth, level in enumerate(reversed(levels)):
        # The last level has one node per tree, its top.
        nodes = _with_siblings(level) if depth else level.withColumns({"before": F.lit(""), "after": F.lit("")})
        parent = F.floor(F.col("place") / FANOUT)
        joined = nodes.join(above, F.col("tree").eqNullSafe(F.col("of")) & (parent == F.col("up")))
        own = F.array(F.struct("before", "after"))
        path = F.when(F.col("nodes") > 1, F.concat(own, "siblings")).otherwise(F.col("siblings"))
        found = joined.withColumn("siblings", path).drop("of", "up", "before", "after")
        above = found.select(F.col("tree").alias("of"), F.col("place").alias("up"), "siblings", *more)
    return found


def prove_rows(rows: DataFrame, tree: str = "lang", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``rows`` with subroot, root and siblings, the proof of each row's digest.

    Leaves of one ``tree`` ascend by ``order``, then by digest, nulls first; trees
    ascend by their value, null first, strings by their bytes. One row per input
    row: repeated rows are leaves of their own. A tree of one leaf has that leaf as
    its subroot. ``siblings`` has one entry per hash on the way to the root, with the
    joined digests before and after the node; both are empty for a node alone in
    its run. An empty table has no rows and no root. Columns of ``rows`` named
    subroot, root or siblings are replaced.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "siblings")]
    leaves = rows.select(F.struct(*kept).alias("row"), F.col(tree).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    levels = _levels(_numbered(leaves))
    subroots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("tree").alias("value"), "digest")
    upper = _levels(_numbered(subroots))
    none = F.array().cast("array<struct<before: string, after: string>>")
    tops = _descend(upper, upper[-1].select("tree", F.col("digest").alias("root"), none.alias("siblings")))
    tops = tops.select(F.col("value").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings")
    return _descend(levels, tops).select("row.*", "subroot", "root", "siblings")
