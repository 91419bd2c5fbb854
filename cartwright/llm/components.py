"""Connected components of links too many for one machine.

Tasks first reduce the links they find to stars (``star_links``), so a group
of n equal items costs n links, not n**2. ``connect`` then joins the stars of
all tasks by alternating large-star and small-star steps, whose number grows
with the logarithm of the group size.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each item to the smallest it is connected to, given any links."""
    items, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(items))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = root != np.arange(len(items))
    return items[linked], items[root[linked]]


def settle(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and go on from there.

    Nothing reads the shuffle files of the finished step again, so Spark removes them
    at once. They would otherwise stay until the driver collects garbage, and fill the
    disks in jobs of many steps.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    previous = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        # The setting holds for frames made under it.
        return rows.select("*").checkpoint()
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, previous)


def broadcast_if_few(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Settled rows, sent to every executor if they are few; else joined by shuffle."""
    rows = settle(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def connect(links: DataFrame) -> DataFrame:
    """(item, root) for every linked item but the smallest of its component.

    ``links`` has two columns of comparable items; root is the smallest item
    that can be reached.
    """
    a, b = links.columns
    low, high = F.least(a, b), F.greatest(a, b)
    stars = settle(links.where(F.col(a) != F.col(b)).select(high.alias("item"), low.alias("root")).distinct())
    state = None
    while state != (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("item", "root"))).first()):
        state = now
        # Every larger neighbour of an item moves to the item's smallest neighbour.
        both = stars.union(stars.select("root", "item")).toDF("item", "other")
        least = both.groupBy("item").agg(F.least("item", F.min("other")).alias("root"))
        large = both.join(least, "item").where("other > item").select(F.col("other").alias("item"), "root").distinct()
        # Then every smaller neighbour, and the item itself, does the same.
        least = large.groupBy("item").agg(F.min("root").alias("least"))
        moved = large.join(least, "item").where("root > least").select(F.col("root").alias("item"), F.col("least").alias("root"))
        stars = settle(moved.union(least.toDF("item", "root")).distinct())
    return stars
