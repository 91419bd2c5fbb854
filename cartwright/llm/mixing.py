"""Mix sources to target weights by repeating documents at random.

Each source gets a mean repetition rate: its target share of the mixed text
divided by its share of the corpus. A document's number of copies is the
Poisson quantile, at that mean, of a uniform number hashed from its id and a
seed. The copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cartwright.llm.components import settle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_BROADCAST = 50_000  # sources; beyond that the rates are joined by shuffle


def poisson_table(mean: float) -> list[float]:
    """P(copies <= k) for k = 0, 1, ... up to where it rounds to 1."""
    if not mean > 0:
        return [1.0]
    k = np.arange(int(mean + 12 * np.sqrt(mean) + 20))
    log_p = k * np.log(mean) - mean - np.append(0, np.cumsum(np.log(k[1:])))
    return np.minimum(np.cumsum(np.exp(log_p)), 1.0).tolist()


@F.pandas_udf(ArrayType(DoubleType()))
def _poisson_tables(means: pd.Series) -> pd.Series:
    return means.map(poisson_table)


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number in [0, 1) that depends on the values and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None, flatten: float) -> DataFrame:
    """from_source and rate, its mean number of copies; the corpus keeps its length.

    A source's size is its number of characters. Without ``weights``, its
    target is its size to the power ``flatten``: 1 keeps the corpus as it is,
    0 gives every source the same weight.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double")
    sizes = settle(documents.groupBy(F.col("source").alias("from_source")).agg(size.alias("size")))
    target = F.pow("size", F.lit(float(flatten)))
    if weights is not None:
        pairs = [F.lit(x) for source, weight in weights.items() for x in (source, float(weight))]
        target = F.coalesce(F.element_at(F.create_map(*pairs), F.col("from_source")), F.lit(0.0))
    total = sizes.agg(F.sum("size"), F.sum(target)).first()
    scale = total[0] / total[1] if total[1] else 0.0
    return sizes.select("from_source", (target / F.col("size") * scale).alias("rate"))


def mix_sources(
    documents: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5, seed: int = 1
) -> DataFrame:
    """The documents, each as often as drawn, in random order.

    Adds ``copy`` (1 to the number of copies; it replaces a column of that
    name). ``weights`` gives each source's target weight; sources it doesn't
    name get none. Without it a null source counts as one more source. The same
    seed gives the same mixture. Repeated rows are drawn alike.
    """
    rates = repetition_rates(documents, weights, flatten)
    chances = rates.select("from_source", _poisson_tables("rate").alias("chances"))
    if rates.count() <= MOST_BROADCAST:
        chances = F.broadcast(chances)
    u = uniform(seed, documents["doc_id"], documents["source"])
    copies = F.size(F.filter(chances["chances"], lambda chance: chance <= u))
    drawn = documents.join(chances, documents["source"].eqNullSafe(chances["from_source"])).where(copies > 0)
    repeated = drawn.select(
        *(documents[f"`{c}`"] for c in documents.columns if c != "copy"), F.explode(F.sequence(F.lit(1), copies)).alias("copy")
    )
    return repeated.orderBy(uniform(seed + 1, "doc_id", "source", "copy"))
