"""Find words that are misspellings of more frequent words.

Words one edit apart are found by their rotations, as in a permuterm index. Each
word gets a terminator and is turned so that it starts at every place in turn:
``cart`` gives ``cart$``, ``art$c``, ``rt$ca`` and so on. The character before the
place then comes last. If it is replaced, what stands before it stays: both words
share that prefix of their rotations. If a character is inserted, the longer word's
rotation without its last character is the whole rotation of the shorter word.

So sorted rotations hold all words one edit apart side by side. A group has one word
per letter at the edited place, and one without any, so the alphabet bounds it.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.components import settle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = "[A-Za-zÀ-ÿ]+"


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of all runs of letters; only A-Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(LETTERS).findall
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(find((text or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all words of ``words`` (word, n) exactly one inserted,
    deleted or replaced character apart, in both directions."""
    turned = words.select("n", F.concat("word", F.lit("$")).alias("marked"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("start"))
    after = F.substring("marked", F.col("start") + 1, F.length("marked"))
    whole = F.struct(F.concat(after, F.substring("marked", F.lit(1), F.col("start"))).alias("prefix"), F.lit("").alias("edited"))
    skipped = F.struct(
        F.concat(after, F.substring("marked", F.lit(1), F.col("start") - 1)).alias("prefix"),
        F.substring("marked", F.col("start"), F.lit(1)).alias("edited"),
    )
    # The first rotation ends in the terminator, which no edit changes.
    prefixes = F.when(F.col("start") > 0, F.array(whole, skipped)).otherwise(F.array(whole))
    rotations = turned.select("n", F.inline(prefixes))
    # The prefix and the edited character give the word back, so words needn't travel.
    groups = rotations.groupBy("prefix").agg(F.collect_list(F.struct("edited", "n")).alias("members")).where(F.size("members") > 1)
    pairs = groups.select("prefix", "members", F.explode("members").alias("one")).select("prefix", "one", F.explode("members").alias("other"))
    one, other = (
        F.concat(F.substring_index("prefix", "$", -1), F.col(f"{member}.edited"), F.substring_index("prefix", "$", 1)) for member in ("one", "other")
    )
    pairs = pairs.where("one.edited != other.edited").select(one.alias("word"), other.alias("near"), F.col("other.n").alias("near_n"))
    # One of two equal letters can go at either place, which finds a pair twice.
    return pairs.distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Each step doubles the way."""
    roots = settle(forms.toDF("word", "root"))
    while True:
        onward = roots.toDF("root", "next")
        moved = settle(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return roots


def group_spellings(documents: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word of at least ``shortest``
    letters and ``fewest`` occurrences.

    n_near counts the words one edit apart. The most frequent of them, the first in
    code-point order among equals, is the word's form if it occurs at least ``times``
    as often; else form and form_n are null. root follows the forms to the last, and
    is the word itself if it has none.

    Null and empty texts have no words; repeated rows count again; texts of any
    length count whole. Further columns are not read.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead back to their word")
    words = settle(count_words(documents).where((F.length("word") >= shortest) & (F.col("n") >= fewest)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    frequent = -F.col("best.less") >= times * F.col("n")
    found = settle(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
