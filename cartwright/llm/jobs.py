"""The text operators applied to a folder of corpus tables.

Each job takes (spark, tables_dir) and reads ``documents`` and, where it
learns or compares, ``labels`` or ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.decontamination import find_benchmark_items
from cartwright.llm.language_model import fit_language_model, score_texts
from cartwright.llm.licenses import scan_licenses
from cartwright.llm.line_dedup import repeated_lines
from cartwright.llm.mixing import mix_sources
from cartwright.llm.near_duplicates import group_near_duplicates
from cartwright.llm.quality import fit_quality, score_quality
from cartwright.llm.shared_shingles import group_by_shared_shingles
from cartwright.llm.substring_dedup import remove_repeated_passages
from cartwright.llm.texts import read_table, remainder
from cartwright.llm.toxicity import fit_toxicity, score_toxicity


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document and where its exact phrases stand.

    The score is 1 for an exact phrase, else the share of unedited characters
    of the best notice, else 0.
    """
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    starts, base = F.col("phrases.first_word"), F.array_sort(F.array_distinct("phrases.label"))
    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.greatest(F.lit(1), F.length(n["matched"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.greatest(F.lit(0.0), F.coalesce(F.array_max(likeness), F.lit(0.0))))
        .alias("score"),
        "notices",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = fit_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 3 bits."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of earlier ones."""
    parsed = remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=13)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])
    return parsed.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return find_benchmark_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with every source at the square root of its size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def repeated_line_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, and the one that stays."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = remainder(F.col("doc_id"), 7) == 2
    model = fit_language_model(documents.where(~held_out))
    tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score"
    )


def shared_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their 3-word shingles."""
    return group_by_shared_shingles(read_table(spark, tables_dir, "documents"), shingle=3, similarity=85)
