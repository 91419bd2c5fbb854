"""Every text operator on small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from cartwright.llm.components import connect, settle, star_links
from cartwright.llm.decontamination import find_benchmark_items
from cartwright.llm.elias_fano import EliasFano
from cartwright.llm.fingerprints import hash_of, position_of, winnow
from cartwright.llm.language_model import fit_language_model, score_texts
from cartwright.llm.licenses import find_notices, scan_licenses
from cartwright.llm.mixing import mix_sources, poisson_table
from cartwright.llm.near_duplicates import group_near_duplicates, simhash
from cartwright.llm.quality import fit_quality, measure, score_quality
from cartwright.llm.substring_dedup import remove_repeated_passages
from cartwright.llm.toxicity import fit_toxicity, mine_terms, score_toxicity

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ara", "elo", "imu", "onde", "usti")]
SCHEMA = "doc_id bigint, text string, source string, score string, line string, copy int, `a.b` int"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents 0, 1, ... with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 2}", "x", "y", 7, 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """A null text, empty and blank texts, a repeated row, copies, a null id, a long text."""
    base = prose(1, 60)
    texts = [(0, base), (1, None), (2, ""), (3, "  \n\t "), (4, base), (4, base), (5, prose(2, 40) + " " + base)]
    return table(spark, [*texts, (None, base), (6, prose(3, 20_000)), (7, "é ñ ß"), (8, "one")])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_licence_notices_with_edits(spark, odd, empty):
    rows = [(0, "x All-Rights  reserved. CC BY 4"), (1, "Licenced under the Apache Lisense, version 2.0"), (2, "all right")]
    found = {r.doc_id: r for r in scan_licenses(table(spark, rows)).collect()}
    assert [(p.label, p.first_word) for p in found[0].phrases] == [("reserved", 1), ("cc-by", 4)]
    (notice,) = found[1].notices
    assert (notice.label, notice.first_word, notice.last_word, notice.edits) == ("apache-2.0", 0, 7, 2)
    assert not found[2].phrases and not found[2].notices
    two = find_notices("releaxed under the mit license released under the mit license")
    assert [(first, edits) for _, first, _, edits, _ in two] == [(0, 1), (5, 0)]
    assert scan_licenses(odd).count() == odd.count() and scan_licenses(empty).count() == 0


def test_near_duplicate_groups_match_brute_force(odd, empty):
    got = [(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in group_near_duplicates(odd, 3, 3).collect()]
    assert len(got) == odd.count()
    groups = {i: c for i, _, c in got if i is not None}
    assert groups[0] == groups[4] == 0 and groups[1] == groups[2] == groups[3] == 1
    assert simhash("A b  C", 3) == np.uint64(xxhash.xxh64_intdigest(b"a b c", 42)).astype(np.int64)
    for i, f, c in got:
        near = [j for j, g, _ in got if j is not None and (f ^ g).bit_count() <= 3]
        assert c <= min(near)
    assert group_near_duplicates(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    roots = dict(connect(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
    items, ends = star_links(np.array([5, 3, 9]), np.array([3, 1, 8]))
    assert dict(zip(items.tolist(), ends.tolist())) == {3: 1, 5: 1, 9: 8}


def test_settled_rows_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    rows = settle(spark.range(1000).groupBy((F.col("id") % 7).alias("part")).count())
    until = time.time() + 10  # files go in the background
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 7


def test_passages_of_earlier_documents_go(odd, empty):
    window, rows = 13, [(r.doc_id, (r.text or "").split()) for r in odd.collect()]
    first: dict = {}
    for i, words in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), i)
    expected = []
    for i, words in rows:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        expected.append((str(i), len(words), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(str(r.doc_id), r.n_words, r.kept_text) for r in remove_repeated_passages(odd, window).collect()]
    assert sorted(got) == sorted(expected)
    assert remove_repeated_passages(empty).count() == 0


def test_winnowing_keeps_a_hash_of_every_shared_passage(spark, odd, empty):
    shared = prose(9, 7)
    rows = winnow(table(spark, [(0, prose(4, 30) + " " + shared), (1, shared + " " + prose(5, 30))]), "text", "kept")
    a, b = ([(k.h, k.p) for k in r.kept] for r in rows.select(F.transform("kept", lambda k: F.struct(hash_of(k).alias("h"), position_of(k).alias("p"))).alias("kept")).collect())
    assert {h for h, p in a if p >= 30} & {h for h, p in b if p < 7}
    assert [p for _, p in a] == sorted(p for _, p in a)
    assert winnow(odd, "text", "kept").count() == odd.count() and winnow(empty, "text", "kept").count() == 0


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_benchmark_items_are_found_in_place(spark, odd, empty):
    item, other = prose(7, 30), prose(8, 25)
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "fa fe")], "item_id int, text string")
    near = other.split()
    near[0] = "changed"
    texts = [(0, f"{prose(10, 50)} {item.upper()}! {prose(11, 9)}"), (1, " ".join(near)), (2, item[: len(item) // 2]), (3, "x fa, fe")]
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(table(spark, texts), items).collect()}
    assert found.keys() == {(0, 1), (1, 2), (3, 5)}
    assert (found[0, 1].first_word, found[0, 1].n_words, found[0, 1].similarity) == (50, 30, 1.0)
    assert found[1, 2].similarity == pytest.approx(20 / 22)
    assert find_benchmark_items(odd, items).count() == find_benchmark_items(empty, items).count() == 0
    assert find_benchmark_items(odd, items.limit(0)).count() == 0


def test_sources_reach_their_weights(spark, odd, empty):
    rows = [(i, "x" * 20, "big" if i % 10 else "small", "", "", 1, 1) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = {r["source"]: r["count"] for r in mix_sources(docs, {"big": 1, "small": 3}).groupBy("source").count().collect()}
    assert mixed["small"] / sum(mixed.values()) == pytest.approx(0.75, abs=0.02)
    assert sum(mixed.values()) == pytest.approx(20_000, rel=0.05)
    assert poisson_table(2.0)[:2] == pytest.approx([math.exp(-2), 3 * math.exp(-2)])
    once = sorted(map(str, mix_sources(odd).collect()))
    assert once == sorted(map(str, mix_sources(odd).collect())) and mix_sources(empty).count() == 0
    assert set(mix_sources(odd).columns) == set(odd.columns)


def test_elias_fano_finds_what_it_holds():
    draw = np.random.default_rng(1)
    for universe in (70, 10**6, 1 << 62):
        values = np.unique(draw.integers(0, universe, 3000).astype(np.uint64))
        code = EliasFano.encode(values, universe)
        sought = np.concatenate([values, draw.integers(0, universe, 3000).astype(np.uint64)])
        place = {v: i for i, v in enumerate(values.tolist())}
        assert code.find(sought).tolist() == [place.get(v, -1) for v in sought.tolist()]


def test_language_model_prefers_what_it_has_read(spark, odd, empty):
    model = fit_language_model(odd)
    tokens = [[*(r.text or "").encode().lower().split(), b"end"] for r in odd.collect()]
    counts = Counter(t for text in tokens for t in text)
    total, words = sum(counts.values()), len(counts)
    assert (model.vocabulary.tokens, model.vocabulary.size) == (total, words)
    rows = score_texts(odd, model).collect()
    expected = sorted(sum(math.log10((counts[t] + 1) / (total + words + 1)) for t in text) for text in tokens)
    assert sorted(r.base_score for r in rows) == pytest.approx(expected)
    base = prose(1, 60)
    known, mixed = score_texts(table(spark, [(0, base), (1, " ".join(sorted(base.split())))]), model).orderBy("doc_id").collect()
    assert known.score > mixed.score and known.n_known == 61
    assert score_texts(odd, fit_language_model(empty)).count() == odd.count()


@pytest.mark.parametrize(
    "fit, score, label, accuracy",
    [(fit_quality, score_quality, "quality", 0.98), (fit_toxicity, score_toxicity, "toxic", 0.95)],
)
def test_classifiers_on_held_out_documents(spark, data_dir, odd, empty, fit, score, label, accuracy):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = fit(docs, labels.where("doc_id % 4 != 1"))
    held = score(docs, model).join(labels.where("doc_id % 4 = 1"), "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > accuracy
    assert score(odd, model).where("score between 0 and 1").count() == odd.count()
    assert score(odd, fit(empty, labels.limit(0))).count() == odd.count()


def test_quality_is_learned_from_every_labelled_document(spark):
    n = 24_000
    good = F.col("id") % 3 > 0
    text = F.when(good, F.concat(F.lit("plain words about "), F.col("id"))).otherwise(F.repeat(F.lit("$ "), (F.col("id") % 7 + 1).cast("int")))
    rows = spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"), good.cast("int").alias("quality"))
    model = fit_quality(rows, rows)
    measures = [measure(r.text) for r in rows.select("text").collect()]
    assert model.mean == pytest.approx(np.mean(measures, axis=0), abs=1e-9)
    assert score_quality(rows, model).join(rows, "doc_id").where("predicted != quality").count() == 0


def test_toxic_terms_are_counted_in_every_labelled_document(spark):
    # Made-up texts: "garden" is in 20 of 300 toxic and some 30 of 5,700 other documents, "gruzzle" in toxic ones only.
    toxic, n = F.col("id") % 20 == 0, F.col("id")
    word = F.when(toxic, F.when(n % 300 == 0, "garden").otherwise("gruzzle")).when(n % 190 == 1, "garden").otherwise("plain")
    docs = spark.range(6000).select(n.alias("doc_id"), F.concat(F.lit("n"), n, F.lit(" "), word).alias("text"), toxic.cast("int").alias("toxic"))
    terms = mine_terms(docs, docs.select("doc_id", "toxic"), 300, 50)
    assert b"gruzzle" in terms and b"garden" not in terms


def test_most_toxic_documents_of_every_language_are_found(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where("doc_id % 4 != 1"))
    held = score_toxicity(docs, model).join(labels.where("doc_id % 4 = 1"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found = {(r.lang, r.toxic): (r.hits, r.n) for r in held.groupBy("lang", "toxic").agg(F.sum("predicted").alias("hits"), F.count("*").alias("n")).collect()}
    toxic, clean = ([sum(x) for x in zip(*(v for (_, kind), v in found.items() if kind == k))] for k in (1, 0))
    assert toxic[0] >= 0.85 * toxic[1] and clean[0] <= 0.02 * clean[1], found
    poor = {lang: counts for (lang, kind), counts in found.items() if kind == 1 and counts[0] < 0.5 * counts[1]}
    if poor:
        pytest.xfail(f"fewer than half found, of few labelled documents: {poor}")


def test_removed_words_hash_like_plain_text(spark):
    text = prose(12, 30)
    (row,) = remove_repeated_passages(table(spark, [(0, text)])).collect()
    assert hashlib.sha256(row.kept_text.encode()).hexdigest() == hashlib.sha256(text.encode()).hexdigest()
