"""Proof manifest, spelling variants and shingle groups against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm.merkle import fold, leaf_digest, prove_rows
from cartwright.llm.shared_shingles import _common_counts, group_by_shared_shingles
from cartwright.llm.spelling import group_spellings
from tests.llm.test_text_operators import empty, odd, prose, table


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's siblings, level by level."""
    paths, holders = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for at, leaves in enumerate(holders):
            run, slot = runs[at // 8], at % 8
            for leaf in leaves:
                paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        holders = [sum(holders[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = ["".join(run) for run in runs]
        nodes = [sha(n) for n in nodes]
    return nodes[0], paths


def test_manifest_matches_a_tree_built_in_memory(spark):
    sizes = {None: 1, "de": 9, "en": 600, "fr": 8, "zu": 65, "": 2, "é": 3}
    rows = [(i, lang, f"text {i}") for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(5)
    got = {r.doc_id: r for r in prove_rows(docs.withColumn("leaf", leaf_digest("doc_id", "text"))).collect()}
    assert len(got) == len(rows)
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        members = sorted((i, t) for i, x, t in rows if x == lang)
        trees.append((members, *grow([sha(f"{len(str(i))}:{i}{len(t)}:{t}") for i, t in members])))
    root, upper = grow([top for _, top, _ in trees])
    for (members, top, paths), above in zip(trees, upper):
        for (i, _), path in zip(members, paths):
            assert (got[i].subroot, got[i].root) == (top, root)
            assert [tuple(s) for s in got[i].siblings] == path + above


def test_only_unchanged_rows_fold_to_the_root(odd, empty):
    rows = odd.withColumn("leaf", leaf_digest("doc_id", "text")).withColumn("root", F.lit("clash"))
    proofs = prove_rows(rows, tree="source")
    changed = leaf_digest("doc_id", F.concat("text", F.lit("!")))
    checks = proofs.select("text", fold("leaf", "siblings") == F.col("root"), fold(changed, "siblings") == F.col("root")).collect()
    assert len(checks) == odd.count()
    assert all(same and other == (text is None) for text, same, other in checks)
    assert prove_rows(empty.withColumn("leaf", leaf_digest("text")), tree="source").count() == 0
    one = prove_rows(rows.where("doc_id = 5"), tree="source").first()
    assert one.leaf == one.subroot == one.root and one.siblings == []


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spellings(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    words, forms, rows = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}, {}, []
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_edit(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 10 * n else None
        rows.append((w, n, len(near)))
    found = set()
    for w, n, near in rows:
        root = w
        while forms[root]:
            root = forms[root]
        found.add((w, n, near, forms[w], words.get(forms[w]), root))
    return found


def test_spellings_match_brute_force(spark, odd, empty):
    draw, words = random.Random(3), []
    for base in ("committee", "aardvark", "été-Énorme", "Étonnant", "bookkeeper", "necessary"):
        for _ in range(60):
            at, word = draw.randrange(len(base)), base
            for _ in range(draw.choice((0, 1, 1, 2))):
                word = word[:at] + draw.choice(("", "x", "k", "é", word[at : at + 1] * 2)) + word[at + 1 :]
            words += [word] * draw.choice((1, 2, 3))
        words += [base] * 300
    words += ["necessarx"] * 20 + ["necessarxz"] * 2
    texts = [None, "", "committee " * 2000, *(" ".join(words[i::7]) for i in range(7))]
    got = group_spellings(table(spark, list(enumerate(texts)))).select("word", "n", "n_near", "form", "form_n", "root")
    assert {tuple(r) for r in got.collect()} == spellings(texts)
    chains = {r.word: r.root for r in got.where("form is not null and root != form").collect()}
    assert chains["necessarxz"] == "necessary"
    assert {tuple(r) for r in group_spellings(odd).select(got.columns).collect()} == spellings([r.text for r in odd.collect()])
    assert group_spellings(empty).count() == 0
    with pytest.raises(ValueError):
        group_spellings(odd, times=1)


def shingle_groups(texts: list[tuple], k: int, similarity: int) -> dict:
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        n = min(k, len(words))
        sets[i] = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("k, similarity", [(3, 85), (5, 80)])
def test_shingle_groups_match_brute_force(spark, k, similarity):
    draw, texts = random.Random(k), []
    for n in (1, 2, 3, 7, 8, 9, 12, 40, 90, 200, 400):
        base = prose(n, n).split()
        for _ in range(14):
            words = list(base)
            for at in draw.sample(range(n), min(n, draw.choice((0, 1, 1, 2, 3, n // 40)))):
                words[at] = "edited" + str(draw.randrange(5))
            texts.append(" ".join(words[: draw.choice((n, n, n - n // 12))]))
    # A chain: each text is near the next, not near the one after.
    long = prose(77, 400).split()
    texts += [" ".join(long[i * 20 : i * 20 + 200]) for i in range(8)]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in group_by_shared_shingles(table(spark, rows), k, similarity).collect()}
    expected = shingle_groups(rows, k, similarity)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_shingle_groups_of_odd_rows(odd, empty):
    got = sorted(group_by_shared_shingles(odd, 3, 85).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == odd.count()
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id in (0, 1, 2, 3, 4)] == [
        (0, 0, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 0, False), (4, 0, False)
    ]
    assert (got[-1].doc_id, got[-1].component_id, got[-1].kept) == (None, 0, False)
    assert group_by_shared_shingles(empty).count() == 0


def test_common_counts_of_sets():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 9000, n)) for n in (1, 50, 6000, 7000, 3)]
    rows = np.repeat(np.arange(5), [len(s) for s in sets])
    common = _common_counts(np.concatenate(sets), rows, 5)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            shared = len(np.intersect1d(a, b))
            assert common[i, j] == shared or i == j and common[i, j] <= shared
