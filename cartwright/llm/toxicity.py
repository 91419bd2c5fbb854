"""Score toxicity by weak supervision.

Many weak voters (lexicons of terms that mark toxic texts, and patterns) vote
on every document. A generative label model explains the votes by a hidden
label: it estimates how often each voter fires on toxic and on other texts,
and which voters repeat each other. Its posterior then labels a sample of
documents, on which a linear classifier learns one weight per term.
"""

from __future__ import annotations

import re
import sys
import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.components import broadcast_if_few
from cartwright.llm.texts import bounded_sample, per_text, plain_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Common English insults; the rest of the lexicons is learned from labels.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
# Signs of abuse that no word list holds: shouting, masked words, insults
# aimed at a reader. Each starts with fixed characters, which keeps it fast.
PATTERNS = (r"!!!", r"\*\*\*", r"\byou are (?:an? )?(?:such|total|complete) ", r"\bshut up\b")
LEXICONS = 12
LONGEST_WORD = 60  # bytes
CUT = 0.3


def pieces(text: str | None) -> list[bytes]:
    """The words of a text. Long runs without spaces, as in Chinese, are followed by
    their overlapping parts of two characters."""
    words = plain_words(text)
    for run in [word for word in words if len(word) > LONGEST_WORD and not word.isascii()]:
        letters = run.decode("utf-8", "ignore")
        words += [letters[i : i + 2].encode() for i in range(len(letters) - 1)]
    return words


def terms_of(text: str | None) -> set[bytes]:
    """The first nine, six and four bytes of every word: short starts cover all
    endings of an insult, longer ones tell it from an innocent relative."""
    starts = {word[:9] for word in pieces(text)}
    return starts.union({start[:6] for start in starts}, {start[:4] for start in starts})


@dataclass
class Voters:
    """Terms with the lexicon each belongs to, and the patterns."""

    terms: list[bytes]
    index: dict[bytes, int] = field(init=False)
    lexicon: np.ndarray = field(init=False)

    def __post_init__(self):
        self.index = {term: i for i, term in enumerate(self.terms)}
        # A stem and its longer forms share a lexicon, so they don't vote twice.
        self.lexicon = np.array([zlib.crc32(t[:4]) % LEXICONS for t in self.terms], int)

    def read(self, text: str | None) -> tuple[list[int], np.ndarray]:
        """Indexes of the terms in a text, and every voter's vote (0 or 1)."""
        hits = sorted(self.index[t] for t in terms_of(text).intersection(self.index))
        votes = np.zeros(LEXICONS + len(PATTERNS))
        votes[self.lexicon[hits]] = 1
        votes[LEXICONS:] = [re.search(p, text or "", re.ASCII) is not None for p in PATTERNS]
        return hits, votes


def _in_context(text: str | None) -> tuple:
    """The terms of a text, each with a hash of the word before it."""
    before, found = b"", {}
    for word in pieces(text):
        found[word[:9]] = found[word[:6]] = found[word[:4]] = zlib.crc32(before)
        before = word
    return ([{"term": term, "context": context} for term, context in found.items()],)


def _telling_terms(texts: DataFrame, only: frozenset[bytes] | None = None) -> DataFrame:
    """term, toxic and other (its counts) of the terms, or those of ``only``, that are
    far more frequent in toxic ``texts``.

    A term counts once per word that precedes it: copies of one toxic document
    repeat the context and so don't make its ordinary words look toxic.
    """

    def read(text: str | None) -> tuple:
        (terms,) = _in_context(text)
        return (terms if only is None else [t for t in terms if t["term"] in only],)

    found = per_text(texts, read, "terms array<struct<term:binary,context:bigint>>", key="toxic")
    return (
        found.select("toxic", F.inline("terms"))
        .groupBy("term", "context")
        .agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("other"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where("toxic >= 4 and toxic >= 8 * other and toxic - other > 2.2 * sqrt(toxic + other)")
    )


def mine_terms(documents: DataFrame, labels: DataFrame, sample: int, most: int) -> list[bytes]:
    """Up to ``most`` terms that are far more frequent in toxic documents.

    About ``sample`` toxic and as many other labelled documents propose terms. These
    are then counted in all labelled documents: among many words, some are frequent in
    the toxic part of a sample by chance.
    """
    kinds = [bounded_sample(labels.where(F.col("toxic") == kind), "doc_id", sample) for kind in (1, 0)]
    chosen = F.broadcast(kinds[0].union(kinds[1]))  # bounded by twice ``sample``
    texts = documents.select("doc_id", "text")
    proposed = _telling_terms(texts.join(chosen, "doc_id")).orderBy(F.desc("toxic"), "term").limit(most).collect()
    only = frozenset(bytes(r["term"]) for r in proposed)
    rows = _telling_terms(texts.join(broadcast_if_few(labels), "doc_id"), only).collect()
    found = {bytes(r["term"]): r for r in rows}
    # "loser" says more than "lose", which other words share.
    vague = {
        start
        for term, r in found.items()
        for start in (term[:4], term[:6])
        if start != term and start in found
        if found[start]["other"] > r["other"] and r["toxic"] > 0.8 * found[start]["toxic"]
    }
    return sorted((found.keys() - vague) | {word.encode()[:9] for word in INSULTS})


def vote_counts(documents: DataFrame, voters: Voters) -> tuple[np.ndarray, np.ndarray]:
    """The combinations of votes that occur in all documents, and how often.

    With V voters there are at most 2**V combinations, whatever the corpus.
    """
    bits = 1 << np.arange(LEXICONS + len(PATTERNS))
    votes = per_text(documents, lambda text: (int(voters.read(text)[1] @ bits),), "votes bigint")
    rows = votes.groupBy("votes").count().collect()
    masks = np.array([r["votes"] for r in rows], np.int64).reshape(-1, 1)
    return (masks & bits > 0).astype(float), np.array([r["count"] for r in rows], float)


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on other documents."""

    prior: float
    on_toxic: np.ndarray
    on_other: np.ndarray
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of being toxic.

        Correlated voters tend to be silent together, so that silence counts
        once among them, not once for each.
        """
        share = 1 / (1 + self.correlation.sum(axis=1))
        fired = np.log(self.on_toxic / self.on_other)
        silent = np.log((1 - self.on_toxic) / (1 - self.on_other)) * share
        odds = np.log(self.prior / (1 - self.prior)) + votes @ fired + (1 - votes) @ silent
        return 1 / (1 + np.exp(-odds))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 3) -> LabelModel:
    """Fit the label model to vote combinations and their counts by
    expectation maximization, starting from "toxic if any lexicon fires".

    A few rounds suffice; more would explain rare voters away as noise.
    """
    size = LEXICONS + len(PATTERNS)
    model = LabelModel(min(max(prior, 1e-3), 0.5), np.full(size, 0.2), np.full(size, 1e-3), np.zeros((size, size)))
    if not len(counts):
        return model
    toxic = np.where(votes[:, :LEXICONS].any(axis=1), 0.95, 0.001)
    for _ in range(rounds):
        on_toxic, on_other = ((part @ votes + 0.01) / (part.sum() + 1) for part in (counts * toxic, counts * (1 - toxic)))
        weight = counts * toxic / max(1e-9, (counts * toxic).sum())
        gaps = votes - on_toxic
        covariance = (gaps * weight[:, None]).T @ gaps
        sd = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        correlation = np.clip(covariance / np.outer(sd, sd), 0, 1) * (1 - np.eye(size))
        model = LabelModel(model.prior, np.clip(on_toxic, 1e-4, 0.999), np.clip(on_other, 1e-5, 0.999), correlation)
        toxic = model.posterior(votes)
    return model


def fit_linear(hits: list[list[int]], target: np.ndarray, terms: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression of soft labels on the presence of terms."""
    x = np.zeros((len(hits), terms + 1), np.float32)
    for row, found in zip(x, hits):
        row[found] = 1
    x[:, -1] = 1
    weights, velocity = np.zeros(terms + 1), np.zeros(terms + 1)
    weights[-1] = np.log((target.mean() + 1e-3) / (1.001 - target.mean())) if len(target) else -5.0
    for _ in range(steps if len(target) else 0):
        missed = target - 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ missed / np.maximum(x.sum(axis=0), 1)  # each term in its own scale
        velocity = 0.9 * velocity + slope - 1e-3 * weights * (np.arange(terms + 1) < terms)
        weights = weights + 0.3 * velocity
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        hits, _ = self.voters.read(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[hits].sum(), -500, 500))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 4_000, most_terms: int = 400) -> ToxicityModel:
    """Learn from ``documents`` and ``labels`` (doc_id, toxic 0 or 1).

    The voters' statistics cover every document, and the counts of terms every labelled
    one. About ``sample`` labelled documents of each kind propose terms, and the
    classifier is fitted on five times as many documents.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.01
    voters = Voters(mine_terms(documents, known, sample, most_terms))
    label_model = fit_label_model(*vote_counts(documents, voters), prior)

    def learn(text: str | None) -> tuple:
        hits, votes = voters.read(text)
        return hits, float(label_model.posterior(votes))

    drawn = bounded_sample(documents.select("doc_id", "text"), "doc_id", 5 * sample)
    rows = per_text(drawn, learn, "hits array<int>, posterior double").collect()
    weights, bias = fit_linear([r["hits"] for r in rows], np.array([r["posterior"] for r in rows]), len(voters.terms))
    return ToxicityModel(voters, label_model, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is more toxic) and predicted (1: toxic).

    One row per input row; null and empty texts get the score of a text
    without any known term.
    """

    def rate(text: str | None) -> tuple:
        score = model.score(text)
        return score, int(score >= CUT)

    return per_text(documents, rate, "score double, predicted int")
