"""Rank documents by quality, learned from pairs of a better and a worse one.

Bradley-Terry model: document i beats j with probability
sigmoid(w . (f_i - f_j)), f being measures of a text's shape. All labelled
documents give the pairs; the logistic loss on their feature differences
gives w. A document's score is w . f, and the threshold is the quantile of
the training scores that equals the share of low-quality documents.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.components import broadcast_if_few, settle
from cartwright.llm.texts import per_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = (
    "log_words", "distinct_share", "repeat_share", "top_word_share", "word_length", "long_word_share",
    "upper_share", "symbol_share", "digit_share", "symbol_word_share", "symbol_end_share", "exclaim_share",
    "repeated_triple_share", "repeated_line_share",
)
# At this score and above a document is predicted to be of good quality.
CUT = 0.3
BINS, DECAY = 256, 1e-3


def measure(text: str | None) -> list[float]:
    """The values of FEATURES for one text; all zero if it has no words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), sum(map(len, words))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, digits = counts[65:91].sum(), counts[48:58].sum()
    symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    symbols -= counts[44] + counts[46]  # commas and full stops belong to prose
    codes = np.fromiter(map(hash, words), np.int64, n)
    _, times = np.unique(codes, return_counts=True)
    triples = codes[:-2] * 31 + codes[1:-1] * 17 + codes[2:] if n > 2 else codes
    lines = raw.split(b"\n")
    return [
        float(np.log(n)), len(times) / n, float((codes[1:] == codes[:-1]).mean()) if n > 1 else 0.0, times.max() / n,
        min(chars / n, 50.0), sum(len(w) > 20 for w in words) / n, upper / chars, symbols / chars, digits / chars,
        sum(not w.isalnum() and len(w) == 1 and w < b"\x80" for w in words) / n,
        sum(w[-1:] in b"!#$%&*+/<=>?@\\^_|~" for w in words) / n, counts[33] / chars,
        1 - len(np.unique(triples)) / len(triples), 1 - len(set(lines)) / len(lines),
    ]


@dataclass
class QualityModel:
    """Feature weights, and the score at which quality counts as good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Strength mapped to 0..1, the threshold falling on CUT."""
        shifted = self.strength(features) - self.threshold + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def _total(rows: DataFrame, measured: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measured(features, good)`` over all rows (quality, features).

    Its size doesn't depend on the number of rows; partitions are added up in a tree.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            measured(batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES)), batch.column(0).to_numpy() == 1)
            for batch in batches
            if batch.num_rows
        )
        yield pa.RecordBatch.from_arrays([pa.array([np.asarray(total, np.float64).tobytes()])], ["total"])

    parts = rows.select("quality", "features").mapInArrow(add, "total binary").rdd
    return parts.map(lambda r: np.frombuffer(r["total"])).treeAggregate(np.zeros(1), np.add, np.add)


def _moments(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    return np.concatenate([[good.sum(), (~good).sum()], features.sum(axis=0), (features**2).sum(axis=0)])


def _newton_step(cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The Newton step of the mean loss over all pairs of a good and a bad document.

    ``cells`` holds, for bad and good documents and every bin of strengths, their
    number, the sums of their features and of the products of these.
    """
    k = len(weights)
    (bad, good) = cells.reshape(2, BINS, -1)
    (n_bad, x_bad, xx_bad), (n_good, x_good, xx_good) = ((c[:, 0], c[:, 1 : k + 1], c[:, k + 1 :]) for c in (bad, good))
    gap = (x_good @ weights / np.maximum(n_good, 1))[:, None] - (x_bad @ weights / np.maximum(n_bad, 1))[None]
    lost = 1 / (1 + np.exp(np.clip(gap, -500, 500)))
    doubt, pairs = lost * (1 - lost), n_good.sum() * n_bad.sum()
    # Sums of features already hold the number of documents of their bin.
    slope = ((lost @ n_bad) @ x_good - (n_good @ lost) @ x_bad) / pairs - DECAY * weights
    mixed = x_good.T @ doubt @ x_bad
    bend = (((doubt @ n_bad) @ xx_good + (n_good @ doubt) @ xx_bad).reshape(k, k) - mixed - mixed.T) / pairs
    step = np.linalg.solve(bend + DECAY * np.eye(k), slope)
    return step * min(1.0, 2 / max(np.linalg.norm(step), 1e-9))


def fit_pairs(rows: DataFrame, steps: int = 40) -> QualityModel:
    """Fit the weights on all pairs of a good and a bad document among ``rows``
    (quality 0 or 1, features).

    The loss of a pair depends on two strengths only. So each step sums up the
    documents by strength, in BINS bins, and weighs every bin against every other.
    Without documents of both kinds there is no preference to learn: every weight
    stays zero and every document passes.
    """
    k = len(FEATURES)
    sums = np.resize(_total(rows, _moments), 2 + 2 * k)
    (n_good, n_bad), n = sums[:2], max(1.0, sums[:2].sum())
    mean = sums[2 : k + 2] / n
    scale = np.sqrt(np.maximum(sums[k + 2 :] / n - mean**2, 0)) + 1e-6
    model = QualityModel(mean, scale, np.zeros(k), 0.0)
    if not n_good or not n_bad:
        return QualityModel(mean, scale, model.weights, -1.0)
    centre, reach = 0.0, 1.0

    def by_strength(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        x = np.clip((features - mean) / scale, -8, 8)
        place = np.clip((x @ model.weights - centre) / reach * BINS / 2 + BINS / 2, 0, BINS - 1).astype(int) + BINS * good
        values = np.concatenate([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None]).reshape(len(x), -1)], axis=1)
        order = np.argsort(place, kind="stable")
        found, starts = np.unique(place[order], return_index=True)
        cells = np.zeros((2 * BINS, values.shape[1]))
        cells[found] = np.add.reduceat(values[order], starts)
        return cells.ravel()

    for _ in range(steps):
        cells = _total(rows, by_strength)
        step = _newton_step(cells, model.weights)
        model.weights = model.weights + step
        # The bins of the next step reach four deviations to both sides.
        number, x, xx = np.split(cells.reshape(2 * BINS, -1).sum(axis=0) / n, [1, k + 1])
        centre = float(x @ model.weights)
        reach = 4 * float(np.sqrt(max(model.weights @ xx.reshape(k, k) @ model.weights - centre**2, 0))) + 1e-6
        if np.abs(step).max() < 1e-3:
            break
    model.threshold = _quantile(rows, model, n_bad / n)
    return model


def _quantile(rows: DataFrame, model: QualityModel, share: float) -> float:
    """The strength below which ``share`` of all rows lie. Each round counts the rows
    in finer parts of the range that holds it."""
    low, high = -8 * np.abs(model.weights).sum() - 1e-6, 8 * np.abs(model.weights).sum() + 1e-6
    for _ in range(2):
        edges = np.linspace(low, high, 4097)

        def counted(features: np.ndarray, good: np.ndarray) -> np.ndarray:
            return np.bincount(np.searchsorted(edges, model.strength(features), "right"), minlength=len(edges) + 1)

        below = np.cumsum(_total(rows, counted))
        at = share * (below[-1] - 1)
        # The quantile lies between two neighbouring rows; these are their parts.
        first, second = (np.searchsorted(below, rank, "right") for rank in (np.floor(at), np.ceil(at)))
        if second > first + 1:
            low, high = edges[first], edges[second - 1]
            break
        low, high = edges[max(first - 1, 0)], edges[min(second, len(edges) - 1)]
    return float(low + (high - low) * (at - np.floor(at)))


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled documents (``labels``: doc_id, quality 0 or 1).

    Their measures stay on the executors; only sums of a fixed size reach the driver.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    texts = documents.select("doc_id", "text").join(broadcast_if_few(known), "doc_id")
    return fit_pairs(settle(per_text(texts, lambda text: (measure(text),), "features array<double>", key="quality")))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1: good).

    One row per input row; null and empty texts are scored like any other.
    """

    def rate(text: str | None) -> tuple:
        score = float(model.score(np.array(measure(text))))
        return score, int(score >= CUT)

    return per_text(documents, rate, "score double, predicted int")
