"""Score texts with a bigram language model kept as a compact trie.

The trie's first level holds every word of the training texts, the second the
words that follow each of them, as numbers in one rising Elias-Fano sequence
per level. Rising pointers lead from a word to its followers, and a follower is
searched relative to its context. Probabilities are smoothed by absolute
discounting and stored as one byte.

Spark counts words and pairs over all training texts. Each task then writes
the part of the trie for its range of word hashes into the shared folder, and
scoring tasks map these files into memory: nothing passes through the driver
but file names.
"""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.llm.components import settle
from cartwright.llm.elias_fano import EliasFano
from cartwright.llm.texts import RollingWords, spaced_words
from cartwright.session import work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = b"\t"  # ends every text and precedes the first word; no word holds a tab
TOKENS_PER_PART = 2_000_000  # bounds the pairs that one task sorts and writes
TEXTS_AT_ONCE = 256
SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"
STEPS = 24  # stored values per factor of ten of a probability


def save(folder: str, **arrays: np.ndarray) -> str:
    """Write arrays to a new folder; a repeated task writes another one."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{uuid.uuid4().hex}"
    store.create_dir(path)
    for name, array in arrays.items():
        with store.open_output_stream(f"{path}/{name}.npy") as out:
            np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
    return path


_OPEN: dict[tuple[str, str], np.ndarray] = {}  # files that this task has mapped


def mapped(folder: str, path: str, name: str) -> np.ndarray:
    if (path, name) not in _OPEN:
        _OPEN[path, name] = _map(folder, path, name)
    return _OPEN[path, name]


def _map(folder: str, path: str, name: str) -> np.ndarray:
    """An array of ``save`` as a mapped file; from a remote store, a copy of it
    that vanishes with the process."""
    store, _ = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(f"{path}/{name}.npy") as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def sequence(folder: str, path: str, name: str) -> EliasFano:
    return EliasFano(*(mapped(folder, path, f"{name}_{part}") for part in ("low", "high", "zeros")))


def coded(name: str, values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    code = EliasFano.encode(values, universe)
    return {f"{name}_low": code.low, f"{name}_high": code.high, f"{name}_zeros": code.zeros}


@dataclass
class Vocabulary:
    """The trie's first level: one file set for each range of word hashes."""

    folder: str
    paths: list[str]
    offsets: list[int]  # number of the first word of each part
    tokens: int

    @property
    def size(self) -> int:
        return self.offsets[-1]

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number (-1: unknown) and its training count."""
        ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        width = part_width(len(self.paths))
        parts = (hashes // np.uint64(width)).astype(int)
        for part in np.unique(parts).tolist():
            mine = np.flatnonzero(parts == part)
            if self.paths[part]:
                at = sequence(self.folder, self.paths[part], "words").find(hashes[mine] - np.uint64(part * width))
                known = at >= 0
                ids[mine[known]] = at[known] + self.offsets[part]
                counts[mine[known]] = mapped(self.folder, self.paths[part], "counts")[at[known]]
        return ids, counts


    def count(self, ids: np.ndarray) -> np.ndarray:
        """Training counts of words, given their numbers."""
        counts, parts = np.zeros(len(ids), np.int64), np.searchsorted(self.offsets, ids, side="right") - 1
        for part in np.unique(parts).tolist():
            mine = parts == part
            counts[mine] = mapped(self.folder, self.paths[part], "counts")[ids[mine] - self.offsets[part]]
        return counts


def part_width(parts: int) -> int:
    return -(-(1 << 64) // parts)


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of some texts, each ended by END, and their numbers of tokens."""
    tokens = [[*spaced_words(text, lower=True), END] for text in texts]
    return RollingWords([t for words in tokens for t in words]).runs(1), np.array([len(t) for t in tokens])


def contexts(sizes: np.ndarray) -> np.ndarray:
    """Where the token before each token stands. A text's own END stands
    before its first word."""
    before = np.arange(sizes.sum()) - 1
    before[np.cumsum(sizes) - sizes] = np.cumsum(sizes) - 1
    return before


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _tally(keys_of: Callable[[list], np.ndarray], edges: list[int], most: int = 2_000_000):
    """Count keys over a task's texts; send them on by range, packed."""

    def send(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cuts = np.append(np.searchsorted(keys, np.array(edges, np.uint64)), len(keys))
        held = np.flatnonzero(np.diff(cuts))
        gaps = [np.diff(keys[cuts[p] : cuts[p + 1]], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T for p in held]
        totals = [counts[cuts[p] : cuts[p + 1]].astype(np.uint64).view(np.uint8).reshape(-1, 8).T for p in held]
        columns = [pa.array(held), *(pa.array([x.tobytes() for x in xs], pa.binary()) for xs in (gaps, totals))]
        return pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, fresh = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        for piece in _pieces(batches):
            fresh.append(np.unique(keys_of(piece.column(0).to_pylist()), return_counts=True))
            if sum(len(k) for k, _ in fresh) > max(most // 4, len(keys) // 2):
                keys, counts = merge([(keys, counts), *fresh])
                fresh = []
                if len(keys) > most:
                    yield send(keys, counts)
                    keys, counts = keys[:0], counts[:0]
        yield send(*merge([(keys, counts), *fresh]))

    return tally


def merge(tallies: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*tallies))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _received(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    def numbers(packed: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()

    pairs = zip(rows["keys"].to_pylist(), rows["counts"].to_pylist())
    return merge([(np.cumsum(numbers(k), dtype=np.uint64), numbers(c).astype(np.int64)) for k, c in pairs])


def _gather(texts: DataFrame, keys_of, edges: list[int], write) -> list[tuple]:
    """Count keys over all texts and let one task write the files of each part.

    ``edges``: the smallest key of each part. Returns path, size and total
    count of each part.
    """

    def build(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        path, size, total = write(part, *_received(rows))
        return pa.table({"part": [part], "path": [path], "size": [size], "total": [total]})

    packed = texts.mapInArrow(_tally(keys_of, edges), "part bigint, keys binary, counts binary")
    built = packed.groupBy("part").applyInArrow(build, "part bigint, path string, size bigint, total bigint")
    rows = {r["part"]: (r["path"], r["size"], r["total"]) for r in settle(built).collect()}  # one row a part
    return [rows.get(part, ("", 0, 0)) for part in range(len(edges))]


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    followers: list[str]  # the second level's files, by part of the context

    def score(self, texts: list[str | None]) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by words alone, and by the model."""
        vocabulary = self.vocabulary
        hashes, sizes = token_hashes(texts)
        distinct, back = np.unique(hashes, return_inverse=True)
        ids, counts = (x[back] for x in vocabulary.number(distinct))
        alone = (counts + 1) / (vocabulary.tokens + vocabulary.size + 1)
        starts = np.append(0, np.cumsum(sizes)[:-1])
        context = contexts(sizes)
        log_p, before = np.log10(alone), ids[context]
        parts = np.searchsorted(vocabulary.offsets, before, side="right") - 1
        for part in np.unique(parts[before >= 0]).tolist():
            mine = np.flatnonzero((parts == part) & (before >= 0))
            if not self.followers[part]:
                continue
            folder, path, local = vocabulary.folder, self.followers[part], before[mine] - vocabulary.offsets[part]
            pointers = mapped(folder, path, "pointers")
            spread = pointers[local + 1] - pointers[local]
            backoff = mapped(folder, path, "discount")[0] * spread / np.maximum(counts[context[mine]], 1)
            log_p[mine] += np.log10(np.where(spread > 0, backoff, 1.0))
            known = ids[mine] >= 0
            sought = local[known].astype(np.uint64) * np.uint64(vocabulary.size) + ids[mine[known]].astype(np.uint64)
            at = sequence(folder, path, "followers").find(sought)
            log_p[mine[known][at >= 0]] = mapped(folder, path, "cost")[at[at >= 0]] / -STEPS
        sums = (np.add.reduceat(x, starts) for x in ((ids >= 0).astype(np.int64), np.log10(alone), log_p))
        return [sizes, *sums]


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Learn from every row of ``texts`` (a column ``text``; null: empty)."""
    texts = texts.select("text")
    folder = work_dir(texts.sparkSession, "language-model")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    tokens = texts.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    parts = 2 + tokens // TOKENS_PER_PART
    width = part_width(parts)

    def write_words(part: int, hashes: np.ndarray, counts: np.ndarray) -> tuple:
        words = coded("words", hashes - np.uint64(part * width), width)
        return save(folder, **words, counts=counts.astype(np.uint32 if counts.max() < 1 << 32 else np.uint64)), len(hashes), int(counts.sum())

    rows = _gather(texts, lambda batch: token_hashes(batch)[0], [part * width for part in range(parts)], write_words)
    offsets = [0, *np.cumsum([size for _, size, _ in rows]).tolist()]
    vocabulary = Vocabulary(folder, [path for path, _, _ in rows], offsets, sum(total for _, _, total in rows))
    size = np.uint64(max(1, vocabulary.size))

    def pairs_of(batch: list) -> np.ndarray:
        hashes, sizes = token_hashes(batch)
        distinct, back = np.unique(hashes, return_inverse=True)
        ids = vocabulary.number(distinct)[0][back].astype(np.uint64)
        return ids[contexts(sizes)] * size + ids

    def write_followers(part: int, keys: np.ndarray, counts: np.ndarray) -> tuple:
        first, words = vocabulary.offsets[part], vocabulary.offsets[part + 1] - vocabulary.offsets[part]
        before, after = (keys // size).astype(np.int64), (keys % size).astype(np.int64)
        pointers = np.searchsorted(before, np.arange(first, first + words + 1))
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
        seen, alone = vocabulary.count(before), (vocabulary.count(after) + 1) / (vocabulary.tokens + vocabulary.size + 1)
        spread = np.diff(pointers)[before - first]
        chance = (counts - discount + discount * spread * alone) / seen
        followers = coded("followers", keys - np.uint64(first) * size, words * int(size))
        cost = np.clip(np.round(-np.log10(chance) * STEPS), 0, 255).astype(np.uint8)
        path = save(folder, **followers, pointers=pointers, cost=cost, discount=np.array([discount]))
        return path, len(keys), int(counts.sum())

    rows = _gather(texts, pairs_of, [offset * int(size) for offset in offsets[:-1]], write_followers)
    return LanguageModel(vocabulary, [path for path, _, _ in rows])


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known (tokens seen in training), base_score and score.

    base_score is the text's log10 probability if every token stood alone, with
    one added to each count; score is the model's. One row per input row; a
    null or empty text is its end token alone.
    """
    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL(SCORES)])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            if piece.num_rows:
                sizes, known, alone, score = model.score(piece.column(1).to_pylist())
                values = [pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(alone), pa.array(score)]
                yield pa.RecordBatch.from_arrays([piece.column(0), *values], schema.names)

    return documents.select("doc_id", "text").mapInArrow(rate, schema)
