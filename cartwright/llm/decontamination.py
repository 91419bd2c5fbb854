"""Find benchmark items inside training documents.

For every item, windows of the item's own length slide over a document. A
window's SimHash is looked up in a multi-index: the 64 bits are cut into eight
blocks, and a fingerprint within RADIUS bits of an item's differs in at most
two bits of some block, so no near fingerprint is missed. The similarity of the
shingles, with their multiplicity, then decides exactly.

A window can only reach the similarity if enough of its shingles belong to
the benchmark, so windows without them are never fingerprinted.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.texts import RollingWords, per_text, plain_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS, BLOCK_RADIUS = 8, 2
# More than this many differing bits put more than two into every block.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
PIECE = 2048  # windows fingerprinted together, which bounds the memory for a long text


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def _fingerprints(ones: np.ndarray, total: int) -> np.ndarray:
    """SimHash of groups of shingles, given how many have each bit set."""
    return np.packbits(ones * 2 > total, axis=1)


class ItemIndex:
    """The items of one length: their shingles and the multi-index over them."""

    def __init__(self, ids: list, shingles: list[np.ndarray]):
        self.ids, self.size = ids, len(shingles[0])
        self.counts = [Counter(s.tolist()) for s in shingles]
        self.prints = np.concatenate([_fingerprints(_bits(s).sum(axis=0, dtype=np.int64)[None], len(s)) for s in shingles])

    @cached_property
    def near(self) -> np.ndarray:
        """near[block][value][item]: the item's block is within BLOCK_RADIUS of value."""
        values = np.arange(256, dtype=np.uint8)
        return np.bitwise_count(self.prints.T[:, None, :] ^ values[None, :, None]) <= BLOCK_RADIUS

    def near_windows(self, hashes: np.ndarray, starts: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
        """(start, item) of the windows of n shingles, at ``starts``, that are candidates."""
        while len(starts):
            piece, first = starts[: np.searchsorted(starts, starts[0] + PIECE)], starts[0]
            ones = np.cumsum(_bits(hashes[first : piece[-1] + n]), axis=0, dtype=np.int64)
            ones, at = np.concatenate([np.zeros((1, 64), np.int64), ones]), piece - first
            windows, items = self.candidates(_fingerprints(ones[at + n] - ones[at], n))
            yield from zip(piece[windows].tolist(), items.tolist())
            starts = starts[len(piece) :]

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs whose fingerprints differ in at most RADIUS bits."""
        hit = np.zeros((len(prints), len(self.ids)), bool)
        for block in range(BLOCKS):
            hit |= self.near[block][prints[:, block]]
        window, item = np.nonzero(hit)
        close = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1) <= RADIUS
        return window[close], item[close]


class Benchmark:
    """A bounded set of benchmark items, searched in one text at a time."""

    def __init__(self, items: list[tuple], shingle: int, similarity: float):
        self.shingle, self.similarity = shingle, similarity
        by_shape = defaultdict(lambda: ([], []))
        for item_id, text in items:
            words = plain_words(text)
            if words:
                k = min(shingle, len(words))  # a short item is one shingle, all its words
                hashes = RollingWords(words).runs(k)
                for part, value in zip(by_shape[k, len(hashes)], (item_id, hashes)):
                    part.append(value)
        self.indexes = {shape: ItemIndex(*members) for shape, members in by_shape.items()}
        self.known = {
            k: np.array(sorted({h for (kk, _), i in self.indexes.items() if kk == k for c in i.counts for h in c}), np.uint64)
            for k in {k for k, _ in self.indexes}
        }

    def find(self, text: str | None) -> list[tuple]:
        """(item_id, first word, number of words, similarity) of every place."""
        rolling, found = RollingWords(plain_words(text)), defaultdict(list)
        for k, known in self.known.items():
            hashes = rolling.runs(k)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            shared = np.append(0, np.cumsum(known[at] == hashes))
            if not shared[-1]:
                continue
            for (kk, size), index in self.indexes.items():
                if kk != k:
                    continue
                n = min(size, len(hashes))  # a text shorter than the item is one window
                starts = np.flatnonzero(shared[n:] - shared[:-n] >= self.similarity * size - 1e-9)
                for start, i in index.near_windows(hashes, starts, n):
                    here = Counter(hashes[start : start + n].tolist())
                    both = (here & index.counts[i]).total()
                    likeness = both / (n + size - both)
                    if likeness >= self.similarity - 1e-9:
                        found[index.ids[i]].append((-likeness, start, n + k - 1))
        places = []
        for item_id, windows in found.items():
            taken: list[tuple] = []
            for likeness, first, n in sorted(windows):  # the best of overlapping windows
                if all(first >= b or first + n <= a for a, b in taken):
                    taken.append((first, first + n))
                    places.append((item_id, first, n, -likeness))
        return places


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8, items_at_once: int = 20_000
) -> DataFrame:
    """doc_id, item_id, first_word, n_words and similarity of every place where
    a document holds a benchmark item (item_id, text).

    Words are compared without case and punctuation. Items are searched in
    sets of about ``items_at_once``, one pass over the documents each, so that
    no task holds more. Items without words match nothing; an item shorter
    than a shingle matches where all its words stand in a row. Null and empty
    texts hold no item; repeated rows are reported once each.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    parts = max(1, -(-items.count() // items_at_once))
    item = benchmark.schema["item_id"].dataType.simpleString()
    fields = f"places array<struct<item_id:{item},first_word:bigint,n_words:bigint,similarity:double>>"
    names, found = ("item_id", "first_word", "n_words", "similarity"), None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()  # about items_at_once
        searched = Benchmark([tuple(r) for r in rows], shingle, similarity)

        def search(text: str | None, searched=searched) -> tuple:
            return ([dict(zip(names, place)) for place in searched.find(text)],)

        places = per_text(documents, search, fields).select("doc_id", F.inline("places"))
        found = places if found is None else found.union(places)
    return found
