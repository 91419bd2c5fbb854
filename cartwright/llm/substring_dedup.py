"""Remove passages that an earlier document already holds.

As in relative Lempel-Ziv compression, a document is read as factors that
earlier documents hold and words that are new. A factor here is a run of
windows of ``window`` words, each of which starts in some earlier document; the
windows may come from different ones. Windows across the end of a factor are
looked up like all others, so a passage that only a third document holds there
is found as well. Factors that overlap or touch make one duplicate span.

Documents are dealt into blocks by ascending doc_id. Every block indexes its
windows of ``window`` consecutive words by hash; tasks that each own a range of
hashes tell every block which of its windows an earlier block holds. Only
sorted hashes and one bit per answer travel, and a passage counts once per
block, however many documents repeat it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cartwright.llm.texts import RollingWords, block_number, spaced_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1024  # documents in a block
RANGES_PER_BLOCK = 1 / 8  # ranges of hashes, relative to the number of blocks


def _windows(block: pa.Table, window: int) -> tuple[list[list[bytes]], list[np.ndarray]]:
    words = [spaced_words(text) for text in block["text"].to_pylist()]
    return words, [RollingWords(w).runs(window) for w in words]


def _pack(sorted_hashes: np.ndarray) -> bytes:
    """Differences of sorted numbers, by byte position: long runs of zeros
    that Spark's shuffle compression removes."""
    gaps = np.diff(sorted_hashes, prepend=np.uint64(0))
    return gaps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(gaps, dtype=np.uint64)


def _cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of hashes begins in a sorted array, and its end."""
    edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def _index_block(window: int, ranges: int):
    def index(block: pa.Table) -> pa.Table:
        hashes = np.unique(np.concatenate(_windows(block, window)[1]))
        cuts = _cuts(hashes, ranges)
        held = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * len(held), pa.int64()),
            "range": pa.array(held, pa.int64()),
            "hashes": pa.array([_pack(hashes[cuts[r] : cuts[r + 1]]) for r in held], pa.binary()),
        })

    return index


def _find_earlier(messages: pa.Table) -> pa.Table:
    """For one range of hashes: which of each block's an earlier block holds."""
    messages = messages.sort_by("block")
    hashes = [_unpack(m) for m in messages["hashes"].to_pylist()]
    joined = np.concatenate(hashes)
    order = np.argsort(joined, kind="stable")  # equal hashes stay in block order
    repeated = np.zeros(len(joined), bool)
    repeated[order[1:]] = joined[order[1:]] == joined[order[:-1]]
    parts = np.split(repeated, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({
        "block": messages["block"], "range": messages["range"],
        "earlier": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
    })


def duplicate_spans(repeated: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Word ranges covered by repeated windows; ``repeated`` has one flag per window."""
    if not repeated.any():
        return []
    starts = np.flatnonzero(repeated)
    breaks = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + window).tolist()))


def _parse_block(window: int, ranges: int, schema: pa.Schema):
    def parse(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, windows = _windows(block, window)
        ids = block["doc_id"].to_pylist()
        hashes = np.unique(np.concatenate(windows))
        cuts, earlier = _cuts(hashes, ranges), np.zeros(len(hashes), bool)
        for r, bits in zip(answers["range"].to_pylist(), answers["earlier"].to_pylist()):
            n = cuts[r + 1] - cuts[r]
            earlier[cuts[r] : cuts[r + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
        held_by = np.full(len(hashes), -1)  # the position in ``ids`` of the first holder so far
        found: list = [None] * len(ids)
        for i in sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i])):
            at = np.searchsorted(hashes, windows[i])
            if ids[i] is None:
                found[i] = np.zeros(len(at), bool)
                continue
            before = held_by[at]
            same = np.array([j >= 0 and ids[j] == ids[i] for j in before.tolist()], bool) if (before >= 0).any() else False
            found[i] = earlier[at] | ((before >= 0) & ~np.asarray(same))
            held_by[at[before < 0]] = i
        rows = []
        for w, repeated in zip(words, found):
            spans = duplicate_spans(repeated, window)
            edges = [0, *(x for span in spans for x in span), len(w)]
            kept = b" ".join(x for a, b in zip(edges[::2], edges[1::2]) for x in w[a:b]).decode("utf-8", "replace")
            rows.append((len(w), [{"first_word": a, "end_word": b} for a, b in spans], kept))
        columns = [block["doc_id"], *(pa.array([r[i] for r in rows], schema.types[i + 1]) for i in range(3))]
        return pa.table(columns, schema=schema)

    return parse


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Every document without the words that a smaller doc_id already holds.

    Returns doc_id, n_words, spans (first_word, end_word: removed words, end
    excluded) and kept_text (the other words, joined by one space). A word goes
    if some run of ``window`` words that covers it also starts in a document
    with a smaller doc_id. One row per input row. Texts shorter than a window
    stay whole, null texts become empty. Rows that share a doc_id don't remove
    each other; rows without one lose nothing and remove nothing.
    """
    texts = documents.select("doc_id", "text")
    blocks = max(1, -(-texts.count() // BLOCK))
    ranges = max(8, round(blocks * RANGES_PER_BLOCK))
    dealt = texts.withColumn("block", block_number(texts, blocks)).groupBy("block")
    answers = (
        dealt.applyInArrow(_index_block(window, ranges), "block bigint, range bigint, hashes binary")
        .groupBy("range")
        .applyInArrow(_find_earlier, "block bigint, range bigint, earlier binary")
    )
    span = StructType([StructField("first_word", LongType()), StructField("end_word", LongType())])
    schema = StructType([
        documents.schema["doc_id"], StructField("n_words", LongType()),
        StructField("spans", ArrayType(span)), StructField("kept_text", StringType()),
    ])
    parse = _parse_block(window, ranges, to_arrow_schema(schema))
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(parse, schema)
