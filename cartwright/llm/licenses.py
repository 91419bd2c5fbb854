"""Find short licence notices in texts, also when a few characters differ.

A notice of length n with at most e edits, cut into e + 1 pieces, keeps at
least one piece intact (pigeonhole principle). One multi-pattern pass finds
those exact pieces; only around them does a bounded-error regular expression
check the edits and report the span.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import ahocorasick
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cartwright.llm.texts import per_text, plain_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Phrases that count wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Longer notices, searched with edits: normalized words and their label.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}


def allowed_edits(notice: str) -> int:
    """One edit for every twelve characters."""
    return len(notice) // 12


# Built once in each task. functools.cache would tie workers to an installed package.
_BUILT: dict = {}


def _seeds() -> ahocorasick.Automaton:
    """Every exact piece of every notice, with where it stands in the notice."""
    if "seeds" in _BUILT:
        return _BUILT["seeds"]
    places = defaultdict(list)
    for notice in NOTICES:
        parts = allowed_edits(notice) + 1
        cuts = [round(i * len(notice) / parts) for i in range(parts + 1)]
        for a, b in zip(cuts, cuts[1:]):
            places[notice[a:b]].append((notice, a, b))
    found = ahocorasick.Automaton()
    for piece, where in places.items():
        found.add_word(piece, where)
    found.make_automaton()
    _BUILT["seeds"] = found
    return found


def _bounded(notice: str) -> regex.Pattern:
    # The library itself keeps compiled patterns. (?e) improves the next match;
    # (?b) would jump to the best one and pass over those before it.
    return regex.compile(rf"(?e)\b(?:{regex.escape(notice, literal_spaces=True)}){{e<={allowed_edits(notice)}}}\b")


def _windows(text: str) -> dict[str, list[list[int]]]:
    """Ranges of ``text`` that hold an exact piece of a notice, merged."""
    found = defaultdict(list)
    for end, where in _seeds().iter(text):
        for notice, a, b in where:
            slack = allowed_edits(notice) + 1
            low, high = max(0, end + 1 - b - slack), end + 1 - b + len(notice) + slack
            ranges = found[notice]
            if ranges and low <= ranges[-1][1]:
                ranges[-1][1] = max(high, ranges[-1][1])
            else:
                ranges.append([low, high])
    return found


def find_notices(text: str) -> list[tuple[str, int, int, int, str]]:
    """(label, first word, last word, edits, matched words) of each notice in
    a text of normalized words joined by single spaces."""
    out = []
    for notice, ranges in _windows(text).items():
        for low, high in ranges:
            for m in _bounded(notice).finditer(text[low:high]):
                words = m.group().strip()
                start = low + m.start() + len(m.group()) - len(m.group().lstrip())
                first = text.count(" ", 0, start)
                out.append((NOTICES[notice], first, first + words.count(" "), sum(m.fuzzy_counts), words))
    return sorted(set(out), key=lambda s: (s[1], s[2], s[0]))


def find_phrases(text: str) -> list[tuple[str, int]]:
    """(label, first word) of each exact phrase in the same kind of text."""
    padded, out = f" {text} ", []
    for phrase, label in PHRASES.items():
        at, word, seen = padded.find(f" {phrase} "), 0, 0
        while at >= 0:
            word, seen = word + padded.count(" ", seen, at), at
            out.append((label, word))
            at = padded.find(f" {phrase} ", at + 1)
    return sorted(out, key=lambda p: p[1])


def _scan(text: str | None) -> tuple:
    words = plain_words(text)
    joined = b" ".join(words).decode("utf-8", "replace")
    phrases = [{"label": label, "first_word": word} for label, word in find_phrases(joined)]
    fields = ("label", "first_word", "last_word", "edits", "matched")
    return len(words), phrases, [dict(zip(fields, span)) for span in find_notices(joined)]


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Exact phrases and near-exact notices of every document.

    Returns doc_id, n_words, phrases (label, first_word) and notices (label,
    first_word, last_word, edits, matched words), words counted from 0. One
    row per input row; a null or empty text has no words and empty lists.
    """
    return per_text(
        documents,
        _scan,
        "n_words bigint, phrases array<struct<label:string,first_word:bigint>>, notices array<struct<"
        "label:string,first_word:bigint,last_word:bigint,edits:int,matched:string>>",
    )
