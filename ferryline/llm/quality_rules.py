"""Quality rules on whole texts: too short, or too much of the text repeats.

Repetition is read off a suffix array over words.  Two neighbours in the array
share their longest common prefix, so the larger of a word's two neighbouring
prefixes is the longest repeat that starts there.  The union of these spans is
the part of the text that repeated substrings cover.  Short phrases recur in any
long text, so for them only repeats within a stretch of fixed length count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ferryline.llm.words import NEWLINE, WHITE, Words, mix, slices, split_words, sums

#: Words within which short phrases count as repeated.
STRETCH = 1000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "covered_words long, longest_repeat long, base_failed boolean, kept boolean")


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, the length in words of the longest run from there that occurs elsewhere in the same text.

    Prefix doubling sorts the suffixes of all texts at once; words of different
    texts never compare equal.  Only suffixes that still tie are sorted again.
    """
    n, left = len(words.key), words.left()
    if not n:
        return np.empty(0, np.int64)
    symbol = mix(words.key ^ mix(words.text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(symbol)
    new = np.append(True, symbol[order][1:] != symbol[order][:-1])
    rank = np.empty(n, np.int32 if n < 1 << 31 else np.int64)  # one array is kept for each doubling
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, width = [rank], 1
    tied = order[~(new & np.append(new[1:], True))]
    while len(tied):
        after = np.zeros(len(tied), np.int64)
        more = left[tied] > width
        after[more] = rank[tied[more] + width] + 1
        by = np.lexsort((after, rank[tied]))
        tied, after, group = tied[by], after[by], rank[tied[by]]
        new_group = np.append(True, group[1:] != group[:-1])
        new = new_group | np.append(True, after[1:] != after[:-1])
        at = np.arange(len(tied))
        rank = rank.copy()
        rank[tied] = group + (at[new][np.cumsum(new) - 1] - at[new_group][np.cumsum(new_group) - 1])
        levels.append(rank)
        width *= 2
        tied = tied[~(new & np.append(new[1:], True))]
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][a] == levels[0][b])
    for level in range(len(levels) - 1, -1, -1):
        x, y = a[live] + common[live], b[live] + common[live]
        fits = np.flatnonzero((common[live] < left[a[live]]) & (common[live] < left[b[live]]))
        common[live[fits[levels[level][x[fits]] == levels[level][y[fits]]]]] += 1 << level
    out = np.zeros(n, np.int64)
    out[a] = common
    out[b] = np.maximum(out[b], common)
    return out


def covered(longest: np.ndarray, least: int, width: int | None = None) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words, or in a repeated window of ``width`` words."""
    at = np.flatnonzero(longest >= least)
    size = longest[at] if width is None else width
    change = np.bincount(at, minlength=len(longest) + 1) - np.bincount(at + size, minlength=len(longest) + 1)
    return np.cumsum(change[:-1]) > 0


def stretches(words: Words) -> Words:
    """The same words with every text cut into stretches of ``STRETCH`` words; the last one may be shorter."""
    many = -(-words.counts // STRETCH)
    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    return replace(words, first=np.append(np.repeat(words.first[:-1], many) + STRETCH * step, len(words.key)))


def text_statistics(texts: pa.Array, least: int = 3) -> dict[str, np.ndarray]:
    """Counts for every text: words, their characters, symbols, repeated lines and repeated words."""
    words = split_words(texts)
    data, at, first = words.data, words.text_at, words.first
    letters = ~WHITE[data]
    lines = split_words(texts, breaks=NEWLINE)
    worded = np.flatnonzero(sums(letters, np.append(lines.start, len(data)))) if len(lines.key) else np.empty(0, np.int64)
    distinct = np.unique(mix(lines.key[worded] ^ mix(lines.text[worded].astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    line_count = np.bincount(lines.text[worded], minlength=len(texts))
    longest = longest_repeats(words)
    nearby = longest_repeats(stretches(words)) if words.counts.max(initial=0) > STRETCH else longest
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, words.text, longest)
    return {
        "n_words": words.counts,
        "word_chars": sums(letters & ((data & 0xC0) != 0x80), at),
        "n_symbols": sums(SYMBOLS[data], at),
        "n_dup_lines": line_count - np.bincount(lines.text[worded][distinct], minlength=len(texts)),
        "n_repeat_words": sums(covered(longest, 8, 8), first),
        "covered_words": sums(covered(nearby, least), first),
        "longest_repeat": most,
    }


def verdict(found: dict[str, np.ndarray], max_covered: float = 0.5, max_repeat: float = 0.4) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail at first, and which are kept in the end; see :func:`apply_rules`."""
    n = found["n_words"]
    failed = (n < 20) | (100 * found["n_repeat_words"] > 30 * n)
    return failed, ~failed & (found["covered_words"] <= max_covered * n) & (found["longest_repeat"] <= max_repeat * n)


def apply_rules(docs: DataFrame, max_covered: float = 0.5, max_repeat: float = 0.4) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``); returns its statistics, ``base_failed`` and ``kept``.

    A text fails at first if it has under 20 words, or if over 30 % of them lie
    in 8-word windows that occur twice.  Of the rest, a text is rejected when
    repeats of three words or more cover over ``max_covered`` of its words, or
    when its longest repeat is over ``max_repeat`` of them.  The covered words
    are those repeated within the same ``STRETCH`` words of the text, as in the
    whole of a long text most phrases of clean prose occur twice.  Null and empty
    texts have no words and fail.  Repeated rows are judged one by one.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = text_statistics(part.column("text"))
            columns = [part.column("doc_id").cast(pa.int64()), *(pa.array(x, pa.int64()) for x in found.values())]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, verdict(found, max_covered, max_repeat))], names=["doc_id", *found, "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(judge, STATISTICS)


def keep_good(docs: DataFrame, max_covered: float = 0.5, max_repeat: float = 0.4) -> DataFrame:
    """The rows of ``docs`` that :func:`apply_rules` keeps, with all their columns."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(verdict(text_statistics(part.column("text")), max_covered, max_repeat)[1]))

    return docs.mapInArrow(choose, docs.schema)
