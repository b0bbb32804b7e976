"""Runs of words that repeat with a fixed period, found by block convolution.

For periods between half of a power of two and that power, a text is cut into
overlapping blocks of the power's length.  The sum of squared differences
between a block and each later place is a correlation, which a number-theoretic
transform gives for all distances at once in whole numbers.  Where it is zero,
the block occurs again, and its distance is a candidate period.  Candidates are
compared word by word and extended both ways as far as the period holds.

A block can only occur again within a distance if each of its words does, so
blocks with a word that stays away longer are never transformed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.words import Words, joined, slices, split_words

#: A prime with roots of unity for every power of two up to 2**27, and a generator of its units.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
P = np.uint64(PRIME)
#: Numbers that are transformed together; a longer single block is taken whole.
BATCH = 1 << 19
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _powers(root: int, n: int) -> np.ndarray:
    """``root`` to the powers 0 to ``n - 1``, modulo the prime."""
    out = np.ones(max(1, n), np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(root, have, PRIME)) % P
        have += more
    return out


def _below(x: np.ndarray) -> np.ndarray:
    """Numbers under twice the prime, reduced below it; an unsigned difference wraps to a larger number."""
    return np.minimum(x, x - P)


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, whose length is a power of two; the result is in bit-reversed order."""
    n = rows.shape[1]
    half = n // 2
    while half:
        x = rows.reshape(len(rows), -1, 2, half)
        a, b = x[:, :, 0], x[:, :, 1]
        turn = _powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half)
        rows = np.stack([_below(a + b), _below(a + (P - b)) * turn % P], axis=2).reshape(len(rows), n)
        half //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """Inverse of :func:`transform`."""
    n = rows.shape[1]
    half = 1
    while half < n:
        x = rows.reshape(len(rows), -1, 2, half)
        turn = _powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half)
        a, b = x[:, :, 0], x[:, :, 1] * turn % P
        rows = np.stack([_below(a + b), _below(a + (P - b))], axis=2).reshape(len(rows), n)
        half *= 2
    return rows * np.uint64(pow(n, -1, PRIME)) % P


def squared_differences(symbols: np.ndarray, at: np.ndarray, size: int, least: int) -> np.ndarray:
    """Sum of squared differences, modulo the prime, between the block at each place and those ``least`` to ``size`` later.

    ``symbols`` are below the prime and go on for ``2 * size`` places after each block.
    """
    many = size - least + 1
    block = symbols[at[:, None] + np.arange(size)]
    ahead = symbols[at[:, None] + np.arange(least, 2 * size)]
    mirrored, padded = np.zeros((2, len(at), 2 * size), np.uint64)
    mirrored[:, -np.arange(size)] = block
    padded[:, : ahead.shape[1]] = ahead
    product = restore(transform(mirrored) * transform(padded) % P)[:, :many]
    squares = np.concatenate([np.zeros((len(at), 1), np.uint64), np.cumsum(ahead * ahead % P, axis=1)], axis=1)
    own = (block * block % P).sum(axis=1, keepdims=True)
    return (own + squares[:, size : size + many] - squares[:, :many] + np.uint64(2) * (P - product)) % P


def seeds(key: np.ndarray, symbols: np.ndarray, at: np.ndarray, last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again ``size // 2 + 1`` to ``size`` words later and before ``last``, with the shortest distance.

    In a run whose period lies in that range, the shortest distance is the period.
    """
    least = size // 2 + 1
    again = np.zeros(len(at), np.int64)
    for some in np.array_split(np.arange(len(at)), -(-2 * size * len(at) // BATCH)) if len(at) else []:
        zero = squared_differences(symbols, at[some], size, least) == 0
        zero &= at[some][:, None] + size + np.arange(least, size + 1) <= last[some][:, None]
        open_ = np.flatnonzero(zero.any(axis=1))
        while len(open_):
            step = zero[open_].argmax(axis=1)
            start = at[some][open_][:, None] + np.arange(size)
            same = (key[start] == key[start + least + step[:, None]]).all(axis=1)
            again[some[open_[same]]] = least + step[same]
            zero[open_, step] = False
            open_ = open_[~same]
            open_ = open_[zero[open_].any(axis=1)]
    return at[again > 0], again[again > 0]


def _equal_for(key: np.ndarray, a: int, b: int, room: int) -> int:
    """How many items from ``a`` and from ``b`` on are equal, ``room`` at most."""
    done, step = 0, 16
    while done < room:
        step = min(2 * step, room - done)
        differ = key[a + done : a + done + step] != key[b + done : b + done + step]
        if differ.any():
            return done + int(differ.argmax())
        done += step
    return done


def periodic_runs(words: Words, times: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Maximal runs (start, end, period) among the words of all texts, by start and period.

    A run has at least ``times`` periods (four or more) and ``shortest`` words.
    ``start`` and ``end`` count the words of all texts; no run crosses two texts.
    """
    key, n = words.key, len(words.key)
    if not n:
        return []
    text, end = words.text, np.repeat(words.first[1:], words.counts)
    order = np.lexsort((np.arange(n), key))
    wait = np.full(n, n)
    follows = (key[order[1:]] == key[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    wait[order[:-1][follows]] = (order[1:] - order[:-1])[follows]
    back, found, size = key[::-1], {}, 1
    longest = int(words.counts.max())
    symbols = np.concatenate([key % P, np.zeros(4 * longest + 4, np.uint64)])
    place = np.arange(n) - np.repeat(words.first[:-1], words.counts)
    while times * (size // 2 + 1) <= longest:
        away = np.concatenate([[0], np.cumsum(wait > size)])
        at = np.flatnonzero(place % max(1, size // 2) == 0)
        at = at[at + size + size // 2 + 1 <= end[at]]
        at = at[away[at + size] == away[at]]
        at, period = seeds(key, symbols, at, end[at], size)
        by = np.lexsort((at, period))
        known, until = 0, -1
        for start, q in zip(at[by].tolist(), period[by].tolist(), strict=True):
            if q == known and start + size <= until:
                continue
            first, last = int(words.first[text[start]]), int(end[start])
            a = start - _equal_for(back, n - start, n - start - q, start - first)
            b = start + q + _equal_for(key, start, start + q, last - start - q)
            known, until = q, b - q
            if b - a >= max(shortest, times * q):
                found.setdefault((a, b), q)
        size *= 2
    return sorted((a, b, q) for (a, b), q in found.items())


def collapse_runs(docs: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """Find the periodic runs of every row of ``docs`` (``doc_id``, ``text``) and cut each down to its first period.

    A run is a stretch of consecutive words whose smallest period is ``period``,
    that has at least ``times`` periods and ``shortest`` words, and that no
    neighbouring word extends.  Returns ``doc_id``, ``runs`` (``start``, ``length``
    and ``period`` in words, by start and period) and ``text``: the words that
    stay, joined by one space.  A word goes if it lies in a run after the run's
    first period.  Null and empty texts have no runs and an empty text.  Rows that
    share a ``doc_id`` are read one by one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            runs = np.array(periodic_runs(words, times, shortest), np.int64).reshape(-1, 3)
            start, end, period = runs.T
            gone = np.bincount(start + period, minlength=len(words.key) + 1) - np.bincount(end, minlength=len(words.key) + 1)
            fields = start - words.first[words.text[start]] if len(runs) else start, end - start, period
            found = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first), pa.int32()), pa.StructArray.from_arrays(map(pa.array, fields), ["start", "length", "period"]))
            kept = joined(words, np.cumsum(gone)[: len(words.key)] == 0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), found, kept], names=["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, runs {RUNS}, text string")


def run_digest(docs: DataFrame) -> DataFrame:
    """For each document: how many periodic runs it has, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("often"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.often")).alias("period"), F.expr("1000 * longest.length div -longest.often").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
