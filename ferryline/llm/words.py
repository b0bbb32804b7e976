"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of characters other than space and ``\\t\\n\\v\\f\\r``.  Those
separators are single bytes in UTF-8, so words can be found and hashed on the
raw bytes without decoding a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NEWLINE = np.arange(256) == 10
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Bytes of text that are worked on together; a longer single text is taken whole.
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers that spreads every input bit over the result."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_factors = np.empty(0, dtype=np.uint64)


def factors(n: int) -> np.ndarray:
    """One odd 64-bit multiplier for each position below ``n``, the same in every process."""
    global _factors
    if len(_factors) < n:
        size = max(1024, 2 * n)
        _factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _factors


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and the first word of each text (with one end mark)."""

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.key))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, at, data = texts.buffers()
    at = np.frombuffer(at, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return data, at - at[0]


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = WHITE) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z, ``breaks`` says which bytes separate."""
    data, at = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~breaks[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = end - start
    if len(start):
        byte_at = np.flatnonzero(inside)
        step = byte_at - np.repeat(start, size)
        parts = (data[byte_at].astype(np.uint64) + np.uint64(1)) * factors(int(size.max()))[step]
        key = mix(np.add.reduceat(parts, np.cumsum(size) - size) + size.astype(np.uint64))
    else:
        key = np.empty(0, np.uint64)
    return Words(data, at, start, end, key, np.searchsorted(start, at))


def runs(key: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` items from each position on; the last ``n - 1`` positions have none."""
    done, out, power, have = 0, None, key, 1
    while True:
        if n & have:
            part = power[done:]
            out = part if out is None else mix(out[: len(part)] * np.uint64(0x9E3779B97F4A7C15) + part)
            done += have
        have *= 2
        if have > n:
            return out[: max(0, len(key) - n + 1)]
        power = mix(power[: -(have // 2)] * np.uint64(0xD6E8FEB86659FD93) + power[have // 2 :]) if len(power) > have // 2 else power[:0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            to = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
            yield batch.slice(row, to - row)
            row = to


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbours of ``at``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[at[1:]] - total[at[:-1]]


def word_texts(words: Words, at: np.ndarray, glue: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the given words one after another, and where each begins (with one end mark).

    Words marked in ``glue`` are followed by a space.
    """
    size = (words.end - words.start)[at] + (0 if glue is None else glue)
    bounds = np.concatenate([[0], np.cumsum(size)])
    data = words.data[np.repeat(words.start[at] - bounds[:-1], size) + np.arange(bounds[-1])]
    if glue is not None:
        data[bounds[1:][glue] - 1] = ord(" ")
    return data, bounds


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow strings from UTF-8 bytes and the bounds of each string."""
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def joined(words: Words, stays: np.ndarray) -> pa.Array:
    """Each text's marked words, joined by one space."""
    at = np.flatnonzero(stays)
    text = words.text[at]
    data, bounds = word_texts(words, at, np.append(text[1:] == text[:-1], False)[: len(at)])
    return strings(data, bounds[np.searchsorted(at, words.first)])
