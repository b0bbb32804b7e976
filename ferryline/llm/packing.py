"""Packing of tokenised documents into training sequences of one length.

Each document is tokenised once and closed with an end id.  What is longer than
a sequence is cut into whole sequences; the remainders are packed by first-fit
decreasing.  Packing runs independently in randomly drawn groups of pieces, so
its work spreads over any number of tasks, while each group still holds enough
different lengths to leave hardly any room unused.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.storage import settled
from ferryline.llm.words import slices, split_words

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Letters that keep one form under NFC and have one lower-case letter, then punctuation that is never part of a word.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:|]*)")


class WordTokenizer:
    """Ids of words by a tokenizer that drops white space and lower-cases, each different word encoded once.

    Such a tokenizer treats every word by itself, so the ids of a text are those
    of its words in a row.  Letters and the punctuation behind them are encoded
    apart, as the tokenizer itself splits them.
    """

    def __init__(self, path: str, most: int = 2_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.most = most
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: spell(chr(c))[0][0] for c in (*range(33, 127), *range(0xDF, 0x100))}
        self.reset()

    def reset(self) -> None:
        self.known: dict[str, list[int]] = {"": []}
        self.key, self.size, self.at = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def part(self, text: str) -> list[int]:
        ids = self.known.get(text)
        if ids is None:
            ids = self.known[text] = [t.id for t in self.tokenizer.model.tokenize(text.translate(self.letters))]
        return ids

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word."""
        out: list = [None] * len(words)
        other = []
        for i, word in enumerate(words):
            if m := PLAIN.fullmatch(word):
                out[i] = self.part(m[1].lower()) + self.part(m[2])
            else:
                other.append(i)
        for i, found in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False), strict=True):
            out[i] = found.ids
        return out

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text begins (with one end mark)."""
        words = split_words(texts)
        keys, one, which = np.unique(words.key, return_index=True, return_inverse=True)
        if len(self.key) + len(keys) > self.most:
            self.reset()
        at = np.searchsorted(self.key, keys)
        new = np.flatnonzero(np.append(self.key, np.uint64(0))[at] != keys) if len(self.key) else np.arange(len(keys))
        if len(new):
            raw = words.data.tobytes()
            found = self.encode([raw[a:b].decode() for a, b in zip(words.start[one[new]].tolist(), words.end[one[new]].tolist(), strict=True)])
            size = np.fromiter(map(len, found), np.int64, len(found))
            begin = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))])
            self.key, self.size, self.at = (np.insert(old, at[new], add) for old, add in ((self.key, keys[new]), (self.size, size), (self.at, begin)))
            at = np.searchsorted(self.key, keys)
        size, begin = self.size[at][which], self.at[at][which]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)], ends[words.first]


_loaded: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` ids.

    A null or empty text is its end id alone.  Repeated rows are packed as often
    as they occur.  Columns other than ``doc_id`` and ``text`` aren't read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _loaded.get(tokenizer) or _loaded.setdefault(tokenizer, WordTokenizer(tokenizer))
        for part in slices(batches, size=1 << 21):
            ids, at = encode(part.column("text"))
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start : start + capacity]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def first_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item by first-fit decreasing; a tournament tree over the bins' free room finds the first that fits."""
    bins = np.empty(len(lengths), np.int64)
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item] = node - leaves
        free[node] -= need
        while node > 1:
            node //= 2
            best = max(free[2 * node], free[2 * node + 1])
            if free[node] == best:
                break
            free[node] = best
    return bins


def pack(pieces: DataFrame, capacity: int = 4096, group_size: int = 8192) -> DataFrame:
    """Place each piece in a sequence: adds ``sequence_id``, ``offset`` and ``padded_length``.

    ``group_size`` is the mean number of pieces that are packed together.  A
    sequence is padded to ``capacity`` unless its length is a power of two.
    """
    pieces = settled(pieces)  # groups are drawn by row number, which must not change when a task runs again
    groups = max(1, -(-pieces.count() // group_size))
    drawn = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        length = table.column("length").to_numpy()
        bins = first_fit(length, capacity)
        order = np.argsort(bins, kind="stable")
        bins, length = bins[order], length[order]
        before = np.cumsum(length) - length
        first = np.searchsorted(bins, bins)
        used = np.bincount(bins, length).astype(np.int64)[bins]
        padded = np.where(used & (used - 1), capacity, used)
        out = table.drop_columns(["pack_group"]).take(pa.array(order))
        for name, x in (("sequence_id", (key[0].as_py() << 32) + bins), ("offset", before - before[first]), ("padded_length", padded)):
            out = out.append_column(name, pa.array(x, pa.int64()))
        return out

    return drawn.groupBy("pack_group").applyInArrow(fill, f"{PIECES}, sequence_id long, offset long, padded_length long")
