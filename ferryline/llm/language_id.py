"""Language of a text by pieces of words, over every way to cut the words into pieces.

Each language has a probability for every piece of a fixed vocabulary.  A word's
probability is the sum over all its segmentations, which a forward pass over the
word gives.  The piece probabilities come from labelled texts by expectation
maximisation: forward and backward passes share each word out over its pieces.

Words are runs of letters, with a space before the first piece.  Texts share
most words, so each distinct word of a stretch of texts is segmented once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.storage import settled
from ferryline.llm.words import Words, slices, split_words, strings, sums, text_bytes, word_texts

BYTE = np.arange(256)
BREAKS = ~(((BYTE >= 65) & (BYTE <= 90)) | ((BYTE >= 97) & (BYTE <= 122)) | (BYTE >= 128))
#: Longer words are read in parts of this many bytes.
PART = 32
#: Texts (in bytes) and distinct words that are worked on together.
SLICE, WORDS = 1 << 22, 1 << 14
#: Share of each language's probability that is spread evenly over all pieces.
EVEN = 1e-3
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(model_file: str) -> list[bytes]:
    """Pieces of a SentencePiece model as bytes, A-Z in lower case, and every single byte.

    A leading space marks the start of a word; pieces with spaces elsewhere, or
    longer than a part of a word, can't occur and are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = {model.id_to_piece(i).replace("▁", " ").encode().lower() for i in plain}
    return sorted({p for p in pieces if 0 < len(p) <= PART and b" " not in p[1:]} | {bytes([b]) for b in range(256)})


@dataclass
class Pieces:
    """Places of the vocabulary's pieces in words: word, first and last byte, and piece number, by last byte and word."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    size: np.ndarray


class Vocabulary:
    """Finds pieces in many words at once."""

    def __init__(self, pieces: list[bytes]):
        self.count = len(pieces)
        self.tables = {}
        for size in sorted({len(p) for p in pieces}):
            number = np.array([i for i, p in enumerate(pieces) if len(p) == size])
            key = self.keys(np.frombuffer(b"".join(pieces[i] for i in number), np.uint8), np.arange(len(number)) * size, size)
            order = np.argsort(key)
            maybe = np.zeros(1 << 16, bool)
            maybe[key >> np.uint64(48)] = True
            self.tables[size] = key[order], number[order], maybe

    @staticmethod
    def keys(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each place on."""
        out = np.zeros(len(at), np.uint64)
        for i in range(size):
            out = (out + data[at + i].astype(np.uint64) + np.uint64(1)) * FACTOR
        return out ^ (out >> np.uint64(29))

    def find(self, data: np.ndarray, bounds: np.ndarray) -> Pieces:
        """All places of all pieces in the words that lie between the ``bounds`` in ``data``."""
        size = np.diff(bounds)
        word = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(data)) - bounds[word]
        left = size[word] - place
        found, live, rolled = [], np.arange(len(data)), np.zeros(len(data), np.uint64)
        for length in range(1, max(self.tables) + 1):
            more = left[live] >= length
            live, rolled = live[more], rolled[more]
            if not len(live):
                break
            rolled = (rolled + data[live + length - 1].astype(np.uint64) + np.uint64(1)) * FACTOR
            if length in self.tables:
                key, number, maybe = self.tables[length]
                own = rolled ^ (rolled >> np.uint64(29))
                some = np.flatnonzero(maybe[own >> np.uint64(48)])
                at = np.minimum(np.searchsorted(key, own[some]), len(key) - 1)
                hit = key[at] == own[some]
                first = live[some[hit]]
                found.append((word[first], place[first], place[first] + length, number[at[hit]]))
        found = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 4
        order = np.lexsort((found[0], found[2]))
        return Pieces(*(x[order] for x in found), size)


def forward(pieces: Pieces, share: np.ndarray) -> np.ndarray:
    """Probability of all ways to segment each word up to each byte; ``share`` has that of each found piece, by language."""
    longest = int(pieces.size.max(initial=0))
    out = np.zeros((share.shape[0], len(pieces.size), longest + 1))
    out[:, :, 0] = 1
    at = np.searchsorted(pieces.end, np.arange(1, longest + 2))
    for end, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True), 1):
        if a < b:
            word = pieces.word[a:b]
            new = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            out[:, word[new], end] = np.add.reduceat(out[:, word, pieces.start[a:b]] * share[:, a:b], new, axis=1)
    return out


def backward(pieces: Pieces, share: np.ndarray) -> np.ndarray:
    """Like :func:`forward`, from each byte to the end of the word."""
    turned = Pieces(pieces.word, pieces.size[pieces.word] - pieces.end, pieces.size[pieces.word] - pieces.start, pieces.piece, pieces.size)
    order = np.lexsort((turned.word, turned.end))
    turned = Pieces(turned.word[order], turned.start[order], turned.end[order], turned.piece[order], turned.size)
    out = forward(turned, share[:, order])
    place = pieces.size[:, None] - np.arange(out.shape[2])
    return np.take_along_axis(out, np.broadcast_to(np.maximum(place, 0), out.shape), axis=2)


def spelled(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with a space before each, cut into parts; also says where each word's first part is (with one end mark)."""
    size = np.diff(bounds) + 1
    out = np.full(int(size.sum()), ord(" "), np.uint8)
    start = np.cumsum(size) - size
    out[np.arange(len(data)) + np.repeat(np.arange(len(size)) + 1, size - 1)] = data
    parts = -(-size // PART)
    first = np.concatenate([[0], np.cumsum(parts)])
    at = np.repeat(start, parts) + PART * (np.arange(first[-1]) - np.repeat(first[:-1], parts))
    return out, np.append(at, len(out)), first


def word_scores(known: Vocabulary, share: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    out = [np.zeros((0, share.shape[0]))]
    for a in range(0, len(bounds) - 1, WORDS):
        b = min(a + WORDS, len(bounds) - 1)
        text, at, first = spelled(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        pieces = known.find(text, at)
        ends = forward(pieces, share[:, pieces.piece])[:, np.arange(len(pieces.size)), pieces.size]
        out.append(np.add.reduceat(np.log(ends), first[:-1], axis=1).T)
    return np.concatenate(out)


def expected_pieces(known: Vocabulary, share: np.ndarray, lang: np.ndarray, times: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the given words of each language, each of which occurs ``times`` often."""
    out = np.zeros(share.shape)
    for a in range(0, len(bounds) - 1, WORDS):
        b = min(a + WORDS, len(bounds) - 1)
        text, at, first = spelled(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        pieces = known.find(text, at)
        own, often = (np.repeat(x[a:b], np.diff(first))[pieces.word] for x in (lang, times))
        p = share[own, pieces.piece][None, :]
        ahead, behind = forward(pieces, p)[0], backward(pieces, p)[0]
        part = ahead[pieces.word, pieces.start] * p[0] * behind[pieces.word, pieces.end] / ahead[pieces.word, pieces.size[pieces.word]]
        out += np.bincount(own * known.count + pieces.piece, part * often, out.size).reshape(out.shape)
    return out


def distinct_words(words: Words, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct word of each owner, and how often it occurs."""
    order = np.lexsort((words.key, owner))
    new = np.flatnonzero(np.append(True, (words.key[order][1:] != words.key[order][:-1]) | (owner[order][1:] != owner[order][:-1]))[: len(order)])
    return order[new], np.diff(np.append(new, len(order)))


def learn(examples: DataFrame, pieces: list[bytes], rounds: int = 3) -> tuple[list[str], np.ndarray]:
    """Languages of ``examples`` (``text``, ``lang``) and the probability of each piece in each of them.

    All words of all examples count.  The driver receives one number for each
    language and piece, so languages must be few enough for that.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=SLICE):
            words = split_words(part.column("text"), lower=True, breaks=BREAKS)
            names = part.column("lang").dictionary_encode()
            owner = names.indices.to_numpy().astype(np.int64)[words.text]
            at, times = distinct_words(words, owner)
            yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(owner[at])), strings(*word_texts(words, at)), pa.array(times, pa.int64())], names=["lang", "word", "times"])

    counted = settled(examples.select("lang", "text").mapInArrow(count, "lang string, word string, times long").groupBy("lang", "word").agg(F.sum("times").alias("times")))
    langs = sorted(r.lang for r in counted.select("lang").distinct().collect())
    known, share = Vocabulary(pieces), np.full((len(langs), len(pieces)), 1 / len(pieces))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(share.shape)
        for part in slices(batches, "word", SLICE):
            lang = np.array([langs.index(x) for x in part.column("lang").to_pylist()], np.int64)
            total += expected_pieces(known, share, lang, part.column("times").to_numpy(), *text_bytes(part.column("word")))
        lang, piece = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(piece, pa.int32()), pa.array(total[lang, piece])], names=["lang", "piece", "expected"])

    for _ in range(rounds if langs else 0):
        rows = counted.mapInArrow(expect, "lang int, piece int, expected double").groupBy("lang", "piece").agg(F.sum("expected").alias("expected")).toArrow()
        new = np.zeros(share.shape)
        new[rows.column("lang").to_numpy(), rows.column("piece").to_numpy()] = rows.column("expected").to_numpy()
        share = (1 - EVEN) * new / new.sum(axis=1, keepdims=True) + EVEN / len(pieces)
    return langs, share


def identify_languages(docs: DataFrame, examples: DataFrame, model_file: str, rounds: int = 3) -> DataFrame:
    """Predict the language of every row of ``docs`` (``doc_id``, ``text``) from ``examples`` (``text``, ``lang``).

    ``model_file`` is a SentencePiece model whose pieces are the vocabulary.
    Returns ``doc_id``, ``lang_pred`` and ``score``, the probability of that language
    if all are equally likely beforehand.  Texts that are null or without a letter
    get ``und`` and 0, and so do all texts if no example has a language and a word.
    Rows that share a ``doc_id`` are judged one by one.
    """
    pieces = vocabulary(model_file)
    langs, share = learn(examples.where("lang IS NOT NULL AND text IS NOT NULL"), pieces, rounds)
    known = Vocabulary(pieces)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=SLICE):
            words = split_words(part.column("text"), lower=True, breaks=BREAKS)
            _, at, same = np.unique(words.key, return_index=True, return_inverse=True)
            scores = word_scores(known, share, *word_texts(words, at))
            total = np.column_stack([sums(column[same], words.first) for column in scores.T])
            best = total.argmax(axis=1)
            certain = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(langs, pa.string()).take(pa.array(best)), pa.array(certain), part.column("lettered")],
                                             names=["doc_id", "lang_pred", "score", "lettered"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered") if langs else F.lit(False).alias("lettered")
    marked = docs.select(F.col("doc_id").cast("long"), "text", lettered)
    if not langs:
        return marked.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    judged = marked.mapInArrow(judge, "doc_id long, lang_pred string, score double, lettered boolean")
    return judged.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
