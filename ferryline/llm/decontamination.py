"""Documents that leak benchmark items, found by latent semantic retrieval.

Documents are cut into overlapping passages, longer ones for longer items, so
that one of them holds a copy whole.  Passages and items become TF-IDF
vectors over the words that tell the items apart, and a randomised singular
value decomposition of all of them gives a latent space.  Passages near an item
there are compared with it word by word: the longest common subsequence says how
much of the item they follow, also when words were changed, added or left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.gather import add_up, sent
from ferryline.llm.words import Words, slices, split_words, sums

#: Words of the shortest passages.  One starts every third of a passage, so any run of two thirds of a passage lies whole in one.
PASSAGE = 96
LEAKS = "doc_id long, item_id long, cosine double, common_words int, item_words int, answer_found boolean"


def passages(words: Words, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every passage of ``size`` words: one each ``stride`` words, until a text is covered."""
    n = words.counts
    many = np.where(n > 0, 1 + np.maximum(0, -(-(n - size) // stride)), 0)
    step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    start = np.repeat(words.first[:-1], many) + stride * step
    return start, np.minimum(start + size, np.repeat(words.first[1:], many))


def term_rows(words: Words, start: np.ndarray, end: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (passage, term) for each of the sorted ``terms`` that occurs in a passage; each pair once."""
    at = np.searchsorted(terms, words.key)
    place = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == words.key)
    low, high = np.searchsorted(place, start), np.searchsorted(place, end)
    size = high - low
    row = np.repeat(np.arange(len(start)), size)
    term = at[place[np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)]]
    return np.divmod(np.unique(row * len(terms) + term), len(terms))


def words_held(words: Words, start: np.ndarray, end: np.ndarray, items: Words, passage: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How many words of a passage its item holds, repeated ones included, for each pair (``passage``, ``item``)."""
    known = np.unique(items.key)
    holds = np.zeros((len(items.first) - 1, len(known)), bool)
    holds[items.text, np.searchsorted(known, items.key)] = True
    code = np.minimum(np.searchsorted(known, words.key), len(known) - 1)
    place = np.flatnonzero(known[code] == words.key)
    code, low, high = code[place], np.searchsorted(place, start), np.searchsorted(place, end)
    out = np.zeros(len(passage), np.int64)
    step = max(1, (1 << 20) // int((high - low).max(initial=1)))
    for a in range(0, len(passage), step):  # so that memory doesn't grow with the number of pairs
        first, size, owner = low[passage[a : a + step]], (high - low)[passage[a : a + step]], item[a : a + step]
        bounds = np.append(0, np.cumsum(size))
        held = holds[np.repeat(owner, size), code[np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], size)]]
        out[a : a + step] = sums(held, bounds)
    return out


def common_subsequence(a: list, b: list) -> int:
    """A bit for each item of ``a`` at which the longest common subsequence with ``b`` grows; their number is its length."""
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        hit = free & where.get(x, 0)
        free = (free + hit | free - hit) & full
    return full & ~free


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.6, answer_share: float = 0.55, near: float = 0.3, block: int = 512) -> DataFrame:
    """Pairs of a document and a benchmark item that it leaks, with how closely it follows the item.

    A passage leaks an item if their longest common subsequence has at least
    ``least_share`` of the item's words, or ``answer_share`` of them and all
    words of its answer in order.  The same share is asked for when each word
    counts by its inverse document frequency, as frequent words follow one
    another in any text.  The answer is the column ``answer`` of
    ``benchmark`` if there is one, else the item's last sentence, if that has
    three words or more.  Items of similar length are searched for together, in
    blocks of ``block``, or of fewer the longer they are, so the size of a
    broadcast doesn't depend on the benchmark.  Null and empty texts
    leak nothing and aren't leaked; rows of ``docs`` that share a ``doc_id``
    count as one document.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("length(trim(text)) > 0").select("item_id", "text", answer.alias("answer")).distinct()
    found, waiting = [], {}
    for item in items.toLocalIterator():
        size = PASSAGE
        while 3 * len(split_words(pa.array([item.text, item.answer], pa.string())).key) > 2 * size:
            size *= 2
        some = waiting.setdefault(size, [])
        some.append(item)
        if len(some) >= block * PASSAGE // size:
            found.append(_search(docs, waiting.pop(size), size, least_share, answer_share, near))
    found += [_search(docs, some, size, least_share, answer_share, near) for size, some in waiting.items()]
    if not found:
        found.append(_search(docs, [], PASSAGE, least_share, answer_share, near))
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id", "item_words")
            .agg(F.max("cosine").alias("cosine"), F.max("common_words").alias("common_words"), F.bool_or("answer_found").alias("answer_found")))


def _search(docs: DataFrame, items: list, size: int, least_share: float, answer_share: float, near: float) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if not items:
        return docs.limit(0).selectExpr("doc_id", "0L item_id", "0D cosine", "0 common_words", "0 item_words", "false answer_found")
    own = split_words(pa.array([item.text for item in items]), lower=True)
    terms = np.unique(own.key)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1)
        for part in slices(batches):
            words = split_words(part.column("text"), lower=True)
            at = np.minimum(np.searchsorted(terms, words.key), len(terms) - 1)
            total[:-1] += np.bincount(at[terms[at] == words.key], minlength=len(terms))
            total[-1] += len(passages(words, PASSAGE, PASSAGE // 3)[0])  # so rarity is the same for items of any length
        yield sent(total)

    counts = add_up(docs.mapInArrow(count, "at long, part binary"), (len(terms) + 1,))
    row, term = term_rows(own, own.first[:-1], own.first[1:], terms)
    rarest = np.lexsort((counts[term], row))
    place = np.arange(len(row)) - np.searchsorted(row, row)
    use = np.unique(term[rarest][(place < 8) | (counts[term[rarest]] <= counts[-1] / 100)])
    terms, weight = terms[use], np.maximum(np.log((counts[-1] + 1) / (counts[use] + 1)), 0) + 1e-3

    def vectors(words: Words, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit TF-IDF vectors as (row, term, value)."""
        row, term = term_rows(words, start, end, terms)
        norm = np.sqrt(np.bincount(row, weight[term] ** 2, minlength=len(start)))
        return row, term, weight[term] / norm[row]

    dense = np.zeros((len(items), len(terms)))
    row, term, value = vectors(own, own.first[:-1], own.first[1:])
    dense[row, term] = value
    rank = min(len(terms), len(items) + 32)
    probe = np.random.default_rng(0).normal(size=(len(terms), rank))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, narrow = np.zeros((len(terms), rank)), probe.astype(np.float32)
        for part in slices(batches):
            words = split_words(part.column("text"), lower=True)
            row, term, value = vectors(words, *passages(words, size, size))  # each word once
            value = value.astype(np.float32)
            if not len(row):
                continue
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            latent = np.add.reduceat(narrow[term] * value[:, None], first)
            back = latent[np.cumsum(np.append(False, row[1:] != row[:-1]))] * value[:, None]
            order = np.argsort(term, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(term[order]) > 0))
            total[term[order][first]] += np.add.reduceat(back[order], first)
        yield sent(total)

    # Items weigh as much as all passages together, so that the space holds a direction for each of them.
    spread = add_up(docs.mapInArrow(project, "at long, part binary"), probe.shape) + max(1, counts[-1]) * dense.T @ (dense @ probe)
    basis, _ = np.linalg.qr(spread)
    core = np.linalg.lstsq(probe.T @ basis, (spread.T @ basis), rcond=None)[0]
    strength, turn = np.linalg.eigh((core + core.T) / 2)
    space = (basis @ turn[:, strength > strength.max() * 1e-9]).astype(np.float32)
    targets = dense.astype(np.float32) @ space
    targets /= np.maximum(np.linalg.norm(targets, axis=1), 1e-9)[:, None]
    rarity = np.maximum(np.log((counts[-1] + 1) / (counts[:-1] + 1)), 0)[np.searchsorted(np.unique(own.key), own.key)] + 1e-3
    worth = [rarity[a:b] for a, b in zip(own.first[:-1], own.first[1:], strict=True)]
    keys = [own.key[a:b].tolist() for a, b in zip(own.first[:-1], own.first[1:], strict=True)]
    known = [frozenset(x) for x in keys]
    answers = []
    for item in items:
        text = item.answer or re.split(r"(?<=[.?!])\s+", item.text.strip())[-1]
        words = split_words(pa.array([text]), lower=True).key.tolist()
        answers.append(words if item.answer or len(words) > 2 else [])
    ids = [item.item_id for item in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"), lower=True)
            start, end = passages(words, size, size // 3)
            row, term, value = vectors(words, start, end)
            if not len(row):
                continue
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            out, close = [], []
            for some in np.array_split(np.arange(len(first)), -(-len(first) // 512)):
                low, high = first[some[0]], first[some[-1] + 1] if some[-1] + 1 < len(first) else len(row)
                latent = np.add.reduceat(space[term[low:high]] * value[low:high, None].astype(np.float32), first[some] - low)
                latent /= np.maximum(np.linalg.norm(latent, axis=1), 1e-9)[:, None]
                cosine = latent @ targets.T
                i, item = np.nonzero(cosine >= near)
                close.append((row[first[some[i]]], item, cosine[i, item]))
            at, item, cosine = (np.concatenate(x) for x in zip(*close, strict=True))
            enough = words_held(words, start, end, own, at, item) / own.counts[item] >= answer_share  # no subsequence is longer
            for at, item, cosine in zip(at[enough].tolist(), item[enough].tolist(), cosine[enough].tolist(), strict=True):
                passage = words.key[start[at] : end[at]].tolist()
                grows, answer = common_subsequence(keys[item], [x for x in passage if x in known[item]]), answers[item]
                common = grows.bit_count()
                share = min(common / len(keys[item]), sum(x for j, x in enumerate(worth[item]) if grows >> j & 1) / worth[item].sum())
                if share >= answer_share:
                    whole = bool(answer) and common_subsequence(answer, passage).bit_count() == len(answer)
                    if whole or share >= least_share:
                        out.append((int(np.searchsorted(words.first, start[at], side="right")) - 1, ids[item], cosine, common, len(keys[item]), whole))
            if out:
                text, item, cosine, common, length, whole = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), pa.array(item, pa.int64()), pa.array(cosine), pa.array(common, pa.int32()), pa.array(length, pa.int32()), pa.array(whole)],
                                                 names=["doc_id", "item_id", "cosine", "common_words", "item_words", "answer_found"])

    return docs.mapInArrow(search, LEAKS)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`benchmark_leaks` finds, all columns as they were."""
    leaking = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, docs["doc_id"] == leaking["_leaking"], "left_anti")
