"""Removal of passages that occur earlier in the corpus, found through fixed blocks as anchors.

Every document is cut into blocks of ten words, and the blocks are indexed.  All
runs of ten words, wherever they start, probe that index.  A passage of twenty
words or more always holds a whole block, so each of its copies is hit.  Around
the hits, windows of twenty words are compared between all documents; their
union is the maximal repeats.

Documents are dealt into groups of some megabytes once, by a hash of ``doc_id``;
every step reads the same shuffle.  A group sends each different run once, so a
passage that most documents share costs one entry per group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.words import Words, mix, runs, sums, split_words

WINDOW, ANCHOR = 20, 10
#: Bits of a short key that tell runs apart.
BARE = np.uint32((1 << 30) - 1)
REPORT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in arrays], pa.binary())


def _parts(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each 64-bit number, out of ``parts`` equal ranges, and 30 bits that tell it from others there."""
    width = ((1 << 64) - 1) // parts
    part = np.minimum(keys // np.uint64(width), np.uint64(parts - 1))
    inside = (keys - part * np.uint64(width)) >> np.uint64(max(0, width.bit_length() - 30))
    return part, np.minimum(inside, np.uint64((1 << 30) - 1))


def _bounds(part: np.ndarray, parts: int) -> list[tuple[int, int]]:
    """Where each part lies among sorted numbers."""
    at = np.searchsorted(part, np.arange(parts + 1).astype(part.dtype)).tolist()
    return list(zip(at[:-1], at[1:], strict=True))


class Group:
    """Documents of one group in order of ``doc_id``, with the hashes of their runs of words."""

    def __init__(self, table: pa.Table):
        keys = pa.table({"doc_id": table.column("doc_id"), "text": table.column("text")})
        self.order = keys.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if len(keys) else keys
        self.doc = self.order.column("doc_id").to_pylist()
        self.text = self.order.column("text").combine_chunks()
        self.words: Words = split_words(self.text)
        self.left = self.words.left()

    def starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``n`` words start, and their hashes."""
        at = np.flatnonzero(self.left >= n)
        return at, runs(self.words.key, n)[at] if len(at) else np.empty(0, np.uint64)

    def probes(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Different runs of anchor length, as parts and short keys.

        The two upper bits of a key say whether a run is a block, and whether it
        occurs twice.  Equal keys of different runs only cost a comparison later.
        """
        at, key = self.starts(ANCHOR)
        block = (at - np.repeat(self.words.first[:-1], self.words.counts)[at]) % ANCHOR == 0
        part, short = _parts(key, parts)
        code = np.sort(part << np.uint64(31) | short << np.uint64(1) | block.astype(np.uint64))
        if not len(code):
            return part, short.astype(np.uint32)
        run = code >> np.uint64(1)
        new = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        block = np.bitwise_or.reduceat(code & np.uint64(1), new)
        twice = (np.diff(np.append(new, len(code))) > 1).astype(np.uint64)
        return run[new] >> np.uint64(30), (run[new] & np.uint64(BARE) | block << np.uint64(30) | twice << np.uint64(31)).astype(np.uint32)

    def windows(self, hits: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows that hold a hit, and their hashes."""
        at, key = self.starts(ANCHOR)
        part, short = _parts(key, parts)
        many = np.zeros(len(self.left) + 2, np.int64)
        many[at + 1] = np.isin(part << np.uint64(30) | short, hits)
        many = np.cumsum(many)
        at, key = self.starts(WINDOW)
        near = many[at + WINDOW - ANCHOR + 1] > many[at]
        return at[near], key[near]


def repeated_blocks(own: list[np.ndarray]) -> list[np.ndarray]:
    """Of each group's short keys, without their flags, those that occur twice and are a block somewhere.

    All groups are judged in one sort, so the work grows with the keys, not with the groups times the keys.
    """
    keys = np.concatenate(own)
    bare = keys & BARE
    order = np.argsort(bare)
    ranked = bare[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    first = np.flatnonzero(new)
    flags = np.bitwise_or.reduceat(keys[order], first) if len(first) else keys
    twice = (np.diff(np.append(first, len(keys))) > 1) | (flags >> 31 > 0)
    hit = np.empty(len(keys), bool)
    hit[order] = (twice & (flags >> 30 & 1 > 0))[np.cumsum(new) - 1]
    ends = np.cumsum([len(x) for x in own])
    return [bare[b - len(x) : b][hit[b - len(x) : b]] for x, b in zip(own, ends.tolist(), strict=True)]


def repeated_passages(docs: DataFrame, group_bytes: int = 4 << 20) -> DataFrame:
    """What is left of every row of ``docs`` (``doc_id``, ``text``) without passages that occur earlier.

    A word goes if it lies in a window of 20 words of its text that also starts
    earlier: in a document with a smaller ``doc_id``, or further up in the same
    one.  Windows are judged on the texts as given.  Rows that share a ``doc_id``
    are read one after another, in order of their text.  Rows without ``doc_id``
    come last, each dealt by its text.  Null texts have no words.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the words
    that stay, joined by spaces, and ``text``, those words themselves.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    groups = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes
    parts = max(1, groups // 4)
    dealt = docs.withColumn("group", F.pmod(F.coalesce(F.xxhash64("doc_id"), F.xxhash64("text")), F.lit(groups)))
    last = np.iinfo(np.int64).max

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        part, short = Group(table).probes(parts)
        some = [(i, a, b) for i, (a, b) in enumerate(_bounds(part, parts)) if a < b]
        return pa.table({"part": pa.array([i for i, _, _ in some], pa.int64()), "group": np.full(len(some), key[0].as_py()), "keys": _binary([short[a:b] for _, a, b in some])})

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint32) for x in table.column("keys").to_pylist()]
        return pa.table({"part": table.column("part"), "group": table.column("group"), "hits": _binary(repeated_blocks(own))})

    def extend(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        group = Group(table)
        hits = [np.uint64(part << 30) | np.frombuffer(x, np.uint32) for part, x in zip(found.column("part").to_pylist(), found.column("hits").to_pylist(), strict=True)]
        at, keys = group.windows(np.concatenate([*hits, np.empty(0, np.uint64)]), parts)
        keys, first = np.unique(keys, return_index=True)
        doc = np.array([last if d is None else d for d in group.doc], np.int64)[group.words.text[at[first]]] if len(at) else np.empty(0, np.int64)
        check = mix(group.words.key[at[first]]).astype(np.uint32) if len(at) else np.empty(0, np.uint32)
        some = [(i, a, b) for i, (a, b) in enumerate(_bounds(_parts(keys, parts)[0], parts)) if a < b]
        cut = lambda x: _binary([x[a:b] for _, a, b in some])
        return pa.table({"part": pa.array([i for i, _, _ in some], pa.int64()), "group": np.full(len(some), key[0].as_py()), "keys": cut(keys), "checks": cut(check), "docs": cut(doc)})

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
        keys, checks, doc = read("keys", np.uint64), read("checks", np.uint32), read("docs", np.int64)
        owner = np.repeat(np.arange(len(table)), [len(x) // 8 for x in table.column("keys").to_pylist()])
        order = np.lexsort((doc, checks, keys))
        keys, checks, doc, owner = keys[order], checks[order], doc[order], owner[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1]))[: len(keys)]
        later = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(keys) else new
        order = np.argsort(owner[later], kind="stable")
        at = np.searchsorted(owner[later][order], np.arange(len(table) + 1))
        return pa.table({"group": table.column("group"), "later": _binary([keys[later][order][a:b] for a, b in zip(at[:-1], at[1:], strict=True)])})

    def remove(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        group = Group(table)
        words = group.words
        later = np.concatenate([np.frombuffer(x, np.uint64) for x in found.column("later").to_pylist()] or [np.empty(0, np.uint64)])
        at, keys = group.starts(WINDOW)
        _, first = np.unique(keys, return_index=True)
        gone = np.isin(keys, later)
        again = np.ones(len(keys), bool)
        again[first] = False
        at = at[gone | again]
        change = np.bincount(at, minlength=len(words.key) + 1) - np.bincount(at + WINDOW, minlength=len(words.key) + 1)
        removed = np.cumsum(change)[: len(words.key)] > 0
        raw, stays = words.data.tobytes(), np.flatnonzero(~removed)
        bounds = np.searchsorted(stays, words.first)
        start, end = words.start[stays].tolist(), words.end[stays].tolist()
        kept = [b" ".join([raw[x:y] for x, y in zip(start[a:b], end[a:b], strict=True)]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table({"doc_id": pa.array(group.doc, pa.int64()), "n_words": words.counts.astype(np.int64), "n_removed": sums(removed, words.first).astype(np.int64),
                         "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "text": pa.array([x.decode() for x in kept], pa.string())})

    grouped = lambda: dealt.groupBy("group")
    probes = grouped().applyInArrow(probe, "part long, group long, keys binary")
    hits = probes.groupBy("part").applyInArrow(meet, "part long, group long, hits binary")
    extended = grouped().cogroup(hits.groupBy("group")).applyInArrow(extend, "part long, group long, keys binary, checks binary, docs binary")
    later = extended.groupBy("part").applyInArrow(settle, "group long, later binary")
    return grouped().cogroup(later.groupBy("group")).applyInArrow(remove, f"{REPORT}, text string")
