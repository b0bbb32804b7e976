"""Near-duplicate groups against comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from ferryline.llm import near_duplicates as nd
from ferryline.llm.components import connected


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups(rows: list[tuple], percent: int, width: int) -> dict:
    sets = [(doc, shingles(text, width)) for doc, text, *_ in rows]
    root = {doc: doc for doc, _ in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: find(doc) for doc in root}


def made_up_rows() -> list[tuple]:
    """Families of texts made up for this test, each copy with a few words changed."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    texts = []
    for copies in (1, 1, 2, 3, 8, 60, 90):
        base = [word() for _ in range(draw.randint(30, 90))]
        for _ in range(copies):
            own = list(base)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += ["one", "ONE", "one two", "two one", None, "", " \n", "one two three", texts[5].upper()]
    draw.shuffle(texts)
    return [(i, text, i) for i, text in enumerate(texts)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    for percent, width, block in ((85, 3, 1024), (80, 5, 16)):
        monkeypatch.setattr(nd, "BLOCK", block)
        expected = groups(rows, percent, width)
        found = nd.near_duplicates(docs, percent, width).collect()
        assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(rows)
        assert all(r.n_shingles == len(shingles(rows[r.doc_id][1], width)) and r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id for r in nd.keep_one_of_each(docs).collect()} == set(groups(rows, 80, 5).values())


def test_odd_rows(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (5, "q r s t u v"), (7, "q r s t u v"), (None, "a b c d e f"), (None, "only here x y z"), (9, None)]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85, 3).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=str) == sorted([(5, 5, True)] * 3 + [(7, 5, False), (None, 5, False), (None, None, True), (9, 9, True)], key=str)
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_counts_every_pair():
    draw = np.random.default_rng(3)
    base = np.arange(1, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([draw.permutation(base)[: draw.integers(240, 299)], draw.integers(10**6, 10**6 + 900, draw.integers(1, 40)).astype(np.uint64)])) for _ in range(150)]
    link = np.array([[100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)) for b in sets] for a in sets])
    first = np.arange(150)
    for _ in range(150):
        first = np.array([first[row].min() for row in link])
    assert nd.linked(sets, 85).tolist() == first.tolist()


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert {r.id: r.component for r in connected(links).collect()} == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_ties_of_huge_sets_are_exact():
    """850,017 of 1,000,020 shingles in common are 85 % to the last one; one fewer is not."""
    both = np.arange(850_017, dtype=np.uint64)
    own = np.arange(2_000_000, 2_150_003, dtype=np.uint64)
    assert nd.linked([np.append(both, own[:75_000]), np.append(both, own[75_000:])], 85).tolist() == [0, 0]
    assert nd.linked([np.append(both[1:], own[:75_000]), np.append(both, own[75_000:])], 85).tolist() == [0, 1]
