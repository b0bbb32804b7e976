"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from ferryline.llm.periodic_runs import PRIME, collapse_runs, periodic_runs, restore, run_digest, squared_differences, transform
from ferryline.llm.words import split_words


def plain(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of one text."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((a, size, q) for (a, size), q in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for a, size, q in plain(words) for i in range(a + q, a + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[list[str]]:
    draw = random.Random(5)
    texts = [[draw.choice("abcé"[: draw.randint(1, 4)]) for _ in range(draw.randint(0, 70))] for _ in range(300)]
    for _ in range(150):
        text = []
        for _ in range(draw.randint(1, 4)):
            period = [draw.choice("abcdefgh") for _ in range(draw.randint(1, 40))]
            size = draw.randint(1, 7 * len(period))
            text += (period * 7)[:size] + [draw.choice("xyz") for _ in range(draw.randint(0, 5))]
        texts.append(text)
    return [*texts, ["a"] * 3000, ["a", "b"] * 3 + ["a"], ["a"] * 5, ["a"] * 6]


def test_transform_is_exact():
    draw = np.random.default_rng(1)
    rows = draw.integers(0, PRIME, (3, 64)).astype(np.uint64)
    assert (restore(transform(rows)) == rows).all()
    symbols = draw.integers(0, PRIME, 100).astype(np.uint64)
    got = squared_differences(symbols, np.array([0, 7]), 16, 9)
    big = [int(x) for x in symbols]
    assert got.tolist() == [[sum((big[a + i] - big[a + d + i]) ** 2 for i in range(16)) % PRIME for d in range(9, 17)] for a in (0, 7)]


def test_runs_by_brute_force():
    texts = made_up_texts()
    words = split_words(pa.array([" ".join(t) for t in texts]))
    found = {}
    for a, b, q in periodic_runs(words):
        text = int(words.text[a])
        found.setdefault(text, []).append((a - int(words.first[text]), b - a, q))
    for i, text in enumerate(texts):
        assert found.get(i, []) == plain(text), text


def test_collapsed_texts_and_digests(spark):
    texts = made_up_texts()[:: 7]
    rows = [(i, "\n".join(t) + " ", 1) for i, t in enumerate(texts)] + [(900, None, 1), (901, " \n", 1), (None, "b b b b b b b", 1), (0, "a b c", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    for r, s in zip(collapse_runs(docs).collect(), run_digest(docs).collect(), strict=True):
        if r.doc_id is not None and 0 < r.doc_id < 900:
            assert [tuple(x) for x in r.runs] == plain(texts[r.doc_id]) and r.text == collapsed(texts[r.doc_id])
        runs = sorted((tuple(x) for x in r.runs), key=lambda x: (-x[1], x[0], x[2]))
        best = (*runs[0], 1000 * runs[0][1] // runs[0][2]) if runs else (None,) * 4
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        lines = "".join(f"{x.start},{x.length},{x.period}\n" for x in r.runs)
        assert tuple(s) == (r.doc_id, len(runs), *best, digest(lines), digest(r.text))
    by_id = {r.doc_id: r.text for r in collapse_runs(docs).collect() if r.doc_id is None or r.doc_id >= 900}
    assert by_id == {None: "b", 900: "", 901: ""}
    assert collapse_runs(docs.limit(0)).count() == 0
