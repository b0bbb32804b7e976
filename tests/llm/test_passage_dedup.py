"""Passage removal against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np

from ferryline.llm.passage_dedup import repeated_blocks, repeated_passages


def expected(rows: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_matches_all_windows(spark):
    draw = random.Random(12)
    fresh = lambda n: [f"w{draw.randrange(10**6)}é" for _ in range(n)]
    shared = [fresh(draw.choice([10, 19, 20, 21, 25, 33, 60])) for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(draw.randint(0, 5)):
            words += fresh(draw.randint(0, 30)) + draw.choice(shared)
        rows.append((i, " ".join(words)))
    rows += [(300, "la " * 70), (301, "la " * 21 + "end"), (302, None), (303, ""), (304, "x"), (305, rows[3][1]), (3, rows[3][1]), (-5, rows[9][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, group string")
    for size in (1 << 20, 4000):
        found = [tuple(r)[:4] for r in repeated_passages(docs, group_bytes=size).collect()]
        assert sorted(found) == sorted(expected(rows))


def test_empty_and_without_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(None, text), (4, text), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in repeated_passages(rows).collect()} == {(None, 30), (4, 0), (None, 0)}
    assert repeated_passages(rows.limit(0)).count() == 0


def test_blocks_shared_by_many_groups_are_found_in_one_go():
    numbers = np.random.default_rng(5)
    own = [np.unique(numbers.integers(0, 1 << 21, 1500)).astype(np.uint32) | np.uint32((g % 3 == 0) << 30) for g in range(1500)]
    began = time.monotonic()
    found = repeated_blocks(own)
    assert time.monotonic() - began < 15
    times = Counter(k for x in own for k in (x & 0x3FFFFFFF).tolist())
    blocks = {k for x in own[::3] for k in (x & 0x3FFFFFFF).tolist()}
    assert [x.tolist() for x in found] == [[k for k in (x & 0x3FFFFFFF).tolist() if times[k] > 1 and k in blocks] for x in own]
