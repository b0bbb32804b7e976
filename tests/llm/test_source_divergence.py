"""Source comparison against plain counting and whole-number arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ferryline.llm.source_divergence import distances, gap, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        terms = [t.translate(FOLD) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang in {x for x, _ in counts}:
        kept = [t for t, n in seen[lang].items() if n >= least]

        def shares(found: Counter) -> dict:
            n = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 2) // (n + 2 * len(kept)) for t in kept}

        own = {s: shares(c) for (x, s), c in counts.items() if x == lang}
        whole = shares(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in own.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-f(p[t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            out |= {(lang, s, "pair", i.decode(), -v, r) for r, (v, i) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", i.decode(), -v, r) for r, (v, i) in enumerate(sorted(terms)[:top], 1)}
    return out


def test_distances_over_sparse_and_full_matrices():
    draw = np.random.default_rng(3)
    for n, width, fill in ((1, 5, 0.5), (2, 1, 1), (7, 33, 0.1), (20, 100, 0.02), (5, 64, 1), (9, 3, 0.4), (3, 8, 0)):
        full = draw.random((n, width)) < fill
        rest = draw.integers(1, 10**9, n)
        shares = np.where(full, draw.integers(1, 10**9, (n, width)), rest[:, None])
        row, column = np.nonzero(full)
        got = distances(row, column, shares[row, column], rest, width)
        for a in range(n):
            for b in range(a + 1, n):
                assert got[a, b] == gap(shares[a], shares[b]).sum()


def test_report_by_plain_counting(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdéßЖ", k=draw.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(500):
        source = f"s{min(draw.randint(0, 12), draw.randint(0, 12))}"
        text = draw.choice([" ", "1,", "\n"]).join(draw.choice([str.upper, str])(words[min(draw.randint(0, 299), draw.randint(0, 299))]) for _ in range(draw.randint(0, 60)))
        rows.append((text, draw.choice(["en", "en", "de", None]), source if i % 20 else None))
    rows += [(None, "en", "s1"), ("only here", "it", "x"), ("12 34", "it", "y"), ("", "it", ""), rows[3], rows[3]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, term int")
    got = [tuple(r) for r in source_divergence(docs, min_documents=10, top=10).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10, 10)
    assert source_divergence(docs.limit(0)).count() == 0
