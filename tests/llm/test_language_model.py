"""Word counts exactly, the network's gradient by differences, and a gain on texts it has not seen."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from ferryline.llm import language_model as lm


def test_gradient(monkeypatch):
    draw = np.random.default_rng(1)
    network = lm.Network()
    weights = network.weights.copy()
    given, target = draw.integers(0, 9, (6, 3)), draw.integers(0, 9, (6, 3))
    state = draw.normal(size=(3, lm.HIDDEN)).astype(np.float32)
    network._window(given, target, state, rate=0.0)
    slope = network.moments[0] / 0.1

    def loss(values: np.ndarray) -> float:
        other, now, total = lm.Network(weights), state.astype(np.float64), 0.0
        other.enter, other.recur, other.bias, other.leave, other.level = lm.Network.views(values)
        for tokens, wanted in zip(given, target, strict=True):
            now = other.step(tokens, now * (tokens > 0)[:, None])[0]
            total -= other.chances(now)[np.arange(3), wanted].sum()
        return total / target.size

    for i in np.argsort(-abs(slope))[:: len(slope) // 200][:40]:
        values = weights.astype(np.float64)
        values[i] += 1e-5
        high = loss(values)
        values[i] -= 2e-5
        assert abs((high - loss(values)) / 2e-5 - slope[i]) < 1e-4


def test_every_word_is_learned_from():
    """Also those left over when a text is cut into equal streams; what fills up the last stream teaches nothing."""
    text = np.random.default_rng(6).integers(0, 9, 5 * 64 * lm.WINDOW + 4)
    learned = []
    for last in (1, 2):
        text[-1] = last
        learned.append(lm.Network())
        learned[-1].learn(text)
    assert not np.array_equal(learned[0].weights, learned[1].weights)
    network = lm.Network()
    network._window(np.zeros((4, 3), int), np.full((4, 3), -1), np.zeros((3, lm.HIDDEN), np.float32), rate=0.1)
    assert not network.moments.any()


def test_scores(spark):
    draw = random.Random(3)
    tongues = [["".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(150)] for letters in ("abcde", "vwxyz")]
    rows = [(i, " ".join(draw.choice(tongues[i % 2]) for _ in range(draw.randint(1, 200)))) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, "Never seen ÉÉ"), rows[4], (None, "abc no id"), (4, "abc other text")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, known int")
    out = lm.score_texts(docs, documents_per_part=150, common_words=40).collect()
    assert len(out) == len(rows)
    fold = lambda doc: zlib.crc32(str(doc).encode()) % 5
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + ["\n"]
    count = Counter(w for doc, text in rows if doc is not None and fold(doc) != 1 for w in split(text))
    total = sum(count.values())
    expected = [(doc, doc is not None and fold(doc) == 1, len(split(text)), sum(count[w] > 0 for w in split(text)), total,
                 round(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in split(text)), 6)) for doc, text in rows]
    assert sorted(((*tuple(r)[:5], round(r.base_score, 6)) for r in out), key=str) == sorted(expected, key=str)
    held = [r for r in out if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held) and all(r.score < 0 for r in out)
    fixed = lambda found: sorted(((*tuple(r)[:5], round(r.base_score, 6)) for r in found), key=str)
    assert fixed(lm.score_texts(docs).collect()) == fixed(out)  # where a word is counted never changes its count
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_state_is_carried_through_whole_texts():
    network, draw = lm.Network(), np.random.default_rng(4)
    texts = [draw.integers(1, lm.CLASSES, n) for n in (0, 3, 2500, 40, 1)]
    first = np.cumsum([0, *map(len, texts)])
    for text, found in zip(texts, network.score(np.concatenate(texts), first), strict=True):
        state, total = np.zeros((1, lm.HIDDEN), np.float32), 0.0
        for given, target in zip([0, *text], [*text, 0], strict=True):
            state = network.step(np.array([given]), state)[0]
            total += network.chances(state)[0, target]
        assert abs(found - total / np.log(10)) < 1e-3 * (1 + abs(found))
