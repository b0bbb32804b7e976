"""Segmentation sums against listing every segmentation, and accuracy on texts that were not learned from."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest

from ferryline.llm.language_id import PART, Vocabulary, expected_pieces, identify_languages, vocabulary, word_scores

PIECES = sorted({b" ", b"a", b"b", b"c", b" a", b"ab", b"abc", b"bc", b"ca", b" ab", b"bca"})


def every_cut(word: bytes, p: dict) -> list[tuple[float, list[bytes]]]:
    out = []
    for n in range(len(word)):
        for cut in combinations(range(1, len(word)), n):
            parts = [word[i:j] for i, j in zip((0, *cut), (*cut, len(word)), strict=True)]
            if all(x in p for x in parts):
                out.append((float(np.prod([p[x] for x in parts])), parts))
    return out


def test_sums_over_all_segmentations():
    draw = random.Random(2)
    words = [b"a", b"abcabc", *("".join(draw.choices("abc", k=draw.randint(1, 9))).encode() for _ in range(40))]
    data, bounds = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    share = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2)
    known = Vocabulary(PIECES)
    scores = word_scores(known, share, data, bounds)
    times, lang = np.arange(len(words)) + 1.0, np.arange(len(words)) % 2
    expected = np.zeros(share.shape)
    for i, word in enumerate(words):
        for own in (0, 1):
            cuts = every_cut(b" " + word, dict(zip(PIECES, share[own], strict=True)))
            total = sum(p for p, _ in cuts)
            assert np.isclose(scores[i, own], np.log(total))
            for p, parts in cuts if own == lang[i] else []:
                for part in parts:
                    expected[own, PIECES.index(part)] += times[i] * p / total
    assert np.allclose(expected_pieces(known, share, lang, times, data, bounds), expected)
    long = word_scores(known, share, np.frombuffer(b"ab" * 400, np.uint8), np.array([0, 800]))
    assert np.isfinite(long).all() and 800 > PART


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_vocabulary_covers_every_text(model_file):
    pieces = vocabulary(model_file)
    assert {bytes([b]) for b in range(256)} <= set(pieces) and 20_000 < len(pieces) == len(set(pieces))


def test_held_out_accuracy(spark, model_file):
    # Made up for the test: two languages of invented words that share half their syllables.
    draw = random.Random(9)
    parts = {"x1": ["ka", "to", "mi", "ré", "sun", "the"], "x2": ["ka", "to", "mi", "øl", "gra", "ing"]}
    texts = [(i, " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(8, 40))), lang) for i in range(400) for lang in [("x1", "x2")[i % 2]]]
    odd = [(900, None, "x1"), (901, "", "x1"), (902, "12 — 34!", "x2"), (903, "kato" * 5000, None), (None, "sunré", "x1"), texts[0]]
    docs = spark.createDataFrame([(*t, 0.5) for t in texts + odd], "doc_id long, text string, lang string, score double")
    out = identify_languages(docs, docs.where("doc_id % 4 < 2"), model_file).collect()
    assert len(out) == len(texts) + len(odd) and all(0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 > 1]
    assert sum(r.lang_pred == ("x1", "x2")[r.doc_id % 2] for r in held) >= 0.98 * len(held) > 100
    assert {r.doc_id for r in out if r.lang_pred == "und"} == {900, 901, 902}
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0), model_file).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs, model_file).count() == 0
