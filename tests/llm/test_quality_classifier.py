"""The classifier learns a rule from made-up texts and is right on texts it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ferryline.llm.quality_classifier import features, fit, score_quality


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(4000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95


def test_held_out_accuracy(spark):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        good = i % 3 > 0
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(draw.randint(20, 80))]
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), 0))
        labels.append((i, int(good) if i % 50 else None))
    rows += [(2000, None, 0), (2001, "", 0), (None, "no id", 0), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    out = score_quality(docs, spark.createDataFrame([*labels, labels[7]], "doc_id long, quality int")).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out)
    held = [r for r in out if r.held_out and r.doc_id < 900]
    assert len(held) > 200 and sum(r.predicted == (r.doc_id % 3 > 0) for r in held) > 0.98 * len(held)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, nothing).collect()} == {0.5}
    assert score_quality(docs.limit(0), nothing).count() == 0


def test_statistics_are_the_text_s_own():
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab \nC9.", k=draw.randint(0, 200))) for _ in range(200)] + ["word " * 50, None]
    together = features(pa.array(texts))
    assert (together == np.concatenate([features(pa.array([t], pa.string())) for t in texts])).all()


def test_scores_are_the_same_however_texts_are_dealt(spark):
    draw = random.Random(3)
    rows = [(i, " ".join("".join(draw.choices("abcdeXY!", k=draw.randint(1, 12))) for _ in range(draw.randint(1, 60)))) for i in range(300)]
    labels = spark.createDataFrame([(i, len(text) % 2) for i, text in rows], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in score_quality(docs.repartition(n), labels).collect()} for n in (1, 40))
    assert one == many
