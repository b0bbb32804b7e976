"""Leaks of benchmark items: exact, shortened and reworded copies are found, other texts are left alone."""

from __future__ import annotations

import random

from ferryline.llm.decontamination import benchmark_leaks, common_subsequence, drop_leaking


def test_planted_leaks(spark):
    draw = random.Random(21)
    vocabulary = ["".join(draw.choices("abcdefghijklm", k=5)) for _ in range(3000)]
    frequent = ["the", "of", "and", "to", "in"]
    prose = lambda n: [draw.choice(vocabulary if draw.random() < 0.6 else frequent) for _ in range(n)]
    items = [prose(40) for _ in range(20)]
    rows, leaks = [], set()
    for doc in range(400):
        words = prose(draw.randint(5, 400))
        if doc % 10 == 0:
            item = draw.randrange(20)
            copy = list(items[item])
            for _ in range(doc % 4 * 3):  # reworded here and there
                copy[draw.randrange(40)] = draw.choice(vocabulary)
            at = draw.randint(0, len(words))
            words[at:at] = copy
            leaks.add((doc, item))
        rows.append((doc, " ".join(words).capitalize(), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (None, " ".join(items[0]), "x"), rows[10]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (50, None), (51, "")], "item_id long, text string")
    for block in (512, 7):
        assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark, block=block).collect()} == leaks | {(None, 0)}
    left = drop_leaking(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.where("doc_id < 900").collect()} == {d for d in range(400) if d % 10}
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0 and benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_full_block_of_items(spark):
    """Copies are found also when the items of a block hold every word of the language between them."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefghijklm", k=5)) for _ in range(3000)]
    prose = lambda n: draw.choices(vocabulary, k=n)
    items = [prose(draw.randint(16, 59)) for _ in range(512)]
    texts = [prose(400) for _ in range(1024)]
    for doc, text in enumerate(texts):
        copy = list(items[doc % 512])
        if doc >= 512:  # every eighth word is another
            copy[4::8] = prose(len(copy[4::8]))
        text[150:150] = copy
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(i, i % 512) for i in range(1024)}


def test_long_items(spark):
    """Items longer than the shortest passages are found wherever they stand, alone or beside short ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghijklm", k=5)) for _ in range(3000)]
    prose = lambda n: draw.choices(vocabulary, k=n)
    items = [prose(n) for n in (300, 40, 170, 1500)]
    reworded = [draw.choice(vocabulary) if i % 5 == 0 else x for i, x in enumerate(items[0])]
    texts = [prose(500) for _ in range(100)]
    for doc, copy in enumerate([*items, reworded]):
        at = 150 * doc % 500
        texts[doc][at:at] = copy
    texts[5] += items[0][:100]  # a third of an item is no leak
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.common_words for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)}
    assert all(found[i, i] == len(item) for i, item in enumerate(items))


def test_common_subsequence():
    draw = random.Random(2)
    for _ in range(200):
        a, b = (draw.choices("abcd", k=draw.randint(0, 12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_subsequence(a, b).bit_count() == best[-1][-1]
