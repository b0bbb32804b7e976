"""Repetition counts against a search by brute force."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from ferryline.llm.quality_rules import apply_rules, covered, keep_good, longest_repeats, text_statistics, verdict
from ferryline.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    draw = random.Random(2)
    texts = ["".join(draw.choice("abcé"[: draw.randint(1, 4)]) + draw.choice("   \n\t") for _ in range(draw.randint(0, 60))) for _ in range(150)]
    return [*texts, None, "", " \n ", "one " * 500, "# *$%&|<> x", texts[0], " ".join(map(str, range(100)))]


def plain(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows: dict = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_longest_repeats_by_brute_force():
    texts = [t for t in made_up_texts() if len(WORD.findall(t or "")) < 61]
    words = split_words(pa.array(texts))
    found = longest_repeats(words)
    for text, a, b in zip(texts, words.first[:-1], words.first[1:], strict=True):
        own = WORD.findall(text or "")
        best = [max([0, *(next((k for k in range(len(own)) if max(i, j) + k == len(own) or own[i + k] != own[j + k]), 0) for j in range(len(own)) if i != j)]) for i in range(len(own))]
        assert found[a:b].tolist() == best


def test_counts_and_verdicts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text)
        assert not (r.base_failed and r.kept)
    assert rows[len(texts) - 1].kept
    good = keep_good(docs)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == {i for i, r in rows.items() if r.kept}
    assert keep_good(docs.limit(0)).count() == 0


def test_long_clean_text_is_kept():
    """In a long text most short phrases occur twice, though few do on any page."""
    draw = random.Random(4)
    idioms = [[f"w{draw.randrange(5000)}" for _ in range(draw.randint(3, 5))] for _ in range(8000)]
    text = [x for _ in range(30_000) for x in (*draw.choice(idioms), f"w{draw.randrange(5000)}")]
    phrases = [" ".join(["all", "work", "and", "no", "play", str(i)]) for i in range(20_000)]
    found = text_statistics(pa.array([" ".join(text), " ".join(text[:900]), " ".join(phrases)]))
    whole = covered(longest_repeats(split_words(pa.array([" ".join(text)]))), 3).mean()
    assert whole > 0.5 and found["n_words"][0] == len(text)
    failed, kept = verdict(found)
    assert failed.tolist() == [False] * 3 and kept.tolist() == [True, True, False]


def test_phrases_repeated_over_and_over_are_rejected(spark):
    """Repeats of five words stay under the 8-word windows but cover the text."""
    phrase = "all work and no play "
    text = "".join(phrase + f"{i} " for i in range(40))
    row = apply_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert not row.base_failed and not row.kept
