"""Secret search against Python's regular expressions.  All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from ferryline.llm.secret_scan import find_secrets, secret_spans, trigram_query

PLAIN = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
}


def expected(text: str | None) -> tuple:
    found, counts = [], []
    for rank, (kind, (pattern, flags, good)) in enumerate(PLAIN.items()):
        own = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", flags) if good(m)]
        counts.append(len(own))
        found += own
    return (*counts, hashlib.sha256(",".join(x[2] for x in sorted(found)).encode()).hexdigest())


def test_matches_plain_search(spark):
    draw = random.Random(11)
    bits = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ": ", ":", '"', "'", "  ", "abc123", "xyz", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "😀", "\n", "-", "/"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 30))) for _ in range(400)]
    texts += ["secret=token: abcdefgh", "toKen=1", "AKIA" * 9, "a" * 24, "a" * 23, None, "", "x" * 5000 + " passwd: 'Zz/9.9=='"]
    rows = secret_spans(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rules string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:5] == expected(texts[row.doc_id]), texts[row.doc_id]


def test_further_rules_add_spans(spark):
    text = "see ghp_" + "a1B2" * 9 + " and -----BEGIN RSA PRIVATE KEY-----"
    row = secret_spans(spark.createDataFrame([(1, text), (1, text), (None, "none")], "doc_id long, text string")).collect()
    assert sorted(r.spans for r in row) == ["", *["code_host_token:4:44,private_key:49:80"] * 2]


def test_trigram_queries():
    assert trigram_query("abcd") == [[["abc", "bcd"]]]
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("(abc|xyz)+[0-9]*end") == [[["abc"], ["xyz"]], [["end"]]]
    assert trigram_query("ab?c") == []


def test_plan_runs_in_the_jvm(spark):
    plan = secret_spans(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_helper_columns_never_clash(spark):
    docs = spark.createDataFrame([(1, "passwd=abcdef", 2, 3, 4, 5)], "doc_id long, text string, _rules int, _doc_id int, _row_key int, found_hex int")
    row = find_secrets(docs).first()
    assert (row["_rules"], row["_doc_id"], row["_row_key"], row["found_hex"]) == (2, 3, 4, []) and [tuple(x) for x in row["found_assign"]] == [(0, "assign", 13)]
    assert find_secrets(docs).columns.count("found_hex") == 1
    assert secret_spans(docs.limit(0)).count() == 0
