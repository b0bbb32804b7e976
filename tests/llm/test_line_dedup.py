"""Line removal against a plain reading of the rule."""

from __future__ import annotations

import hashlib
import random

from ferryline.llm.line_dedup import drop_repeated_lines, line_dedup_digest

BLANK = " \t\n\x0b\x0c\r"


def fold(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def expected(rows: list[tuple]) -> list[tuple]:
    order = lambda doc: (doc is None, doc or 0)
    first: dict = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key := fold(line)) >= 10:
                first[key] = min(first.get(key, (True, 1)), order(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < 10 or first[fold(x)] == order(doc)]
        out.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows() -> list[tuple]:
    """Documents made up for this test, with shared lines, odd spaces and repeated ids."""
    draw = random.Random(5)
    pool = [f"shared line number {i}" for i in range(30)] + ["short", "", "  Shared LINE number 1\t", "ÉCOLE élève été", "x" * 10, " y y y y y\r"]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randint(1, 8)))) for i in range(60)]
    rows += [(200, "\n".join(["again and again"] * 150 + [f"only here {i}" for i in range(90)])), (201, "again and again\nonly here 77\nunique to 201")]
    return [*rows, rows[3], (3, "another text of three\nshared line number 2"), (None, "shared line number 4\nno id at all"), (None, "no id at all"), (90, None), (91, ""), (92, "\n")]


def test_matches_plain_reading(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "left alone") for r in rows], "doc_id long, text string, text_key string")
    assert sorted(map(tuple, line_dedup_digest(docs, slices=3).collect()), key=str) == expected(rows)


def test_keeps_rows_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, "one long line\nb", "x"), (2, "One long LINE \nc", None), (3, None, "y")], "doc_id long, text string, keep string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == [(1, "one long line\nb", "x"), (2, "c", None), (3, None, "y")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_plan_runs_in_the_jvm(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = line_dedup_digest(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_helper_columns_never_clash(spark):
    names = ["_keep", "_doc_id", "_text_key", "_kept", "_row_key", "__kept", "text_key", "a.b"]
    docs = spark.createDataFrame([(1, "one long line", *range(8)), (2, "one long line\nb", *range(8))], "doc_id long, text string, " + ", ".join(f"`{c}` int" for c in names))
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns and sorted(map(tuple, out.collect())) == [(1, "one long line", *range(8)), (2, "b", *range(8))]
    assert {r.n_dropped for r in line_dedup_digest(docs).collect()} == {0, 1}
