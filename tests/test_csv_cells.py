"""CSV record parsing in the JVM, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from ferryline.functions import csv_cells as cc


def _py_cells(record: str) -> list:
    parsed = next(csv.reader(io.StringIO(record.removesuffix("\r")), strict=False), [""])
    return [c if c != "" else None for c in parsed]


def _records(seed: int = 7, n: int = 300) -> list[str]:
    rnd = random.Random(seed)
    alphabet = ["a", "b", " ", ",", '"', "\n", "7", "é", "東"]
    out = []
    for _ in range(n):
        cells = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))
                 for _ in range(rnd.randint(1, 6))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(cells)
        rec = buf.getvalue()
        out.append(rec + ("\r" if rnd.random() < 0.2 else ""))
    # Odd rows made up for the test: empty record, lone separators, padded text.
    out += ["", ",", ",,", " 12 ", '"said ""hi""",x', '"multi\nline",2', "a,b\r"]
    return out


def test_split_cells_matches_csv_module(spark):
    recs = _records()
    df = spark.createDataFrame([(i, r) for i, r in enumerate(recs)], "i int, r string")
    got = {r["i"]: r["c"] for r in df.select("i", cc.split_cells(F.col("r")).alias("c")).collect()}
    for i, rec in enumerate(recs):
        assert list(got[i]) == _py_cells(rec), repr(rec)


def test_convert_rejects_untrimmed_and_malformed(spark):
    df = spark.createDataFrame(
        [(" 12 ",), ("12",), ("-3000000000",), ("1.5",), ("many",), ("N/A",), ("00123",),
         ("2020/01/05 13:10:00",), ("2020-01-05",), ("00/00/0000 00:00:00",), ("31/12/2020 10:00",)],
        "c string")
    out = {r["c"]: r for r in df.select(
        "c", cc.convert(F.col("c"), "BIGINT").alias("b"), cc.convert(F.col("c"), "INT").alias("i"),
        cc.convert(F.col("c"), "DOUBLE").alias("d"), cc.convert(F.col("c"), "TIMESTAMP").alias("t"),
    ).collect()}
    assert out[" 12 "]["b"] is None and out[" 12 "]["d"] is None
    assert out["12"]["b"] == 12 and out["12"]["i"] == 12
    assert out["-3000000000"]["b"] == -3000000000 and out["-3000000000"]["i"] is None
    assert out["1.5"]["b"] is None and out["1.5"]["d"] == 1.5
    assert out["00123"]["b"] == 123
    assert out["2020/01/05 13:10:00"]["t"] is not None
    for bad in ("2020-01-05", "00/00/0000 00:00:00", "31/12/2020 10:00", "many"):
        assert out[bad]["t"] is None


def test_render_double_plain_notation(spark):
    vals = [0.1, 12.0, 1e10, 12345678.9, -2943.534, 0.0005, 1e-7, 1e17]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(cc.render_double(F.col("v"))).collect()]
    assert got[:6] == ["0.1", "12.0", "10000000000.0", "12345678.9", "-2943.534", "0.0005"]
    assert float(got[6]) == 1e-7 and float(got[7]) == 1e17


def test_exemplar_value_types(spark):
    df = spark.createDataFrame([("0",), ("0.1",), ("-",), ("1900/01/01 00:00:00",)], "c string")
    got = [r[0] for r in df.select(cc.exemplar_value_type(F.col("c"))).collect()]
    assert got == ["BIGINT", "DOUBLE", "STRING", "TIMESTAMP"]
