"""Batch and incremental loads of a small hand-built landing area.

All file contents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ferryline.operators import checks as chk
from ferryline.plans import ingest as ing

SALES_HEADER = "SALE_KEY,QTY,AMOUNT,ZIP,NOTE,SOLD_AT"
FILES = {
    # file_id: (path, landed_at, records)
    10: ("/schemas/core/SALES.csv", dt.datetime(2024, 1, 1), [SALES_HEADER, "0,0,0.1,-,-,1900/01/01 00:00:00"]),
    20: ("/landing/core/SALES.csv", dt.datetime(2024, 2, 1), [
        SALES_HEADER, "1,1,1.0,1,a,2019/12/01 00:00:00", "1,1,1.0,1,a,2019/12/01 00:00:00",
        ",2,2.0,2,b,2019/12/02 13:00:00"]),
    21: ("/landing/core/SALES_202001.csv", dt.datetime(2024, 3, 1), [
        SALES_HEADER, '1,2,10.5,00123,"red, large",2020/01/05 00:10:00',
        '2,1,7,94110,"said ""thanks""",2020/01/06 12:10:00',
        '3000000000,4,,10001,"first line\nsecond line",2020/01/07 15:10:00',
        "4,many,1.25,60601,,2020/01/08 09:10:00"]),
    22: ("/landing/core/SALES_202002.csv", dt.datetime(2024, 3, 2), [
        SALES_HEADER, "5,1,1.5,1,x,2020/02/01 00:00:00", "6,1,1.5,1,y,2020/02/02 00:00:00"]),
    23: ("/landing/core/SALES_202002.csv", dt.datetime(2024, 4, 1), [SALES_HEADER]),
    24: ("/landing/core/SALES_202003.csv", dt.datetime(2024, 4, 2), [
        "QTY,SALE_KEY,AMOUNT,ZIP,NOTE,SOLD_AT", "1,7,1.0,1,z,2020/03/01 00:00:00"]),
    25: ("/landing/core/OTHER_20200101.csv/part-00000-a.csv", dt.datetime(2024, 5, 1), ["ID,NAME", "1,x", "2,y"]),
    26: ("/landing/core/OTHER_20200101.csv/part-00001-a.csv", dt.datetime(2024, 5, 1), ["ID,NAME\r", "3,z\r"]),
    27: ("/landing/core/OLD_1.csv", dt.datetime(2024, 1, 5), ["K", "1"]),
    28: ("/landing/core/OLD.csv", dt.datetime(2024, 6, 1), ["K", "5", "6"]),
    29: ("/landing/core/ZERO_5.csv", dt.datetime(2024, 6, 2), []),
}


def _inputs(spark, cutoff=None):
    listing = [(fid, "core", p, 10, at) for fid, (p, at, _) in FILES.items()]
    listing.append(listing[2])  # a repeated listing row
    records = [(fid, i, r) for fid, (_, _, recs) in FILES.items() for i, r in enumerate(recs)]
    lf = spark.createDataFrame(listing, "file_id bigint, group_name string, path string, size_bytes bigint, "
                                        "landed_at timestamp")
    if cutoff is not None:
        lf = lf.filter(F.col("landed_at") < F.lit(cutoff))
    er = spark.createDataFrame(records, "file_id bigint, record_no bigint, record string")
    return lf, er


def _slices(result):
    return {(r["table_name"], r["load_partition"], r["rows"], r["malformed_rows"])
            for r in result.slices.collect()}


EXPECTED = {("OLD", None, 2, 0), ("OTHER", 20200101, 3, 0), ("SALES", None, 3, 0), ("SALES", 202001, 4, 1),
            ("SALES", 202002, 0, 0)}


@pytest.fixture(scope="module")
def loaded(spark):
    layout = ing.Layout(root=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", database="dw_test")
    result = ing.ingest(spark, *_inputs(spark), layout)
    return layout, result


def test_batch_slices(loaded):
    _, result = loaded
    assert _slices(result) == EXPECTED


def test_published_values_keep_types(spark, loaded):
    rows = {r["SALE_KEY"]: r for r in spark.table("dw_test.sales").where("load_partition = 202001").collect()}
    assert set(rows) == {1, 2, 3000000000, 4}
    assert rows[1]["ZIP"] == "00123" and rows[1]["NOTE"] == "red, large"
    assert rows[2]["NOTE"] == 'said "thanks"' and rows[3000000000]["NOTE"] == "first line\nsecond line"
    assert rows[4]["QTY"] is None
    assert [rows[k]["SOLD_AT"].hour for k in (1, 2, 3000000000)] == [0, 12, 15]
    assert spark.table("dw_test.sales").count() == 7
    assert spark.table("dw_test.old").count() == 2
    other = spark.table("dw_test.other")
    assert dict(other.dtypes)["ID"] == "int" and sorted(r["NAME"] for r in other.collect()) == ["x", "y", "z"]


def test_table_definitions(spark, loaded):
    layout, _ = loaded
    ddl = {r["table"]: r["value"] for r in spark.read.text(layout.ddl, wholetext=True)
           .withColumn("table", F.col("table")).collect()}
    assert "PARTITIONED BY (`load_partition` bigint)" in ddl["SALES"]
    assert "PARTITIONED BY" not in ddl["OLD"]
    assert "`SOLD_AT` timestamp" in ddl["SALES"] and "`SALE_KEY` bigint" in ddl["SALES"]


def test_rerun_writes_nothing(spark, loaded):
    layout, first = loaded
    again = ing.ingest(spark, *_inputs(spark), layout)
    assert again.written == [] and _slices(again) == EXPECTED


def test_key_uniqueness_counts_null_keys_as_failures(spark, loaded):
    layout, result = loaded
    shapes = ing.table_shapes([r.asDict() for r in result.slices.collect()])
    whole = {r["TABLE_NAME"]: r for r in chk.key_uniqueness(spark, layout, shapes, {"SALES": "sale_key"}).collect()}
    assert (whole["SALES"]["TOTAL_CNT"], whole["SALES"]["DISTINCT_KEY_CNT"], whole["SALES"]["DIFF"]) == (7, 4, 3)
    per = {r["LOAD_PARTITION"]: r for r in chk.key_uniqueness(spark, layout, shapes, {"SALES": "SALE_KEY"},
                                                               by_partition=True).collect()}
    assert (per[None]["TOTAL_CNT"], per[None]["DISTINCT_KEY_CNT"]) == (3, 1)
    assert per[202001]["VALID"]


def test_two_runs_equal_one_batch(spark):
    layout = ing.Layout(root=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", database="dw_two")
    first = ing.ingest(spark, *_inputs(spark, cutoff=dt.datetime(2024, 3, 15)), layout)
    assert _slices(first) == {("OLD", 1, 1, 0), ("SALES", None, 3, 0), ("SALES", 202001, 4, 1),
                              ("SALES", 202002, 2, 0)}
    second = ing.ingest(spark, *_inputs(spark), layout)
    assert _slices(second) == EXPECTED
    runs = {(r["table_name"], r["load_partition"]): r["loaded_in"] for r in second.slices.collect()}
    assert runs == {("OLD", None): 2, ("OTHER", 20200101): 2, ("SALES", None): 1, ("SALES", 202001): 1,
                    ("SALES", 202002): 2}
    assert spark.table("dw_two.old").count() == 2
    assert spark.table("dw_two.sales").where("load_partition = 202002").count() == 0
