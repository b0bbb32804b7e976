"""Surplus rows of a key, failed cells and changed versions of files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ferryline.operators import constraints as con
from ferryline.operators import versions as ver
from ferryline.plans import ingest as ing
from ferryline.plans import repair
from landed import landed, load

SCHEMA = ("constraint_name string, owner string, table_name string, constraint_type string, column_names array<string>, "
          "ref_table_name string, ref_column_names array<string>")


def test_every_key_once(spark):
    files = {"/landing/core/T_1.csv/part-1.csv": ["K,V", "1,a", "2,b", "2,c", ",d"], "/landing/core/T_1.csv/part-2.csv": ["K,V", "2,e", "5,f"],
             "/landing/core/T_2.csv": ["K,V", "x,g", "01,h"], "/landing/core/T_3.csv": ["V", "only"], "/landing/core/U.csv": ["A,B", "1,1", "1,1"],
             "/landing/core/T_4.csv": ["K,V", "5,i"], "/landing/core/T_5.csv": ["k,v", "9,j"]}
    layout, _, _ = load(spark, files, "dw_repair")
    declared = spark.createDataFrame([("B", "DW", "T", "P", ["V"], None, None), ("A", "DW", "T", "P", ["k"], None, None), ("C", "DW", "U", "P", ["GONE"], None, None),
                                      ("0", "STG", "U", "P", ["A"], None, None), ("D", "DW", "NONE", "P", ["A"], None, None)], SCHEMA)
    listing = landed(spark, files)[0]
    run = lambda: {tuple(r) for r in repair.deduplicate_keys(spark, layout, listing, declared).collect()}
    assert run() == {(1, 1, "T", 1, "duplicate", 3, 2), (1, 2, "T", 1, "duplicate", 2, 1), (1, 3, "T", 1, "duplicate", 2, 1), (1, 4, "T", 1, "null_key", None, None),
                     (2, 2, "T", 1, "duplicate", 6, 1), (4, 1, "T", 3, "null_key", None, None)}
    table = lambda: sorted(tuple(r) for r in spark.table("dw_repair.T").select("V", "K", "load_partition").collect())
    assert table() == [("e", "2", 1), ("g", "x", 2), ("h", "01", 2), ("i", "5", 4), ("j", "9", 5)]
    assert sorted(r[0] for r in spark.read.parquet(f"{layout.root}/set_aside/T").select("V").collect()) == ["a", "b", "c", "d", "f", "only"]
    slices = [r.asDict() for r in ing.published_slices(spark, layout).collect()]
    assert {r["load_partition"]: r["rows"] for r in slices if r["table_name"] == "T"} == {1: 1, 2: 2, 3: 0, 4: 1, 5: 1}
    checked = con.constraint_validation(spark, layout, ing.table_shapes(slices), declared.filter("constraint_name = 'A'"))
    assert checked.first().valid and run() == set() and len(table()) == 5


def test_failed_cells_get_a_second_reading(spark):
    files = {"/schemas/core/T.csv": ["N,D,AT,S", "0,0.1,1900/01/01 00:00:00,-"],
             "/landing/core/T_1.csv": ["N,D,AT,S", "  12 ,1.5 ,2024-02-29, s ", "1.0,x,31/12/2020 10:00,", "9999999999999999999,,2023-02-29,", "7,1,2024/01/02 03:04:05,", "  ,,1/1/2020 1:00,"],
             "/landing/core/T_2.csv": ["N,D,AT,S", "1,1,,"], "/landing/core/FREE.csv": ["A", " 1 "]}
    layout, _, _ = load(spark, files, "dw_second")
    records = landed(spark, files)[1]
    got = {(r.record_no, r.column_name): (r.table_name, r.load_partition, r.column_type, r.cell, r.value) for r in repair.recover_cells(spark, layout, records).collect()}
    assert got == {
        (1, "N"): ("T", 1, "BIGINT", "  12 ", "12"), (1, "D"): ("T", 1, "DOUBLE", "1.5 ", "1.5"), (1, "AT"): ("T", 1, "TIMESTAMP", "2024-02-29", "2024-02-29 00:00:00"),
        (2, "N"): ("T", 1, "BIGINT", "1.0", None), (2, "D"): ("T", 1, "DOUBLE", "x", None), (2, "AT"): ("T", 1, "TIMESTAMP", "31/12/2020 10:00", "2020-12-31 10:00:00"),
        (3, "N"): ("T", 1, "BIGINT", "9999999999999999999", None), (3, "AT"): ("T", 1, "TIMESTAMP", "2023-02-29", None),
        (5, "N"): ("T", 1, "BIGINT", "  ", None), (5, "AT"): ("T", 1, "TIMESTAMP", "1/1/2020 1:00", None)}
    rows = spark.table("dw_second.T").filter("load_partition = 1 AND (N IS NOT NULL OR D IS NOT NULL OR AT IS NOT NULL)")
    at = dt.datetime
    assert {tuple(r) for r in rows.collect()} == {(12, 1.5, at(2024, 2, 29), " s ", 1), (None, None, at(2020, 12, 31, 10), None, 1), (7, 1.0, at(2024, 1, 2, 3, 4, 5), None, 1)}
    assert repair.recover_cells(spark, layout, records).count() == len(got)
    assert spark.table("dw_second.T").count() == 6


def test_changes_between_versions(spark):
    path = "/landing/core/T.csv"
    first, records = landed(spark, {path: ["A,B", "1,x", "1,x", "2,", "3,y"], "/landing/core/ONCE.csv": ["A", "1"], "/schemas/core/T.csv": ["A", "1"]})
    second, more = landed(spark, {path: ["b,a", 'x,"1"', ",2", "z,3", "w,4,extra"]}, first_id=10)
    third, last = landed(spark, {path: ["B,A", "w,4,extra", "w,4"]}, first_id=20)
    later = lambda df, h: df.withColumn("landed_at", F.expr(f"landed_at + INTERVAL {h} HOURS"))
    listing = first.unionByName(later(second, 5)).unionByName(later(third, 6)).unionByName(later(third, 6))
    records = records.unionByName(more).unionByName(last)
    versions = ver.file_versions(listing, records)
    rows = ver.changed_rows(versions, records)
    assert {tuple(r) for r in ver.version_changes(versions, rows).collect()} == {(path, 10, 1, 2, 2, 2), (path, 20, 10, 1, 3, 1)}
    changed = {(r.file_id, r.record, r.added - r.removed) for r in rows.filter("record IS NOT NULL").collect()}
    assert changed == {(10, "1,x", -1), (10, "3,y", -1), (10, "z,3", 1), (10, "w,4,extra", 1), (20, 'x,"1"', -1), (20, ",2", -1), (20, "z,3", -1), (20, "w,4", 1)}
