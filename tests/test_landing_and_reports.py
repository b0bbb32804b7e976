"""Landing checks and report round trips on small hand-built inputs (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ferryline.operators import checks as chk
from ferryline.operators import grants as gr
from ferryline.operators import landing
from ferryline.plans import ingest as ing
from ferryline.plans import reports as rep
from ferryline.sources import action_files

LISTING = "file_id bigint, group_name string, path string, size_bytes bigint, landed_at timestamp"
RECORDS = "file_id bigint, record_no bigint, record string"
T0 = dt.datetime(2024, 1, 1)


def _inputs(spark, files):
    lf = spark.createDataFrame([(fid, g, p, None, T0 + dt.timedelta(hours=fid)) for fid, g, p, _ in files], LISTING)
    er = spark.createDataFrame([(fid, i, r) for fid, _, _, recs in files for i, r in enumerate(recs)], RECORDS)
    return lf, er


def test_slice_conflicts_pairs_once(spark):
    files = [
        (1, "a", "/landing/a/T_1.csv", ["K", "1"]),
        (2, "b", "/landing/b/T_1.csv", ["K", "2"]),      # same partition, other group
        (3, "a", "/landing/a/T.csv", ["K", "3"]),        # whole table: conflicts with all of T
        (4, "a", "/landing/a/T_2.csv", ["K", "4"]),
        (5, "a", "/landing/a/U_1.csv", ["K", "5"]),      # another table: no conflict
        (6, "a", "/landing/a/T_9.csv/part-0.csv", ["K", "6"]),
        (7, "a", "/landing/a/T_9.csv/part-1.csv", ["K", "7"]),  # parts of one extract never conflict
    ]
    out = {(r["extract_a"], r["group_a"], r["extract_b"], r["group_b"], r["reason"])
           for r in landing.slice_conflicts(*_inputs(spark, files)).collect()}
    assert out == {
        ("T_1.csv", "a", "T_1.csv", "b", "same_partition"),
        ("T.csv", "a", "T_1.csv", "a", "whole_table"),
        ("T.csv", "a", "T_1.csv", "b", "whole_table"),
        ("T.csv", "a", "T_2.csv", "a", "whole_table"),
        ("T.csv", "a", "T_9.csv", "a", "whole_table"),
    }


def test_empty_extracts_and_relanded_zero_byte(spark):
    files = [
        (1, "a", "/landing/a/H_7.csv", ["K"]),            # header only
        (2, "a", "/landing/a/Z_3.csv", []),               # zero bytes
        (3, "a", "/landing/a/R_1.csv", ["K", "1"]),
        (4, "a", "/landing/a/R_1.csv", []),               # re-landed later as zero bytes
    ]
    got = {(r["file_id"], r["table_name"], r["load_partition"], r["kind"])
           for r in landing.empty_extracts(*_inputs(spark, files)).collect()}
    assert got == {(1, "H", 7, "header_only"), (2, "Z", 3, "zero_byte"), (4, "R", 1, "zero_byte")}
    current = {r["path"]: r["file_id"] for r in landing.landing_manifest(*_inputs(spark, files)).collect()}
    assert current == {"/landing/a/H_7.csv": 1, "/landing/a/R_1.csv": 3}


def test_late_rows_by_partition_day(spark):
    files = [(1, "a", "/landing/a/E_20200105.csv", ["K,AT", "1,2020/01/04 23:59:59", "2,2020/01/05 00:00:00", "3,"]),
             (2, "a", "/landing/a/E_202002.csv", ["K,AT", "4,2020/01/31 10:00:00", "5,2020/02/01 00:00:00"]),
             (3, "a", "/landing/a/E_7.csv", ["K,AT", "6,1999/01/01 00:00:00"])]
    layout = ing.Layout(root=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", database="dw_late")
    result = ing.ingest(spark, *_inputs(spark, files), layout)
    shapes = ing.table_shapes([r.asDict() for r in result.slices.collect()])
    got = {r["load_partition"]: (r["rows"], r["dated_rows"], r["late_rows"])
           for r in chk.late_partition_rows(spark, layout, shapes).collect()}
    assert got == {20200105: (3, 2, 1), 202002: (2, 2, 1)}


def test_report_round_trip_and_action_file(spark):
    listing = spark.createDataFrame(
        [("dw", "t", "000000000001", "role", "r one", ["ALTER", "SELECT"], "iam", "2024/12/31 00:00:00"),
         ("dw", "t", None, None, "IAM_ALLOWED_PRINCIPALS", ["SELECT"], None, "2024/12/31 00:00:00")],
        "SCHEMA string, TABLE_NAME string, ARN string, TYPE string, ROLE string, ACCESS array<string>, "
        "LEVEL string, AS_OF_DATE string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = rep.write_report(listing, root, "access_listing", dt.date(2024, 12, 31))
    assert path.endswith("/access_listing_20241231")
    back = {r["ROLE"]: r for r in rep.read_report(spark, path, listing.columns).collect()}
    assert back["r one"]["ACCESS"] == "['ALTER', 'SELECT']" and back["r one"]["ARN"] == "000000000001"
    assert back["IAM_ALLOWED_PRINCIPALS"]["ARN"] is None
    parsed = gr.parse_access_actions(action_files.read_action_file(spark, path, "grant"))
    got = {(r["principal"], tuple(r["permissions"])) for r in parsed.filter("valid").collect()}
    assert got == {("arn:aws:iam::000000000001:role/r one", ("ALTER", "SELECT")),
                   ("IAM_ALLOWED_PRINCIPALS", ("SELECT",))}
    again = rep.write_report(listing.filter(F.col("ARN").isNotNull()), root, "access_listing", "2024-12-31")
    assert again == path and spark.read.option("header", True).csv(path).count() == 1
