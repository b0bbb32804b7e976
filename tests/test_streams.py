"""Landing stream: restarts reload nothing, and a newly landed file changes only its slice.

All file contents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from ferryline.plans import ingest as ing
from ferryline.streaming import landing_stream as lst

LISTING = "file_id bigint, group_name string, path string, size_bytes bigint, landed_at timestamp"
RECORDS = "file_id bigint, record_no bigint, record string"


def _land(spark, folder, batch, files):
    """Drop one batch of listing rows and records as new Parquet files in the source folders."""
    listing = [(fid, "g", p, 1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=fid)) for fid, p, _ in files]
    records = [(fid, i, r) for fid, _, recs in files for i, r in enumerate(recs)]
    spark.createDataFrame(listing, LISTING).write.parquet(f"{folder}/landed_files/batch={batch}")
    spark.createDataFrame(records, RECORDS).write.parquet(f"{folder}/extract_records/batch={batch}")


def _slices(result):
    return {(r["table_name"], r["load_partition"], r["rows"]) for r in result.slices.collect()}


def test_restart_and_new_arrivals(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{root}/src"
    _land(spark, src, 1, [(1, "/landing/g/A_1.csv", ["K", "1", "2"]), (2, "/landing/g/B.csv", ["K", "3"])])
    layout = ing.Layout(root=f"{root}/wh", database="dw_stream_test")
    args = (spark, f"{src}/landed_files", f"{src}/extract_records", layout, f"{root}/ck", f"{root}/bronze")

    first = lst.run_landing_stream(*args)
    assert _slices(first) == {("A", 1, 2), ("B", None, 1)}

    again = lst.run_landing_stream(*args)
    assert again.run == first.run and _slices(again) == _slices(first)

    _land(spark, src, 2, [(3, "/landing/g/A_2.csv", ["K", "4"]), (4, "/landing/g/A_1.csv", ["K", "5", "6", "7"])])
    third = lst.run_landing_stream(*args)
    assert _slices(third) == {("A", 1, 3), ("A", 2, 1), ("B", None, 1)}
    assert set(third.written) == {("A", 1), ("A", 2)}
    assert spark.table("dw_stream_test.a").count() == 4


def test_late_records_are_published_without_a_new_listing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{root}/src"
    _land(spark, src, 1, [(1, "/landing/g/A_1.csv", ["K", "1"]), (2, "/landing/g/B.csv", [])])
    layout = ing.Layout(root=f"{root}/wh", database="dw_late_records")
    query = lst.run_landing_stream(spark, f"{src}/landed_files", f"{src}/extract_records", layout, f"{root}/ck", f"{root}/bronze",
                                   available_now=False, every="1 second")
    try:
        query.processAllAvailable()
        published = lambda: {(r.table_name, r.load_partition, r.rows) for r in ing.published_slices(spark, layout).collect()}
        assert published() == {("A", 1, 1)}
        spark.createDataFrame([(1, 5, "2"), (1, 5, "2"), (2, 0, "K"), (2, 1, "7")], RECORDS).write.parquet(f"{src}/extract_records/batch=2")
        query.processAllAvailable()
        assert published() == {("A", 1, 2), ("B", None, 1)}
    finally:
        query.stop()
