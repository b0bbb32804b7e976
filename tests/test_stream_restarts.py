"""Streams that stop and start again end with the result of one pass over all input."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.operators import grants as gr
from ferryline.streaming import action_stream, arrivals


def _rows(df):
    return sorted(map(str, df.collect()))


def test_requests_go_on_from_the_stored_state(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sf = f"{data_root}/sf0.001"
    actions = jobs.read_table(spark, sf, "access_actions").dropDuplicates(["action_id"])
    start = jobs.normalize_grants(spark, sf)

    def run():
        return _rows(action_stream.run_action_stream(spark, f"{root}/in", start, f"{root}/ck", f"{root}/out", "eu-west-1"))

    def replayed(df):
        return _rows(gr.replay_actions(start, gr.parse_access_actions(df, "eu-west-1")))

    odd = actions.filter(F.col("action_id") % 2 == 1)
    odd.write.mode("append").parquet(f"{root}/in")
    assert run() == replayed(odd)
    assert run() == replayed(odd)  # nothing new
    actions.filter(F.col("action_id") % 2 == 0).write.mode("append").parquet(f"{root}/in")
    assert run() == replayed(actions)


def test_arrivals_stay_after_a_restart(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.read_table(spark, f"{data_root}/sf0.001", "landed_files").write.parquet(f"{root}/in")
    args = (spark, f"{root}/in", f"{root}/ck", f"{root}/hourly")
    first = _rows(arrivals.run_arrivals_stream(*args))
    assert first and _rows(arrivals.run_arrivals_stream(*args)) == first


def test_late_listings_change_only_their_hours(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    args = (spark, f"{root}/in", f"{root}/ck", f"{root}/hourly")

    def land(*rows):
        listing = [(i, g, path, size, dt.datetime(2024, 5, 1, hour, 30)) for i, g, path, size, hour in rows]
        schema = "file_id bigint, group_name string, path string, size_bytes bigint, landed_at timestamp"
        spark.createDataFrame(listing, schema).write.mode("append").parquet(f"{root}/in")
        return {(r.group_name, r.window_start.hour, r.files, r.bytes, r.relanded) for r in arrivals.run_arrivals_stream(*args).collect()}

    assert land((1, "a", "x", 5, 3), (1, "a", "x", 5, 3), (2, None, "y", None, 3)) == {("a", 3, 1, 5, 0), (None, 3, 1, 0, 0)}
    assert land((1, "a", "x", 5, 3), (3, "b", "x", 7, 1)) == {("a", 3, 1, 5, 1), (None, 3, 1, 0, 0), ("b", 1, 1, 7, 0)}
    assert land((4, "b", "x", 1, 1)) == {("a", 3, 1, 5, 1), (None, 3, 1, 0, 0), ("b", 1, 2, 8, 0)}
    assert [tuple(r)[2:5] for r in spark.read.parquet(f"{root}/hourly/batch=2").collect()] == [(1, 1, 0)]
