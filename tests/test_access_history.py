"""Periods of held access; grants and requests are made up for the test."""

from __future__ import annotations

import datetime as dt

from ferryline import jobs
from ferryline.operators import grants as gr


def _day(n):
    return None if n is None else dt.datetime(2024, 1, n)


def test_periods_by_hand(spark):
    start = spark.createDataFrame([("s", "t", "kept", "SELECT", True), ("s", "t", "again", "SELECT", True)],
                                  "schema_name string, table_name string, principal string, permission string, grantable boolean")
    log = [("again", "grant", 2), ("again", "revoke", 3), ("again", "revoke", 4), ("again", "grant", 6),
           ("new", "grant", 5), ("new", "grant", 7), ("new", "revoke", 8), ("brief", "grant", 9), ("brief", "revoke", 9)]
    requests = spark.createDataFrame(
        [(i, a, "s", "t", p, ["SELECT"], True, _day(d)) for i, (p, a, d) in enumerate(log)],
        "action_id bigint, action string, schema_name string, table_name string, principal string, "
        "permissions array<string>, valid boolean, submitted_at timestamp")
    found = {(r["principal"], r["grantable"], r["held_from"], r["held_to"])
             for r in gr.access_history(start, requests).collect()}
    assert found == {("kept", True, None, None), ("again", True, None, _day(3)), ("again", False, _day(6), None),
                     ("new", False, _day(5), _day(8))}


def test_open_periods_equal_the_replayed_log(spark, data_root):
    sf = f"{data_root}/sf0.01"
    still = jobs.access_history(spark, sf).filter("held_to IS NULL").select(*gr.GRANT_COLUMNS)
    assert sorted(map(str, still.collect())) == sorted(map(str, jobs.replay_access_actions(spark, sf).collect()))
