"""Jobs that must agree with each other on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.operators import grants as gr


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def _set(df, cols=None):
    cols = cols or df.columns
    out = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((v is not None, str(v)) for v in t))


def test_stream_and_two_runs_equal_batch(spark, sf):
    batch = _set(jobs.ingest_landing_batch(spark, sf))
    assert batch
    assert _set(jobs.landing_stream_ingest(spark, sf)) == batch
    two = jobs.two_run_incremental_load(spark, sf)
    assert _set(two.drop("loaded_in")) == batch
    assert {r[0] for r in two.select("loaded_in").distinct().collect()} <= {1, 2}


def test_action_stream_equals_replay(spark, sf):
    assert _set(jobs.action_stream_apply(spark, sf)) == _set(jobs.replay_access_actions(spark, sf))


def test_roundtrip_and_reconciliation(spark, sf):
    rt = jobs.extract_roundtrip_check(spark, sf).collect()
    assert rt and all(r["mismatched_rows"] == 0 and r["rows_before"] == r["rows_after"] for r in rt)
    assert all(r["valid"] for r in jobs.load_reconciliation(spark, sf).collect())


def test_estimates_within_five_percent(spark, sf):
    exact = {(r["table_name"], r["column_name"]): r["distinct_values"] for r in jobs.column_profile(spark, sf).collect()}
    for r in jobs.approx_column_profile(spark, sf).collect():
        e = exact[(r["table_name"], r["column_name"])]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e + 1e-9
    keys = {r["TABLE_NAME"]: r["DISTINCT_KEY_CNT"] for r in jobs.key_uniqueness_check(spark, sf).collect()}
    for r in jobs.approx_distinct_keys(spark, sf).collect():
        assert abs(r["approx_distinct"] - keys[r["table_name"]]) <= 0.05 * keys[r["table_name"]] + 1e-9


def test_mirror_rebuilds_inventory_grants(spark, sf):
    mirrored = _set(jobs.mirror_access_report(spark, sf), gr.KEY)
    inv = jobs.table_inventory(spark, sf)
    on_inventory = jobs.normalize_grants(spark, sf).join(inv, ["schema_name", "table_name"], "left_semi")
    assert mirrored == _set(on_inventory, gr.KEY)


def test_sync_never_removes_and_closure_contains_first_pass(spark, sf):
    start = _set(jobs.normalize_grants(spark, sf), gr.KEY)
    after = _set(jobs.role_access_sync_run(spark, sf), gr.KEY)
    assert set(start) <= set(after)
    first = _set(jobs.role_sync_additions(spark, sf), gr.KEY)
    closure = jobs.role_sync_closure(spark, sf)
    assert set(first) == set(_set(closure.filter(F.col("round") == 1), gr.KEY))


def test_publish_reports_missing_stage(spark, sf):
    out = {(r["table_name"], r["load_partition"]): r["status"] for r in jobs.publish_stage_to_target(spark, sf).collect()}
    assert out[("NO_SUCH_TABLE", 1)] == "missing_stage"
    assert sum(1 for s in out.values() if s == "published") >= 1
