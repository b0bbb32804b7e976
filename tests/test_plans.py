"""Plan shapes that keep jobs scalable: pruned scans, no pair-producing joins, map-side aggregation."""

from __future__ import annotations

import re

import pytest

from ferryline import jobs
from ferryline.operators import landing


def _formatted(df) -> str:
    qe = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return qe.explainString(mode)


def test_manifest_reads_only_record_ids(spark, data_root):
    plan = _formatted(jobs.landing_manifest(spark, f"{data_root}/sf0.01"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    # The listing scan carries path; every other scan with file_id reads the record table.
    record_scans = [s for s in schemas if "file_id" in s and "path" not in s]
    assert record_scans and all("record:" not in s for s in record_scans)


@pytest.mark.parametrize("name", ["normalize_grants", "replay_access_actions", "role_sync_additions",
                                  "slice_conflicts", "access_listing_report", "unapplied_grant_requests"])
def test_no_pair_producing_joins(spark, data_root, name):
    plan = _formatted(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_file_statistics_aggregate_map_side_without_the_text(spark, data_root):
    er = jobs.read_table(spark, f"{data_root}/sf0.01", "extract_records")
    plan = _formatted(landing.file_stats(er))
    counting = [step for step in plan.split("\n\n") if "partial_count" in step]
    assert counting and all("HashAggregate" in step and "record#" not in step for step in counting)


def test_headers_are_found_without_moving_other_texts(spark):
    records = spark.range(200_000).selectExpr("id % 500 AS file_id", "id DIV 500 AS record_no", "CAST(id AS STRING) AS record")
    wanted = records.filter("record_no IN (0, 399)").select("file_id", "record_no")
    picked = landing.marked_records(records, wanted)
    assert wanted.subtract(picked.select("file_id", "record_no")).isEmpty() and picked.count() < 1100
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    stats = landing.file_stats(records)
    assert stats.filter("header <> file_id OR last_record <> file_id + 399 * 500 OR n_records <> 400").isEmpty() and stats.count() == 500
