"""Loads share a catalog with tables that others defined, and leave those alone."""

from __future__ import annotations

import datetime as dt

from ferryline import jobs


def _inputs(spark, folder):
    at = dt.datetime(2024, 5, 1)
    tables = {
        "landed_files": ([(1, "core", "/landing/core/T_202401.csv", 9, at), (2, "core", "/landing/core/U.csv", 9, at)],
                         "file_id bigint, group_name string, path string, size_bytes bigint, landed_at timestamp"),
        "extract_records": ([(1, 0, "K"), (1, 1, "5"), (2, 0, "K"), (2, 1, "7")], "file_id bigint, record_no bigint, record string"),
        "count_checks": ([("STG", "T", "SELECT count(*) FROM stg.t", "SELECT count(DISTINCT K) FROM stg.t")], "owner string, table_name string, qry_1 string, qry_2 string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_tables_of_others_stay(spark, tmp_path):
    data = f"{tmp_path}/inputs"
    _inputs(spark, data)
    for database in ("dw", "stg"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in ("theirs", "u"):
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
            spark.range(3).write.parquet(f"{tmp_path}/{database}_{name}")
            spark.sql(f"CREATE TABLE {database}.{name} (id bigint) USING parquet LOCATION '{tmp_path}/{database}_{name}'")
    try:
        assert jobs.ingest_landing_batch(spark, data).count() == 2
        assert [tuple(r) for r in jobs.count_validation_report(spark, data).collect()] == [("STG", "T", 1, 1, 0, True)]
        for database in ("dw", "stg"):
            assert spark.table(f"{database}.theirs").count() == 3 and spark.table(f"{database}.u").columns == ["id"]
            assert [tuple(r) for r in spark.table(f"{database}.t").collect()] == [(5, 202401)]
    finally:
        for database in ("dw", "stg"):
            for name in ("theirs", "u"):
                spark.sql(f"DROP TABLE {database}.{name}")
