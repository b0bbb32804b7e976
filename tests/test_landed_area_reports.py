"""Reports over one small landing area: typed cells, faulty records, tables in the catalog, and access per role.

All rows, among them the faulty ones, are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from ferryline import jobs
from landed import landed

FILES = {
    "/schemas/core/S.csv": ["K,AMT,NOTE,AT", "0,0.1,-,1900/01/01 00:00:00"],
    "/landing/core/S_202401.csv": [
        "k,amt,note,at", '1,10.50,"a, b",2024/01/05 00:10:00', "3000000000,7.25,,2024/01/06 12:10:00", "-3000000000,x,n,2024/01/07 15:10:00",
        ' 12 ,2.5,"said ""hi""",2024-01-08', "5,1.5", "6,0.5,n,2024/01/08 09:00:00,surplus", ""],
    "/landing/core/S_202402.csv": ["AMT,K,NOTE,AT", "1,2,x,2024/02/01 00:00:00"],
    "/landing/core/D_007.csv": ["id,monkey,rate,day", "1,2,0.5,2024/02/01 13:00:00", "x,,3.5,"],
    "/landing/core/D_20240101.csv": ["ID,MONKEY,RATE", "9,9,9"],
    "/landing/core/N_1.csv": ["A,B", "1,x"],
    "/landing/core/N_2.csv": ["b,a", "5,1.5"],
    "/landing/core/E.csv": ["Q"],
}
S, D = 2, 4  # file ids of the two files that are read with declared types
DICTIONARY = [("DW", "D", "ID", 1, "NUMBER", 10, 0), ("DW", "D", "MONKEY", 2, "NUMBER", 10, 2), ("DW", "D", "RATE", 3, "NUMBER", 10, 2),
              ("DW", "D", "DAY", 4, "DATE", None, None), ("STG", "N", "A", 1, "NUMBER", None, None)]
CHECKS = [("DW", "S", "SELECT COUNT(*) FROM dw.s; ", "SELECT COUNT(DISTINCT k) FROM dw.S"), ("STG", "D", "SELECT COUNT(*) FROM stg.d", "SELECT 3"),
          ("DW", "GONE", "SELECT COUNT(*) FROM dw.gone", "SELECT 1"), ("DW", "NOTHING", "SELECT 1", "SELECT 1 WHERE false")]
ROLES = {"s": ["role/etl", "role/team a", "user/etl"], "E": ["role/team a", "role/deep/er"], "gone": ["role/etl"]}


@pytest.fixture(scope="module")
def area(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listing, records = landed(spark, FILES)
    granted = [("dw", table, [((f"arn:aws:iam::000000000001:{name}",), ["SELECT", "DROP"], ["SELECT"]) for name in names], dt.datetime(2024, 1, 1)) for table, names in ROLES.items()]
    tables = {
        "landed_files": listing, "extract_records": records,
        "column_dictionary": spark.createDataFrame(DICTIONARY, "owner string, table_name string, column_name string, column_id int, data_type string, data_precision int, data_scale int"),
        "count_checks": spark.createDataFrame(CHECKS, "owner string, table_name string, qry_1 string, qry_2 string"),
        "catalog_entries": spark.createDataFrame([("dw", t, False, "EXTERNAL_TABLE") for t in ROLES], "database_name string, table_name string, is_temporary boolean, table_type string"),
        "permission_dump": spark.createDataFrame(granted, "schema_name string, table_name string, principal_resource_permissions array<struct<principal: struct<identifier: string>, "
                                                          "permissions: array<string>, permissions_with_grant_option: array<string>>>, listed_at timestamp"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_cells_read_by_exemplar(spark, area):
    columns = [("K", "BIGINT"), ("AMT", "DOUBLE"), ("NOTE", "STRING"), ("AT", "TIMESTAMP")]
    values = [["1", "10.5", "a, b", "2024-01-05 00:10:00"], ["3000000000", "7.25", None, "2024-01-06 12:10:00"], ["-3000000000", None, "n", "2024-01-07 15:10:00"],
              [None, "2.5", 'said "hi"', None], ["5", "1.5", None, None], ["6", "0.5", "n", "2024-01-08 09:00:00"], [None] * 4]
    bad = {(3, "AMT"), (4, "K"), (4, "AT")}
    assert found(jobs.read_exemplar_extract(spark, area)) == {
        (S, i, name, kind, value, (i, name) in bad) for i, row in enumerate(values, 1) for (name, kind), value in zip(columns, row, strict=True)}


def test_cells_read_by_dictionary(spark, area):
    assert found(jobs.dictionary_typed_read(spark, area)) == {
        ("D", "ID", "BIGINT", 2, 1, 1, 1), ("D", "MONKEY", "BIGINT", 2, 1, 0, 1), ("D", "RATE", "DOUBLE", 2, 0, 0, 1), ("D", "DAY", "TIMESTAMP", 2, 1, 0, 1)}


def test_faulty_records_are_counted_and_set_aside(spark, area):
    text = FILES["/landing/core/S_202401.csv"]
    faults = {(S, 3): ("bad_cell", "AMT"), (S, 4): ("bad_cell", "K"), (S, 5): ("cell_count", None), (S, 6): ("cell_count", None), (S, 7): ("cell_count", None)}
    assert found(jobs.quarantine_malformed_records(spark, area)) == {
        (S, i, "S", 202401, *why, text[i]) for (_, i), why in faults.items()} | {(D, 2, "D", 7, "bad_cell", "ID", "x,,3.5,")}
    assert found(jobs.malformed_record_counts(spark, area)) == {
        (S, "/landing/core/S_202401.csv", "S", 7, 2, 1, 2, 5), (D, "/landing/core/D_007.csv", "D", 2, 0, 0, 1, 1)}


def test_values_that_other_schemas_would_lose(spark, area):
    assert found(jobs.integer_overflow_cells(spark, area)) == {("S", "K", 5, 2, 3000000000), ("D", "ID", 1, 0, 1), ("D", "MONKEY", 1, 0, 2)}
    assert found(jobs.twelve_hour_clock_risk(spark, area)) == {("S", "AT", 4, 2, 1, 1), ("D", "DAY", 1, 1, 0, 0)}
    assert found(jobs.schema_drift_by_partition(spark, area)) == {
        ("D", "ID", "INT,STRING", 2), ("D", "RATE", "DOUBLE,INT", 2), ("N", "A", "DOUBLE,INT", 2), ("N", "B", "INT,STRING", 2),
        ("S", "AMT", "INT,STRING", 2), ("S", "AT", "STRING,TIMESTAMP", 2), ("S", "K", "INT,STRING", 2)}


def test_published_tables(spark, area):
    assert found(jobs.published_table_stats(spark, area)) == {
        ("S", 1, 7, 4, 202401, 202401, False), ("D", 2, 3, 3, 7, 20240101, False), ("N", 2, 2, 2, 1, 2, False), ("E", 1, 0, 1, None, None, True)}
    assert found(jobs.ingest_six_digit_rule(spark, area).drop("last_landed")) == {
        ("S", 202401, "core", 7, 5), ("D_007", None, "core", 2, 0), ("D_20240101", None, "core", 1, 0), ("N_1", None, "core", 1, 0),
        ("N_2", None, "core", 1, 0), ("E", None, "core", 0, 0)}


def test_count_queries_and_probes(spark, area):
    assert found(jobs.count_validation_report(spark, area)) == {
        ("DW", "S", 7, 5, 2, False), ("STG", "D", 3, 3, 0, True), ("DW", "GONE", None, 1, None, False), ("DW", "NOTHING", 1, None, None, False)}
    assert found(jobs.probe_tables_full_scan(spark, area)) == {("dw", "s", "OK", 7), ("dw", "E", "OK", 0), ("dw", "gone", "FAILED", None)}
    assert found(jobs.object_validation_report(spark, area).drop("Time")) == {("dw", "gone", "FAILED")}


def test_access_per_role_and_schema(spark, area):
    listed = defaultdict(list)
    for r in jobs.access_listing_report(spark, area).collect():
        listed[r["ROLE"]].append((r["SCHEMA"], r["TABLE_NAME"]))
    assert len(listed) >= 3
    assert found(jobs.per_role_access_files(spark, area)) == {(role, len(at), len(set(at))) for role, at in listed.items()}
    (schema, grants, principals, tables), = found(jobs.approx_principals_per_schema(spark, area))
    assert (schema, grants, round(principals), round(tables)) == ("dw", 12, 4, 3)
