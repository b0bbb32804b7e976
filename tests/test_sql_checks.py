"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from ferryline import jobs
from ferryline.operators import dictionary, grants, landing
from ferryline.streaming import arrivals

TABLES = ["landed_files", "extract_records", "column_dictionary", "count_checks", "catalog_entries",
          "permission_dump", "access_actions", "role_mapping"]

CASES = {
    "landing_manifest": (jobs.landing_manifest, landing.LANDING_MANIFEST_SQL),
    "latest_file_versions": (jobs.latest_file_versions, landing.LATEST_FILE_VERSIONS_SQL),
    "landing_group_summary": (jobs.landing_group_summary, landing.LANDING_GROUP_SUMMARY_SQL),
    "extract_name_rules": (jobs.extract_name_rules, landing.EXTRACT_NAME_RULES_SQL),
    "empty_extracts": (jobs.empty_extracts, landing.EMPTY_EXTRACTS_SQL),
    "classify_dictionary_columns": (jobs.classify_dictionary_columns, dictionary.CLASSIFY_COLUMNS_SQL),
    "exemplar_generation": (jobs.exemplar_generation, dictionary.EXEMPLARS_SQL),
    "table_inventory": (jobs.table_inventory, grants.TABLE_INVENTORY_SQL),
    "normalize_grants": (jobs.normalize_grants, grants.NORMALIZE_GRANTS_SQL),
    "orphan_grants": (jobs.orphan_grants, grants.ORPHAN_GRANTS_SQL),
    "tables_without_grants": (jobs.tables_without_grants, grants.TABLES_WITHOUT_GRANTS_SQL),
    "grant_option_holders": (jobs.grant_option_holders, grants.GRANT_OPTION_HOLDERS_SQL),
    "access_counts_by_schema": (jobs.access_counts_by_schema, grants.ACCESS_COUNTS_BY_SCHEMA_SQL),
    "grant_select_all_tables": (jobs.grant_select_all_tables, grants.GRANT_SELECT_ALL_TABLES_SQL),
    "duplicate_action_requests": (jobs.duplicate_action_requests, grants.DUPLICATE_ACTION_REQUESTS_SQL),
    "parse_access_actions": (jobs.parse_access_actions, grants.PARSE_ACCESS_ACTIONS_SQL),
    "grant_action_file": (jobs.grant_action_file, grants.GRANT_ACTION_FILE_SQL),
    "revoke_action_file": (jobs.revoke_action_file, grants.REVOKE_ACTION_FILE_SQL),
    "unapplied_grant_requests": (jobs.unapplied_grant_requests, grants.UNAPPLIED_GRANT_REQUESTS_SQL),
    "principal_directory": (jobs.principal_directory, grants.PRINCIPAL_DIRECTORY_SQL),
    "landing_arrivals_hourly": (jobs.landing_arrivals_hourly, arrivals.ARRIVALS_HOURLY_SQL),
    "access_listing_report": (jobs.access_listing_report, grants.ACCESS_LISTING_SQL),
    "compact_access_report": (jobs.compact_access_report, grants.COMPACT_ACCESS_LISTING_SQL),
    "role_sync_additions": (jobs.role_sync_additions, grants.ROLE_SYNC_ADDITIONS_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(t):
    return tuple((v is not None, str(v)) for v in t)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for sf in ("sf0.01", "odd"):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{sf}/{t}.parquet')")
        cons[sf] = con
    return cons


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, duck, name, sf):
    fn, sql = CASES[name]
    got = fn(spark, f"{data_root}/{sf}")
    cols = got.columns
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=_key)
    res = duck[sf].execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols
    want_rows = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert got_rows == want_rows
