"""Loads into a used warehouse: changed types, late exemplars, rejected and dropped extracts."""

from __future__ import annotations

import datetime as dt
import tempfile

from ferryline.plans import ingest as ing

JAN = "/landing/core/T_202401.csv"
FEB = "/landing/core/T_202402.csv"
ONLY = "/landing/core/ONLY.csv"


def _inputs(spark, files: dict[str, list[str]]):
    """Landing tables from path -> records; files land an hour apart in the given order."""
    listing, records = [], []
    for i, (path, lines) in enumerate(files.items(), 1):
        group = None if path.startswith("/schemas") else "core"
        listing.append((i, group, path, 10, dt.datetime(2024, 5, 1, i)))
        records += [(i, n, line) for n, line in enumerate(lines)]
    return (spark.createDataFrame(listing, "file_id bigint, group_name string, path string, size_bytes bigint, "
                                           "landed_at timestamp"),
            spark.createDataFrame(records, "file_id bigint, record_no bigint, record string"))


def _layout(name: str) -> ing.Layout:
    return ing.Layout(root=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", database=name)


def _table(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def test_a_wider_type_keeps_every_value_of_all_slices(spark):
    layout = _layout("dw_wider")
    first = {JAN: ["K,V", "1,10", "2,20"]}
    ing.ingest(spark, *_inputs(spark, first), layout)
    assert _table(spark, "dw_wider.T") == [(1, 10, 202401), (2, 20, 202401)]
    result = ing.ingest(spark, *_inputs(spark, first | {FEB: ["K,V", "x,3000000000"]}), layout)
    assert _table(spark, "dw_wider.T") == [("1", 10, 202401), ("2", 20, 202401), ("x", 3000000000, 202402)]
    assert {r["load_partition"]: r["loaded_in"] for r in result.slices.collect()} == {202401: 1, 202402: 2}


def test_a_dropped_partition_leaves_the_others_alone(spark):
    layout = _layout("dw_dropped")
    files = {JAN: ["K", "1"], FEB: ["K", "2"], ONLY: ["K", "3"]}
    ing.ingest(spark, *_inputs(spark, files), layout)
    listing, records = _inputs(spark, files)
    result = ing.ingest(spark, listing.filter("file_id = 1"), records, layout)
    assert [(r["table_name"], r["load_partition"], r["loaded_in"]) for r in result.slices.collect()] == [("T", 202401, 1)]
    assert _table(spark, "dw_dropped.T") == [(1, 202401)]
    assert not spark.catalog.tableExists("dw_dropped.ONLY")


def test_one_extract_into_a_used_warehouse(spark):
    layout = _layout("dw_used")
    listing, records = _inputs(spark, {JAN: ["K", "1"], FEB: ["K", "2"], ONLY: ["K", "3"]})
    ing.ingest(spark, listing, records, layout)
    for _ in range(2):
        row = ing.ingest_extract(spark, listing, records, layout, "core", "T_202401.csv").first()
        assert (row["load_partition"], row["rows"], row["rejected_files"]) == (202401, 1, 0)
        assert _table(spark, "dw_used.T") == [(1, 202401), (2, 202402)] and _table(spark, "dw_used.ONLY") == [(3,)]


def test_a_late_exemplar_types_or_rejects_what_was_loaded(spark):
    layout = _layout("dw_late")
    files = {JAN: ["K", "1"], ONLY: ["K", "3"]}
    ing.ingest(spark, *_inputs(spark, files), layout)
    late = files | {"/schemas/core/T.csv": ["K", "text"], "/schemas/core/ONLY.csv": ["OTHER", "1"]}
    result = ing.ingest(spark, *_inputs(spark, late), layout)
    assert [(r["table_name"], r["loaded_in"]) for r in result.slices.collect()] == [("T", 2)]
    assert _table(spark, "dw_late.T") == [("1", 202401)]
    assert not spark.catalog.tableExists("dw_late.ONLY")
