"""Loads, probes and exports whose work must not grow with the number of tables or slices."""

from __future__ import annotations

import threading
from pathlib import Path

from pyspark.sql import functions as F

from ferryline.operators import checks as chk
from ferryline.operators import reconciliation as rec
from ferryline.operators import versions as ver
from ferryline.plans import ingest as ing
from ferryline.sources import tables
from landed import landed, load, new_layout


def test_jobs_of_a_load_follow_column_layouts_not_tables(spark):
    def last_job() -> int:
        spark.range(1).collect()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    def jobs(tables: int) -> int:
        before = last_job()
        files = {f"/landing/core/T{i}X.csv": ["a,b", f"{i},x", f"{i + 1},y"] for i in range(tables)} | {"/landing/core/EMPTYX.csv": ["a,b"]}
        layout, rows, shapes = load(spark, files, f"many_{tables}")
        assert {r["table_name"]: r["rows"] for r in rows} == {f"T{i}X": 2 for i in range(tables)} | {"EMPTYX": 0}
        for root in (layout.stage, layout.target):
            found = {s["table_name"]: sorted(r["a"] for r in ing.read_shape(spark, layout, s, f"{root}/{s['table_name']}").collect()) for s in shapes}
            assert found == {f"T{i}X": [i, i + 1] for i in range(tables)} | {"EMPTYX": []}
        return last_job() - before - 2 * (tables + 1)

    assert jobs(14) - jobs(4) < 10


def test_slices_whose_own_types_differ_are_written_together(spark):
    files = {"/landing/core/D_202401.csv": ["a,b", "007,1.50", "8,"], "/landing/core/D_202402.csv": ["a,b", "x,2", "007,many"],
             "/landing/core/D_202403.csv": ["a,b"], "/landing/core/E_202401.csv": ["a,c", "1,2"], "/landing/core/E_202402.csv": ["a", "3"]}
    layout, rows, shapes = load(spark, files, "dw_own_types")
    assert {(r["table_name"], r["load_partition"]): r["rows"] for r in rows} == {("D", 202401): 2, ("D", 202402): 2, ("D", 202403): 0, ("E", 202401): 1, ("E", 202402): 1}
    for root in (layout.stage, layout.target):
        held = ing.read_shape(spark, layout, next(s for s in shapes if s["table_name"] == "D"), f"{root}/D").collect()
        assert {(r["load_partition"], r["a"], r["b"]) for r in held} == {(202401, "7", "1.5"), (202401, "8", None), (202402, "x", "2"), (202402, "007", "many")}
    columns = {tuple(r["names"]) for r in rows}
    assert len(list(Path(layout.work.removeprefix("file:")).glob("*/new_*"))) == len(columns) == 3


def test_only_tables_in_the_catalog_are_probed(spark, monkeypatch):
    load(spark, {"/landing/core/HERE_202401.csv": ["a", "1"]}, "dw_probes")
    probed, probe = [], chk._probe
    monkeypatch.setattr(chk, "_probe", lambda spark, schema, table, limit: probed.append(table) or probe(spark, schema, table, limit))
    inventory = spark.createDataFrame([("DW_probes", "here"), *[("dw_probes", f"gone_{i}") for i in range(50)], ("nowhere", "here")], "schema_name string, table_name string")
    for limit in (10, None):
        found = {(r.schema_name, r.table_name): r.status for r in chk.probe_tables(spark, inventory, limit).collect()}
        assert len(found) == 52 and [k for k, status in found.items() if status == chk.OK] == [("DW_probes", "here")]
    assert probed == ["here", "here"]


def test_counting_published_rows_reads_every_column_in_one_aggregation(spark):
    files = {f"/landing/core/C{i}X_{p}.csv": ["a,b", "1,x", "2,y"] for i in range(3) for p in (202401, 202402)}
    layout, rows, shapes = load(spark, files, "dw_counted")
    counts = chk.published_counts(spark, layout, shapes)
    assert sorted(tuple(r) for r in counts.collect()) == [(f"C{i}X", p, 2) for i in range(3) for p in (202401, 202402)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and plan.count("hash(a") == 3


def test_a_profile_job_reads_a_few_tables_however_many_there_are(spark, monkeypatch):
    layout = new_layout("dw_profiled")
    shapes = [{"table_name": f"P{i}", "names": ["k"], "types": ["BIGINT"]} for i in range(5)]
    for i, s in enumerate(shapes):
        spark.range(i, 7).selectExpr("id as k", "202401L as load_partition").coalesce(1).write.partitionBy("load_partition").parquet(f"{layout.target}/{s['table_name']}")
    together, union = [], chk._union
    monkeypatch.setattr(chk, "_union", lambda frames: together.append(len(frames)) or union(frames))
    monkeypatch.setattr(chk, "TABLES_AT_ONCE", 2)
    found = chk.column_profile(spark, layout, shapes).collect()
    assert sorted(tuple(r) for r in found) == [(f"P{i}", "k", 7 - i, 0, 7 - i, str(i), "6") for i in range(5)]
    assert sorted(together) == [1, 2, 2, 3]


def test_each_profile_job_lists_its_own_tables(spark, monkeypatch):
    layout, _, shapes = load(spark, {f"/landing/core/L{i}.csv": ["a", "1"] for i in range(3)}, "dw_listed")
    threads, read = set(), ing.read_shape
    monkeypatch.setattr(ing, "read_shape", lambda *a: threads.add(threading.current_thread()) or read(*a))
    assert len(chk.column_profile(spark, layout, shapes, approx=True).collect()) == 3
    assert threads and threading.main_thread() not in threads


def test_malformed_records_are_told_while_they_are_parsed(spark):
    files = {"/schemas/core/M.csv": ["a,b", "1,2024/01/01 00:00:00"], "/landing/core/M_1.csv": ["a,b", "1,2024/05/01 10:00:00", "x,", "2", ",,", "3,"], "/landing/core/N_1.csv": ["a,b", "1,x", "2", "z,y,"]}
    layout, rows, _ = load(spark, files, "dw_told")
    parsed = spark.read.parquet(*[str(p) for p in Path(layout.work.removeprefix("file:")).glob("*/parsed")])
    assert {(r["table_name"], r["rows"], r["malformed_rows"]) for r in rows} == {(r.table_name, r.n, r.bad) for r in parsed.groupBy("table_name").agg(F.count("*").alias("n"), F.count_if("malformed").alias("bad")).collect()}


def test_replaced_tables_are_read_back_together(spark, monkeypatch):
    listing, records = landed(spark, {f"/landing/core/{t}.csv": ["a,b", *["1,2"] * n] for n, t in enumerate(("NONE", "W X", "W+Y", "W%20Z"))})
    alone = []
    monkeypatch.setattr(ing, "read_published", lambda *a, **b: alone.append(a))
    found = ing.replace_whole_tables(spark, listing, records, new_layout("dw_back"))
    assert {(r.table_name, r.rows) for r in found.collect()} == {("NONE", 0), ("W X", 1), ("W+Y", 2), ("W%20Z", 3)} and not alone


def test_new_slices_of_tables_in_use_are_written_together(spark, monkeypatch):
    first = {f"/schemas/core/U{i}.csv": ["a,b", "1,1"] for i in range(3)} | {f"/landing/core/U{i}_{p}.csv": ["a,b", f"{i},{p}"] for i in range(3) for p in (1, 2)}
    more = {f"/landing/core/U{i}_{p}.csv": ["a,b", *lines] for i in range(3) for p, lines in ((3, ["6,7", "5,"]), (4, []))}
    layout = new_layout("dw_in_use")
    ing.ingest(spark, *landed(spark, first), layout)
    alone, write = [], ing._write_slices
    monkeypatch.setattr(ing, "_write_slices", lambda df, root, static: alone.append(root.rsplit("/", 1)[1]) or write(df, root, static))
    result = ing.ingest(spark, *landed(spark, first | {"/landing/core/U0_2.csv": ["a,b", "8,8", "9,9"]} | more), layout)
    assert set(alone) == {"U0"}
    shapes = ing.table_shapes([r.asDict() for r in result.slices.collect()])
    for root in (layout.stage, layout.target):
        held = {s["table_name"]: {tuple(r) for r in ing.read_shape(spark, layout, s, f"{root}/{s['table_name']}").collect()} for s in shapes}
        assert held == {f"U{i}": {(i, 1, 1), (6, 7, 3), (5, None, 3)} | ({(8, 8, 2), (9, 9, 2)} if i == 0 else {(i, 2, 2)}) for i in range(3)}


def test_only_records_that_are_compared_are_dealt_out(spark, monkeypatch):
    listing, records = landed(spark, {"/landing/core/R_1.csv": ["a", "1", "2"], "/landing/core/S_1.csv": ["a", *["3"] * 50], "/landing/core/R_1.csv ": ["a", "2", "4"]})
    listing = listing.withColumn("path", F.trim("path"))
    dealt, spread = [], tables.spread
    monkeypatch.setattr(tables, "spread", lambda df: dealt.append(df.count()) or spread(df))
    versions = ver.file_versions(listing, records)
    assert [tuple(r)[1:] for r in ver.version_changes(versions, ver.changed_rows(versions, records)).collect()] == [(3, 1, 1, 1, 1)]
    slices = [{"file_ids": [1], "table_name": "R", "load_partition": 1, "names": ["a"], "types": ["INT"], "exemplar_id": None}]
    assert [r.cells for r in rec.source_records(spark, records, slices).orderBy("record_no").collect()] == [["1"], ["2"]]
    assert dealt == [6, 3]
