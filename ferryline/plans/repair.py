"""Repairs of published tables: surplus rows of a key set aside, and failed cells read a second time.

Published files keep the source record of every row, so repairs work on the
tables as they are, and running one again changes nothing.  Only slices with
something to repair are written again, through the stage like any load.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryline.functions import csv_cells as cc
from ferryline.operators import constraints as con
from ferryline.operators import extracts as ex
from ferryline.operators import landing
from ferryline.operators import reconciliation as rec
from ferryline.operators.checks import _union
from ferryline.plans import ingest as ing

SOURCE = [ing.SOURCE_FILE, ing.SOURCE_RECORD]
LAYOUTS = ("yyyy-MM-dd", "dd/MM/yyyy HH:mm")


def _rewrite(spark: SparkSession, layout: ing.Layout, slices: list[dict], change: Callable[[DataFrame, dict], DataFrame]) -> None:
    """Write slices (log rows, with the rows they will hold) again after ``change``, which gets those of one column layout."""
    groups: dict[tuple, list] = {}
    for r in slices:
        groups.setdefault((r["table_name"], tuple(r["names"]), tuple(r["types"]), tuple(r["stored"])), []).append(r)
    by_table: dict[str, list] = {}
    for (table, *_), rs in groups.items():
        by_table.setdefault(table, []).append(rs)

    def write(item: tuple[str, list]) -> None:
        table, parts = item
        root = f"{layout.target}/{table}"
        for rs in parts:
            names, stored = list(rs[0]["names"]), list(rs[0]["stored"])
            held = spark.read.schema(ing.file_schema(names, stored).add("load_partition", T.LongType())).option("basePath", root).parquet(
                *[ing.slice_dir(root, r["load_partition"]) for r in rs])
            ing.replace_slices(spark, layout, table, change(held, rs[0]), names, stored, {r["load_partition"]: r["rows"] for r in rs})
        name = f"{ing._q(layout.database)}.{ing._q(table)}"
        if ing.CATALOG_NAME.match(table) and spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)

    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        list(pool.map(write, by_table.items()))


def deduplicate_keys(spark: SparkSession, layout: ing.Layout, landed_files: DataFrame, constraints: DataFrame, owner: str = "DW") -> DataFrame:
    """Publish each table with a declared primary key so that every key occurs once; returns the rows set aside.

    Of all rows with one key, in whatever slice, that of the extract applied last
    stays; within it, that of the largest path, then record number.  Rows with an
    incomplete key go too.  Of several keys of a table, the one with the smallest
    constraint name counts; tables that lack a key column stay as they are.  The
    rows set aside are written to ``<root>/set_aside/<table>`` with all their
    columns.
    """
    slices = [r.asDict() for r in ing.published_slices(spark, layout).collect()]
    shapes = {s["table_name"]: s for s in ing.table_shapes(slices)}
    declared = constraints.filter((F.col("owner") == owner) & (F.col("constraint_type") == "P")).groupBy("table_name").agg(
        F.min_by("column_names", "constraint_name").alias("columns")).collect()
    keys = {r["table_name"]: key for r in declared if r["table_name"] in shapes and (key := con.key_of(shapes[r["table_name"]], r["columns"])) is not None}
    columns = "file_id bigint, record_no bigint, table_name string, load_partition bigint, reason string, kept_file_id bigint, kept_record_no bigint"
    if not keys:
        return spark.createDataFrame([], columns)

    applied = sorted(slices, key=lambda r: (r["ord_landed"], r["extract_name"], r["group_name"] or "", r["group_name"] is not None))
    files = spark.createDataFrame([(f, i) for i, r in enumerate(applied) for f in r["file_ids"]], "file_id bigint, applied int").join(
        landing.unique_listing(landed_files).select("file_id", "path"), "file_id")
    rows = _union([ing.read_published(spark, layout, t, shapes[t]["names"], shapes[t]["types"], sources=True).select(
        F.lit(t).alias("table_name"), "load_partition", F.col(ing.SOURCE_FILE).alias("file_id"), F.col(ing.SOURCE_RECORD).alias("record_no"), key.alias("key")) for t, key in keys.items()])
    ranked = rows.join(files, "file_id").select("table_name", "load_partition", "key", F.struct("applied", "path", "record_no", "file_id").alias("row"))
    repeated = ranked.filter(F.col("key").isNotNull()).groupBy("table_name", "key").agg(F.max("row").alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    surplus = ranked.join(repeated, ["table_name", "key"], "left").filter(F.col("key").isNull() | (F.col("row") != F.col("kept")))
    aside = ing.materialize(surplus.select(
        F.col("row.file_id").alias("file_id"), F.col("row.record_no").alias("record_no"), "table_name", "load_partition",
        F.when(F.col("key").isNull(), "null_key").otherwise("duplicate").alias("reason"),
        F.col("kept.file_id").alias("kept_file_id"), F.col("kept.record_no").alias("kept_record_no")), f"{layout.work}/aside_{uuid.uuid4().hex}")

    gone = {(r["table_name"], r["load_partition"]): r["count"] for r in aside.groupBy("table_name", "load_partition").count().collect()}
    touched = [r | {"rows": r["rows"] - gone[at], "malformed_rows": None} for r in slices if (at := (r["table_name"], r["load_partition"])) in gone]
    marks = aside.select(F.col("file_id").alias(ing.SOURCE_FILE), F.col("record_no").alias(ing.SOURCE_RECORD), "reason")
    for table in {r["table_name"] for r in touched}:
        shape = shapes[table]
        (ing.read_published(spark, layout, table, shape["names"], shape["types"], sources=True)
         .join(marks, SOURCE).write.mode("append").parquet(f"{layout.root}/set_aside/{table}"))
    _rewrite(spark, layout, touched, lambda held, _: held.join(marks, SOURCE, "left_anti"))
    if touched:
        ing.log_changes(spark, layout, slices, touched)
    return aside


def second_reading(cell: Column, column_type: Column, layouts: tuple[str, ...] = LAYOUTS) -> Column:
    """A failed cell in the form its type has in extracts, NULL if it can't be read.

    White space of any kind around it is dropped, and a timestamp may have one of
    the further ``layouts``, digit for digit and for dates that exist.
    """
    space = r"(?U)^\s++"
    bare = F.reverse(F.regexp_replace(F.reverse(F.regexp_replace(cell, space, "")), space, ""))
    times = []
    for form in layouts:
        at = F.try_to_timestamp(bare, F.lit(form))
        times.append(F.when(F.date_format(at, form) == bare, F.date_format(at, cc.TIMESTAMP_PATTERN)))
    return F.when(cc.converts_by_name(bare, column_type) & (bare != ""), bare).when(column_type == "TIMESTAMP", F.coalesce(*times) if times else F.lit(None))


def recover_cells(spark: SparkSession, layout: ing.Layout, extract_records: DataFrame, layouts: tuple[str, ...] = LAYOUTS) -> DataFrame:
    """Read cells that did not convert a second time and publish the recovered values in place of their NULLs.

    Returns every failed cell of a published row with its text and, where the
    second reading worked, its ``value``; see :func:`second_reading`.
    """
    slices = [r.asDict() for r in ing.published_slices(spark, layout).collect()]
    typed = [r for r in slices if r["exemplar_id"] is not None]
    columns = ["file_id", "record_no", "table_name", "load_partition", "column_name", "column_type", "cell"]
    if not typed:
        return spark.createDataFrame([], "file_id bigint, record_no bigint, table_name string, load_partition bigint, column_name string, column_type string, cell string, value string")
    cells = ex.explode_columns(rec.source_records(spark, extract_records, typed)).filter(rec.failed(F.col("cell"), F.col("column_type")))
    failed = ing.materialize(cells.select(*columns, second_reading(F.col("cell"), F.col("column_type"), layouts).alias("again")), f"{layout.work}/failed_{uuid.uuid4().hex}")
    recovered = failed.filter(F.col("again").isNotNull())
    found = {(r["table_name"], r["load_partition"]) for r in recovered.select("table_name", "load_partition").distinct().collect()}
    per_row = recovered.groupBy(F.col("file_id").alias(ing.SOURCE_FILE), F.col("record_no").alias(ing.SOURCE_RECORD)).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "again"))).alias("_again"))

    def fill(held: DataFrame, shape: dict) -> DataFrame:
        values = [F.coalesce(F.col(ing._q(n)), ing.restate(cc.convert(F.col("_again")[n], own), own, kept)).alias(n)
                  for n, own, kept in zip(shape["names"], shape["types"], shape["stored"])]
        return held.join(per_row, SOURCE, "left").select(*values, *SOURCE, "load_partition")

    _rewrite(spark, layout, [r for r in typed if (r["table_name"], r["load_partition"]) in found], fill)
    return failed.select(*columns, cc.convert_by_name(F.col("again"), F.col("column_type")).alias("value"))
