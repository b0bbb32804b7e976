"""Batch load of the landing area into published Parquet tables.

An *extract* is the current landing files sharing (group_name, extract_name):
one file or the part files of one directory.  Its name routes it to a target
``table_name`` (shared by all groups, case-sensitive) and a ``load_partition``;
a NULL partition means the extract replaces the whole table.  Extracts apply in
order of their latest landed_at (ties: extract_name, then group_name).

Rather than replaying that order one extract at a time, the plan computes the
final state directly: per table, the last whole-table extract and, per
partition, the last extract that came after it.  Only those winning extracts
are read.  Steps:

1. manifest of current extracts, schema exemplars and header checks;
2. winners per slice (aggregations over the manifest);
3. one parse pass over the winners' records, written once, partitioned by table;
4. per table: typed rows written to the stage (dynamic partition overwrite;
   static when the table is replaced whole), header-only slices emptied;
5. publish: each staged slice copied to the target, counts compared;
6. table definitions written and tables registered in the session catalog;
7. a load log recording which extract version wrote each slice.

The log makes a rerun incremental: slices whose winning extract version is
already published are skipped, so a rerun after a stop, a second run after
more files landed, or a streaming micro-batch does only the missing work.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ferryline.functions import csv_cells as cc
from ferryline.functions import naming
from ferryline.operators import extracts as ex
from ferryline.operators import landing

LOG = logging.getLogger(__name__)
NULL_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"
CATALOG_NAME = re.compile(r"^[A-Za-z0-9_]+$")
SPARK_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
               "TIMESTAMP": T.TimestampType(), "STRING": T.StringType()}
CATALOG_TYPES = {"BIGINT": "bigint", "INT": "int", "DOUBLE": "double",
                 "TIMESTAMP": "timestamp", "STRING": "string"}
#: Columns that every published file has besides the declared ones: the record that a row comes from.
SOURCE_FILE, SOURCE_RECORD = "_source_file", "_source_record"
#: Table property that marks the catalog entries which this library made; no other entry is ever replaced or dropped.
MARK = "ferryline.root"
#: Size of a row group of parsed records, as held in memory while it is written.
ROW_GROUP_BYTES = 32 << 20
SLICE_COLUMNS = ["table_name", "load_partition", "group_name", "rows", "malformed_rows", "last_landed"]
LOG_SCHEMA = (
    "table_name string, load_partition bigint, group_name string, extract_name string, "
    "version string, rows bigint, malformed_rows bigint, last_landed timestamp, "
    "n_data_columns int, names array<string>, types array<string>, stored array<string>, "
    "ord_landed timestamp, loaded_in int, file_ids array<bigint>, exemplar_id bigint"
)


@dataclass
class Layout:
    """Storage roots of one published warehouse (all on shared storage)."""

    root: str
    database: str = "dw"
    rule: str = naming.SUFFIX
    threads: int = 8

    @property
    def stage(self) -> str:
        return f"{self.root}/stage"

    @property
    def target(self) -> str:
        return f"{self.root}/target"

    @property
    def ddl(self) -> str:
        return f"{self.root}/ddl"

    @property
    def log(self) -> str:
        return f"{self.root}/_load_log"

    @property
    def work(self) -> str:
        return f"{self.root}/_work"


@dataclass
class LoadResult:
    """What a load did: the slice report and the plan it followed."""

    slices: DataFrame
    run: int
    written: list = field(default_factory=list)
    rejected_files: DataFrame | None = None


def slice_dir(table_root: str, partition) -> str:
    return f"{table_root}/load_partition={NULL_PARTITION_DIR if partition is None else partition}"


# --------------------------------------------------------------------------
# Planning
# --------------------------------------------------------------------------

def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame once as Parquet under the workspace and read it back.

    Cuts lineage like a reliable checkpoint, in one job (a checkpoint of an
    uncached plan computes it twice), and survives executor loss.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def plan_extracts(landed_files: DataFrame, extract_records: DataFrame,
                  rule: str = naming.SUFFIX, work: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Checked manifest files and one row per extract with its order and rejection flag.

    An extract's version covers its files, their record counts and its exemplar.

    With ``work`` (a folder on shared storage) the per-file statistics, one row
    per file from a single pass over the records, are written there once and all
    planning reads them.
    """
    cur = landing.current_files(landed_files, extract_records)
    if work is not None:
        cur = materialize(cur, f"{work}/{uuid.uuid4().hex}/current_files")
    man = landing.manifest_from_current(cur, rule)
    exl = ex.exemplar_layouts(cur)
    files = ex.with_header_check(ex.file_layouts(man, exl, None, use_dictionary=False))
    files = files.withColumn(
        "issue", F.when(F.col("has_exemplar"), F.col("issue")).cast("string"))
    extracts = files.groupBy("group_name", "extract_name").agg(
        F.first("table_name").alias("table_name"),
        F.first("load_partition").alias("load_partition"),
        F.first("has_exemplar").alias("has_exemplar"),
        F.max("landed_at").alias("last_landed"),
        F.bool_or(F.col("issue").isNotNull()).alias("rejected"),
        F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.bit_xor(F.xxhash64("file_id", "n_records")).cast("string"),
                    F.coalesce(F.max("exemplar_file_id").cast("string"), F.lit("-"))).alias("version"),
        F.min_by("found", "path").alias("first_names"),
        F.first("names", ignorenulls=True).alias("ex_names"),
        F.first("types", ignorenulls=True).alias("ex_types"),
        F.array_sort(F.collect_set("file_id")).alias("file_ids"),
        F.max("exemplar_file_id").alias("exemplar_id"),
    )
    return files, extracts


def winners(extracts: DataFrame) -> DataFrame:
    """Extracts whose rows end up published: the final state of applying all in order.

    Per table the last whole-table extract wins the NULL slice; per partition
    the last extract ordered after it wins that partition.  Rejected extracts are
    never applied.  Both steps are aggregations.
    """
    applied = extracts.filter(~F.col("rejected")).withColumn(
        "ord", F.struct("last_landed", "extract_name", F.coalesce("group_name", F.lit(""))
                        .alias("g"), F.col("group_name").isNotNull().alias("gn")))
    best = applied.groupBy("table_name", "load_partition").agg(F.max_by(
        F.struct("group_name", "extract_name", "last_landed", "has_exemplar", "version",
                 "first_names", "ex_names", "ex_types", "file_ids", "exemplar_id"), "ord").alias("w"),
        F.max("ord").alias("ord"))
    whole = best.filter(F.col("load_partition").isNull()).select(
        "table_name", F.col("ord").alias("whole_ord"))
    out = best.join(whole, "table_name", "left").filter(
        F.col("load_partition").isNull() | F.col("whole_ord").isNull()
        | (F.col("ord") > F.col("whole_ord")))
    return out.select("table_name", "load_partition", "w.*", F.col("ord.last_landed").alias("ord_landed"),
                      F.col("whole_ord").isNotNull().alias("table_has_whole"))


def file_outcomes(landed_files: DataFrame, extract_records: DataFrame, layout: Layout) -> DataFrame:
    """What a batch load makes of every landed file: one row per file id with its outcome.

    ``no_records``, ``old_version`` (its path has a newer file), ``header_mismatch``,
    ``extract_rejected`` (for another file of its extract), ``replaced`` (a later
    extract took its slice) or ``live``.
    """
    files, extracts = plan_extracts(landed_files, extract_records, layout.rule, layout.work)
    keys = ["group_name", "extract_name"]
    judged = ex.join_nullsafe(files.select("file_id", "issue", *keys), extracts.select(*keys, "rejected"), keys)
    live = winners(extracts).select(*keys, F.lit(True).alias("live"))
    judged = ex.join_nullsafe(judged, live, keys, "left").select("file_id", "issue", "rejected", "live")
    table, part = naming.route(F.col("extract_name"), layout.rule)
    records = extract_records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    outcome = (F.when(F.col("n").isNull(), "no_records").when(F.col("rejected").isNull(), "old_version")
               .when(F.col("issue").isNotNull(), "header_mismatch").when(F.col("rejected"), "extract_rejected")
               .when(F.col("live"), "live").otherwise("replaced"))
    return (landing.unique_listing(landed_files).filter(F.col("path").startswith(landing.LANDING_ROOT))
            .withColumn("extract_name", naming.extract_name(F.col("path"), F.col("group_name")))
            .join(records, "file_id", "left").join(judged, "file_id", "left")
            .select("file_id", "path", "group_name", table.alias("table_name"), part.alias("load_partition"),
                    F.coalesce(F.col("n") - 1, F.lit(0)).alias("data_records"), outcome.alias("outcome")))


def _read_log(spark: SparkSession, layout: Layout) -> tuple[DataFrame | None, int]:
    try:
        log = spark.read.schema(f"{LOG_SCHEMA}, run int").parquet(layout.log)
    except AnalysisException:
        return None, 0
    last = log.agg(F.max("run")).first()[0]
    if last is None:
        return None, 0
    return log.filter(F.col("run") == last).drop("run"), int(last)


# --------------------------------------------------------------------------
# Writing
# --------------------------------------------------------------------------

def _unique_names(names: list[str]) -> list[str]:
    seen: dict[str, int] = {SOURCE_FILE: 0, SOURCE_RECORD: 0}
    out = []
    for n in names:
        n = n if n else "_c"
        key = n.lower()
        if key in seen:
            seen[key] += 1
            n = f"{n}_{seen[key]}"
        else:
            seen[key] = 0
        out.append(n)
    return out


def typed_select(parsed: DataFrame, names: list[str], types: list[set[str]], stored: list[str], *slice_columns: str) -> DataFrame:
    """Typed columns from the cells array, by position; missing cells are NULL.

    A cell must convert to its extract's own type and is kept in the table's.
    ``types`` has the own types of each column; where the extracts differ, the
    rows' array ``types`` tells which one counts.
    """
    def value(i: int, own: set[str], kept: str) -> Column:
        cell = F.try_element_at(F.col("cells"), F.lit(i + 1))
        first, *others = sorted(own)
        out = restate(cc.convert(cell, first), first, kept)
        for t in others:
            out = F.when(F.get("types", F.lit(i)) == t, restate(cc.convert(cell, t), t, kept)).otherwise(out)
        return out

    cols = [value(i, own, kept).alias(n) for i, (n, own, kept) in enumerate(zip(names, types, stored))]
    return parsed.select(*cols, F.col("file_id").alias(SOURCE_FILE), F.col("record_no").alias(SOURCE_RECORD), *slice_columns)


def file_schema(names: list[str], types: list[str]) -> T.StructType:
    """Columns of a slice's files: the declared ones and the source record of each row."""
    return (T.StructType([T.StructField(n, SPARK_TYPES[t]) for n, t in zip(names, types)])
            .add(SOURCE_FILE, T.LongType()).add(SOURCE_RECORD, T.LongType()))


def _empty(spark: SparkSession, names: list[str], types: list[str]) -> DataFrame:
    return spark.createDataFrame([], file_schema(names, types))


def _write_slices(df: DataFrame, table_root: str, static: bool) -> None:
    """Write slices under a table root; the input is already laid out one slice per file."""
    (df.write
     .mode("overwrite")
     .option("partitionOverwriteMode", "static" if static else "dynamic")
     .partitionBy("load_partition")
     .parquet(table_root))


def _slice_counts(spark: SparkSession, table_root: str, partitions: list, names: list[str],
                  types: list[str]) -> dict:
    """Rows per slice.

    Answered from Parquet footers (no data pages are read), which is what a
    publish needs to compare; reading every value is the job of the load
    reconciliation and the full-scan probes.
    """
    paths = [slice_dir(table_root, p) for p in partitions]
    schema = T.StructType([T.StructField(n, SPARK_TYPES[t]) for n, t in zip(names, types)])
    df = spark.read.schema(schema).option("basePath", table_root).parquet(*paths) \
        .withColumn("load_partition", F.col("load_partition").cast("bigint"))
    rows = df.groupBy("load_partition").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["load_partition"]: r["n"] for r in rows}


def publish_slices(spark: SparkSession, stage_root: str, target_root: str, partitions: list,
                   names: list[str], types: list[str], static: bool,
                   stage_counts: dict | None = None) -> list[dict]:
    """Copy staged slices to the target after checking the stage; compare counts.

    Returns one dict per slice: load_partition, stage_rows, target_rows, status.
    Raises nothing itself; callers decide whether a failed slice is fatal.
    """
    schema = file_schema(names, types)
    if stage_counts is None:
        stage_counts = _slice_counts(spark, stage_root, partitions, names, types)
    paths = [slice_dir(stage_root, p) for p in partitions]
    staged = spark.read.schema(schema).option("basePath", stage_root).parquet(*paths) \
        .withColumn("load_partition", F.col("load_partition").cast("bigint"))
    _write_slices(staged, target_root, static)
    empties = [p for p in partitions if stage_counts.get(p, 0) == 0]
    for p in empties:
        _empty(spark, names, types).write.mode("overwrite").parquet(slice_dir(target_root, p))
    target_counts = _slice_counts(spark, target_root, partitions, names, types)
    out = []
    for p in partitions:
        s, t = stage_counts.get(p, 0), target_counts.get(p, 0)
        out.append({"load_partition": p, "stage_rows": s, "target_rows": t,
                    "status": "published" if s == t else "count_mismatch"})
    return out


# --------------------------------------------------------------------------
# Table definitions
# --------------------------------------------------------------------------

def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_definition(database: str, table: str, names: list[str], types: list[str],
                     partitioned: bool, location: str) -> str:
    """External-table DDL text with quoted identifiers; load_partition declared when used."""
    cols = ",\n".join(f"  {_q(n)} {CATALOG_TYPES[t]}" for n, t in zip(names, types))
    part = f"PARTITIONED BY ({_q('load_partition')} bigint)\n" if partitioned else ""
    loc = location if partitioned else slice_dir(location, None)
    return (f"CREATE EXTERNAL TABLE IF NOT EXISTS {_q(database)}.{_q(table)} (\n{cols}\n)\n"
            f"{part}STORED AS PARQUET\nLOCATION '{loc}'")


def drop_registered(spark: SparkSession, database: str, table: str) -> bool:
    """Drop a catalog entry that this library made; says whether the name is free now.

    Tables and views that others defined stay as they are.
    """
    name = f"{_q(database)}.{_q(table)}"
    if not spark.catalog.tableExists(name):
        return True
    if MARK not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
        return False
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return True


def register_tables(spark: SparkSession, layout: Layout, tables: list[dict]) -> None:
    """Register published tables in the session catalog so their partitions are visible.

    A table of the same name that was defined elsewhere is left alone, and the
    published one is then not registered.

    The session catalog ignores case, so among names that differ only in case
    the all-upper-case one is registered, else the smallest.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(layout.database)} "
              f"LOCATION '{layout.root}/catalog/{layout.database}.db'")
    chosen: dict[str, dict] = {}
    for t in sorted(tables, key=lambda r: r["table_name"]):
        key = t["table_name"].lower()
        prev = chosen.get(key)
        if prev is None or (t["table_name"] == t["table_name"].upper()
                            and prev["table_name"] != prev["table_name"].upper()):
            chosen[key] = t

    def register(t: dict) -> None:
        name = f"{_q(layout.database)}.{_q(t['table_name'])}"
        cols = ", ".join(f"{_q(n)} {CATALOG_TYPES[ty]}" for n, ty in zip(t["names"], t["types"]))
        loc = f"{layout.target}/{t['table_name']}"
        if not drop_registered(spark, layout.database, t["table_name"]):
            LOG.warning("%s is not registered: the catalog has a table of that name from elsewhere", name)
            return
        mark = f"TBLPROPERTIES ('{MARK}' = '{layout.root}')"
        if t["partitioned"]:
            spark.sql(f"CREATE TABLE {name} ({cols}, {_q('load_partition')} bigint) USING parquet "
                      f"PARTITIONED BY ({_q('load_partition')}) LOCATION '{loc}' {mark}")
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        else:
            spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{slice_dir(loc, None)}' {mark}")

    # The session catalog only holds names of letters, digits and underscores;
    # other tables stay published and defined, but are not registered.
    valid = [t for t in chosen.values() if CATALOG_NAME.match(t["table_name"])]
    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        list(pool.map(register, valid))


# --------------------------------------------------------------------------
# The load
# --------------------------------------------------------------------------

def ingest(spark: SparkSession, landed_files: DataFrame, extract_records: DataFrame,
           layout: Layout) -> LoadResult:
    """Load every current landing extract; publish, define and register the tables.

    Returns the slice report (table_name, load_partition, group_name, rows,
    malformed_rows, last_landed, loaded_in) of the published tables.
    """
    files, extracts = plan_extracts(landed_files, extract_records, layout.rule, layout.work)
    win = winners(extracts).collect()
    previous, last_run = _read_log(spark, layout)
    run = last_run + 1
    prev = {} if previous is None else {(r["table_name"], r["load_partition"]): r.asDict()
                                        for r in previous.collect()}

    # Only changed winners are written; a table of which nothing stays is replaced as a whole.
    by_table: dict[str, list] = {}
    for w in win:
        by_table.setdefault(w["table_name"], []).append(w.asDict())
    todo: dict[str, list] = {}
    static_tables = set()
    for table, ws in by_table.items():
        changed = [w for w in ws if _written_by(prev.get((table, w["load_partition"]))) != _written_by(w)]
        if changed:
            todo[table] = changed
        if len(changed) == len(ws) and any(w["load_partition"] is None for w in changed):
            static_tables.add(table)
    keep = {(w["table_name"], w["load_partition"]) for w in win}
    dropped = [r for k, r in prev.items() if k not in keep]
    rewritten = {(t, w["load_partition"]) for t, ws in todo.items() for w in ws}
    carried = [r for k, r in prev.items() if k in keep and k not in rewritten]

    written: list[dict] = []
    if todo:
        written, carried = _load_winners(spark, layout, extract_records, files, todo, static_tables, run, carried)
    _empty_slices(spark, layout, [r for r in dropped if r["table_name"] not in static_tables])
    report_rows = written + carried
    if todo or dropped or previous is None:
        _write_log(spark, layout, report_rows, run)
    else:
        run = last_run
    _define_and_register(spark, layout, report_rows, {r["table_name"] for r in dropped})
    slices = spark.read.schema(f"{LOG_SCHEMA}, run int").parquet(layout.log).filter(F.col("run") == run).drop("run")
    rejected = files.filter(F.col("issue").isNotNull())
    return LoadResult(slices=slices, run=run, written=[(r["table_name"], r["load_partition"]) for r in written],
                      rejected_files=rejected)


def _written_by(row: dict | None) -> tuple | None:
    """The extract and version a slice comes from."""
    return row and (row["group_name"], row["extract_name"], row["version"])


def _write_log(spark: SparkSession, layout: Layout, rows: list[dict], run: int) -> None:
    (spark.createDataFrame(rows, LOG_SCHEMA).withColumn("run", F.lit(run))
     .write.mode("append").partitionBy("run").parquet(layout.log))


def _empty_slices(spark: SparkSession, layout: Layout, dropped: list[dict]) -> None:
    """Leave no rows in slices that no extract fills any more; the table's other slices stay as they are."""
    for r in dropped:
        for root in (layout.stage, layout.target):
            _empty(spark, r["names"], r["stored"]).write.mode("overwrite").parquet(
                slice_dir(f"{root}/{r['table_name']}", r["load_partition"]))


def _load_winners(spark, layout, extract_records, files, todo, static_tables, run, carried=()):
    """Parse, type, stage and publish the given winning extracts.

    ``carried`` are the log rows of published slices that stay.  A column has one
    type in all slices of a table, so where a new extract widens a column, the
    table's other slices are written again in the wider type.  Returns the log
    rows of the new slices and of the carried ones.
    """
    wanted = [(w["group_name"], w["extract_name"]) for ws in todo.values() for w in ws]
    keys = spark.createDataFrame(wanted, "group_name string, extract_name string")
    win_files = ex.join_nullsafe(
        files.filter(F.col("issue").isNull()).select(
            "file_id", "group_name", "extract_name", "table_name", "load_partition", "header_no",
            "header_width", "has_exemplar", "types"),
        keys, ["group_name", "extract_name"], "left_semi")
    work = f"{layout.work}/{uuid.uuid4().hex}"
    parsed_path = f"{work}/parsed"
    # Most records can belong to extracts that were replaced; they are left out where they are read.
    win_files = materialize(win_files, f"{work}/files")
    winning = ex.records_of(extract_records, win_files)
    # Whether a record is malformed is told while it is parsed.  Inferred types fit every cell
    # under the header, so without an exemplar only the number of cells counts.
    bad = F.zip_with(F.col("cells"), F.col("types"),
                     lambda c, t: F.coalesce(c.isNotNull() & t.isNotNull() & ~cc.converts_by_name(c, t),
                                             F.lit(False)))
    malformed = (F.size("cells") != F.col("header_width")) | F.coalesce(F.array_contains(bad, True), F.lit(False))
    recs = ex.data_records(winning, win_files).select(
        "table_name", "load_partition", "group_name", "extract_name", "file_id", "record_no",
        "header_width", "has_exemplar", malformed.alias("malformed"), "cells")
    # One shuffle lays every winning record out by table and slice; adaptive
    # execution splits a hot slice across tasks.  Later per-table writes then
    # read files that each hold one slice and need no shuffle of their own; small
    # row groups let several tasks read a large file.
    (recs.hint("rebalance", "table_name", "load_partition").write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
     .partitionBy("table_name", "load_partition").parquet(parsed_path))
    parsed = spark.read.schema(recs.schema).parquet(parsed_path)

    # Types of inferred extracts, from their own data (one aggregate for all).
    inferred_keys = [(w["group_name"], w["extract_name"]) for ws in todo.values() for w in ws
                     if not w["has_exemplar"]]
    inferred: dict = {}
    if inferred_keys:
        cells = ex.header_cells(parsed.filter(~F.col("has_exemplar")))
        types = ex.infer_types(cells, ["table_name", "group_name", "extract_name"]).select(
            "group_name", "extract_name", "position", "inferred_type").collect()
        for r in types:
            inferred.setdefault((r["group_name"], r["extract_name"]), {})[r["position"]] = r["inferred_type"]

    for ws in todo.values():
        for w in ws:
            if w["has_exemplar"]:
                names, types = list(w["ex_names"]), list(w["ex_types"])
            else:
                names = list(w["first_names"])
                got = inferred.get((w["group_name"], w["extract_name"]), {})
                types = [got.get(i + 1, "STRING") for i in range(len(names))]
            w["names"], w["types"] = _unique_names(names), types
    stays: dict[str, list] = {}
    for r in carried:
        stays.setdefault(r["table_name"], []).append(r)
    for table, ws in todo.items():
        held = column_types(ws + stays.get(table, []))
        for w in ws:
            w["stored"] = [held[n.lower()] for n in w["names"]]

    # Malformed rows and row counts per slice, without reading any cells.
    stats = parsed.groupBy("table_name", "load_partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("malformed").alias("malformed_rows")).collect()
    counts = {(r["table_name"], r["load_partition"]): (r["rows"], r["malformed_rows"]) for r in stats}

    def log_row(table: str, w: dict) -> dict:
        n, m = counts.get((table, w["load_partition"]), (0, 0))
        return {
            "table_name": table, "load_partition": w["load_partition"],
            "group_name": w["group_name"], "extract_name": w["extract_name"],
            "version": w["version"], "rows": n, "malformed_rows": m,
            "last_landed": w["last_landed"], "n_data_columns": len(w["names"]),
            "names": w["names"], "types": w["types"], "stored": w["stored"], "ord_landed": w["ord_landed"],
            "loaded_in": run, "file_ids": w["file_ids"], "exemplar_id": w["exemplar_id"],
        }

    there = _listed_slices(spark, layout.stage) | _listed_slices(spark, layout.target)

    def unplaced(table: str) -> list:
        """Slices of a table that have no files yet, unless the table is replaced as a whole."""
        if not table or table in there and table in static_tables:
            return []
        held = set().union(*[_listed_slices(spark, f"{root}/{table}") for root in (layout.stage, layout.target)]) if table in there else set()
        return [w for w in todo[table] if slice_dir("", w["load_partition"]).lstrip("/") not in held]

    def load_table(table: str) -> list[dict]:
        placed = {w["load_partition"] for w in new.get(table, [])}
        stage_root = f"{layout.stage}/{table}"
        target_root = f"{layout.target}/{table}"
        groups: dict = {}
        for w in todo[table]:
            if w["load_partition"] not in placed:
                groups.setdefault((tuple(w["names"]), tuple(w["stored"])), []).append(w)
        for i, ((names, stored), ws) in enumerate(groups.items()):
            names, stored = list(names), list(stored)
            static = table in static_tables and i == 0
            rows = _typed_slices(spark, parsed, [(0, table, w["load_partition"], w["types"]) for w in ws], names, stored)
            _write_slices(rows.drop("_table_no"), stage_root, static)
            stage_counts = {w["load_partition"]: counts.get((table, w["load_partition"]), (0, 0))[0] for w in ws}
            _publish_all(spark, table, stage_root, target_root, names, stored, static, stage_counts)
        return _widen(spark, layout, table, stays.get(table, []), column_types(todo[table] + stays.get(table, [])))

    kept = [r for r in carried if r["table_name"] not in todo]
    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        new = {t: ws for t, ws in zip(todo, pool.map(unplaced, todo)) if ws}
        _load_new_slices(spark, layout, parsed, new, counts, work, {t for t in new if t not in there and len(new[t]) == len(todo[t])})
        for old in pool.map(load_table, sorted(todo)):
            kept.extend(old)
    return [log_row(table, w) for table, ws in sorted(todo.items()) for w in ws], kept


def _typed_slices(spark: SparkSession, parsed: DataFrame, slices: list[tuple], names: list[str], stored: list[str]) -> DataFrame:
    """Typed rows of slices with the same columns, whatever types their own extracts had.

    Each slice is given as a number for its table, the table, its partition and
    its own types.  The rows also have ``_table_no`` and ``load_partition``, and
    only these slices' folders are read.
    """
    key = F.concat_ws("/", F.col("load_partition").cast("string"), F.lit(""), F.col("table_name"))
    keys = [("" if p is None else f"{p}/") + f"/{table}" for _, table, p, _ in slices]
    numbers = spark.createDataFrame([(k, n, types) for k, (n, _, _, types) in zip(keys, slices)], "slice string, _table_no int, types array<string>")
    mine = parsed.filter(key.isin(keys)).withColumn("slice", key).join(F.broadcast(numbers), "slice")
    own = [set(types) for types in zip(*[types for *_, types in slices])]
    return typed_select(mine, names, own, stored, "_table_no", "load_partition")


def _load_new_slices(spark: SparkSession, layout: Layout, parsed: DataFrame, todo: dict[str, list], counts: dict, work: str,
                     new_tables: set[str]) -> None:
    """Type, stage and publish slices that have no files yet, of new tables and of those in use.

    Slices with the same columns are written together, whatever their tables and
    the types their own extracts had, so the number of jobs follows the column
    layouts.  Each table gets a folder of its own in the workspace, which then
    moves to its place: as a whole, or slice by slice if the table has several
    layouts or is not among ``new_tables``.
    """
    groups: dict = {}
    for table, ws in todo.items():
        for w in ws:
            groups.setdefault((tuple(w["names"]), tuple(w["stored"])), {}).setdefault(table, []).append(w)
    place = ["_table_no", "load_partition"]

    def rows_of(table: str, w: dict) -> int:
        return counts.get((table, w["load_partition"]), (0, 0))[0]

    def write(item: tuple) -> None:
        i, ((names, stored), tables) = item
        names, stored = list(names), list(stored)
        slices = [(n, table, w["load_partition"], w["types"]) for n, (table, ws) in enumerate(tables.items()) for w in ws]
        rows = [rows_of(table, w) for table, ws in tables.items() for w in ws]
        if any(rows):
            _typed_slices(spark, parsed, slices, names, stored).write.partitionBy(*place).parquet(f"{work}/new_{i}/stage")
            schema = file_schema(names, stored).add("_table_no", T.IntegerType()).add("load_partition", T.LongType())
            spark.read.schema(schema).parquet(f"{work}/new_{i}/stage").write.partitionBy(*place).parquet(f"{work}/target/_layout={i}")
        if not all(rows):
            _empty(spark, names, stored).write.parquet(f"{work}/new_{i}/empty")

    def move(item: tuple) -> None:
        i, (_, tables) = item
        for part, base in ((f"new_{i}/stage", layout.stage), (f"target/_layout={i}", layout.target)):
            for n, (table, ws) in enumerate(tables.items()):
                made, there = f"{work}/{part}/_table_no={n}", f"{base}/{table}"
                filled = [w["load_partition"] for w in ws if rows_of(table, w)]
                if filled and table in new_tables and len(ws) == len(todo[table]):
                    place_folder(spark, made, there)
                else:
                    for p in filled:
                        place_folder(spark, slice_dir(made, p), slice_dir(there, p))
                for p in {w["load_partition"] for w in ws} - set(filled):
                    place_folder(spark, f"{work}/new_{i}/empty", slice_dir(there, p), copy=True)

    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        list(pool.map(write, enumerate(groups.items())))
        # The rows of all new slices are counted at once, from the files' footers.
        held = {}
        if any(rows_of(table, w) for table, ws in todo.items() for w in ws):
            written = spark.read.schema("_layout int, _table_no int, load_partition bigint").parquet(f"{work}/target")
            held = {tuple(r)[:3]: r["count"] for r in written.groupBy("_layout", *place).count().collect()}
        for i, tables in enumerate(groups.values()):
            for n, (table, ws) in enumerate(tables.items()):
                for w in ws:
                    p, found = w["load_partition"], held.get((i, n, w["load_partition"]), 0)
                    if found != rows_of(table, w):
                        raise RuntimeError(f"publish of {table} slice {p} failed: {found} rows instead of {rows_of(table, w)}")
        list(pool.map(move, enumerate(groups.items())))


def place_folder(spark: SparkSession, made: str, place: str, copy: bool = False) -> None:
    """Move or copy a folder that this run made to a place where nothing is yet."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    src, dst = jvm.org.apache.hadoop.fs.Path(made), jvm.org.apache.hadoop.fs.Path(place)
    fs = src.getFileSystem(conf)
    if fs.exists(dst):
        raise FileExistsError(f"{place} already exists")
    fs.mkdirs(dst.getParent())
    if not (jvm.org.apache.hadoop.fs.FileUtil.copy(fs, src, fs, dst, False, conf) if copy else fs.rename(src, dst)):
        raise IOError(f"could not place {made} at {place}")


def _publish_all(spark, table, stage_root, target_root, names, stored, static, stage_counts) -> None:
    """Complete staged slices with the empty ones and publish them; raises when a count differs."""
    for p, n in stage_counts.items():
        if n == 0:
            _empty(spark, names, stored).write.mode("overwrite").parquet(slice_dir(stage_root, p))
    for r in publish_slices(spark, stage_root, target_root, list(stage_counts), names, stored, static, stage_counts):
        if r["status"] != "published":
            raise RuntimeError(f"publish of {table} slice {r['load_partition']} failed: {r}")


def replace_slices(spark: SparkSession, layout: Layout, table: str, rows: DataFrame, names: list[str], stored: list[str],
                   counts: dict) -> None:
    """Stage and publish other rows for slices of one table that share their columns.

    ``rows`` has the columns of the slices' files and ``load_partition``; it may
    read the published slices themselves.  ``counts`` says how many rows each
    slice will hold.
    """
    stage_root, target_root = f"{layout.stage}/{table}", f"{layout.target}/{table}"
    _write_slices(rows, stage_root, False)
    _publish_all(spark, table, stage_root, target_root, names, stored, False, counts)


def log_changes(spark: SparkSession, layout: Layout, slices: list[dict], changed: list[dict]) -> None:
    """Log the published ``slices`` (log rows) once more, with ``changed`` in place of the same slices."""
    new = {(r["table_name"], r["load_partition"]): r for r in changed}
    _, last_run = _read_log(spark, layout)
    _write_log(spark, layout, [new.get((r["table_name"], r["load_partition"]), r) for r in slices], last_run + 1)


def _widen(spark: SparkSession, layout: Layout, table: str, slices: list[dict], held: dict[str, str]) -> list[dict]:
    """Write published slices again whose columns now need a wider type; returns their log rows."""
    groups: dict = {}
    out = []
    for r in slices:
        stored = [held[n.lower()] for n in r["names"]]
        if stored != list(r["stored"]):
            groups.setdefault((tuple(r["names"]), tuple(r["stored"])), []).append(r)
        out.append({**r, "stored": stored})
    target_root = f"{layout.target}/{table}"
    for (names, before), rs in groups.items():
        names, stored = list(names), [held[n.lower()] for n in names]
        schema = file_schema(names, before)
        old = spark.read.schema(schema.add("load_partition", T.LongType())).option("basePath", target_root).parquet(
            *[slice_dir(target_root, r["load_partition"]) for r in rs])
        wider = old.select(*[restate(F.col(_q(n)), b, t).alias(n) for n, b, t in zip(names, before, stored)], SOURCE_FILE, SOURCE_RECORD, "load_partition")
        replace_slices(spark, layout, table, wider, names, stored, {r["load_partition"]: r["rows"] for r in rs})
    return out


def common_type(types: set[str]) -> str:
    """The type that holds the values of columns of all these types."""
    if len(types) == 1:
        return next(iter(types))
    return "BIGINT" if types == {"INT", "BIGINT"} else "STRING"


def as_text(value: Column, kind: str) -> Column:
    """A typed value as text, the same for equal values of different types: whole numbers have no decimals."""
    if kind == "DOUBLE":
        whole = (value == F.floor(value)) & (F.abs(value) < 2**53)
        return F.when(whole, value.cast("bigint").cast("string")).otherwise(value.cast("string"))
    return F.date_format(value, cc.TIMESTAMP_PATTERN) if kind == "TIMESTAMP" else value.cast("string")


def restate(value: Column, have: str, want: str) -> Column:
    """A value of one published type in a type that holds it."""
    return as_text(value, have) if want == "STRING" != have else value.cast(SPARK_TYPES[want])


def column_types(slices: list[dict]) -> dict[str, str]:
    """Per column of a table, its name in lower case: the one type that holds the values of all slices."""
    held: dict[str, set] = {}
    for s in slices:
        for n, t in zip(s["names"], s["types"]):
            held.setdefault(n.lower(), set()).add(t)
    return {n: common_type(types) for n, types in held.items()}


def table_shapes(report_rows: list[dict]) -> list[dict]:
    """Per table: columns of the extract that wrote its latest slice, and whether it is partitioned.

    A column has the one type that holds the values of all slices.
    """
    tables: dict[str, dict] = {}
    slices: dict[str, list] = {}
    for r in report_rows:
        slices.setdefault(r["table_name"], []).append(r)
        t = tables.setdefault(r["table_name"], {"table_name": r["table_name"], "latest": None,
                                                "partitioned": False})
        if r["load_partition"] is not None:
            t["partitioned"] = True
        key = (r["ord_landed"], r["extract_name"], r["group_name"] or "", r["load_partition"] is not None)
        if t["latest"] is None or key > t["latest_key"]:
            t["latest"], t["latest_key"] = r, key
    out = []
    for t in tables.values():
        rows = slices[t["table_name"]]
        held = column_types(rows)
        names = list(t["latest"]["names"])
        out.append({"table_name": t["table_name"], "names": names, "types": [held[n.lower()] for n in names],
                    "partitioned": t["partitioned"],
                    "slices": [(r["load_partition"], list(r["names"]), list(r["types"])) for r in rows]})
    return out


def _define_and_register(spark: SparkSession, layout: Layout, report_rows: list[dict],
                         dropped: set[str] = frozenset()) -> None:
    """Define and register all published tables; ``dropped`` names tables that may have lost their last slice."""
    shapes = table_shapes(report_rows)
    for table in dropped - {s["table_name"] for s in shapes}:
        if CATALOG_NAME.match(table):
            drop_registered(spark, layout.database, table)
    if not shapes:
        return
    ddl_rows = [(s["table_name"], table_definition(layout.database, s["table_name"], s["names"], s["types"],
                                                   s["partitioned"], f"{layout.target}/{s['table_name']}"))
                for s in shapes]
    spark.createDataFrame(ddl_rows, "table_name string, ddl string").select(
        F.col("table_name").alias("table"), F.col("ddl").alias("value")
    ).write.mode("overwrite").partitionBy("table").text(layout.ddl)
    register_tables(spark, layout, shapes)


def slice_report(result: LoadResult) -> DataFrame:
    """The published slices: table_name, load_partition, group_name, rows, malformed_rows, last_landed."""
    return result.slices.select(*SLICE_COLUMNS)


def read_published(spark: SparkSession, layout: Layout, table: str, names: list[str],
                   types: list[str], root: str | None = None, sources: bool = False) -> DataFrame:
    """A published table read with its declared columns plus load_partition, with ``sources`` also each row's record."""
    schema = file_schema(names, types) if sources else T.StructType([T.StructField(n, SPARK_TYPES[t]) for n, t in zip(names, types)])
    root = root or f"{layout.target}/{table}"
    return spark.read.schema(schema.add("load_partition", T.LongType())).parquet(root)


# --------------------------------------------------------------------------
# Targeted loads
# --------------------------------------------------------------------------

def _extract_plan(row) -> dict:
    w = row.asDict()
    w["ord_landed"] = w["last_landed"]
    return w


def _apply(spark: SparkSession, layout: Layout, extract_records: DataFrame, files: DataFrame, todo: dict[str, list],
           whole: set[str]) -> tuple[list[dict], list[dict]]:
    """Load the given extracts of each table as if they had landed last, whatever was published before.

    Tables in ``whole`` are replaced, all other slices stay.  The load log and the
    table definitions follow, so that later loads know what is there.  Returns the
    log rows of the new slices and of those that stay.
    """
    previous, last_run = _read_log(spark, layout)
    prev = [] if previous is None else [r.asDict() for r in previous.collect()]
    now = {(table, w["load_partition"]) for table, ws in todo.items() for w in ws}
    stays = [r for r in prev if r["table_name"] not in whole and (r["table_name"], r["load_partition"]) not in now]
    after = max([dt.datetime.min, *(r["ord_landed"] + dt.timedelta(microseconds=1) for r in stays)])
    for ws in todo.values():
        for w in ws:
            w["ord_landed"] = max(w["last_landed"], after)
    new, stays = _load_winners(spark, layout, extract_records, files, todo, whole, last_run + 1, stays)
    _write_log(spark, layout, new + stays, last_run + 1)
    _define_and_register(spark, layout, new + stays)
    return new, stays


def ingest_extract(spark: SparkSession, landed_files: DataFrame, extract_records: DataFrame,
                   layout: Layout, group: str | None, extract_name: str) -> DataFrame:
    """Load one named extract of one group, as if it had landed last: route, read, stage, publish, define.

    Raises when no current landing file of the group carries that extract name.
    A NULL partition replaces the whole table; a number replaces that slice only.
    All other slices, tables and definitions of the warehouse stay.  An extract
    with a rejected file changes nothing, as in the batch load.  Returns one row:
    table_name, load_partition, has_exemplar, rows, malformed_rows, rejected_files.
    """
    files, extracts = plan_extracts(landed_files, extract_records, layout.rule, layout.work)
    mine = F.col("group_name").eqNullSafe(F.lit(group)) & (F.col("extract_name") == extract_name)
    found = extracts.filter(mine).collect()
    if not found:
        raise ValueError(f"no current extract {extract_name!r} in group {group!r}")
    w = _extract_plan(found[0])
    table, part = w["table_name"], w["load_partition"]
    n, malformed = 0, 0
    if not w["rejected"]:
        new, _ = _apply(spark, layout, extract_records, files, {table: [w]}, {table} if part is None else set())
        n, malformed = new[0]["rows"], new[0]["malformed_rows"]
    rejected = files.filter(mine & F.col("issue").isNotNull()).count()
    return spark.createDataFrame(
        [(table, part, bool(w["has_exemplar"]), n, malformed, rejected)],
        "table_name string, load_partition bigint, has_exemplar boolean, rows bigint, "
        "malformed_rows bigint, rejected_files bigint")


def first_applied(landed_files: DataFrame, extract_records: DataFrame, layout: Layout) -> tuple[str | None, str]:
    """Group and name of the extract that a batch load applies first."""
    _, extracts = plan_extracts(landed_files, extract_records, layout.rule, layout.work)
    r = extracts.filter(~F.col("rejected")).orderBy("last_landed", "extract_name", "group_name").first()
    return r["group_name"], r["extract_name"]


def published_slices(spark: SparkSession, layout: Layout) -> DataFrame:
    """The load log's rows for the slices that are published now."""
    log, _ = _read_log(spark, layout)
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)


def replace_whole_tables(spark: SparkSession, landed_files: DataFrame, extract_records: DataFrame,
                         layout: Layout) -> DataFrame:
    """Replace every table that has a whole-table extract with its latest one.

    The latest is by landed_at (ties: larger extract_name, then group_name).
    The table's previous content, partitions included, is overwritten; the
    written table is read back to count its rows.
    """
    files, extracts = plan_extracts(landed_files, extract_records, layout.rule, layout.work)
    whole = extracts.filter(F.col("load_partition").isNull())
    best = whole.groupBy("table_name").agg(F.max_by(F.struct(*whole.columns), F.struct(
        "last_landed", "extract_name", F.coalesce("group_name", F.lit("")))).alias("w")).select("w.*")
    todo = {r["table_name"]: [_extract_plan(r)] for r in best.collect()}
    if not todo:
        return spark.createDataFrame([], "table_name string, group_name string, extract_name string, rows bigint")
    rows, _ = _apply(spark, layout, extract_records, files, todo, set(todo))
    # Tables with the same columns are read back together, so the number of jobs follows the column layouts.
    groups: dict = {}
    for r in rows:
        groups.setdefault((tuple(r["names"]), tuple(r["stored"])), []).append(r["table_name"])
    folder = F.regexp_extract("_metadata.file_path", "/([^/]+)/load_partition=[^/]*/[^/]*$", 1)

    def read_back(item: tuple) -> dict[str, int]:
        (names, stored), tables = item
        back = spark.read.schema(file_schema(list(names), list(stored))).option("recursiveFileLookup", True).parquet(*[f"{layout.target}/{t}" for t in tables])
        counts = back.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.hash(*[F.col(_q(c)) for c in names])).alias("_h"))
        return {unquote(r["folder"]): r["n"] for r in counts.collect()}

    held: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        for found in pool.map(read_back, groups.items()):
            held |= found
    out = [(r["table_name"], r["group_name"], r["extract_name"], held.get(r["table_name"], 0)) for r in rows]
    return spark.createDataFrame(out, "table_name string, group_name string, extract_name string, rows bigint")


def two_partition_loads(spark: SparkSession, landed_files: DataFrame, extract_records: DataFrame,
                        layout: Layout) -> DataFrame:
    """Two loads per table with at least two partitioned extracts, split by landing order.

    Load 1 writes the first half of the table's partitioned extracts (in
    landing order), load 2 the rest; each load writes only its partitions
    (dynamic overwrite), so the others stay as they were.  Rejected extracts
    count in that order, but are not applied.
    """
    files, extracts = plan_extracts(landed_files, extract_records, layout.rule, layout.work)
    per_table: dict = {}
    for r in extracts.filter(F.col("load_partition").isNotNull()).collect():
        per_table.setdefault(r["table_name"], []).append(r)
    loads: dict = {1: {}, 2: {}}
    for table, rs in per_table.items():
        if len(rs) < 2:
            continue
        rs.sort(key=lambda r: (r["last_landed"], r["extract_name"], r["group_name"] or ""))
        half = len(rs) // 2
        for load, chunk in ((1, rs[:half]), (2, rs[half:])):
            last = {r["load_partition"]: _extract_plan(r) for r in chunk if not r["rejected"]}
            if last:
                loads[load][table] = list(last.values())
    final: list[dict] = []
    for load in (1, 2):
        if loads[load]:
            written, stays = _apply(spark, layout, extract_records, files, loads[load], set())
            before = {(r["table_name"], r["load_partition"]): r["written_in"] for r in final}
            final = [r | {"written_in": load} for r in written]
            final += [r | {"written_in": before[at]} for r in stays if (at := (r["table_name"], r["load_partition"])) in before]
    return spark.createDataFrame([(r["table_name"], r["load_partition"], r["rows"], r["written_in"]) for r in final],
                                 "table_name string, load_partition bigint, rows bigint, written_in int")


class PublishError(RuntimeError):
    """Raised after reporting when a requested slice could not be published."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _listed_slices(spark: SparkSession, table_root: str) -> set[str]:
    """Names of the slice folders under a table root (one listing call)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()}


def publish_requested(spark: SparkSession, layout: Layout, log_rows: list[dict], requested: list,
                      target_root: str) -> DataFrame:
    """Publish requested staged slices to ``target_root``, verifying the stage first.

    A slice whose stage is absent is reported ``missing_stage`` and the target
    is left alone; a NULL partition copies the whole staged table.  Requests are
    grouped per table, so each table is checked with one folder listing and
    copied by one job per column layout.  The stage is kept.  Raises
    :class:`PublishError` (carrying the report) when any slice is not published.
    """
    by_table: dict[str, dict] = {}
    for r in log_rows:
        by_table.setdefault(r["table_name"], {})[r["load_partition"]] = r
    requests: dict[str, list] = {}
    for table, part in set(requested):
        requests.setdefault(table, []).append(part)

    def publish_table(item):
        table, parts = item
        stage_root = f"{layout.stage}/{table}"
        listed = _listed_slices(spark, stage_root)
        staged = {p: r for p, r in by_table.get(table, {}).items()
                  if slice_dir("", p).lstrip("/") in listed}
        members = {p: sorted(staged, key=lambda q: (q is not None, q or 0)) if p is None else ([p] if p in staged else []) for p in parts}
        needed = sorted({q for m in members.values() for q in m}, key=lambda q: (q is not None, q or 0))
        counts: dict = {}
        groups: dict = {}
        for q in needed:
            r = staged[q]
            groups.setdefault((tuple(r["names"]), tuple(r["stored"])), []).append(q)
        for (names, types), qs in groups.items():
            for res in publish_slices(spark, stage_root, f"{target_root}/{table}", qs, list(names),
                                      list(types), static=False):
                counts[res["load_partition"]] = (res["stage_rows"], res["target_rows"])
        out = []
        for p, m in members.items():
            if not m:
                out.append((table, p, None, None, "missing_stage"))
                continue
            sr = sum(counts[q][0] for q in m)
            tr = sum(counts[q][1] for q in m)
            out.append((table, p, sr, tr, "published" if sr == tr else "count_mismatch"))
        return out

    rows = []
    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        for res in pool.map(publish_table, sorted(requests.items())):
            rows.extend(res)
    report = spark.createDataFrame(rows, "table_name string, load_partition bigint, stage_rows bigint, "
                                         "target_rows bigint, status string")
    failed = [o for o in rows if o[4] != "published"]
    if failed:
        raise PublishError(f"{len(failed)} requested slice(s) not published", report)
    return report


def read_shape(spark: SparkSession, layout: Layout, shape: dict, root: str | None = None) -> DataFrame:
    """A published table read with its declared columns; a column that a slice lacks is NULL there."""
    return read_published(spark, layout, shape["table_name"], shape["names"], shape["types"], root=root)
