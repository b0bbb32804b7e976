"""Checks over published tables: key uniqueness, duplicates, profiles, probes and count checks.

Checks read published Parquet with every column they need.  Counting alone
lets Spark prune all columns and succeed on unreadable files, so checks that
vouch for readability fold every column into a hash they aggregate.
Per-table aggregates are built lazily and combined into one plan where the
tables share a result shape, so one job scans all tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.functions import csv_cells as cc
from ferryline.functions import sketches
from ferryline.plans import ingest as ing

OK = "OK"
FAILED = "FAILED"
#: Tables whose cells one profile job reads.  Each task reports the metrics of every table of its job to the driver.
TABLES_AT_ONCE = 8


def _union(frames: list[DataFrame]) -> DataFrame | None:
    """Union many frames as a balanced tree.

    Each union is analysed when it is built, so a left-deep chain over n tables
    costs O(n^2) analysis on the driver; pairing halves keeps it O(n log n).
    """
    if not frames:
        return None
    level = list(frames)
    while len(level) > 1:
        nxt = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]


def full_read(columns: list[str]) -> Column:
    """A value that depends on every column, so no column can be pruned from the scan."""
    return F.hash(*[F.col(f"`{c}`") for c in columns]) if columns else F.lit(0)


def keyed_tables(shapes: list[dict], key_columns: dict[str, str]) -> list[tuple[dict, str]]:
    """Published tables with a declared key, the key matched to a column ignoring case."""
    out = []
    for s in shapes:
        key = key_columns.get(s["table_name"])
        if key is None:
            continue
        match = [n for n in s["names"] if n.lower() == key.lower()]
        out.append((s, match[0] if match else None))
    return out


def dictionary_keys(dictionary: DataFrame, owner: str = "DW") -> dict[str, str]:
    """Key column per table: the dictionary column with the smallest position (fixed-size table)."""
    rows = dictionary.filter(F.col("owner") == owner).groupBy("table_name").agg(
        F.min_by("column_name", "column_id").alias("key")).collect()
    return {r["table_name"]: r["key"] for r in rows}


def _key_frame(spark: SparkSession, layout: ing.Layout, shape: dict, key: str | None) -> DataFrame:
    df = ing.read_shape(spark, layout, shape)
    k = F.col(f"`{key}`").cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(shape["table_name"]).alias("table_name"), "load_partition",
                     k.alias("key_value"), full_read(shape["names"]).alias("_h"))


def key_uniqueness(spark: SparkSession, layout: ing.Layout, shapes: list[dict],
                   key_columns: dict[str, str], owner: str = "DW",
                   by_partition: bool = False) -> DataFrame:
    """Total rows against distinct non-NULL keys, per table or per published slice.

    Exact counts; a NULL key is never counted, so it makes the check fail.
    """
    frames = [_key_frame(spark, layout, s, k) for s, k in keyed_tables(shapes, key_columns)]
    if not frames:
        return spark.createDataFrame([], "OWNER string, TABLE_NAME string, TOTAL_CNT bigint, "
                                         "DISTINCT_KEY_CNT bigint, DIFF bigint, VALID boolean")
    allk = _union(frames)
    keys = ["table_name", "load_partition"] if by_partition else ["table_name"]
    agg = allk.groupBy(*keys).agg(F.count(F.lit(1)).alias("TOTAL_CNT"),
                                  F.count_distinct("key_value").alias("DISTINCT_KEY_CNT"))
    diff = F.col("TOTAL_CNT") - F.col("DISTINCT_KEY_CNT")
    if by_partition:
        return agg.select(F.col("table_name").alias("TABLE_NAME"),
                          F.col("load_partition").alias("LOAD_PARTITION"),
                          "TOTAL_CNT", "DISTINCT_KEY_CNT", diff.alias("DIFF"), (diff == 0).alias("VALID"))
    return agg.select(F.lit(owner).alias("OWNER"), F.col("table_name").alias("TABLE_NAME"),
                      "TOTAL_CNT", "DISTINCT_KEY_CNT", diff.alias("DIFF"), (diff == 0).alias("VALID"))


def approx_distinct_keys(spark: SparkSession, layout: ing.Layout, shapes: list[dict],
                         key_columns: dict[str, str]) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct keys per table."""
    frames = [_key_frame(spark, layout, s, k) for s, k in keyed_tables(shapes, key_columns)]
    agg = _union(frames).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        sketches.approx_distinct(F.col("key_value")).alias("approx_distinct"))
    share = F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(
        1 - F.col("approx_distinct") / F.col("total_rows"))
    return agg.select("table_name", "total_rows", "approx_distinct", share.alias("approx_dup_share"))


def duplicate_keys(spark: SparkSession, layout: ing.Layout, shapes: list[dict],
                   key_columns: dict[str, str]) -> DataFrame:
    """Key values occurring in more than one row, with the slices they span.

    identical_rows compares whole rows (data columns) by their JSON text: the
    smallest and largest text of a key are equal exactly when all rows are.
    """
    frames = []
    for s, k in keyed_tables(shapes, key_columns):
        if k is None:
            continue
        df = ing.read_shape(spark, layout, s)
        frames.append(df.select(
            F.lit(s["table_name"]).alias("table_name"), F.col(f"`{k}`").cast("string").alias("key_value"),
            F.coalesce(F.col("load_partition").cast("string"), F.lit("")).alias("slice"),
            F.to_json(F.struct(*[F.col(f"`{n}`") for n in s["names"]])).alias("row")))
    if not frames:
        return spark.createDataFrame([], "table_name string, key_value string, occurrences bigint, "
                                         "slices bigint, identical_rows boolean")
    agg = _union(frames).filter(F.col("key_value").isNotNull()).groupBy("table_name", "key_value").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.struct(F.col("slice"))).alias("slices"),
        (F.min("row") == F.max("row")).alias("identical_rows"))
    return agg.filter(F.col("occurrences") > 1)


def _long_cells(df: DataFrame, table: str, names: list[str], types: list[str],
                sort_keys: bool = True) -> DataFrame:
    """One row per cell: table, column, canonical text and typed sort keys.

    The text identifies the value (distinct counts); the sort key of the
    column's own type orders it (min and max).  -0.0 is folded into 0.0, as
    Spark's grouping does.
    """
    entries = []
    for n, t in zip(names, types):
        c = F.col(f"`{n}`")
        if t == "DOUBLE":
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        fields = [F.lit(n).alias("column_name"), F.lit(t).alias("column_type"), cc.render(c, t).alias("text")]
        if sort_keys:
            fields += [
                (c.cast("bigint") if t in ("BIGINT", "INT") else F.lit(None).cast("bigint")).alias("k_int"),
                (c if t == "DOUBLE" else F.lit(None).cast("double")).alias("k_dbl"),
                (c if t == "TIMESTAMP" else F.lit(None).cast("timestamp")).alias("k_ts"),
                (c if t == "STRING" else F.lit(None).cast("string")).alias("k_str")]
        entries.append(F.struct(*fields))
    return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.*")


def column_profile(spark: SparkSession, layout: ing.Layout, shapes: list[dict],
                   approx: bool = False) -> DataFrame:
    """Per published column: rows, NULLs, distinct values and the smallest and largest value.

    The cells of a few tables at a time (:data:`TABLES_AT_ONCE`) are turned into
    one long table (table, column, value) and profiled by a single aggregation,
    combined map-side, so what a task reports stays small however many tables
    there are.  ``approx`` swaps the exact distinct count for a HyperLogLog sketch.
    """
    held = [s for s in shapes if s["names"]]
    aggs = [F.first("column_type").alias("column_type"), F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("text").isNull()).alias("nulls")]
    if approx:
        aggs.append(sketches.approx_distinct(F.col("text")).alias("approx_distinct"))
    else:
        aggs += [F.count_distinct("text").alias("distinct_values"),
                 F.min("k_int").alias("min_int"), F.max("k_int").alias("max_int"),
                 F.min("k_dbl").alias("min_dbl"), F.max("k_dbl").alias("max_dbl"),
                 F.min("k_ts").alias("min_ts"), F.max("k_ts").alias("max_ts"),
                 F.min("k_str").alias("min_str"), F.max("k_str").alias("max_str")]
    work = f"{layout.work}/profile_{uuid.uuid4().hex}"

    def profile(start: int) -> DataFrame:
        # Listing a table's files takes a while, so each job lists its own tables.
        cells = _union([_long_cells(ing.read_shape(spark, layout, s), s["table_name"], s["names"], s["types"], sort_keys=not approx)
                        for s in held[start:start + TABLES_AT_ONCE]])
        return ing.materialize(cells.groupBy("table_name", "column_name").agg(*aggs), f"{work}/{start}")

    with ThreadPoolExecutor(max_workers=layout.threads) as pool:
        agg = _union(list(pool.map(profile, range(0, len(held), TABLES_AT_ONCE))))
    # Tables without rows have no cells; their columns still get a row.
    columns = spark.createDataFrame([(s["table_name"], n) for s in shapes for n in s["names"]],
                                    "table_name string, column_name string")
    agg = columns.join(agg, ["table_name", "column_name"], "left").na.fill(
        0, ["rows", "nulls", "approx_distinct" if approx else "distinct_values"])
    if approx:
        return agg.select("table_name", "column_name", "rows", "nulls",
                          F.col("approx_distinct").cast("double").alias("approx_distinct"))

    def pick(kind: str) -> Column:
        t = F.col("column_type")
        return (F.when(t.isin("BIGINT", "INT"), F.col(f"{kind}_int").cast("string"))
                .when(t == "DOUBLE", cc.render_double(F.col(f"{kind}_dbl")))
                .when(t == "TIMESTAMP", F.date_format(F.col(f"{kind}_ts"), cc.TEXT_TIMESTAMP_PATTERN))
                .otherwise(F.col(f"{kind}_str")))

    return agg.select("table_name", "column_name", "rows", "nulls", "distinct_values",
                      pick("min").alias("min_value"), pick("max").alias("max_value"))


def late_partition_rows(spark: SparkSession, layout: ing.Layout, shapes: list[dict]) -> DataFrame:
    """Per dated slice: rows whose first timestamp column falls before the partition's first day."""
    frames, slices = [], []
    for s in shapes:
        dated_in = {n.lower() for _, names, types in s["slices"] for n, t in zip(names, types) if t == "TIMESTAMP"}
        ts_cols = [(n, t) for n, t in zip(s["names"], s["types"]) if n.lower() in dated_in]
        if not ts_cols:
            continue
        slices += [(s["table_name"], part) for part, _, _ in s["slices"] if part is not None and len(str(part)) in (6, 8)]
        df = ing.read_shape(spark, layout, s)
        p = F.col("load_partition").cast("string")
        first_day = F.when(F.length(p) == 8, F.try_to_timestamp(p, F.lit("yyyyMMdd"))) \
            .when(F.length(p) == 6, F.try_to_timestamp(p, F.lit("yyyyMM")))
        name, kind = ts_cols[0]
        d = F.col(f"`{name}`")
        d = d if kind == "TIMESTAMP" else F.try_to_timestamp(d, F.lit(cc.TIMESTAMP_PATTERN))
        frames.append(df.filter(F.length(p).isin(6, 8)).select(
            F.lit(s["table_name"]).alias("table_name"), "load_partition", d.alias("dated"), first_day.alias("first_day")))
    if not slices:
        return spark.createDataFrame([], "table_name string, load_partition bigint, rows bigint, "
                                         "dated_rows bigint, late_rows bigint, earliest timestamp")
    every = spark.createDataFrame(slices, "table_name string, load_partition bigint")
    dated = _union(frames).groupBy("table_name", "load_partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count("dated").alias("dated_rows"),
        F.count_if(F.col("dated") < F.col("first_day")).alias("late_rows"), F.min("dated").alias("earliest"))
    return every.join(dated, ["table_name", "load_partition"], "left").fillna(0, ["rows", "dated_rows", "late_rows"])


def published_counts(spark: SparkSession, layout: ing.Layout, shapes: list[dict]) -> DataFrame:
    """Rows per published slice, read back with every column.

    All tables share one aggregation, so no task holds one for each table.
    """
    frames = [ing.read_shape(spark, layout, s).select(F.lit(s["table_name"]).alias("table_name"), "load_partition", full_read(s["names"]).alias("_h"))
              for s in shapes]
    counts = _union(frames).groupBy("table_name", "load_partition").agg(F.count(F.lit(1)).alias("n"), F.sum("_h").alias("_h"))
    # The count depends on the hash, else no column would be read.
    return counts.select("table_name", "load_partition", F.when(F.col("_h").isNotNull(), F.col("n")).alias("published_rows"))


# --------------------------------------------------------------------------
# Queries and probes through the catalog
# --------------------------------------------------------------------------

def _scalar(spark: SparkSession, sql: str):
    """First column of the first row of a query as BIGINT; NULL on any failure."""
    text = sql.strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    try:
        row = spark.sql(text).limit(1).collect()
        if not row or row[0][0] is None:
            return None
        return int(row[0][0])
    except Exception:
        return None


def count_pair_checks(spark: SparkSession, checks: DataFrame, threads: int = 8) -> DataFrame:
    """Run each check's two scalar queries and report totals, distinct counts and validity.

    The check list is a small control table; its queries run concurrently as
    separate Spark actions, and a failing query yields NULL instead of stopping.
    """
    rows = checks.select("owner", "table_name", "qry_1", "qry_2").collect()

    def run(r):
        return (r["owner"], r["table_name"], _scalar(spark, r["qry_1"]), _scalar(spark, r["qry_2"]))

    with ThreadPoolExecutor(max_workers=threads) as pool:
        out = list(pool.map(run, rows))
    df = spark.createDataFrame(out, "OWNER string, TABLE_NAME string, TOTAL_CNT bigint, DISTINCT_KEY_CNT bigint")
    diff = F.col("TOTAL_CNT") - F.col("DISTINCT_KEY_CNT")
    return df.select("OWNER", "TABLE_NAME", "TOTAL_CNT", "DISTINCT_KEY_CNT", diff.alias("DIFF"),
                     F.coalesce(diff == 0, F.lit(False)).alias("VALID"))


def _probe(spark: SparkSession, schema: str, table: str, limit: int | None) -> tuple[bool, int | None]:
    try:
        df = spark.table(f"`{schema}`.`{table}`")
        cols = df.columns
        if limit is not None:
            df.limit(limit).collect()
            return True, None
        n = df.agg(F.count(F.lit(1)), F.sum(full_read(cols))).first()[0]
        return True, int(n)
    except Exception:
        return False, None


def catalog_tables(spark: SparkSession) -> DataFrame:
    """Every table of the session catalog, in lower case: schema_key and table_key (one listing call per database)."""
    found = []
    for database in [r[0] for r in spark.sql("SHOW DATABASES").collect()]:
        tables = spark.sql(f"SHOW TABLES IN {ing._q(database)}").filter(~F.col("isTemporary")).collect()
        found += [(database.lower(), r["tableName"].lower()) for r in tables]
    return spark.createDataFrame(found, "schema_key string, table_key string").distinct()


def probe_tables(spark: SparkSession, inventory: DataFrame, limit: int | None = 10,
                 threads: int = 8, now: _dt.datetime | None = None) -> DataFrame:
    """Read every inventory table through the session catalog; one row per table.

    With ``limit`` each probe reads up to that many rows with every column;
    without it each table is read in full.  Tables that the catalog does not list
    fail without a probe of their own, so an inventory may name any number of
    them.  Probes run concurrently as separate actions with no fixed waits.
    Returns schema_name, table_name, status, rows (full scans only) and the probe
    time.
    """
    def time() -> str:
        return (now or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y/%m/%d %H:%M:%S")

    names = ["schema_name", "table_name"]
    listed_at = time()
    rows = inventory.select(*names, F.lower("schema_name").alias("schema_key"), F.lower("table_name").alias("table_key")).join(
        F.broadcast(catalog_tables(spark)), ["schema_key", "table_key"], "left_semi").select(*names).distinct().collect()

    def run(r):
        ok, n = _probe(spark, r["schema_name"], r["table_name"], limit)
        return (r["schema_name"], r["table_name"], OK if ok else FAILED, n, time())

    with ThreadPoolExecutor(max_workers=threads) as pool:
        out = list(pool.map(run, rows))
    probed = spark.createDataFrame(out, "schema_name string, table_name string, status string, "
                                        "rows bigint, Time string")
    return inventory.select(*names).join(F.broadcast(probed), names, "left").select(
        *names, F.coalesce("status", F.lit(FAILED)).alias("status"), "rows", F.coalesce("Time", F.lit(listed_at)).alias("Time"))
