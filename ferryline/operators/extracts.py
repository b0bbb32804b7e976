"""Reading extract records: schemas, header checks, typed cells and record faults.

An extract file's records are rows of ``extract_records``; the header is the
record with the smallest ``record_no``.  A file's *declared layout* (column
names and types) comes from its schema exemplar when one exists, else from the
source column dictionary (owner ``DW``).  Tables with no exemplar can also be
read with types inferred from their data.

All parsing runs in the JVM (see :mod:`ferryline.functions.csv_cells`).
Per-file and per-column results are aggregations that combine map-side, so a
file holding a large share of all records never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions import csv_cells as cc
from ferryline.operators import dictionary as dic
from ferryline.operators import landing
from ferryline.sources import tables


# --------------------------------------------------------------------------
# Exemplars and declared layouts
# --------------------------------------------------------------------------

def exemplar_layouts(current: DataFrame) -> DataFrame:
    """Names and types fixed by every current schema exemplar.

    Returns exemplar_path, names (array<string>), types (array<string>).  An
    exemplar is a header and one dummy row: the header gives the names, the
    dummy row (the file's last record) one value per column whose form fixes
    the type.  Both come from the per-file statistics already in ``current``,
    so no further pass over the records is needed.
    """
    files = current.filter(F.col("path").startswith(landing.SCHEMA_ROOT) & (F.col("n_records") >= 1))
    names = cc.header_names(F.col("header"))
    # An exemplar with a header only fixes names; every type is then STRING.
    dummies = F.when(F.col("n_records") >= 2, cc.split_cells(F.col("last_record"))) \
        .otherwise(F.array().cast("array<string>"))
    types = F.transform(
        F.sequence(F.lit(1), F.size(names)),
        lambda i: F.coalesce(cc.exemplar_value_type(F.try_element_at(dummies, i)), F.lit("STRING")),
    )
    return files.select(F.col("path").alias("exemplar_path"), names.alias("names"), types.alias("types"))


def file_layouts(manifest: DataFrame, exemplar: DataFrame, dictionary: DataFrame,
                 use_dictionary: bool = True) -> DataFrame:
    """Attach each manifest file's declared names and types.

    ``layout`` is ``exemplar`` when the file has an exemplar, ``dictionary`` when
    the owner-DW dictionary lists its table (exact name), else NULL.
    """
    ex = exemplar.select("exemplar_path", F.col("names").alias("ex_names"),
                         F.col("types").alias("ex_types"))
    m = manifest.join(ex, "exemplar_path", "left")
    if use_dictionary:
        d = dic.declared_layouts(dictionary).select(
            "table_name", F.col("names").alias("d_names"), F.col("types").alias("d_types"))
        m = m.join(d, "table_name", "left")
    else:
        m = m.withColumn("d_names", F.lit(None).cast("array<string>")) \
             .withColumn("d_types", F.lit(None).cast("array<string>"))
    use_ex = F.col("has_exemplar") & F.col("ex_names").isNotNull()
    return (
        m.withColumn("names", F.when(use_ex, F.col("ex_names")).otherwise(F.col("d_names")))
        .withColumn("types", F.when(use_ex, F.col("ex_types")).otherwise(F.col("d_types")))
        .withColumn("layout", F.when(use_ex, F.lit("exemplar"))
                    .when(F.col("d_names").isNotNull(), F.lit("dictionary")))
        .drop("ex_names", "ex_types", "d_names", "d_types")
    )


def header_issue(found: Column, expected: Column) -> Column:
    """``count``, ``order`` or ``names`` when a header differs from the expected names.

    Names compare ignoring case; NULL when they match.
    """
    def lower(a: Column) -> Column:
        return F.transform(a, lambda x: F.lower(x))

    same = lower(found) == lower(expected)
    return (
        F.when(expected.isNull(), F.lit(None))
        .when(F.size(found) != F.size(expected), F.lit("count"))
        .when(same, F.lit(None))
        .when(F.array_sort(lower(found)) == F.array_sort(lower(expected)), F.lit("order"))
        .otherwise(F.lit("names"))
    ).cast("string")


def with_header_check(layouts: DataFrame) -> DataFrame:
    """Add found (header names), header_width and issue to file layouts."""
    found = cc.header_names(F.col("header"))
    return (
        layouts.withColumn("found", found)
        .withColumn("header_width", F.size("found"))
        .withColumn("issue", header_issue(F.col("found"), F.col("names")))
    )


def header_mismatch_files(layouts_checked: DataFrame) -> DataFrame:
    """Files whose header does not match the expected names, with the kind of difference."""
    return layouts_checked.filter(F.col("issue").isNotNull()).select(
        "file_id", "path", "table_name",
        F.array_join("names", ",").alias("expected"),
        F.array_join("found", ",").alias("found"),
        "issue",
    )


# --------------------------------------------------------------------------
# Data records
# --------------------------------------------------------------------------

def records_of(extract_records: DataFrame, files: DataFrame) -> DataFrame:
    """Records of the given files (file_id); all others are left out where they are read, before any shuffle."""
    return extract_records.join(F.broadcast(files.select("file_id")), "file_id", "left_semi")


def data_records(extract_records: DataFrame, files: DataFrame) -> DataFrame:
    """Data records (header excluded) of the given files, split into cells.

    ``files`` must carry file_id and header_no; its other columns are kept.
    The file list is joined by file id; adaptive execution broadcasts it when
    its measured size allows, and shuffles otherwise.  Records are dealt evenly
    (:func:`ferryline.sources.tables.spread`) before they get the file's columns
    and are parsed, so few or uneven splits don't slow the parse.
    """
    recs = tables.spread(extract_records.select("file_id", "record_no", "record")).join(files, "file_id")
    return recs.filter(F.col("record_no") != F.col("header_no")).withColumn(
        "cells", cc.split_cells(F.col("record"))
    )


def fault_columns(df: DataFrame) -> DataFrame:
    """Add per-record fault flags against the declared types and header width."""
    n = F.size("cells")
    bad_flags = F.zip_with(
        F.col("cells"), F.col("types"),
        lambda c, t: F.coalesce(c.isNotNull() & t.isNotNull() & ~cc.converts_by_name(c, t), F.lit(False)),
    )
    first_bad = F.array_position(bad_flags, True)
    return (
        df.withColumn("short", n < F.col("header_width"))
        .withColumn("long", n > F.col("header_width"))
        .withColumn("bad_cell", F.array_contains(bad_flags, True))
        .withColumn("first_bad_column",
                    F.when(first_bad > 0, F.try_element_at(F.col("names"), first_bad.cast("int"))))
        .withColumn("malformed", F.col("short") | F.col("long") | F.col("bad_cell"))
    )


def explode_columns(df: DataFrame) -> DataFrame:
    """One row per record and declared column: position, column_name, column_type, cell."""
    cols = F.arrays_zip(F.col("names").alias("n"), F.col("types").alias("t"))
    out = df.select("*", F.posexplode(cols).alias("pos0", "col"))
    return out.withColumn("position", (F.col("pos0") + 1).cast("int")) \
        .withColumn("column_name", F.col("col.n")) \
        .withColumn("column_type", F.col("col.t")) \
        .withColumn("cell", F.try_element_at(F.col("cells"), F.col("position"))) \
        .drop("pos0", "col")


# --------------------------------------------------------------------------
# Reports over declared layouts
# --------------------------------------------------------------------------

def checked_files(landed_files: DataFrame, extract_records: DataFrame, dictionary: DataFrame,
                  use_dictionary: bool = True, work: str | None = None) -> DataFrame:
    """Manifest files with declared layouts and header checks.

    With ``work`` (a folder on shared storage) the per-file statistics are
    written there once, so the records are scanned once for planning.
    """
    cur = landing.current_files(landed_files, extract_records)
    if work is not None:
        cur.write.mode("overwrite").parquet(f"{work}/current_files")
        cur = cur.sparkSession.read.parquet(f"{work}/current_files")
    man = landing.manifest_from_current(cur)
    ex = exemplar_layouts(cur)
    return with_header_check(file_layouts(man, ex, dictionary, use_dictionary))


def accepted_typed_files(checked: DataFrame) -> DataFrame:
    """Files that have a declared layout and a matching header."""
    return checked.filter(F.col("layout").isNotNull() & F.col("issue").isNull())


def malformed_record_counts(extract_records: DataFrame, checked: DataFrame) -> DataFrame:
    """Per accepted file: data records and how many are short, long, or hold a bad cell."""
    files = accepted_typed_files(checked).select(
        "file_id", "path", "table_name", "header_no", "header_width", "names", "types")
    recs = fault_columns(data_records(extract_records, files))
    per_file = recs.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.count_if("short").alias("short_records"),
        F.count_if("long").alias("long_records"),
        F.count_if("bad_cell").alias("bad_cell_records"),
        F.count_if("malformed").alias("malformed_records"),
    )
    out = files.select("file_id", "path", "table_name").join(per_file, "file_id", "left")
    return out.select(
        "file_id", "path", "table_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("data_records", "short_records", "long_records", "bad_cell_records", "malformed_records")],
    )


def quarantine_records(extract_records: DataFrame, checked: DataFrame) -> DataFrame:
    """Every malformed data record with its reason and first bad column, text unchanged."""
    files = accepted_typed_files(checked).select(
        "file_id", "table_name", "load_partition", "header_no", "header_width", "names", "types")
    recs = fault_columns(data_records(extract_records, files)).filter("malformed")
    reason = F.when(F.col("short") | F.col("long"), F.lit("cell_count")).otherwise(F.lit("bad_cell"))
    return recs.select(
        "file_id", "record_no", "table_name", "load_partition",
        reason.alias("reason"),
        F.when(~(F.col("short") | F.col("long")), F.col("first_bad_column")).alias("first_bad_column"),
        "record",
    )


def typed_cells(extract_records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (file, data record, declared column) with its typed value as text."""
    recs = explode_columns(data_records(extract_records, files))
    typed = cc.convert_by_name(F.col("cell"), F.col("column_type"))
    return recs.withColumn("value", typed).withColumn(
        "bad", F.col("cell").isNotNull() & F.col("value").isNull())


def read_exemplar_extract(extract_records: DataFrame, checked: DataFrame) -> DataFrame:
    """Cells of exemplar-typed extracts whose header matches, typed, with a bad-cell flag."""
    files = checked.filter((F.col("layout") == "exemplar") & F.col("issue").isNull()).select(
        "file_id", "header_no", "names", "types")
    return typed_cells(extract_records, files).select(
        "file_id", "record_no", "column_name", "column_type", "value", "bad")


def dictionary_typed_read(landed_files: DataFrame, extract_records: DataFrame,
                          dictionary: DataFrame) -> DataFrame:
    """Per dictionary-declared column: cells read, NULLs, failed conversions and rejected files."""
    cur = landing.current_files(landed_files, extract_records)
    man = landing.manifest_from_current(cur)
    d = dic.declared_layouts(dictionary)
    files = with_header_check(man.join(d, "table_name"))
    accepted = files.filter(F.col("issue").isNull()).select("file_id", "table_name", "header_no",
                                                           "names", "types")
    rejected = files.filter(F.col("issue").isNotNull()).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rejected_files"))
    cells = typed_cells(extract_records, accepted).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if("bad").alias("failed"),
    )
    cols = dic.declared_types(dictionary).select(
        "table_name", "column_name", F.col("column_type").alias("spark_type"))
    tables = files.select("table_name").distinct()
    out = cols.join(tables, "table_name", "left_semi").join(cells, ["table_name", "column_name"], "left") \
        .join(rejected, "table_name", "left")
    return out.select(
        "table_name", "column_name", "spark_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("cells", "nulls", "failed", "rejected_files")],
    )


def integer_overflow_cells(extract_records: DataFrame, checked: DataFrame) -> DataFrame:
    """Per BIGINT column: integer cells, those outside 32 bits, and the largest value."""
    files = accepted_typed_files(checked).select("file_id", "table_name", "header_no", "names", "types")
    cells = explode_columns(data_records(extract_records, files)).filter(F.col("column_type") == "BIGINT")
    v = cc.convert(F.col("cell"), "BIGINT")
    cells = cells.withColumn("v", v).filter(F.col("v").isNotNull())
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("int_cells"),
        F.count_if((F.col("v") < -2147483648) | (F.col("v") > 2147483647)).alias("over_int32"),
        F.max("v").alias("max_value"),
    )


def twelve_hour_clock_risk(extract_records: DataFrame, checked: DataFrame) -> DataFrame:
    """Per TIMESTAMP column: cells a 12-hour pattern without AM/PM would null or shift."""
    files = accepted_typed_files(checked).select("file_id", "table_name", "header_no", "names", "types")
    cells = explode_columns(data_records(extract_records, files)).filter(
        (F.col("column_type") == "TIMESTAMP") & F.col("cell").isNotNull())
    ts = cc.convert(F.col("cell"), "TIMESTAMP")
    hour = F.hour(ts)
    agg = cells.groupBy("table_name", "column_name").agg(
        F.count_if(ts.isNotNull()).alias("valid_cells"),
        F.count_if(ts.isNotNull() & ((hour == 0) | (hour >= 13))).alias("nulled"),
        F.count_if(ts.isNotNull() & (hour == 12)).alias("shifted"),
        F.count_if(ts.isNull()).alias("invalid_cells"),
    )
    return agg.filter(F.col("valid_cells") > 0)


# --------------------------------------------------------------------------
# Type inference
# --------------------------------------------------------------------------

def infer_types(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Infer one type per (keys..., position) from exploded cells.

    ``cells`` has the key columns, position and cell.  Each candidate type's
    acceptance is a boolean AND over cells, a partial aggregate.
    """
    flags = cc.infer_type_flags(F.col("cell"))
    agg = cells.groupBy(*keys, "position").agg(
        F.bool_and(flags[0]).alias("all_int"),
        F.bool_and(flags[1]).alias("all_bigint"),
        F.bool_and(flags[2]).alias("all_double"),
        F.bool_and(flags[3]).alias("all_ts"),
        F.count("cell").alias("non_null"),
    )
    return agg.withColumn("inferred_type", cc.pick_inferred_type(
        F.col("all_int"), F.col("all_bigint"), F.col("all_double"), F.col("all_ts"), F.col("non_null")))


def header_cells(data: DataFrame, width_col: str = "header_width") -> DataFrame:
    """Explode each record's cells up to the header width: position and cell."""
    pos = F.sequence(F.lit(1), F.col(width_col))
    out = data.select("*", F.explode(pos).alias("position"))
    return out.withColumn("cell", F.try_element_at(F.col("cells"), F.col("position")))


def read_inferred_extract(landed_files: DataFrame, extract_records: DataFrame) -> DataFrame:
    """Inferred column types of every table without exemplar, over all its extracts' data."""
    cur = landing.current_files(landed_files, extract_records)
    man = landing.manifest_from_current(cur).filter(~F.col("has_exemplar"))
    first = man.groupBy("group_name", "table_name").agg(
        F.min_by("header", "path").alias("first_header"))
    first = first.withColumn("names", cc.header_names(F.col("first_header"))) \
        .withColumn("header_width", F.size("names"))
    files = join_nullsafe(man.select("file_id", "group_name", "table_name", "header_no"),
                           first.select("group_name", "table_name", "header_width"),
                           ["group_name", "table_name"])
    cells = header_cells(data_records(extract_records, files))
    inferred = infer_types(cells, ["group_name", "table_name"])
    cols = first.select("group_name", "table_name",
                        F.posexplode("names").alias("p0", "column_name")) \
        .withColumn("position", (F.col("p0") + 1).cast("int")).drop("p0")
    out = join_nullsafe(cols, inferred, ["group_name", "table_name", "position"], "left")
    return out.select(
        "group_name", "table_name", "position", "column_name",
        F.coalesce("inferred_type", F.lit("STRING")).alias("inferred_type"),
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
    )


def join_nullsafe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def extract_inferred_types(extract_records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Types inferred per extract (group_name, extract_name) alone, named by its first file's header."""
    first = manifest.groupBy("group_name", "extract_name").agg(
        F.first("table_name").alias("table_name"),
        F.min_by("header", "path").alias("first_header"),
    ).withColumn("names", cc.header_names(F.col("first_header"))) \
        .withColumn("header_width", F.size("names"))
    files = join_nullsafe(manifest.select("file_id", "group_name", "extract_name", "header_no"),
                           first.select("group_name", "extract_name", "header_width"),
                           ["group_name", "extract_name"])
    cells = header_cells(data_records(extract_records, files))
    inferred = infer_types(cells, ["group_name", "extract_name"])
    cols = first.select("group_name", "extract_name", "table_name",
                        F.posexplode("names").alias("p0", "column_name")) \
        .withColumn("position", (F.col("p0") + 1).cast("int")).drop("p0")
    out = join_nullsafe(cols, inferred, ["group_name", "extract_name", "position"], "left")
    return out.withColumn("inferred_type", F.coalesce("inferred_type", F.lit("STRING")))


def schema_drift(landed_files: DataFrame, extract_records: DataFrame) -> DataFrame:
    """Columns whose inferred type differs between extracts of one table."""
    cur = landing.current_files(landed_files, extract_records)
    man = landing.manifest_from_current(cur)
    types = extract_inferred_types(extract_records, man).withColumn(
        "column_name", F.upper("column_name"))
    per = types.groupBy("table_name", "column_name").agg(
        F.array_sort(F.collect_set("inferred_type")).alias("ts"),
        F.count_distinct(F.struct("group_name", "extract_name")).alias("extracts"),
    )
    return per.filter(F.size("ts") > 1).select(
        "table_name", "column_name", F.array_join("ts", ",").alias("types"), "extracts")
