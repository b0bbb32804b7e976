"""The landing area: which listed files are current, what each extract is, where it goes.

The listing (``landed_files``) may repeat rows and re-land a path under a new
file id.  A path's *current* version is the file id with the latest
``landed_at`` (ties: larger file id).  File contents are CSV records
(``extract_records``); only files with at least one record are extracts.

Every operator here is a DataFrame transformation.  Per-path and per-file
results come from aggregations, which Spark combines map-side, so a path
listed many times or a file holding a large share of all records never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions import naming

LANDING_ROOT = "/landing/"
SCHEMA_ROOT = "/schemas/"
#: Words of 64 bits in the filter that finds headers among all records.
FILTER_WORDS = 1 << 20


def unique_listing(landed_files: DataFrame) -> DataFrame:
    """One listing row per file id (repeated listing rows are exact copies)."""
    return landed_files.dropDuplicates(["file_id"])


def marked_records(extract_records: DataFrame, wanted: DataFrame) -> DataFrame:
    """Records that are among ``wanted`` (file_id, record_no), and a few others that share their mark.

    A filter of at most 64 million bits, whatever the number of files, goes to
    every task.  So the text of all other records stays where it is read, even if
    ``wanted`` is too large to broadcast.
    """
    mark = F.xxhash64("file_id", "record_no")
    word, bit = F.pmod(mark, F.lit(FILTER_WORDS)), F.pmod(F.shiftright(mark, 32), F.lit(64)).cast("int")
    bits = wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return (extract_records.select("file_id", "record_no", "record", word.alias("word"), bit.alias("bit"))
            .join(F.broadcast(bits), "word").filter(F.getbit("bits", "bit") == 1).select("file_id", "record_no", "record"))


def file_stats(extract_records: DataFrame) -> DataFrame:
    """Per file: record count, the header's record number, the header and the last record.

    The header is the record with the smallest ``record_no``; a schema
    exemplar's dummy row is its last record.  The numbers are hash-aggregated
    without the text, combined in every map task before the shuffle; only the
    two records they name are then picked, so no records are sorted and no other
    text is shuffled.
    """
    numbers = extract_records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("record_no").alias("header_no"),
        F.max("record_no").alias("last_no"))
    first, last = F.col("record_no") == F.col("header_no"), F.col("record_no") == F.col("last_no")
    picked = marked_records(extract_records, numbers.select("file_id", F.explode(F.array("header_no", "last_no")).alias("record_no")))
    texts = picked.join(numbers.drop("n_records"), "file_id").filter(first | last).groupBy("file_id").agg(
        F.max(F.when(first, F.col("record"))).alias("header"),
        F.max(F.when(last, F.col("record"))).alias("last_record"))
    return numbers.drop("last_no").join(texts, "file_id", "left")


def latest_per_path(listing: DataFrame) -> DataFrame:
    """Keep, per path, the row with the latest landed_at (ties: larger file id).

    One aggregate that carries the whole row (``max_by``), combined map-side, so
    the listing is computed once and a path with many versions never gathers
    them in one task.
    """
    others = [c for c in listing.columns if c != "path"]
    best = listing.groupBy("path").agg(
        F.max_by(F.struct(*others), F.struct("landed_at", "file_id")).alias("row"))
    return best.select("path", *[F.col("row")[c].alias(c) for c in others])


def current_files(landed_files: DataFrame, extract_records: DataFrame,
                  require_records: bool = True) -> DataFrame:
    """Current version of every listed path, with its record statistics.

    With ``require_records`` only files holding at least one record compete for
    a path (zero-byte files are not extracts); otherwise every listed file does.
    The winner per path is chosen on the listing alone and the statistics are
    joined last, so a caller that never uses the header text lets Spark prune
    it and read only the narrow id columns of the records.
    """
    listing = unique_listing(landed_files)
    if require_records:
        present = extract_records.select("file_id").distinct()
        listing = listing.join(present, "file_id", "left_semi")
    best = latest_per_path(listing)
    return best.join(file_stats(extract_records), "file_id", "left").withColumn(
        "n_records", F.coalesce("n_records", F.lit(0)))


def manifest_from_current(current: DataFrame, rule: str = naming.SUFFIX) -> DataFrame:
    """Route current landing files to tables and partitions and flag schema exemplars.

    Returns file_id, group_name, path, extract_name, table_name, load_partition,
    has_exemplar plus the carried statistics (landed_at, size_bytes,
    n_records, header_no, header).
    """
    landing = current.filter(F.col("path").startswith(LANDING_ROOT))
    name = naming.extract_name(F.col("path"), F.col("group_name"))
    landing = landing.withColumn("extract_name", name)
    table, partition = naming.route(F.col("extract_name"), rule)
    landing = landing.withColumn("table_name", table).withColumn("load_partition", partition)
    exemplars = current.filter(F.col("path").startswith(SCHEMA_ROOT)).select(
        F.col("path").alias("exemplar_path"), F.col("file_id").alias("exemplar_file_id")
    )
    landing = landing.withColumn(
        "exemplar_path", naming.exemplar_path(F.col("group_name"), F.col("table_name"))
    )
    out = landing.join(exemplars, "exemplar_path", "left").withColumn(
        "has_exemplar", F.col("exemplar_file_id").isNotNull() & F.col("group_name").isNotNull()
    )
    return out


def landing_manifest(landed_files: DataFrame, extract_records: DataFrame,
                     rule: str = naming.SUFFIX) -> DataFrame:
    """Every current extract file with its group, routed table, partition and exemplar flag."""
    m = manifest_from_current(current_files(landed_files, extract_records), rule)
    return m.select("file_id", "group_name", "path", "extract_name", "table_name",
                    "load_partition", "has_exemplar")


def latest_file_versions(landed_files: DataFrame) -> DataFrame:
    """What every listed file id became: copies, versions of its path, and whether it is current."""
    per_id = landed_files.groupBy("file_id").agg(
        F.first("path").alias("path"),
        F.first("group_name", ignorenulls=False).alias("group_name"),
        F.first("size_bytes").alias("size_bytes"),
        F.first("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("listing_rows"),
    )
    per_path = per_id.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("landed_at", "file_id")).getField("file_id").alias("current_id"),
    )
    return (
        per_id.join(per_path, "path")
        .withColumn("is_current", F.col("file_id") == F.col("current_id"))
        .select("file_id", "path", "group_name", "size_bytes", "landed_at",
                "listing_rows", "versions", "is_current")
    )


def extract_name_rules(landed_files: DataFrame, extract_records: DataFrame) -> DataFrame:
    """Route every current extract name by both rules and flag disagreements."""
    m = manifest_from_current(current_files(landed_files, extract_records))
    st, sp = naming.route(F.col("extract_name"), naming.SUFFIX)
    xt, xp = naming.route(F.col("extract_name"), naming.SIX_DIGIT)
    return (
        m.select("path", "extract_name")
        .withColumn("suffix_table", st).withColumn("suffix_partition", sp)
        .withColumn("six_table", xt).withColumn("six_partition", xp)
        .withColumn(
            "agree",
            F.col("suffix_table").eqNullSafe(F.col("six_table"))
            & F.col("suffix_partition").eqNullSafe(F.col("six_partition")),
        )
    )


def landing_group_summary(landed_files: DataFrame, extract_records: DataFrame) -> DataFrame:
    """Per source group: current files, extracts, tables, data records, bytes and landing range."""
    m = manifest_from_current(current_files(landed_files, extract_records))
    return m.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(F.struct("table_name", "load_partition")).alias("extracts"),
        F.count_distinct("table_name").alias("tables"),
        F.sum(F.col("n_records") - 1).alias("data_records"),
        F.sum("size_bytes").alias("bytes"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def empty_extracts(landed_files: DataFrame, extract_records: DataFrame) -> DataFrame:
    """Current landing files with no record (zero-byte) or only a header (header-only)."""
    cur = current_files(landed_files, extract_records, require_records=False)
    cur = cur.filter(F.col("path").startswith(LANDING_ROOT) & (F.col("n_records") <= 1))
    name = naming.extract_name(F.col("path"), F.col("group_name"))
    table, partition = naming.route(name, naming.SUFFIX)
    return cur.select(
        "file_id", "path", "group_name",
        table.alias("table_name"), partition.alias("load_partition"),
        F.when(F.col("n_records") == 0, F.lit("zero_byte")).otherwise(F.lit("header_only")).alias("kind"),
    )


def extracts_of(manifest: DataFrame) -> DataFrame:
    """One row per extract (files sharing group_name and extract_name)."""
    return manifest.groupBy("group_name", "extract_name").agg(
        F.first("table_name").alias("table_name"),
        F.first("load_partition").alias("load_partition"),
        F.max("landed_at").alias("last_landed"),
        F.count(F.lit(1)).alias("files"),
    )


def slice_conflicts(landed_files: DataFrame, extract_records: DataFrame) -> DataFrame:
    """Pairs of current extracts that claim overlapping target slices.

    Built from two equi-joins that only ever produce conflicting pairs: extracts
    sharing a (table, partition), and whole-table extracts against every extract
    of their table.  The work is proportional to the conflicts reported.
    """
    ex = extracts_of(manifest_from_current(current_files(landed_files, extract_records))).select(
        "table_name", "group_name", "extract_name", "load_partition"
    )
    a = ex.select(*[F.col(c).alias(c + "_a") for c in ex.columns])
    b = ex.select(*[F.col(c).alias(c + "_b") for c in ex.columns])
    different = ~(F.col("group_name_a").eqNullSafe(F.col("group_name_b"))
                  & (F.col("extract_name_a") == F.col("extract_name_b")))
    ordered = (F.col("extract_name_a") < F.col("extract_name_b")) | (
        (F.col("extract_name_a") == F.col("extract_name_b"))
        & (F.col("group_name_a").isNull() & F.col("group_name_b").isNotNull()
           | (F.col("group_name_a") < F.col("group_name_b")))
    )
    same = a.join(
        b,
        (F.col("table_name_a") == F.col("table_name_b"))
        & (F.col("load_partition_a") == F.col("load_partition_b")),
    ).filter(different & ordered).withColumn("reason", F.lit("same_partition"))
    whole_a = a.filter(F.col("load_partition_a").isNull())
    whole_b = b.filter(F.col("load_partition_b").isNull())
    w1 = whole_a.join(b, F.col("table_name_a") == F.col("table_name_b"))
    w2 = a.filter(F.col("load_partition_a").isNotNull()).join(
        whole_b, F.col("table_name_a") == F.col("table_name_b"))
    whole = w1.unionByName(w2).filter(different & ordered).withColumn("reason", F.lit("whole_table"))
    return same.unionByName(whole).select(
        F.col("table_name_a").alias("table_name"),
        F.col("group_name_a").alias("group_a"), F.col("extract_name_a").alias("extract_a"),
        F.col("load_partition_a").alias("partition_a"),
        F.col("group_name_b").alias("group_b"), F.col("extract_name_b").alias("extract_b"),
        F.col("load_partition_b").alias("partition_b"),
        "reason",
    )


# Reference SQL (DuckDB dialect) over the input tables, used by the tests to
# check the DataFrame operators above.

CURRENT_FILES_SQL = """
listing AS (SELECT DISTINCT * FROM landed_files),
stats AS (SELECT file_id, count(*) AS n_records FROM extract_records GROUP BY file_id),
cand AS (SELECT l.*, s.n_records FROM listing l JOIN stats s USING (file_id)),
cur AS (SELECT * FROM cand
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1)
"""

MANIFEST_SQL_CTE = CURRENT_FILES_SQL + """,
land AS (
  SELECT *, split_part(CASE WHEN group_name IS NOT NULL
                             AND starts_with(path, '/landing/' || group_name || '/')
                            THEN substr(path, length('/landing/' || group_name || '/') + 1)
                            ELSE substr(path, 10) END, '/', 1) AS extract_name
  FROM cur WHERE starts_with(path, '/landing/')),
routed AS (
  SELECT *, split_part(extract_name, '.', 1) AS base,
         regexp_extract(split_part(extract_name, '.', 1), '_([0-9]+)$', 1) AS digits
  FROM land),
manifest AS (
  SELECT file_id, group_name, path, extract_name, landed_at, size_bytes, n_records,
         CASE WHEN digits <> '' THEN regexp_replace(base, '_[0-9]+$', '') ELSE base END AS table_name,
         CASE WHEN digits <> '' THEN TRY_CAST(digits AS BIGINT) END AS load_partition
  FROM routed)
"""

LANDING_MANIFEST_SQL = "WITH " + MANIFEST_SQL_CTE + """
SELECT m.file_id, m.group_name, m.path, m.extract_name, m.table_name, m.load_partition,
       (m.group_name IS NOT NULL AND x.path IS NOT NULL) AS has_exemplar
FROM manifest m
LEFT JOIN (SELECT path FROM cur WHERE starts_with(path, '/schemas/')) x
  ON x.path = '/schemas/' || m.group_name || '/' || m.table_name || '.csv'
"""

LATEST_FILE_VERSIONS_SQL = """
WITH per_id AS (
  SELECT file_id, any_value(path) AS path, any_value(group_name) AS group_name,
         any_value(size_bytes) AS size_bytes, any_value(landed_at) AS landed_at, count(*) AS listing_rows
  FROM landed_files GROUP BY file_id),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY path) AS versions,
         row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1 AS is_current
  FROM per_id)
SELECT file_id, path, group_name, size_bytes, landed_at, listing_rows, versions, is_current FROM ranked
"""

LANDING_GROUP_SUMMARY_SQL = "WITH " + MANIFEST_SQL_CTE + """
SELECT group_name, count(*) AS files,
       count(DISTINCT (table_name, coalesce(CAST(load_partition AS VARCHAR), '<whole>'))) AS extracts,
       count(DISTINCT table_name) AS tables, sum(n_records - 1) AS data_records,
       sum(size_bytes) AS bytes, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM manifest GROUP BY group_name
"""

EXTRACT_NAME_RULES_SQL = "WITH " + MANIFEST_SQL_CTE + """,
rules AS (
  SELECT path, extract_name, split_part(extract_name, '.', 1) AS base FROM manifest),
both_rules AS (
  SELECT path, extract_name,
         CASE WHEN regexp_matches(base, '_[0-9]+$') THEN regexp_replace(base, '_[0-9]+$', '') ELSE base END
           AS suffix_table,
         CASE WHEN regexp_matches(base, '_[0-9]+$') THEN TRY_CAST(regexp_extract(base, '_([0-9]+)$', 1) AS BIGINT) END
           AS suffix_partition,
         CASE WHEN regexp_matches(base, '_[0-9]{6}$') THEN regexp_replace(base, '_[0-9]{6}$', '') ELSE base END
           AS six_table,
         CASE WHEN regexp_matches(base, '_[0-9]{6}$') THEN TRY_CAST(regexp_extract(base, '_([0-9]{6})$', 1) AS BIGINT) END
           AS six_partition
  FROM rules)
SELECT *, (suffix_table IS NOT DISTINCT FROM six_table
           AND suffix_partition IS NOT DISTINCT FROM six_partition) AS agree
FROM both_rules
"""

EMPTY_EXTRACTS_SQL = """
WITH listing AS (SELECT DISTINCT * FROM landed_files),
stats AS (SELECT file_id, count(*) AS n_records FROM extract_records GROUP BY file_id),
cur AS (SELECT l.*, coalesce(s.n_records, 0) AS n_records FROM listing l LEFT JOIN stats s USING (file_id)
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1),
named AS (
  SELECT *, split_part(split_part(CASE WHEN group_name IS NOT NULL
                                        AND starts_with(path, '/landing/' || group_name || '/')
                                       THEN substr(path, length('/landing/' || group_name || '/') + 1)
                                       ELSE substr(path, 10) END, '/', 1), '.', 1) AS base
  FROM cur WHERE starts_with(path, '/landing/') AND n_records <= 1)
SELECT file_id, path, group_name,
       CASE WHEN regexp_matches(base, '_[0-9]+$') THEN regexp_replace(base, '_[0-9]+$', '') ELSE base END
         AS table_name,
       CASE WHEN regexp_matches(base, '_[0-9]+$') THEN TRY_CAST(regexp_extract(base, '_([0-9]+)$', 1) AS BIGINT) END
         AS load_partition,
       CASE WHEN n_records = 0 THEN 'zero_byte' ELSE 'header_only' END AS kind
FROM named
"""
