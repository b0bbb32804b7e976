"""What changed between the versions of a file that landed more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.functions import csv_cells as cc
from ferryline.operators import extracts as ex
from ferryline.operators import landing


def file_versions(landed_files: DataFrame, extract_records: DataFrame) -> DataFrame:
    """Each version of a landed path that holds records, with the version before it (NULL for the first)."""
    headers = extract_records.groupBy("file_id").agg(F.min("record_no").alias("header_no"))
    order = Window.partitionBy("path").orderBy("landed_at", "file_id")
    return (landing.unique_listing(landed_files).filter(F.col("path").startswith(landing.LANDING_ROOT)).join(headers, "file_id")
            .select("path", "file_id", "header_no", F.lag("file_id").over(order).alias("previous_file_id"), F.lead("file_id").over(order).alias("next_file_id")))


def row_content(cells: Column, names: Column) -> Column:
    """A record's non-empty cells by column name in lower case, in one order for every column order.

    Names that occur twice are told apart by their turn, and cells beyond the header by position.
    """
    turn = lambda n, i: F.size(F.filter(F.slice(names, 1, i), lambda x: F.lower(x) == F.lower(n)))
    keys = F.transform(names, lambda n, i: F.concat(F.lit("name "), turn(n, i).cast("string"), F.lit(" "), F.lower(n)))
    named = F.transform(cells, lambda c, i: F.named_struct(F.lit("column"), F.coalesce(F.get(keys, i), F.concat(F.lit("place "), i.cast("string"))), F.lit("cell"), c))
    return F.array_sort(F.filter(named, lambda x: x["cell"].isNotNull()))


def changed_rows(versions: DataFrame, extract_records: DataFrame) -> DataFrame:
    """Distinct rows of each version and the one before it: how often both hold them, and the text of those that differ.

    Rows are grouped by a digest of their content, counted where they are first, so
    a row that a version repeats over and over is never gathered.
    """
    compared = versions.filter(F.col("previous_file_id").isNotNull() | F.col("next_file_id").isNotNull())
    extract_records = ex.records_of(extract_records, compared)
    headers = extract_records.join(compared.select("file_id", F.col("header_no").alias("record_no")), ["file_id", "record_no"]).select(
        "file_id", cc.header_names(F.col("record")).alias("names"))
    records = ex.data_records(extract_records, compared.join(headers, "file_id"))
    digest = F.sha2(F.to_json(row_content(F.col("cells"), F.col("names"))).cast("binary"), 256)
    sides = F.filter(F.array(F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("version"), F.lit(1).alias("new"), F.lit(0).alias("old")),
                             F.struct(F.col("next_file_id").alias("version"), F.lit(0).alias("new"), F.lit(1).alias("old"))), lambda s: s["version"].isNotNull())
    per_row = records.select("record", digest.alias("digest"), F.inline(sides)).groupBy("version", "digest").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"), F.min(F.when(F.col("new") == 1, F.col("record"))).alias("new_record"), F.min(F.when(F.col("old") == 1, F.col("record"))).alias("old_record"))
    more = F.col("new") - F.col("old")
    return per_row.select(
        F.col("version").alias("file_id"), F.least("new", "old").alias("unchanged"), F.greatest(-more, F.lit(0)).alias("removed"), F.greatest(more, F.lit(0)).alias("added"),
        F.when(more > 0, F.col("new_record")).when(more < 0, F.col("old_record")).alias("record"))


def version_changes(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Per version that has one before it: rows unchanged, removed and added, each as often as it occurs."""
    counts = rows.groupBy("file_id").agg(*[F.sum(c).alias(c) for c in ("unchanged", "removed", "added")])
    return (versions.filter(F.col("previous_file_id").isNotNull()).select("path", "file_id", "previous_file_id")
            .join(counts, "file_id", "left").fillna(0, ["unchanged", "removed", "added"]).select("path", "file_id", "previous_file_id", "unchanged", "removed", "added"))
