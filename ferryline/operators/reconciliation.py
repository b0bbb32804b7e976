"""Published tables traced back to the text of the extracts that wrote them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.functions import csv_cells as cc
from ferryline.operators import extracts as ex
from ferryline.operators.checks import _union
from ferryline.plans import ingest as ing


def source_records(spark: SparkSession, extract_records: DataFrame, slices: list[dict]) -> DataFrame:
    """Data records of the extracts that wrote the given slices (rows of the load log), split into cells.

    Besides file_id, record_no and cells, each has its table_name and
    load_partition, the names and types that its extract was read with, and
    whether an exemplar set these types.
    """
    files = spark.createDataFrame(
        [(f, r["table_name"], r["load_partition"], r["names"], r["types"], r["exemplar_id"] is not None) for r in slices for f in r["file_ids"]],
        "file_id bigint, table_name string, load_partition bigint, names array<string>, types array<string>, has_exemplar boolean")
    extract_records = ex.records_of(extract_records, files)
    headers = extract_records.groupBy("file_id").agg(F.min("record_no").alias("header_no"))
    return ex.data_records(extract_records, files.join(headers, "file_id"))


def failed(cell: Column, column_type: Column) -> Column:
    """Whether a non-empty cell does not convert to its type, so that the published table has NULL."""
    return cell.isNotNull() & ~cc.converts_by_name(cell, column_type)


def published_cells(spark: SparkSession, layout: ing.Layout, slices: list[dict]) -> DataFrame:
    """Non-NULL cells per published table and column, with every slice read back under its own columns."""
    groups: dict[tuple, list] = {}
    for r in slices:
        groups.setdefault((r["table_name"], tuple(r["names"]), tuple(r["stored"])), []).append(r["load_partition"])
    frames = []
    for (table, names, types), parts in groups.items():
        root = f"{layout.target}/{table}"
        rows = spark.read.schema(ing.file_schema(list(names), list(types))).option("basePath", root).parquet(*[ing.slice_dir(root, p) for p in parts])
        counts = rows.agg(*[F.count(F.col(ing._q(n))).alias(f"c{i}") for i, n in enumerate(names)])
        frames.append(counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(n.upper()).alias("column_name"), F.col(f"c{i}").alias("cells")) for i, n in enumerate(names)]))))
    return _union(frames).groupBy("table_name", "column_name").agg(F.sum("cells").alias("published_cells"))


def cell_reconciliation(spark: SparkSession, layout: ing.Layout, slices: list[dict], extract_records: DataFrame) -> DataFrame:
    """Balance of every published column: cells in the source text, cells rejected there, and cells published.

    Row counts can agree although a column lost its values.  ``slices`` are rows of
    the load log.  Source and rejected cells are counted in the text of the
    extracts that wrote the slices; what is neither rejected nor published is lost.
    """
    if not slices:
        return spark.createDataFrame([], "table_name string, column_name string, source_cells bigint, rejected_cells bigint, "
                                         "published_cells bigint, lost_cells bigint, valid boolean")
    cells = ex.explode_columns(source_records(spark, extract_records, slices))
    source = cells.groupBy("table_name", F.upper("column_name").alias("column_name")).agg(
        F.count("cell").alias("source"), F.count_if(F.col("has_exemplar") & failed(F.col("cell"), F.col("column_type"))).alias("rejected"))
    out = published_cells(spark, layout, slices).join(source, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("source", F.lit(0)).alias("source_cells"), F.coalesce("rejected", F.lit(0)).alias("rejected_cells"), "published_cells")
    lost = F.col("source_cells") - F.col("rejected_cells") - F.col("published_cells")
    return out.withColumn("lost_cells", lost).withColumn("valid", F.col("lost_cells") == 0)
