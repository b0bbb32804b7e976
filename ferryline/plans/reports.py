"""Dated CSV reports: ``<root>/<prefix>_<yyyyMMdd>`` folders with a header row.

List columns are written as list literals (``['ALTER', 'SELECT']``) so that an
access report can be read back as an action file; timestamps are written as
``yyyy-MM-dd HH:mm:ss`` and NULL as an empty cell.  Writing the same prefix and
date again replaces the folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def list_literal(arr: Column) -> Column:
    """``['A', 'B']`` text of an array of strings (NULL stays NULL)."""
    quoted = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def as_text_columns(df: DataFrame) -> DataFrame:
    """Arrays become list literals; everything else is left for the CSV writer."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            c = list_literal(c)
        elif isinstance(f.dataType, (T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def report_path(root: str, prefix: str, as_of: _dt.date | _dt.datetime | str) -> str:
    if isinstance(as_of, str):
        stamp = as_of.replace("-", "").replace("/", "")[:8]
    else:
        stamp = as_of.strftime("%Y%m%d")
    return f"{root}/{prefix}_{stamp}"


def write_report(df: DataFrame, root: str, prefix: str, as_of, files: int | None = 1,
                 partition_by: list[str] | None = None) -> str:
    """Write a dated CSV report folder and return its path.

    ``files`` bounds the part files of a small report (coalescing without a
    shuffle); pass None for large reports to keep the upstream parallelism.
    """
    path = report_path(root, prefix, as_of)
    out = as_text_columns(df)
    if files is not None and not partition_by:
        out = out.coalesce(files)
    w = out.write.mode("overwrite").option("header", True).option("timestampFormat", REPORT_TIMESTAMP) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def read_report(spark, path: str, columns: list[str]) -> DataFrame:
    """Read a report back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.option("header", True).option("multiLine", True).schema(schema).csv(path)
