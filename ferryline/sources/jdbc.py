"""Read a source warehouse table or query over JDBC in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, url: str, table_or_query: str, column: str | None = None,
                lower: int | None = None, upper: int | None = None, partitions: int = 8,
                properties: dict | None = None) -> DataFrame:
    """A source table (or ``(SELECT ...) q`` subquery) read over JDBC.

    With ``column`` and bounds, Spark issues ``partitions`` range queries on that
    numeric column in parallel; the bounds only shape the ranges, no row is
    filtered out.  Filters and projections applied afterwards are pushed into
    the source query where the driver allows.
    """
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    if lower is None or upper is None:
        raise ValueError("a partition column needs lower and upper bounds")
    return spark.read.jdbc(url, table_or_query, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
