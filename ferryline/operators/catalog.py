"""Session catalog helpers: running a caller's SQL under a chosen default database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_query(spark: SparkSession, sql: str, database: str) -> DataFrame:
    """Run SQL with ``database`` as the default, restoring the previous default afterwards.

    The query is analysed while the chosen database is current, so the
    returned DataFrame keeps pointing at the right tables after the restore.
    Spark SQL dialect only; a trailing semicolon is ignored.
    """
    text = sql.strip().rstrip(";")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(previous)
