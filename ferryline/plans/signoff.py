"""The final result of a migration: which source tables are loaded, complete, valid and accessible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def migration_signoff(tables: DataFrame, counts: DataFrame, keys: DataFrame, grants: DataFrame, schema: str = "dw") -> DataFrame:
    """Join all checks of a load into one row per source table, with the steps that failed.

    ``tables`` has the table_name of every table to sign off; ``counts`` is a load
    reconciliation per slice, ``keys`` a key uniqueness check per table, and
    ``grants`` the current grants.  ``failed_steps`` names, in this order, ``load``
    (no slice is published), ``counts`` (rows differ from the source records),
    ``keys`` (the key is not unique) and ``access`` (nobody may read the table in
    ``schema``).
    """
    loaded = counts.groupBy("table_name").agg(F.sum("published_rows").alias("rows"), F.sum("source_records").alias("source_records"))
    unique = keys.select(F.col("TABLE_NAME").alias("table_name"), F.col("DIFF").alias("key_diff"))
    access = grants.filter(F.lower("schema_name") == schema.lower()).groupBy(F.lower("table_name").alias("name")).agg(F.count_distinct("principal").alias("principals"))
    out = (tables.select("table_name").distinct().join(loaded, "table_name", "left").withColumn("published", F.col("rows").isNotNull())
           .join(unique, "table_name", "left").join(access, F.lower("table_name") == F.col("name"), "left")
           .fillna(0, ["rows", "source_records", "key_diff", "principals"]))
    steps = F.concat_ws(
        ",", F.when(~F.col("published"), "load"), F.when(F.col("rows") != F.col("source_records"), "counts"),
        F.when(F.col("key_diff") != 0, "keys"), F.when(F.col("principals") == 0, "access"))
    return out.select("table_name", "rows", "source_records", "key_diff", "principals", steps.alias("failed_steps"))
