"""Read grant and revoke request files in the positional action-file layout.

An action file is a CSV with a header and then, by position: schema, table,
account, principal type, principal name, permission-list literal and level.
Every cell is read as text (accounts keep their leading zeros).  An access
report (SCHEMA, TABLE_NAME, ARN, TYPE, ROLE, ACCESS, LEVEL, ...) has the same
first seven columns, so a saved report can be fed back as an action file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITIONS = ["schema_name", "table_name", "account", "principal_type", "principal_name",
             "permissions", "level"]


def read_action_file(spark: SparkSession, path: str, action: str) -> DataFrame:
    """Requests of one action (``grant`` or ``revoke``) from a positional CSV file or folder.

    Columns after the seventh are ignored; action ids follow the file order
    within each part file and are unique across the read.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("inferSchema", False).csv(path)
    cols = raw.columns[:len(POSITIONS)]
    df = raw.select(*[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(cols, POSITIONS)])
    return df.select(F.monotonically_increasing_id().alias("action_id"), F.lit(action).alias("action"),
                     *POSITIONS, F.current_timestamp().alias("submitted_at"))
