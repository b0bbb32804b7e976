"""Files and bytes landing per group and hour, kept current from the listing stream.

The stream keeps a small state for each path: the file ids it has seen and when
the first of them landed.  From it, a new listing row changes the hour of its own
``landed_at``, and, if it landed before all others of its path, the hour of the
file that counted as first until then.  Each micro-batch writes these changes
only, in a folder named by its batch id and overwritten on replay; their sum is
the hourly view.  Neither old listings nor untouched hours are read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ferryline.streaming.landing_stream import append_batch, read_bronze

CHANGES = "group_name string, window_start timestamp, files bigint, bytes bigint, relanded bigint"
HOUR = 3_600_000_000


def _count_path(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to hourly counts by new files of one path; the state holds its file ids and its earliest files."""
    ids, first, groups = state.get if state.exists else ([], None, [])
    seen, groups, changes = set(ids), list(groups), []
    for frame in frames:
        for file_id, group, size, landed in zip(frame["file_id"], frame["group_name"], frame["size_bytes"], frame["landed"], strict=True):
            if file_id in seen:
                continue
            seen.add(file_id)
            group, size, landed = None if pd.isna(group) else group, 0 if pd.isna(size) else int(size), int(landed)
            changes.append((group, landed // HOUR * HOUR, 1, size, int(first is not None and landed > first)))
            if first is None or landed < first:
                changes += [(g, first // HOUR * HOUR, 0, 0, 1) for g in groups]
                first, groups = landed, [group]
            elif landed == first:
                groups.append(group)
    state.update(([int(i) for i in seen], first, groups))
    yield pd.DataFrame(changes, columns=["group_name", "hour", "files", "bytes", "relanded"])


def hourly_arrivals(changes: DataFrame) -> DataFrame:
    """Per group and UTC hour: distinct files, bytes and re-landed files."""
    return changes.groupBy("group_name", "window_start").agg(*[F.sum(c).alias(c) for c in ("files", "bytes", "relanded")])


def run_arrivals_stream(spark: SparkSession, listing_source: str, checkpoint_root: str, output_root: str) -> DataFrame:
    """Run the listing stream until caught up; return the hourly view."""
    listing = spark.readStream.schema(spark.read.parquet(listing_source).schema).parquet(listing_source)
    changes = (listing.select("path", "file_id", "group_name", "size_bytes", F.unix_micros(F.col("landed_at").cast("timestamp")).alias("landed"))
               .groupBy("path").applyInPandasWithState(_count_path, "group_name string, hour bigint, files bigint, bytes bigint, relanded bigint",
                                                       "ids array<bigint>, first bigint, groups array<string>", "update", GroupStateTimeout.NoTimeout)
               .withColumn("window_start", F.timestamp_micros("hour")).select("group_name", "window_start", "files", "bytes", "relanded"))
    query = (changes.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: append_batch(hourly_arrivals(df), output_root, batch_id))
             .option("checkpointLocation", f"{checkpoint_root}/arrivals").trigger(availableNow=True).start())
    query.awaitTermination()
    return hourly_arrivals(read_bronze(spark, output_root, CHANGES))


# Reference SQL (DuckDB dialect) for the final hourly view over the whole listing, used by the tests.
ARRIVALS_HOURLY_SQL = """
WITH f AS (SELECT DISTINCT file_id, group_name, path, size_bytes, landed_at FROM landed_files),
firsts AS (SELECT path, min(landed_at) AS first_landed FROM f GROUP BY path)
SELECT group_name, date_trunc('hour', landed_at) AS window_start, count(*) AS files,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE landed_at > first_landed) AS relanded
FROM f JOIN firsts USING (path)
GROUP BY ALL
"""
