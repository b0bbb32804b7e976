"""Apply grant and revoke requests as they arrive, keeping a grants table current.

Requests can arrive out of submission order.  Rather than replaying the log,
the job keeps a per-key state: the latest request on the key (by submitted_at,
then action id) and the latest revoke.  Merging a batch into that state is an
associative max per key, so the state after any sequence of batches equals the
state of the whole log, whatever the arrival order, and duplicate deliveries of
an action id change nothing.  Each batch writes the new state and the grants
derived from it to fresh folders; the stream's checkpoint records progress.
After a stop the next batch goes on from the newest complete version there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.operators import grants as gr
from ferryline.streaming.landing_stream import latest_version

STATE_SCHEMA = ("schema_name string, table_name string, principal string, permission string, "
                "last struct<ord:struct<submitted_at:timestamp,action_id:bigint>,action:string>, "
                "last_revoke struct<submitted_at:timestamp,action_id:bigint>")


def batch_state(parsed: DataFrame) -> DataFrame:
    """Per-key state of a batch of parsed requests."""
    req = gr.request_keys(parsed).select(
        *gr.KEY, F.struct(F.struct("submitted_at", "action_id").alias("ord"), "action").alias("r"))
    return req.groupBy(*gr.KEY).agg(
        F.max("r").alias("last"),
        F.max(F.when(F.col("r.action") == "revoke", F.col("r.ord"))).alias("last_revoke"))


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine two per-key states (a max per key, so order and repeats do not matter)."""
    return state.unionByName(batch).groupBy(*gr.KEY).agg(
        F.max("last").alias("last"), F.max("last_revoke").alias("last_revoke"))


def grants_from_state(start: DataFrame, state: DataFrame) -> DataFrame:
    """Grants implied by the starting grants and the per-key request state."""
    s = start.select(*gr.GRANT_COLUMNS).withColumn("present", F.lit(True))
    both = s.join(state, gr.KEY, "full_outer")
    present = F.when(F.col("last").isNull(), F.coalesce("present", F.lit(False))) \
        .otherwise(F.col("last.action") == "grant")
    grantable = F.when(F.col("last_revoke").isNotNull(), F.lit(False)) \
        .otherwise(F.coalesce("grantable", F.lit(False)))
    return both.filter(present).select(*gr.KEY, grantable.alias("grantable"))


def run_action_stream(spark: SparkSession, actions_source: str, start_grants: DataFrame,
                      checkpoint_root: str, output_root: str, region: str) -> DataFrame:
    """Run the request stream until caught up; return the current grants."""
    schema = spark.read.parquet(actions_source).schema

    def apply(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        parsed = gr.parse_access_actions(df.dropDuplicates(["action_id"]), region)
        new = batch_state(parsed)
        last = latest_version(s, output_root, "grants", before=batch_id)
        if last:
            new = merge_state(s.read.parquet(f"{last}/state"), new)
        out = f"{output_root}/v={batch_id}"
        new.write.mode("overwrite").parquet(f"{out}/state")
        grants_from_state(start_grants, s.read.parquet(f"{out}/state")) \
            .write.mode("overwrite").parquet(f"{out}/grants")

    q = (spark.readStream.schema(schema).parquet(actions_source).writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{checkpoint_root}/actions").trigger(availableNow=True).start())
    q.awaitTermination()
    last = latest_version(spark, output_root, "grants")
    return spark.read.parquet(f"{last}/grants") if last else start_grants.select(*gr.GRANT_COLUMNS)
