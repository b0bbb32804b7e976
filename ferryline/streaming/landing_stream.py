"""Continuous landing ingest with Structured Streaming.

The landing listing and the extract records arrive as one stream of two sources.
Each micro-batch is appended to bronze tables under folders named by its batch
id, overwritten on replay, so a restarted query never stores a batch twice.
After every batch the incremental batch load
(:func:`ferryline.plans.ingest.ingest`) runs over everything that has arrived:
slices whose winning extract version (file ids and record counts) is already
published are skipped, so each file is loaded once per version.  Records that
arrive after their listing row make their extract a new version and trigger a
load themselves.  Stream progress lives in the checkpoint folder, load progress
in the load log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferryline.plans import ingest as ing


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch under ``<root>/batch=<id>``; a replayed batch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_bronze(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything stored so far (empty with the given schema when nothing has arrived)."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, root: str, part: str = "", before: int | None = None) -> str | None:
    """The newest completely written ``<root>/v=<batch id>``, if any.

    A version counts once its folder ``part`` is complete.  A batch passes its own
    id as ``before``, so that a replayed batch doesn't build on its own result.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    done = hadoop.Path(f"{root}/v=*/{part}/_SUCCESS" if part else f"{root}/v=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    ids = [int(f.getPath().toString().rsplit("/v=", 1)[1].split("/")[0]) for f in found]
    ids = [i for i in ids if before is None or i < before]
    return f"{root}/v={max(ids)}" if ids else None


def run_landing_stream(spark: SparkSession, listing_source: str, records_source: str,
                       layout: ing.Layout, checkpoint_root: str, bronze_root: str,
                       available_now: bool = True, every: str = "1 minute") -> ing.LoadResult | StreamingQuery:
    """Run the landing stream.

    With ``available_now`` it processes what is available, stops, and the load
    state is returned (the form used for scheduled runs and tests).  Otherwise it
    keeps running, with a batch ``every`` so often, and its query is returned.
    """
    schemas = {"landed_files": spark.read.parquet(listing_source).schema, "extract_records": spark.read.parquet(records_source).schema}
    sources = {"landed_files": listing_source, "extract_records": records_source}
    state: dict = {}

    def arrived(s: SparkSession) -> list[DataFrame]:
        listing, records = (read_bronze(s, f"{bronze_root}/{name}", schema) for name, schema in schemas.items())
        return [listing, records.dropDuplicates(["file_id", "record_no"])]

    def store_and_load(df: DataFrame, batch_id: int) -> None:
        for name in schemas:
            append_batch(df.filter(F.col(name).isNotNull()).select(f"{name}.*"), f"{bronze_root}/{name}", batch_id)
        state["result"] = ing.ingest(df.sparkSession, *arrived(df.sparkSession), layout)

    def source(name: str) -> DataFrame:
        rows = spark.readStream.schema(schemas[name]).parquet(sources[name])
        return rows.select(*[(F.struct("*") if n == name else F.lit(None).cast(schema)).alias(n) for n, schema in schemas.items()])

    writer = (source("landed_files").union(source("extract_records")).writeStream.foreachBatch(store_and_load)
              .option("checkpointLocation", f"{checkpoint_root}/landing").queryName("landing"))
    if not available_now:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return state.get("result") or ing.ingest(spark, *arrived(spark), layout)
