"""Every landed file has one outcome, and live files account for all published rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.functions import naming
from ferryline.plans import ingest as ing


def test_live_files_add_up_to_the_published_rows(spark, data_root):
    sf = f"{data_root}/sf0.01"
    files = jobs.landing_file_outcomes(spark, sf)
    listed = jobs.read_table(spark, sf, "landed_files").filter(F.col("path").startswith("/landing/"))
    assert files.count() == files.select("file_id").distinct().count() == listed.select("file_id").distinct().count()
    live = files.filter("outcome = 'live'").groupBy("table_name", "load_partition").agg(F.sum("data_records"))
    slices = jobs.ingest_landing_batch(spark, sf).select("table_name", "load_partition", "rows")
    assert sorted(map(tuple, live.collect()), key=str) == sorted(map(tuple, slices.collect()), key=str)


def test_each_outcome(spark):
    schema = spark.range(1).select(naming.exemplar_path(F.lit("core"), F.lit("B"))).first()[0]
    files = [(schema, ["K,V", "1,2"]), ("/landing/core/A_1.csv", ["K", "1"]), ("/landing/core/A_1.csv", ["K", "1", "2"]),
             ("/landing/core/A_2.csv", []), ("/landing/core/B_1.csv/part-0", ["K,V", "1,2"]),
             ("/landing/core/B_1.csv/part-1", ["K,W", "1,2"]), ("/landing/core/A.csv", ["K", "3"])]
    listing = spark.createDataFrame([(i, "core", path, 1, dt.datetime(2024, 1, 1, i)) for i, (path, _) in enumerate(files)],
                                    "file_id bigint, group_name string, path string, size_bytes bigint, landed_at timestamp")
    records = spark.createDataFrame([(i, n, line) for i, (_, lines) in enumerate(files) for n, line in enumerate(lines)],
                                    "file_id bigint, record_no bigint, record string")
    layout = ing.Layout(root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found = {r["file_id"]: (r["data_records"], r["outcome"]) for r in ing.file_outcomes(listing, records, layout).collect()}
    assert found == {1: (1, "old_version"), 2: (2, "replaced"), 3: (0, "no_records"), 4: (1, "extract_rejected"),
                     5: (1, "header_mismatch"), 6: (1, "live")}
