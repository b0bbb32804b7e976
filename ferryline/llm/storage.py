"""Intermediate results that later steps can rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster keeps on shared storage (``spark.checkpoint.dir``).

    A session without one gets a temporary folder if it runs on this machine
    alone, such as a local trial; on a cluster it is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if folder := context.getConf().get("spark.checkpoint.dir"):
            context.setCheckpointDir(folder)
        elif context.master.startswith("local[") or context.master == "local":
            context.setCheckpointDir(tempfile.mkdtemp(prefix="ferryline-"))
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return context.getCheckpointDir().rstrip("/")


def spare_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` begins with, to name helper columns beside any others."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder, so that no later step computes it again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
