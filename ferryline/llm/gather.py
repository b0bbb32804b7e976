"""Sums of numpy arrays over all tasks of a job."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "at long, part binary"
#: Tasks whose arrays are added up together before all of them are.
TOGETHER = 1000


def add_up(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of arrays that tasks sent as rows (``at``, ``part``); the driver receives one array of this shape.

    Sums are taken over groups of tasks first, so no task reads an array from each of very many others.
    """
    out = np.zeros(int(np.prod(shape)))

    def total(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"at": [key[0]], "part": [sum(np.frombuffer(x) for frame in rows for x in frame["part"]).tobytes()]})

    grouped = parts.withColumn("tasks", F.floor(F.spark_partition_id() / TOGETHER)).groupBy("at", "tasks").applyInPandas(total, PARTS)
    for at, part in grouped.groupBy("at").applyInPandas(total, PARTS).collect():
        part = np.frombuffer(part)
        out[at : at + len(part)] = part
    return out.reshape(shape)


def sent(array: np.ndarray, size: int = 1 << 16) -> pa.RecordBatch:
    flat = np.ascontiguousarray(array, np.float64).ravel()
    at = range(0, len(flat), size)
    return pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array([flat[a : a + size].tobytes() for a in at], pa.binary())], names=["at", "part"])
