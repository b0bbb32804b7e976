"""Arrays of many tasks add up to one, however the tasks are grouped."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ferryline.llm import gather


def test_sums_over_groups_of_tasks(spark, monkeypatch):
    def send(batches):
        for batch in batches:
            for number in batch.column("id").to_pylist():
                yield gather.sent(np.arange(10.0) * number, size=4)

    for together in (2, 1000):
        monkeypatch.setattr(gather, "TOGETHER", together)
        parts = spark.range(0, 20, numPartitions=7).mapInArrow(send, gather.PARTS)
        assert np.array_equal(gather.add_up(parts, (2, 5)), (np.arange(10.0) * 190).reshape(2, 5))
    assert not gather.add_up(parts.where(F.lit(False)), (3,)).any()
