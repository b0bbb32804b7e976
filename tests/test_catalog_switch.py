"""Catalog checks see the tables of the folder they are asked about."""

from __future__ import annotations

import os

from ferryline import jobs


def test_counts_follow_the_folder(spark, data_root):
    counts = [sorted(map(str, jobs.run_catalog_query(spark, os.path.join(data_root, sf)).collect())) for sf in ("sf0.001", "sf0.01", "sf0.001")]
    assert counts[0] == counts[2] != counts[1]
