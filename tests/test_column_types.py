"""Columns whose slices have different types keep every value."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferryline.plans.ingest import as_text, common_type


def test_common_type():
    assert common_type({"DOUBLE"}) == "DOUBLE"
    assert common_type({"INT", "BIGINT"}) == "BIGINT"
    assert common_type({"INT", "DOUBLE"}) == common_type({"BIGINT", "TIMESTAMP"}) == "STRING"


def test_equal_values_have_equal_text(spark):
    row = spark.range(1).select(as_text(F.lit(5), "INT"), as_text(F.lit(5.0), "DOUBLE"), as_text(F.lit(0.25), "DOUBLE"),
                                as_text(F.to_timestamp(F.lit("2024-01-02 03:04:05")), "TIMESTAMP")).first()
    assert tuple(row) == ("5", "5", "0.25", "2024/01/02 03:04:05")
