"""Connected components of links between long ids, without ever holding a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.storage import settled


def _followed(names: DataFrame, further: DataFrame) -> DataFrame:
    """``names`` with each component replaced by what ``further`` names it; ``moved`` says where that changed."""
    further = further.select(F.col("id").alias("old"), F.col("component").alias("new"))
    moved = F.coalesce(F.col("new") != F.col("component"), F.lit(False))
    return settled(names.select("id", "component").join(further, F.col("component") == F.col("old"), "left")
                   .select("id", F.coalesce("new", "component").alias("component"), moved.alias("moved")))


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links`` (``a``, ``b``).

    Each pass points every id to the smallest of its neighbours and itself,
    follows these pointers to their ends by doubling, and keeps only the links
    between different ends.  A star or a sorted chain collapses in one pass.
    """
    links, names = settled(links.where("a <> b").distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("id"), F.least("a", "least").alias("component"))
        ends = settled(ends)
        while not (ends := _followed(ends, ends)).where("moved").isEmpty():
            pass
        names = ends if names is None else _followed(names, ends)
        at_a, at_b = (ends.select(F.col("id").alias(f"id_{x}"), F.col("component").alias(f"new_{x}")) for x in "ab")
        links = settled(links.join(at_a, F.col("a") == F.col("id_a")).join(at_b, F.col("b") == F.col("id_b"))
                        .where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
        if links.isEmpty():
            return names.select("id", "component")
