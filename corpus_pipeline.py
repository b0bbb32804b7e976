"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack ``documents``.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``.
``run`` writes that as Parquet to the shared folder and reads it again for the
next stage, so a lost executor never sends work back beyond one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.decontamination import drop_leaking
from ferryline.llm.jobs import tokenizer_file
from ferryline.llm.line_dedup import drop_repeated_lines
from ferryline.llm.near_duplicates import keep_one_of_each
from ferryline.llm.packing import pack, token_pieces
from ferryline.llm.quality_rules import keep_good
from ferryline.llm.storage import shared_folder
from ferryline.sources.tables import read_input


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short or mostly repeat themselves."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_leaking(docs, read_input(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and place their pieces in training sequences."""
    return pack(token_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in a row over ``documents``; returns the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
