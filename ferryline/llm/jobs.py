"""Runnable corpus jobs: each takes a session and the folder with the input tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm import (decontamination, language_id, language_model, line_dedup, near_duplicates, packing, passage_dedup, quality_classifier, quality_rules,
                           secret_scan, source_divergence, web_archive)
from ferryline.sources.tables import read_input

TOKENIZER, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses to earlier documents, and a digest of what is left."""
    return line_dedup.line_dedup_digest(read_input(spark, data_dir, "documents"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes the quality rules."""
    return quality_rules.apply_rules(read_input(spark, data_dir, "documents"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, as one sorted index of captures."""
    index = web_archive.archive_pages(read_input(spark, data_dir, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *(c for c in index.columns if c not in first))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return packing.pack(packing.token_pieces(read_input(spark, data_dir, "documents"), tokenizer_file()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by trees fitted to the labelled ones."""
    return quality_classifier.score_quality(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the basic kinds, and the spans of all kinds."""
    return secret_scan.secret_spans(read_input(spark, data_dir, "documents"))


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to earlier copies of a passage, and a digest of what is left."""
    return passage_dedup.repeated_passages(read_input(spark, data_dir, "documents")).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, linked from 85 % of shared three-word shingles on."""
    return near_duplicates.near_duplicates(read_input(spark, data_dir, "documents"), percent=85, width=3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document by word counts and by a recurrent network."""
    return language_model.score_texts(read_input(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that leak a benchmark item, with how closely they follow it."""
    return decontamination.benchmark_leaks(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that set each one apart."""
    return source_divergence.source_divergence(read_input(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Language of each document, learned from the documents outside the fold that the CRC-32 of ``doc_id`` holds out."""
    docs = read_input(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    found = language_id.identify_languages(docs, docs.where(fold != held_out), tokenizer_file(PIECES))
    return found.select("doc_id", F.coalesce(fold == held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
