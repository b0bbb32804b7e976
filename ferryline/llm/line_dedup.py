"""Removal of lines that an earlier document already holds, in SQL functions only.

Lines are known by the digest of their folded text.  Digests are range
partitioned and sorted by document and position, so that one pass over a
partition sees the first document of each digest before all others.  What comes
back is a bitmap of kept lines per document, never text.

A line that most documents share would fill one partition.  Its rows are
therefore ordered in slices of documents first; a second pass then orders only
the rows of each slice's first document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.llm.storage import spare_prefix

BLANK = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANK)), UPPER, LOWER)


def row_key(docs: DataFrame) -> DataFrame:
    """Add ``text_key``, which tells rows of one ``doc_id`` apart by their text."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def _first_document(lines: DataFrame, *group: str) -> DataFrame:
    """Add ``leader``: whether the row belongs to the first document of its group."""
    ordered = Window.partitionBy(*group).orderBy(F.col("doc_id").asc_nulls_last(), "position")
    return (lines.repartitionByRange(*group)
            .withColumn("leader", F.col("doc_id").eqNullSafe(F.first("doc_id").over(ordered))))


def keep_bitmaps(docs: DataFrame, min_length: int = 10, slices: int = 64) -> DataFrame:
    """Bitmaps of the lines that stay, for each document that loses any.

    Returns ``doc_id``, ``text_key`` and ``keep``, a map from word number to 64
    bits; bit ``i`` of word ``w`` stands for line ``64 * w + i``.  Words in which
    every line stays are left out.  A line goes if a document with a smaller
    ``doc_id`` has a line of the same key, of at least ``min_length``
    characters.  Rows without a ``doc_id`` count as one last document.
    """
    lines = (row_key(docs.select("doc_id", "text"))
             .select("doc_id", "text_key", F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
             .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_length)
             .select("doc_id", "text_key", "position", F.unhex(F.md5("line")).alias("digest"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice")))
    sliced = _first_document(lines, "digest", "slice")
    merged = _first_document(sliced.where("leader").drop("leader"), "digest")
    return (sliced.unionByName(merged).where("NOT leader")
            .groupBy("doc_id", "text_key", F.expr("position DIV 64").cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("gone"))
            .groupBy("doc_id", "text_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone")))).alias("keep")))


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, slices: int = 64) -> DataFrame:
    """``docs`` without the lines that an earlier document holds; see :func:`keep_bitmaps`.

    Every row and column stays.  ``text`` holds the lines that are left, joined
    by line breaks, and is null only where it was null.
    """
    kept = F.array_join(f"{spare_prefix(docs)}kept", "\n")
    return _kept_lines(docs, min_length, slices).withColumn("text", F.when(F.col("text").isNotNull(), kept)).select(*(f"`{c}`" for c in docs.columns))


def _kept_lines(docs: DataFrame, min_length: int, slices: int) -> DataFrame:
    """``docs`` with the lines that stay in a further column, named by :func:`spare_prefix` and ``kept``."""
    own = spare_prefix(docs)
    keep = keep_bitmaps(docs, min_length, slices).select(*(F.col(c).alias(f"{own}{c}") for c in ("doc_id", "text_key", "keep")))
    marked = docs.withColumn(f"{own}row_key", F.xxhash64("text"))
    joined = marked.join(keep, F.col("doc_id").eqNullSafe(F.col(f"{own}doc_id")) & (F.col(f"{own}row_key") == F.col(f"{own}text_key")), "left")

    def stays(line: Column, position: Column) -> Column:
        word = F.element_at(f"{own}keep", F.floor(position / 64).cast("int"))
        return F.coalesce(F.getbit(word, position % 64) == 1, F.lit(True))

    lines = text_lines(F.col("text"))
    return joined.withColumn(f"{own}kept", F.when(F.col(f"{own}keep").isNull(), lines).otherwise(F.filter(lines, stays)))


def line_dedup_digest(docs: DataFrame, min_length: int = 10, slices: int = 64) -> DataFrame:
    """For each document: its lines, how many went, and the SHA-256 of what is left."""
    total = F.size(text_lines(F.col("text"))).cast("long")
    kept = f"{spare_prefix(docs)}kept"
    return (_kept_lines(docs, min_length, slices)
            .select("doc_id", total.alias("n_lines"), (total - F.size(kept)).alias("n_dropped"),
                    F.sha2(F.array_join(kept, "\n").cast("binary"), 256).alias("kept_sha256")))
