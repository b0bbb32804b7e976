"""How far the sources of each language differ in their words, over a quadtree of the source-term matrix.

Most sources hold few of a language's terms, so the matrix of counts is mostly
zero.  A quadtree (a K²-tree with K = 2) keeps one bit for each quarter of every
square that holds something.  All pairs of sources walk down the tree together:
where both sides of a pair are zero, every term of the square adds the same
amount, which is priced at once; single counts are compared only where one side
has any.

Terms are dealt into strips by their hash, and each strip is one task with all
sources of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferryline.llm.storage import settled
from ferryline.llm.words import mix, slices, split_words, strings, word_texts

BYTE = np.arange(256)
#: Terms are runs of ASCII letters and all characters beyond ASCII.
BREAKS = ~(((BYTE >= 65) & (BYTE <= 90)) | ((BYTE >= 97) & (BYTE <= 122)) | (BYTE >= 128))
SLICE = 1 << 22
STRIP = 4096
#: Pairs of single counts that are compared at once.
LEAVES = 1 << 20
RESULT = "lang string, a int, b int, item string, value long"


def count_terms(docs: DataFrame) -> DataFrame:
    """For each language, source and term, the documents that hold the term and how often it occurs.

    Each language and source also has one row without a term, whose counts are zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=SLICE):
            words = split_words(part.column("text"), lower=True, breaks=BREAKS)
            names: dict = {}
            group = np.array([names.setdefault(x, len(names)) for x in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)], np.int64)
            _, first, times = np.unique(mix(words.key ^ mix(words.text.astype(np.uint64))), return_index=True, return_counts=True)
            owner = group[words.text[first]]
            _, at, same = np.unique(mix(words.key[first] ^ mix(owner.astype(np.uint64))), return_index=True, return_inverse=True)
            terms = strings(*word_texts(words, first[at]))
            none = np.zeros(len(names), np.int64)
            lang, source = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
            which = pa.array(np.concatenate([owner[at], np.arange(len(names))]))
            columns = [np.bincount(same, minlength=len(at)), np.bincount(same, times, len(at)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [lang.take(which), source.take(which), pa.concat_arrays([terms, pa.nulls(len(names), pa.string())]), *(pa.array(np.concatenate([x, none])) for x in columns)],
                names=["lang", "source", "term", "documents", "times"])

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return (texts.mapInArrow(count, "lang string, source string, term string, documents long, times long")
            .groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("times").alias("times")))


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares over their sum, in whole numbers."""
    return (p - q) ** 2 // (p + q)


def places(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Cells numbered quarter by quarter: the bits of row and column in turn."""
    out = np.zeros(len(row), np.int64)
    for bit in range(31):
        out |= (row >> bit & 1) << (2 * bit + 1) | (column >> bit & 1) << (2 * bit)
    return out


class Quadtree:
    """Which quarters of each square of a matrix hold something; only squares that do are split further."""

    def __init__(self, cells: np.ndarray, levels: int):
        self.held, self.number = [], []
        for _ in range(levels):
            above = np.unique(cells >> 2)
            held = np.zeros(4 * len(above), bool)
            held[4 * np.searchsorted(above, cells >> 2) + (cells & 3)] = True
            self.held.insert(0, held)
            self.number.insert(0, np.cumsum(held) - 1)
            cells = above

    def quarter(self, level: int, square: np.ndarray, which: int) -> np.ndarray:
        """The number of a quarter of each square on the next level, -1 if it is all zero."""
        at = 4 * square + which
        return np.where((square >= 0) & self.held[level][at], self.number[level][at], -1)


def distances(row: np.ndarray, column: np.ndarray, share: np.ndarray, rest: np.ndarray, width: int) -> np.ndarray:
    """Sum of gaps over ``width`` columns for each pair of rows, the smaller row first.

    ``share`` holds the nonzero cells; all other cells of a row have its ``rest``.
    """
    n = len(rest)
    out, base = np.zeros((n, n), np.int64), gap(rest[:, None], rest[None, :])
    if not len(row) or n < 2:
        return out + width * base
    cells = places(row, column)
    order = np.argsort(cells)
    share, levels = share[order], int(max(n, width) - 1).bit_length()
    tree = Quadtree(cells[order], levels)
    a = b = c = in_a = in_b = np.zeros(1, np.int64)
    for level in range(levels):
        side = levels - level - 1
        parts = []
        for x, y, z in product((0, 1), repeat=3):
            low, high, at = 2 * a + x, 2 * b + y, 2 * c + z
            real = np.flatnonzero((low <= high if side else low < high) & (high << side < n) & (at << side < width))
            parts.append((low[real], high[real], at[real], tree.quarter(level, in_a[real], 2 * x + z), tree.quarter(level, in_b[real], 2 * y + z)))
        a, b, c, in_a, in_b = (np.concatenate(x) for x in zip(*parts, strict=True))
        zero = (in_a < 0) & (in_b < 0)
        blocks = (n - 1 >> side) + 1
        columns = np.minimum(1 << side, width - (c[zero] << side))
        many = np.bincount(a[zero] * blocks + b[zero], columns, blocks * blocks).astype(np.int64).reshape(blocks, blocks)
        block = np.arange(n) >> side
        out += many[block[:, None], block[None, :]] * base
        a, b, c, in_a, in_b = (x[~zero] for x in (a, b, c, in_a, in_b))
    left, right = (np.where(inside < 0, rest[own], share[inside]) for own, inside in ((a, in_a), (b, in_b)))
    return out + np.bincount(a * n + b, gap(left, right), n * n).astype(np.int64).reshape(n, n)


def compare_strip(table: pa.Table, top: int) -> pa.Table:
    """Gaps between all sources of a language over one strip of terms, and each source's ``top`` terms there."""
    held = np.array(table.column("term").is_valid())
    row, share, whole = (table.column(c).to_numpy() for c in ("row", "share", "whole"))
    rest = np.zeros(int(row.max()) + 1, np.int64)
    rest[row[~held]] = share[~held]
    terms = table.column("term").filter(pa.array(held)).combine_chunks().dictionary_encode()
    row, share, whole, column = row[held].astype(np.int64), share[held], whole[held], terms.indices.to_numpy().astype(np.int64)
    # Terms that equally many sources hold lie side by side, so that zeros fill whole squares.
    order = np.argsort(-np.bincount(column, minlength=len(terms.dictionary)), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    step, total = max(1, min(STRIP, LEAVES // len(rest) ** 2)), np.zeros((len(rest), len(rest)), np.int64)
    by = np.argsort(place[column], kind="stable")
    bounds = np.searchsorted(place[column][by], np.arange(0, len(order) + step, step))
    for i, (x, y) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        some = by[x:y]
        total += distances(row[some], place[column[some]] - i * step, share[some], rest, min(step, len(order) - i * step))
    a, b = np.triu_indices(len(rest), 1)

    name = np.empty(len(order), np.int64)
    name[pc.sort_indices(terms.dictionary).to_numpy()] = np.arange(len(order))
    more = np.flatnonzero(share > whole)
    value = gap(share[more], whole[more])
    best = np.lexsort((name[column[more]], -value, row[more]))
    first = np.searchsorted(row[more][best], row[more][best])
    best = best[np.arange(len(best)) - first < top]
    size = len(a) + len(best)
    return pa.table({
        "lang": pa.repeat(table.column("lang")[0], size), "a": pa.array(np.concatenate([a, row[more][best]]), pa.int32()),
        "b": pa.concat_arrays([pa.array(b, pa.int32()), pa.nulls(len(best), pa.int32())]),
        "item": pa.concat_arrays([pa.nulls(len(a), pa.string()), terms.dictionary.take(pa.array(column[more][best]))]),
        "value": np.concatenate([total[a, b], value[best]])})


def source_divergence(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of all sources of each language, and name the terms that set each source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, and every
    row as a document.  Terms are runs of letters, A-Z in lower case; a language
    keeps those in at least ``min_documents`` of its documents.  A term's share in a
    source is ``1 + floor(1e9 * (count + 2) / (N + 2 * V))``, with all ``N`` counts of
    the source and ``V`` kept terms, and the gap of two shares is their squared
    difference over their sum, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part
    ``pair`` has every other source of the language with the sum of all gaps (0
    without kept terms), part ``term`` the ``top`` terms by their gap to the
    language as a whole, of those that the source uses more.  Ranks go by value,
    then by item.  As each pair of sources is a row of the result, the sources of
    one language must be few enough for that; a task holds them all.
    """
    counts = settled(count_terms(docs))
    kept = settled(counts.where("term IS NOT NULL").groupBy("lang", "term")
                   .agg(F.sum("documents").alias("documents"), F.sum("times").alias("all_times"), F.collect_list(F.struct("source", "times")).alias("held"))
                   .where(F.col("documents") >= min_documents).drop("documents"))
    cells = kept.select("lang", "term", "all_times", F.inline("held"))
    share = lambda times, n, v: F.expr(f"1 + coalesce(CAST(1000000000 AS DECIMAL(10, 0)) * CAST({times} + 2 AS DECIMAL(20, 0)) div nullif({n} + 2 * {v}, 0), 0)")
    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all_times").alias("all_n"))
    totals = cells.groupBy("lang", "source").agg(F.sum("times").alias("n"))
    groups = (counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["n", "v", "all_n"]).withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
              .withColumn("strips", F.expr(f"1 + v div {STRIP}")))
    groups = settled(groups)
    filled = (cells.join(groups, ["lang", "source"])
              .select("lang", F.expr("pmod(xxhash64(term), strips)").alias("strip"), "term", "row", share("times", "n", "v").alias("share"), share("all_times", "all_n", "v").alias("whole")))
    empty = groups.select("lang", F.explode(F.expr("sequence(0L, strips - 1)")).alias("strip"), F.lit(None).cast("string").alias("term"), "row",
                          share("0", "n", "v").alias("share"), F.lit(0).cast("long").alias("whole"))
    found = settled(filled.unionByName(empty).groupBy("lang", "strip").applyInArrow(lambda table: compare_strip(table, top), RESULT))

    names = groups.select("lang", "source", "row")
    summed = found.where("b IS NOT NULL").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = summed.unionByName(summed.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    pairs = (both.join(names.select("lang", F.col("source").alias("item"), F.col("row").alias("b")), ["lang", "b"])
             .select("lang", "a", F.lit("pair").alias("part"), "item", "value"))
    terms = found.where("b IS NULL").select("lang", "a", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "a", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(terms).withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
            .join(names.withColumnRenamed("row", "a"), ["lang", "a"]).select("lang", "source", "part", "item", "value", "rank"))
