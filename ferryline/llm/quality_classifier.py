"""A text quality classifier: gradient-boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.storage import settled
from ferryline.llm.words import NEWLINE, WHITE, mix, runs, slices, split_words, sums

BYTE = np.arange(256)
UPPER = (BYTE >= 65) & (BYTE <= 90)
LETTER = UPPER | ((BYTE >= 97) & (BYTE <= 122)) | (BYTE >= 128)
DIGIT = (BYTE >= 48) & (BYTE <= 57)
MARKS = {name: np.isin(BYTE, list(chars)) for name, chars in {"stop": b".,;:", "shout": b"!?", "bar": b"|", "symbol": b"#*$%&<>", "quote": b"\"'()[]{}", "join": b"-_/=+@~^\\"}.items()}


def features(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: lengths, shares of kinds of characters, and how often words and lines repeat."""
    words = split_words(texts)
    data, at, first, text = words.data, words.text_at, words.first, words.text
    n, size = np.maximum(words.counts, 1), words.end - words.start
    letters = np.maximum(sums(~WHITE[data], at), 1)
    folded = split_words(texts, lower=True).key

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner[np.unique(mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]], minlength=len(texts))

    twice = np.append(folded[1:] == folded[:-1], False) & (words.left() > 1) if len(folded) else np.empty(0, bool)
    pairs = runs(folded, 2) if len(folded) > 1 else folded[:0]
    inside = words.left()[: len(pairs)] > 1
    lines = split_words(texts, breaks=NEWLINE)
    n_lines = np.maximum(lines.counts, 1)
    capital = UPPER[data[words.start]] if len(folded) else np.empty(0, bool)
    shouted = sums(UPPER[data], np.append(words.start, len(data))) > 1 if len(folded) else np.empty(0, bool)
    columns = [
        np.log1p(words.counts), letters / n, np.sqrt(sums((size - (letters / n)[text]) ** 2, first) / n),
        *(sums(kind[data], at) / letters for kind in (UPPER, LETTER, DIGIT, *MARKS.values())),
        sums(data >= 0xC3, at) / letters, sums(capital, first) / n, sums(shouted, first) / n, sums(size > 14, first) / n, sums(size < 3, first) / n,
        distinct(folded, text) / n, sums(twice, first) / n, distinct(pairs[inside], text[: len(pairs)][inside]) / n,
        distinct(lines.key, lines.text) / n_lines, n / n_lines,
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees in flat arrays: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    edges: list[np.ndarray]
    feature: np.ndarray
    split: np.ndarray
    leaf: np.ndarray
    start: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edge, column) for edge, column in zip(self.edges, x.T, strict=True)]).astype(np.uint8)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        x, row = self.bins(x), np.arange(len(x))
        total = np.full(len(x), self.start)
        for feature, split, leaf in zip(self.feature, self.split, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[row, feature[node]] > split[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 5, rate: float = 0.15, bins: int = 64, shrink: float = 2.0) -> Trees:
    """Boost trees on the logistic loss; each split comes from histograms of gradients over ``bins`` quantiles."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if len(x) else [np.zeros(1)] * x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    nodes = 2**depth - 1
    model = Trees(edges, np.zeros((trees, nodes), np.int64), np.full((trees, nodes), 255, np.int64), np.zeros((trees, nodes + 1)), float(np.log(share / (1 - share))))
    if not len(x):
        return model
    binned, n = model.bins(x), x.shape[1]
    score = np.full(len(y), model.start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            gains = np.empty((n, count, bins))
            for j in range(n):
                cell = (node - first) * bins + binned[:, j]
                g, h = (np.bincount(cell, w, count * bins).reshape(count, bins).cumsum(1) for w in (slope, bend))
                gains[j] = g**2 / (h + shrink) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + shrink) - g[:, -1:] ** 2 / (h[:, -1:] + shrink)
            best = gains.transpose(1, 0, 2).reshape(count, -1).argmax(1)
            model.feature[tree, first : first + count], model.split[tree, first : first + count] = best // bins, best % bins
            node = 2 * node + 1 + (binned[np.arange(len(y)), model.feature[tree, node]] > model.split[tree, node])
        g, h = (np.bincount(node - nodes, w, nodes + 1) for w in (slope, bend))
        model.leaf[tree] = rate * g / (h + shrink)
        score += model.leaf[tree, node - nodes]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, max_examples: int = 50_000) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) for quality, between 0 and 1.

    Trees are fitted to labelled documents outside the held-out fold, which the
    CRC-32 of ``doc_id`` picks.  At most ``max_examples`` of them are used, drawn
    by hash; beyond some ten thousands more examples no longer change such small
    trees.  Null and empty texts are scored by their statistics, all zero.  Null
    labels are left out.  Without any label, every score is one half.  Rows
    without a ``doc_id`` are never learned from and not held out.
    """
    width = features(pa.array([""])).shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = pa.FixedSizeListArray.from_arrays(pa.array(features(part.column("text")).ravel()), width).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), x], names=["doc_id", "x"])

    measured = settled(docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, x array<float>")
                       .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))))
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    examples = (measured.where("NOT held_out").join(marked, "doc_id").select("x", "quality", F.xxhash64("doc_id").alias("draw"))
                .orderBy("draw").limit(max_examples).toArrow())
    x = examples.column("x").combine_chunks().flatten().to_numpy().reshape(-1, width)
    model = fit(x, examples.column("quality").to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            p = model(part.column("x").flatten().to_numpy().reshape(-1, width))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return measured.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
