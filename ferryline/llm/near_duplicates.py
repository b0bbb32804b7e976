"""Near-duplicate documents by circulant MinHash and exact verification.

A document is its set of word shingles.  Two permutations of 32-bit numbers give
its whole signature: one scatters the shingles, the other is applied once for
each coordinate, shifted by one place more each time.  Documents that agree in a
band of coordinates become candidates, and candidates are compared on their full
sets.

Documents with equal sets are compared as one.  Candidates gather in clusters;
large clusters are cut into blocks, and each pair of blocks is a task's work, so
neither a cluster nor its pairs ever have to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.components import connected
from ferryline.llm.storage import settled
from ferryline.llm.words import mix, runs, slices, split_words

#: Texts with four fifths of their shingles in common miss each other once in 80,000 pairs; of those that share half, two thirds are never compared.
BANDS, ROWS = 48, 7
BLOCK = 1024


def scatter(x: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = x * np.uint32(a)
    x ^= x >> np.uint32(15)
    x *= np.uint32(b)
    x ^= x >> np.uint32(13)
    return x


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles in a row, and where each text begins (with one end mark).

    A text with fewer words than ``width`` has one shingle of all its words; a
    text without words has none.
    """
    words = split_words(texts, lower=True)
    n = words.counts
    hashes = runs(words.key, width) if len(words.key) >= width else words.key[:0]
    sets = []
    for first, count in zip(words.first[:-1].tolist(), n.tolist(), strict=True):
        if count >= width:
            sets.append(np.unique(hashes[first : first + count - width + 1]))
        else:
            sets.append(mix(runs(words.key[first : first + count], count) + np.uint64(count)) if count else words.key[:0])
    return np.concatenate([*sets, words.key[:0]]), np.cumsum([0, *map(len, sets)])


def signatures(hashes: np.ndarray, at: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One hash for each text and band; every text must have a shingle."""
    scattered = scatter((hashes >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    out = np.empty((len(at) - 1, bands), np.uint64)
    for band in range(bands):
        own = np.full(len(at) - 1, band + 1, np.uint64)
        for shift in range(band * rows, (band + 1) * rows):
            least = np.minimum.reduceat(scatter(scattered + np.uint32(shift), 0x9E3779B1, 0x85EBCA6B), at[:-1])
            own = mix(own * np.uint64(0x9E3779B97F4A7C15) + least)
        out[:, band] = own
    return out


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that a chain of similar sets leads to.

    Intersections are counted exactly for all pairs: shingles that many sets
    share by a matrix product, the others through the list of sets that hold each.
    """
    m, size = len(sets), np.array([len(s) for s in sets])
    _, ids, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(m), size)
    exact = np.float32 if size.max() < 1 << 24 else np.float64
    shared = np.zeros((m, m), exact)
    common = np.flatnonzero(count > max(8, m // 16))
    if len(common):
        column = np.full(len(count), -1)
        for some in np.array_split(common, -(-len(common) // 2048)):
            column[:] = -1
            column[some] = np.arange(len(some))
            dense, use = np.zeros((m, len(some)), exact), column[ids] >= 0
            dense[owner[use], column[ids[use]]] = 1
            shared += dense @ dense.T
    rare = (count > 1) & (count <= max(8, m // 16))
    use = np.flatnonzero(rare[ids])
    use = use[np.argsort(ids[use], kind="stable")]
    group, who = ids[use], owner[use]
    for step in range(1, int(count[rare].max(initial=1))):
        same = group[step:] == group[:-step]
        a, b = who[:-step][same], who[step:][same]
        if len(a):
            pairs, times = np.unique(a * m + b, return_counts=True)
            shared[pairs // m, pairs % m] += times
            shared[pairs % m, pairs // m] += times
    link = np.empty((m, m), bool)
    for a in range(0, m, 64):  # whole numbers are exact, and a few rows at a time take little memory
        some = shared[a : a + 64].astype(np.int64)
        link[a : a + 64] = 100 * some >= percent * (size[a : a + 64, None] + size[None, :] - some)
    del shared
    first = np.full(m, -1)
    for start in range(m):
        if first[start] < 0:
            front = np.array([start])
            while len(front):
                first[front] = start
                front = np.flatnonzero(link[front].any(0) & (first < 0))
    return first


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if the sets of their ``width``-word shingles, A-Z in
    lower case, have an intersection of at least ``percent`` % of their union.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept``
    marks the document with that id.  Texts that are null or without words are
    linked with nothing.  Rows that share a ``doc_id`` count as one document.  A
    row without ``doc_id`` joins the group of an equal set; if there is none, it
    has no ``component_id`` and is kept.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, at = shingle_sets(part.column("text"), width)
            size = np.diff(at)
            full = np.flatnonzero(size)
            starts = np.append(at[full], at[-1])
            keys, bands = np.zeros((2, len(size)), np.uint64), np.zeros((0, BANDS), np.uint64)
            if len(full):
                keys[:, full] = [np.add.reduceat(mix(hashes ^ np.uint64(salt)), starts[:-1]) for salt in (1, 2)]
                bands = signatures(hashes, starts)
            bands = pa.ListArray.from_arrays(pa.array(np.searchsorted(full, np.arange(len(size) + 1)) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(size, pa.int64()), *(pa.array(k.view(np.int64)) for k in keys), bands], names=["doc_id", "n_shingles", "key_1", "key_2", "bands"])

    signed = settled(docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>"))
    sets = signed.where("n_shingles > 0").groupBy("key_1", "key_2").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    sets = settled(sets)
    banded = sets.where("node IS NOT NULL").select(F.explode("bands").alias("band"), "node")
    meeting = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("band", "low")
    clusters = connected(banded.join(meeting, "band").select(F.col("low").alias("a"), F.col("node").alias("b")))
    verified = _verify(docs, sets, clusters, percent, width)
    again = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").join(sets.select("key_1", "key_2", "node"), ["key_1", "key_2"])
    repeated_ids = again.where("doc_id <> node").join(sets.select(F.col("node").alias("doc_id")).distinct(), "doc_id").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    groups = connected(verified.unionByName(repeated_ids)).withColumnRenamed("id", "node")
    named = sets.select("key_1", "key_2", "node").join(groups, "node", "left").select("key_1", "key_2", F.coalesce("component", "node").alias("group"))
    own = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(named, ["key_1", "key_2"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _verify(docs: DataFrame, sets: DataFrame, clusters: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (``a``, ``b``) that join all nodes of a cluster that similar sets lead to."""
    sized = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    tasks = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))).otherwise(F.filter(others, lambda pair: pair["low"] < pair["high"]))
    placed = clusters.join(sized, "component").withColumn("block", own).select(F.col("id").alias("doc_id"), "component", tasks.alias("tasks"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, at = shingle_sets(part.column("text"), width)
            data = hashes.tobytes()
            packed = pa.array([data[8 * a : 8 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("component"), part.column("tasks"), packed], names=["node", "component", "tasks", "shingles"])

    placed_type = placed.schema["tasks"].dataType.simpleString()
    spread = (docs.select(F.col("doc_id").cast("long"), "text").join(placed, "doc_id")
              .mapInArrow(shingle, f"node long, component long, tasks {placed_type}, shingles binary").where("length(shingles) > 0")
              .select("component", F.explode("tasks").alias("task"), "node", "shingles").select("component", "task.low", "task.high", "node", "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            first = linked(sets, percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            nodes = np.array(nodes, np.int64)
            more = first != np.arange(len(first))
            return pa.RecordBatch.from_arrays([pa.array(nodes[first[more]]), pa.array(nodes[more])], names=["a", "b"])

        task, nodes, sets = None, [], []
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for *at, node, shingles in zip(*columns, strict=True):
                if at != task:
                    if len(nodes) > 1:
                        yield links(nodes, sets)
                    task, nodes, sets = at, [], []
                nodes.append(node)
                sets.append(np.frombuffer(shingles, np.uint64))
        if len(nodes) > 1:
            yield links(nodes, sets)

    return (spread.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
            .mapInArrow(compare, "a long, b long"))


def keep_one_of_each(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` without the documents that :func:`near_duplicates` doesn't keep, all columns as they were."""
    gone = near_duplicates(docs, percent, width).where("NOT kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
