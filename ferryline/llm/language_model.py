"""Log-likelihood of whole texts by a gated recurrent network with a class-factored output.

The network predicts the class of each next word; a word's probability within
its class comes from its count in the corpus.  Frequent words are classes of
their own, the others share one by their last letters.  So the network stays
small, while every word of the corpus keeps its own probability.

Counts never form one table.  Common words are counted by partial sums, one for
each task, and their counts are sent to every task.  All other words are dealt to
parts by their hash, and each part counts its words and adds up what they
contribute to every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.gather import PARTS, add_up, sent
from ferryline.llm.storage import settled
from ferryline.llm.words import Words, mix, slices, split_words, sums

FREQUENT, ENDINGS, HIDDEN = 95, 96, 32
CLASSES = 1 + FREQUENT + ENDINGS
ABOUT = ("ids", "text_keys", "lengths")
#: Weights: from the last class, from the state, their bias, to the next class, and its bias.
SHAPES = [(CLASSES, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (3 * HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]
#: Steps of back-propagation, and texts or stretches of text that are read side by side.
WINDOW, STREAMS = 16, 256
#: States whose class scores fit a core's cache, and words whose texts are scored side by side.
ROWS, TOGETHER = 512, 1 << 22
ONES = np.ones(CLASSES, np.float32)


def endings(words: Words) -> np.ndarray:
    """A number for the last two bytes of each word."""
    last = words.data[words.end - 1].astype(np.uint64) << np.uint64(8)
    return (mix(last | words.data[np.maximum(words.end - 2, words.start)]) % np.uint64(ENDINGS)).astype(np.int64)


class Network:
    """A gated recurrent unit over word classes; class 0 ends a text."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            weights = np.random.default_rng(0).normal(size=sum(int(np.prod(s)) for s in SHAPES)) * 0.1
        self.weights = weights.astype(np.float32)
        self.enter, self.recur, self.bias, self.leave, self.level = Network.views(self.weights)
        self.moments = np.zeros((2, len(self.weights)), np.float32)
        self.updates = 0

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading one class in each stream, and what a backward step needs."""
        given, carried = self.enter[tokens], state @ self.recur
        given += self.bias
        gates = given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
        return fresh + keep * (state - fresh), keep, reset, fresh, carried[:, 2 * HIDDEN :]

    def levels(self, states: np.ndarray) -> np.ndarray:
        """Score of every class as the next one, in a range whose exponentials are finite."""
        scores = states @ self.leave
        scores += self.level
        if np.abs(self.leave).sum(0).max() + np.abs(self.level).max() > 80:  # states lie between -1 and 1
            scores -= scores.max(1, keepdims=True)
        return scores

    def chances(self, states: np.ndarray) -> np.ndarray:
        """Natural log probability of every class as the next one."""
        scores = self.levels(states)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def chance_of(self, states: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of one class for each state."""
        out = np.empty(len(states), states.dtype)
        for at in range(0, len(states), ROWS):
            scores = self.levels(states[at : at + ROWS])
            chosen = scores[np.arange(len(scores)), target[at : at + ROWS]]
            out[at : at + ROWS] = chosen - np.log(np.exp(scores, out=scores) @ ONES)
        return out

    def learn(self, text: np.ndarray, rate: float = 0.004) -> None:
        """Read a long row of classes in parallel streams and update the weights after every window."""
        streams = min(STREAMS, max(1, len(text) // (64 * WINDOW)))
        length = -(-(len(text) - 1) // streams)
        if length < 1:
            return
        short = np.zeros(streams * length - len(text) + 1, np.int64)  # fills up the last stream; nothing is learned there
        given, target = (np.append(x, fill).reshape(streams, length).T for x, fill in ((text[:-1], short), (text[1:], short - 1)))
        state = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, length, WINDOW):
            state = self._window(given[at : at + WINDOW], target[at : at + WINDOW], state, rate)

    def _window(self, given: np.ndarray, target: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        steps, before = [], []
        for tokens in given:
            state = state * (tokens > 0)[:, None]  # a new text begins without memory
            before.append(state)
            steps.append(self.step(tokens, state))
            state = steps[-1][0]
        states = np.concatenate([s[0] for s in steps])
        grown, wanted = np.zeros_like(self.weights), target.ravel()
        enter, recur, bias, leave, level = Network.views(grown)
        back = np.empty_like(states)
        for at in range(0, len(states), ROWS):
            some, error = states[at : at + ROWS], self.levels(states[at : at + ROWS])
            np.exp(error, out=error)
            error *= 1 / (error @ ONES * len(states))[:, None]
            error[np.arange(len(error)), wanted[at : at + ROWS]] -= 1 / len(states)
            error[wanted[at : at + ROWS] < 0] = 0
            leave += some.T @ error
            level += error.sum(0)
            back[at : at + ROWS] = error @ self.leave.T
        back = back.reshape(len(given), -1, HIDDEN)
        after = np.zeros_like(state)
        slopes = np.empty((*given.shape, 4 * HIDDEN), np.float32)  # the gates, then what a step takes from the state and from its input
        inner = slopes[:, :, : 3 * HIDDEN]
        for i in range(len(given) - 1, -1, -1):
            _, keep, reset, fresh, carried = steps[i]
            change = back[i] + after
            new = change * (1 - keep) * (1 - fresh * fresh)
            slopes[i, :, :HIDDEN] = change * (before[i] - fresh) * keep * (1 - keep)
            slopes[i, :, HIDDEN : 2 * HIDDEN] = new * carried * reset * (1 - reset)
            slopes[i, :, 2 * HIDDEN : 3 * HIDDEN] = new * reset
            slopes[i, :, 3 * HIDDEN :] = new
            after = (inner[i] @ self.recur.T + change * keep) * (given[i] > 0)[:, None]
        slopes, tokens = slopes.reshape(-1, 4 * HIDDEN), given.ravel().astype(np.uint8)
        recur += np.concatenate(before).T @ slopes[:, : 3 * HIDDEN]
        order = np.argsort(tokens, kind="stable")
        first = np.flatnonzero(np.append(True, tokens[order][1:] != tokens[order][:-1]))
        summed = np.add.reduceat(slopes[order], first)
        enter[tokens[order][first]] = np.delete(summed, np.s_[2 * HIDDEN : 3 * HIDDEN], axis=1)
        bias += enter.sum(0)
        self.updates += 1
        self.moments[0] += 0.1 * (grown - self.moments[0])
        self.moments[1] += 0.01 * (grown**2 - self.moments[1])
        fair = 1 - np.array([0.9, 0.99]) ** self.updates
        self.weights -= (rate / fair[0] * self.moments[0] / (np.sqrt(self.moments[1] / fair[1]) + 1e-6)).astype(np.float32)
        return state

    @staticmethod
    def views(flat: np.ndarray) -> tuple[np.ndarray, ...]:
        """Arrays of a network's shapes on the memory of ``flat``."""
        return tuple(x.reshape(s) for x, s in zip(np.split(flat, np.cumsum([int(np.prod(s)) for s in SHAPES])[:-1]), SHAPES, strict=True))

    def score(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log10 probability of the classes of each text and of its end.  The state is carried from its first word to its last."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        ended = np.insert(classes, first[1:], 0)
        start = (first[:-1] + np.arange(len(size)))[order]
        live = np.searchsorted(-size[order], -np.arange(size.max(initial=-1) + 1), side="right").tolist()
        total, state, given = np.zeros(len(size)), np.zeros((len(size), HIDDEN), np.float32), np.zeros(len(size), np.int64)
        states, targets, held = [], [], 0
        for at, n in enumerate(live):
            state = self.step(given[:n], state[:n])[0]
            given = ended[start[:n] + at]
            states.append(state)
            targets.append(given)
            held += n
            if held >= 4 * ROWS or at + 1 == len(live):
                chance = self.chance_of(np.concatenate(states), np.concatenate(targets))
                texts = np.concatenate([np.arange(len(x)) for x in targets])
                total[: len(targets[0])] += np.bincount(texts, chance, len(targets[0]))
                states, targets, held = [], [], 0
        out = np.empty(len(size))
        out[order] = total / np.log(10)
        return out


def _common_words(docs: DataFrame, most: int) -> np.ndarray:
    """Hashes of up to ``most`` common words, in order.

    They are looked for in a tenth of the documents, which is enough: the choice
    only says where a word is counted, never what its count is.
    """

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=1 << 21):
            key, times = np.unique(split_words(part.column("text"), lower=True).key, return_counts=True)
            yield pa.RecordBatch.from_arrays([key[times > 1].view(np.int64), times[times > 1]], names=["word", "times"])

    found = docs.where("learned AND round = 0").select("text").mapInArrow(often, "word long, times long")
    rows = found.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(most).select("word").toArrow()
    return np.sort(rows.column("word").to_numpy().view(np.uint64))


def _places(key: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the sorted ones of ``known``, and where these stand there."""
    if not len(known):
        return np.zeros(len(key), bool), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(known, key), len(known) - 1)
    found = known[at] == key
    return found, at[found]


def _count(docs: DataFrame, parts: int, common: np.ndarray) -> DataFrame:
    """Per slice of documents and part of the words: what these words add to each document's score, and totals by class.

    ``words`` and ``known`` hold a number per document of the slice, common words
    left out; ``totals`` (tokens and different words by ending), ``frequent`` and
    ``common`` (common words with their counts) stand once per part.  Rows with a
    negative ``slice`` come from sums over a task and belong to no document.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed, ends_in = np.zeros(len(common)), np.zeros(len(common), np.uint8)
        for number, part in enumerate(slices(batches, size=1 << 20)):
            words = split_words(part.column("text"), lower=True)
            learned = part.column("learned").to_numpy(zero_copy_only=False)
            ending = endings(words)
            often, place = _places(words.key, common)
            summed += np.bincount(place, learned[words.text[often]], len(common))
            ends_in[place] = ending[often]
            key, text, ending = words.key[~often], words.text[~often], ending[~often]
            order = np.lexsort((text, key))
            key, text = key[order], text[order]
            new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[: len(key)])
            times = np.diff(np.append(new, len(key))).astype(np.uint32)
            key, text, ending = key[new], text[new].astype(np.uint32), ending[order][new].astype(np.uint8)
            about = part.column("doc_id").to_pylist(), part.column("text_key").to_pylist(), words.counts.tolist()
            yield dealt_out((TaskContext.get().partitionId() << 32) + number, key, text, times, learned[text], ending, part.num_rows, about)
        seen = summed > 0
        yield dealt_out(-1, common[seen], np.zeros(seen.sum(), np.uint32), summed[seen].astype(np.uint32), np.ones(seen.sum(), bool), ends_in[seen], 0, (None, None, None))

    def dealt_out(slice_id: int, key: np.ndarray, text: np.ndarray, times: np.ndarray, learned: np.ndarray, ending: np.ndarray, size: int, about: tuple) -> pa.RecordBatch:
        """One row for each part that has some of these words."""
        at = np.searchsorted(key, np.arange(parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)).tolist()
        some = [(i, a, b) for i, (a, b) in enumerate(zip(at, [*at[1:], len(key)], strict=True)) if a < b] or [(0, 0, 0)]
        cut = lambda x: pa.array([x[a:b].tobytes() for _, a, b in some], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([i for i, _, _ in some], pa.int64()), pa.array([slice_id] * len(some), pa.int64()), cut(key), cut(text), cut(times), cut(learned), cut(ending),
                                           pa.array([size] * len(some), pa.int64()), *(pa.array([x] + [None] * (len(some) - 1), pa.list_(pa.int64())) for x in about)],
                                          names=["part", "slice", "keys", "texts", "times", "learned", "endings", "size", *ABOUT])

    def tally(key: tuple, table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
        keys, texts, times, learned, ending = read("keys", np.uint64), read("texts", np.uint32), read("times", np.uint32), read("learned", bool), read("endings", np.uint8)
        different, one, which = np.unique(keys, return_index=True, return_inverse=True)
        count = np.bincount(which, times * learned)
        worth, known = np.log10(count + 0.5)[which] * times, (count > 0)[which] * times
        seen = count > 0
        totals = np.concatenate([np.bincount(ending[one], count, ENDINGS), np.bincount(ending[one], seen, ENDINGS)])
        top = np.lexsort((different, -count))[:FREQUENT]
        top = top[count[top] > 0]
        often = _places(different, common)[0]
        rows, at = [], 0
        for i, (size, data) in enumerate(zip(table.column("size").to_pylist(), table.column("keys").to_pylist(), strict=True)):
            own = slice(at, at := at + len(data) // 8)
            rows.append((np.bincount(texts[own], worth[own], size).tobytes(), np.bincount(texts[own], known[own], size).tobytes(), totals.tolist() if not i else None,
                         [{"word": int(w), "count": int(c), "ending": int(e)} for w, c, e in zip(different[top].view(np.int64), count[top], ending[one[top]], strict=True)] if not i else None,
                         [{"word": int(w), "count": int(c)} for w, c in zip(different[often].view(np.int64), count[often], strict=True)] if not i else None))
        worth, known, totals, frequent, counts = zip(*rows, strict=True)
        pairs = pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64())]))
        kinds = pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64()), ("ending", pa.int64())]))
        return pa.table({"slice": table.column("slice"), "words": pa.array(worth, pa.binary()), "known": pa.array(known, pa.binary()), "totals": pa.array(totals, pa.list_(pa.float64())), "frequent": pa.array(frequent, kinds),
                         "common": pa.array(counts, pairs), **{name: table.column(name) for name in ABOUT}})

    about = ", ".join(f"{name} array<bigint>" for name in ABOUT)
    dealt = docs.select("doc_id", "text_key", "text", "learned").mapInArrow(deal, f"part long, slice long, keys binary, texts binary, times binary, learned binary, endings binary, size long, {about}")
    return dealt.groupBy("part").applyInArrow(tally, f"slice long, words binary, known binary, totals array<double>, frequent array<struct<word:bigint,count:bigint,ending:bigint>>, common array<struct<word:bigint,count:bigint>>, {about}")


def _gathered(key: tuple, table: pa.Table) -> pa.Table:
    """One row per document from what all parts say about its slice."""
    about = {name: next((x for x in table.column(name).to_pylist() if x is not None), []) for name in ABOUT}
    worth, known = (sum(np.frombuffer(x, np.float64) for x in table.column(name).to_pylist()) for name in ("words", "known"))
    return pa.table({"doc_id": pa.array(about["ids"], pa.int64()), "text_key": pa.array(about["text_keys"], pa.int64()), "n_words": pa.array(about["lengths"], pa.int64()), "worth": worth, "known": known.astype(np.int64)})


def score_texts(docs: DataFrame, folds: int = 5, held_out: int = 1, documents_per_part: int = 4000, common_words: int = 1 << 15) -> DataFrame:
    """Log10 probability of every row of ``docs`` (``doc_id``, ``text``), by word counts alone and by the network.

    Both learn from all documents outside the held-out fold, which the CRC-32 of
    ``doc_id`` picks.  The network passes over them once, in three rounds of
    growing size: tasks train copies of it on their documents, and the mean of
    the copies starts the next round.  Null and empty texts consist of their end
    alone.  Rows without ``doc_id`` are scored but not learned from.  Up to
    ``common_words`` words are counted by partial sums; results don't depend on it.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumns({
        "text_key": F.coalesce(F.xxhash64("text"), F.lit(0)), "held_out": F.coalesce(fold % folds == held_out, F.lit(False)),
        "learned": F.coalesce(fold % folds != held_out, F.lit(False)), "round": F.floor(fold / folds) % 10})
    texts, ends = docs.agg(F.count("*"), F.count_if("learned")).first()
    common = _common_words(docs, common_words)
    counted = settled(_count(docs, max(1, texts // documents_per_part), common))
    found = counted.select(F.inline("common")).toArrow()
    often = np.zeros(len(common))
    often[np.searchsorted(common, found.column("word").to_numpy().view(np.uint64))] = found.column("count").to_numpy()
    often_worth = np.log10(often + 0.5)
    totals = np.zeros(2 * ENDINGS)
    for at, total in counted.select(F.posexplode("totals").alias("at", "total")).groupBy("at").agg(F.sum("total")).collect():
        totals[at] = total
    frequent = counted.select(F.inline("frequent")).orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
    tokens, kinds = int(totals[:ENDINGS].sum()) + ends, int(totals[ENDINGS:].sum()) + (ends > 0)
    for row in frequent:
        totals[row["ending"]] -= row["count"]
        totals[ENDINGS + row["ending"]] -= 1
    mass = np.ones(CLASSES)
    mass[0] = ends + 0.5
    mass[1 : 1 + len(frequent)] = [row["count"] + 0.5 for row in frequent]
    mass[1 + FREQUENT :] = totals[:ENDINGS] + 0.5 * (totals[ENDINGS:] + 1)  # half a word is left for all that never occurred
    by_key = sorted((row["word"] & (1 << 64) - 1, i + 1) for i, row in enumerate(frequent))
    known, number = np.array([k for k, _ in by_key] + [(1 << 64) - 1], np.uint64), np.array([i for _, i in by_key] + [0])

    def classes(words: Words) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, words.key), len(known) - 1)
        return np.where((known[at] == words.key) & (number[at] > 0), number[at], 1 + FREQUENT + endings(words))

    start = Network()
    start.level[:] = np.log(np.concatenate([[ends], [row["count"] for row in frequent], np.zeros(FREQUENT - len(frequent)), totals[:ENDINGS]]) + 0.5)
    weights = start.weights
    for low, high in ((0, 0), (1, 3), (4, 9)):

        def train(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            network, read = Network(weights.copy()), 0
            for part in slices(batches, size=1 << 21):
                words = split_words(part.column("text"), lower=True)
                text = np.insert(classes(words), words.first[:-1], 0)
                network.learn(np.append(text, 0))
                read += len(text)
            yield sent(np.append(network.weights.astype(np.float64) * read, read))

        total = add_up(docs.where(f"learned AND round BETWEEN {low} AND {high}").select("text").mapInArrow(train, PARTS), (len(weights) + 1,))
        weights = (total[:-1] / total[-1]).astype(np.float32) if total[-1] else weights

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, held, size = Network(weights), [], 0

        def scored() -> pa.RecordBatch:
            about, own, counts, worth = zip(*held, strict=True)
            order = network.score(np.concatenate(own), np.cumsum(np.concatenate([[0], *counts]), dtype=np.int64)) - np.concatenate(worth) - np.log10(mass[0])
            table = pa.Table.from_batches(about).combine_chunks()
            return table.append_column("order", pa.array(order)).to_batches()[0]

        for part in slices(batches):
            words = split_words(part.column("text"), lower=True)
            own = classes(words)
            which, place = _places(words.key, common)
            bounds = np.concatenate([[0], np.cumsum(which)])[words.first]
            about = part.select(["doc_id", "text_key", "held_out"])
            about = pa.RecordBatch.from_arrays([*about.columns, pa.array(sums(often_worth[place], bounds)), pa.array(sums(often[place] > 0, bounds).astype(np.int64))],
                                               names=[*about.schema.names, "common_worth", "common_known"])
            held.append((about, own.astype(np.uint8), words.counts, sums(np.log10(mass)[own], words.first)))
            size += len(own)
            if size >= TOGETHER:
                yield scored()
                held, size = [], 0
        if held:
            yield scored()

    predicted = docs.select("doc_id", "text_key", "held_out", "text").mapInArrow(predict, "doc_id long, text_key long, held_out boolean, common_worth double, common_known long, order double")
    summed = (counted.where("slice >= 0").drop("totals", "frequent", "common").groupBy("slice").applyInArrow(_gathered, "doc_id long, text_key long, n_words long, worth double, known long")
              .dropDuplicates(["doc_id", "text_key"]).withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"}))
    end = float(np.log10(ends + 0.5))
    n, worth = F.col("n_words") + 1, F.col("worth") + F.col("common_worth") + end
    return (predicted.join(summed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")))
            .select("doc_id", "held_out", n.alias("n_tokens"), (F.col("known") + F.col("common_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (worth - n * float(np.log10(tokens + 0.5 * (kinds + 1)))).alias("base_score"), (worth + F.col("order")).alias("score")))
