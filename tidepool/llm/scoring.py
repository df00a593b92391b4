"""Scoring texts with language models learned from the corpus itself.

Two figures per text: a word-count baseline, and a causal self-attention model on
subword ids. The attention model predicts the next id's class; how the ids share a
class, given the class before it, is counted over the whole corpus. Counts of words are a table of any
size: the most frequent ones, a fixed number, travel to the tasks, and a join
looks up all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm import attention
from tidepool.llm.store import stored
from tidepool.llm.tokens import encoded, in_portions, packed_ids, shared_encoder
from tidepool.llm.words import hashed_words

#: Stands for the end of a text among the hashed words.
END = -1
FREQUENT = 1 << 17
#: Token ids are smaller than this.
IDS = 1 << 17
#: The weight of an id's general share against its counts after one class.
PRIOR = 5.0


def score_texts(docs: DataFrame, learn_from: Column, tokenizer: str, end_id: int, sample_words: int = 1_000_000,
                steps: int = 1500) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` (``doc_id``, ``text``).

    Learns from the rows where ``learn_from`` holds. Returns one row per input row:
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of them seen in
    learning), ``train_tokens``, ``base_score`` (add-half word counts, A-Z lower-cased)
    and ``score`` (the attention model; ids of ``tokenizer``, then ``end_id``).

    Null text is empty: an end alone. With nothing to learn from, all words are
    equally unknown. Counts, classes and attention weights are learned from every token of
    all texts to learn from. The weights start from ``steps`` steps on about
    ``sample_words`` words, drawn by hash; then each task goes on from there with all of
    its texts, and the mean of what the tasks found is the model.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    counts = rows.where("learn").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    known, uses = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    norm = float(np.log10(total + 0.5 * (distinct + 1)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode(batches, tokenizer, end_id, known, np.log10(uses + 0.5) - norm)

    texts = stored(rows.mapInArrow(encode, "key long, doc_id long, learn boolean, ids binary, n_tokens long, "
                                           "n_frequent long, frequent_score double, rare array<long>"), "encoded")
    rare = texts.dropDuplicates(["key"]).select("key", F.explode("rare").alias("word")).groupBy("key", "word").agg(
        F.count("*").alias("times")).join(counts, "word", "left").groupBy("key").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - norm)).alias("rare_score"))

    shares, model = _fit(texts, sample_words, int(total), steps)
    scored = texts.select("key", "doc_id", "n_tokens", "n_frequent", "frequent_score", "ids").mapInArrow(
        lambda batches: _score(batches, shares, model),
        "key long, doc_id long, n_tokens long, n_frequent long, frequent_score double, score double")
    return scored.join(rare, "key", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [w.codes for w in hashed_words(batch.column(0), lower=True)]
        word, n = np.unique(np.concatenate(codes or [np.empty(0, np.uint64)]).view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(word, END)), pa.array(np.append(n, len(batch)))], ["word", "n"])


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, known: np.ndarray,
            logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(tokenizer)
    for batch in batches:
        for words in hashed_words(batch.column(1), lower=True):
            texts = len(words.bounds) - 1
            part = batch.slice(words.first, texts)
            sizes = np.diff(words.bounds) + 1
            owner = np.repeat(np.arange(texts), sizes)
            codes = np.insert(words.codes.view(np.int64), words.bounds[1:], END)
            at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            found = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            score = np.bincount(owner[found], logs[at[found]], texts)
            rare, lost = codes[~found], np.concatenate(([0], np.cumsum(np.bincount(owner[~found], minlength=texts))))
            ids = [packed_ids(i) for i in encoded(part.column(1), encoder, end_id)]
            yield pa.RecordBatch.from_arrays(
                [part.column(2), part.column(0), part.column(3), pa.array(ids, pa.binary()), pa.array(sizes.astype(np.int64)),
                 pa.array(np.bincount(owner[found], minlength=texts).astype(np.int64)), pa.array(score.astype(float)),
                 pa.ListArray.from_arrays(pa.array(lost.astype(np.int32)), pa.array(rare))],
                ["key", "doc_id", "learn", "ids", "n_tokens", "n_frequent", "frequent_score", "rare"])


def _unpacked(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a packed column, and where each text's begin."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), "<u4").astype(np.int64), np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts]))).astype(np.int64)


class Shares:
    """How probable an id is within its class, given the class before it."""

    def __init__(self, classes: np.ndarray, counts: np.ndarray):
        """``counts``: how often each id (column) follows each class (row)."""
        self.classes, self.counts = classes, counts
        single = np.zeros(len(classes))
        single[:counts.shape[1]] = counts.sum(axis=0, dtype=float)
        single += 0.5
        self.general = (single / np.bincount(classes, single)[classes]).astype(np.float32)
        self.sums = np.stack([np.bincount(classes[:counts.shape[1]], row, attention.CLASSES) for row in counts])

    def logs(self, ids: np.ndarray, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        before, width = _before(kinds, bounds), self.counts.shape[1]
        seen = np.where(ids < width, self.counts[before, np.minimum(ids, width - 1)], 0)
        return np.log(seen + PRIOR * self.general[ids]) - np.log(self.sums[before, kinds] + PRIOR)


def _before(kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class before each id, or a mark of its own at the start of a text."""
    before = np.concatenate(([0], kinds[:-1]))[:len(kinds)]
    before[bounds[:-1]] = attention.CLASSES
    return before


def _portions(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and bounds of the texts in the first column, a few megabytes at a time."""
    for batch in batches:
        for first, last in in_portions(batch.column(0), size):
            if first < last:
                yield _unpacked(batch.column(0)[first:last])


def _counted(pairs: np.ndarray) -> pa.RecordBatch:
    pairs, n = np.unique(pairs, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(n)], ["pair", "n"])


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, _ in _portions(batches):
        yield _counted(ids)


def _count_neighbours(batches: Iterator[pa.RecordBatch], alone: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each id stands up to four places from each frequent one (``alone``: its number, or -1)."""
    for ids, _ in _portions(batches, 1 << 20):
        number, pairs = alone[ids], []
        for gap in (1, 2, 3, 4):
            for own, other in ((ids[:-gap], number[gap:]), (ids[gap:], number[:-gap])):
                near = (other >= 0) & (alone[own] < 0)
                pairs.append(other[near] * IDS + own[near])
        yield _counted(np.concatenate(pairs))


def _count_pairs(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, bounds in _portions(batches):
        yield _counted(_before(classes[ids], bounds) * IDS + ids)


def _table(pairs: DataFrame, rows: int) -> np.ndarray:
    """Add up counts ``n`` of ``pair`` (row * IDS + id) in one array, as wide as the ids need.

    Its size is bounded by the tokenizer's vocabulary, whatever the size of the corpus.
    """
    found = pairs.groupBy("pair").agg(F.sum("n").cast("float").alias("n")).toArrow()
    row, column = np.divmod(found["pair"].to_numpy(), IDS)
    table = np.zeros((rows, column.max(initial=0) + 1), np.float32)
    table[row, column] = found["n"].to_numpy()
    return table


def _fit(texts: DataFrame, sample_words: int, total_words: int, steps: int) -> tuple[Shares, attention.Model]:
    learn = texts.where("learn")
    ids = learn.select("ids")
    classes = _classes(ids)
    luck = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    sample = learn.where((luck < sample_words / max(total_words, 1)) & (F.col("n_tokens") <= max(1, sample_words // 50)))
    # One task finds the weights to start from: small matrices gain nothing from more cores.
    first = sample.select("ids", "key").repartition(1).sortWithinPartitions("key", "ids").mapInArrow(
        lambda batches: _first_weights(batches, classes, steps), "model binary").first()
    start = dict(np.load(BytesIO(first["model"]))) if first else attention.new_model()
    rate = 0.001 if first else 0.01
    found = ids.mapInArrow(lambda batches: _weights(batches, classes, start, rate), "place int, total double, n long").groupBy(
        "place").agg((F.sum("total") / F.sum("n")).alias("weight")).toArrow().sort_by("place")
    model = _shaped(found["weight"].to_numpy(), start) if len(found) else start
    pairs = ids.mapInArrow(lambda batches: _count_pairs(batches, classes), "pair int, n long")
    return Shares(classes, _table(pairs, attention.CLASSES + 1)), model


def _first_weights(batches: Iterator[pa.RecordBatch], classes: np.ndarray, steps: int) -> Iterator[pa.RecordBatch]:
    """Attention weights as one binary value."""
    columns = [batch.column(0) for batch in batches]
    if columns:
        ids, bounds = _unpacked(pa.chunked_array(columns))
        file = BytesIO()
        np.savez(file, **attention.train(classes[ids], bounds, steps))
        yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()])], ["model"])


def _weights(batches: Iterator[pa.RecordBatch], classes: np.ndarray, start: attention.Model,
             rate: float) -> Iterator[pa.RecordBatch]:
    """The weights after all texts of a task, each times the number of their tokens."""
    model, n = attention.train_on_all(start, ((classes[ids], bounds) for ids, bounds in _portions(batches, 1 << 20)), rate=rate)
    if n:
        flat = np.concatenate([model[k].ravel() for k in start]).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * n),
                                          pa.array(np.full(len(flat), n))], ["place", "total", "n"])


def _shaped(flat: np.ndarray, like: attention.Model) -> attention.Model:
    ends = np.cumsum([v.size for v in like.values()])
    return {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(like.items(), np.split(flat, ends[:-1]), strict=True)}


def _classes(ids: DataFrame, alone: int = 200) -> np.ndarray:
    """The most frequent ids have a class of their own; others are grouped with
    ids that have similar neighbours in all texts."""
    counts = np.zeros(IDS, np.float32)
    single = _table(ids.mapInArrow(_count_ids, "pair int, n long"), 1)[0]
    counts[:len(single)] = single
    order = np.argsort(-counts, kind="stable")
    classes = np.full(IDS, alone, np.int64)
    classes[order[:alone]] = np.arange(alone)
    number = np.where(classes < alone, classes, -1)
    near = _table(ids.mapInArrow(lambda batches: _count_neighbours(batches, number), "pair int, n long"), alone).T
    rest = order[alone:]
    rest = rest[rest < len(near)]
    rest = rest[near[rest].sum(axis=1) > 0]
    groups = attention.CLASSES - alone - 1  # one class is left for ids without neighbours
    if len(rest) > groups:
        points = near[rest]
        points /= points.sum(axis=1, keepdims=True)
        np.sqrt(points, out=points)
        centres = points[:groups].copy()
        for _ in range(10):
            label = (points @ centres.T).argmax(axis=1)
            for k in range(groups):
                if (label == k).any():
                    centres[k] = np.average(points[label == k], axis=0, weights=counts[rest[label == k]] + 1)
                    centres[k] /= max(np.linalg.norm(centres[k]), 1e-9)
        classes[rest] = alone + 1 + label
    return classes


def _score(batches: Iterator[pa.RecordBatch], shares: Shares, model: attention.Model,
           portion: int = 128) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in in_portions(batch.column(5), 1 << 20):
            part = batch.slice(first, last - first)
            if not len(part):
                continue
            ids, bounds = _unpacked(part.column(5))
            kinds = shares.classes[ids]
            inputs, places, owner = attention.windows(kinds, bounds)
            logs = shares.logs(ids, kinds, bounds)
            for k in range(0, len(owner), portion):
                at = places[k:k + portion]
                found = attention.log_likelihood(model, inputs[k:k + portion], kinds[at])
                logs[at[at >= 0]] += found[at >= 0]
            score = np.add.reduceat(logs, bounds[:-1]) / np.log(10)
            yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(score)],
                                             ["key", "doc_id", "n_tokens", "n_frequent", "frequent_score", "score"])
