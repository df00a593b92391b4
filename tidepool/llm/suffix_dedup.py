"""Repeated passages by sorting suffixes.

A sparse suffix array: only suffixes at content-selected positions (see ``anchors``)
are kept, and of these only the ones whose first words occur in several documents.
Those that begin with the same words are sorted by the words that follow; neighbours
in that order share the longest prefixes, and each pair is extended to the left and
right from the position that it has in common. Where suffixes that share less stand between two that share
a whole window of words, the window's hash brings these two together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidepool.llm.anchors import ANCHOR_WORDS, window_anchors
from tidepool.llm.store import stored
from tidepool.llm.words import Words, hashed_words, ragged

MATCH = ["doc_id", "start", "words", "other_id", "other_start"]
SUFFIX = ["doc", "place", "after", "before"]
SCHEMA = ("doc_id long, start int, words int, other_id long, other_start int, "
          "doc long, place int, after binary, before binary, window long")


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Passages of ``window`` words or more that documents of ``docs`` share.

    Reads ``doc_id`` and ``text``. Every row says that ``words`` words of ``doc_id`` from
    word ``start`` on equal those of the earlier document ``other_id`` from
    ``other_start`` on. A passage that m documents share gives a chain of m - 1
    such rows, not every pair, so each of the m documents is named.

    Null and short texts have no passages; repeats inside one document and rows without a
    doc_id are left out. Words are compared as hashes of 32 bits each.
    """
    texts = docs.where("doc_id is not null").select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    suffixes = stored(texts.mapInArrow(lambda batches: _suffixes(batches, window),
                                       "key long, doc_id long, head array<long>, place array<int>"), "suffixes")
    suffixes = suffixes.select("key", "doc_id", F.explode(F.arrays_zip("head", "place")).alias("s")).select("key", "doc_id", "s.*")
    shared = stored(suffixes.groupBy("head").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"), "shared-anchors")
    places = suffixes.join(shared, "head", "left_semi").groupBy("key").agg(F.collect_set("place").alias("places"))
    around = texts.join(places, "key").select("doc_id", "text", "places").mapInArrow(
        lambda batches: _contexts(batches, window), "doc long, place int, after binary, before binary")

    compared = stored(_in_order(around).mapInArrow(lambda batches: _neighbours(batches, window), SCHEMA), "neighbours")
    # The first and last suffix of every range meet those of the next ranges.
    ends = compared.where("doc is not null").select(*SUFFIX).coalesce(1).sortWithinPartitions("after", "before", "doc", "place")
    matches = compared.where("words is not null").select(*MATCH).union(_separated(compared, window)).union(
        ends.mapInArrow(lambda batches: _neighbours(batches, window), SCHEMA).where("words is not null").select(*MATCH))
    return _joined(matches)


def _in_order(suffixes: DataFrame) -> DataFrame:
    """Sort ``suffixes`` within ranges that hold those with the same first words together.

    Spark's driver gathers keys of every range to choose their limits, so the ranges go by a
    few numbers and not by the words. Many suffixes with the same first words are
    dealt to several ranges by document.
    """
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = suffixes.withColumn("first", F.xxhash64(F.substring("after", 1, 4 * ANCHOR_WORDS)))
    return rows.repartitionByRange(parts, "first", "doc", "place").sortWithinPartitions(
        "first", "after", "before", "doc", "place").select(*SUFFIX)


def _separated(compared: DataFrame, window: int) -> DataFrame:
    """Matches between holders of one window that don't stand next to each other."""
    holders = compared.where("window is not null").select("window", "doc_id", "start")
    first = holders.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("high"))
    return holders.join(first.where("first.doc_id < high"), "window").where("doc_id > first.doc_id").select(
        "doc_id", "start", F.lit(window).alias("words"), F.col("first.doc_id").alias("other_id"), F.col("first.start").alias("other_start"))


def _joined(matches: DataFrame) -> DataFrame:
    """Unite overlapping matches that lie on one diagonal of two documents."""
    rows = _runs(matches.withColumn("diagonal", F.col("start") - F.col("other_start")), ["doc_id", "other_id", "diagonal"])
    return rows.groupBy("doc_id", "other_id", "diagonal", "run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("words")).alias("end"),
        F.min("other_start").alias("other_start")).select(
        "doc_id", "start", (F.col("end") - F.col("start")).alias("words"), "other_id", "other_start")


def _runs(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Number the runs of ``spans`` with equal ``keys`` that overlap or touch, as ``run``."""
    order = Window.partitionBy(*keys).orderBy("start", "words")
    reach = F.max(F.col("start") + F.col("words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = spans.withColumn("fresh", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    return rows.withColumn("run", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def repeated_stretches(matches: DataFrame) -> DataFrame:
    """Where each document repeats others, from the rows of :func:`repeated_passages`.

    Every document that holds a shared passage has a row for it, the first one too. ``words``
    words of ``doc_id`` from word ``start`` on are shared; different documents may share
    different parts of such a stretch. ``other_id`` is one that shares its longest part
    found. No matches give no rows.
    """
    mirrored = matches.select(F.col("other_id").alias("doc_id"), F.col("other_start").alias("start"), "words", F.col("doc_id").alias("other_id"))
    # One match for each start is enough, however many documents share a passage with one of them.
    longest = matches.select("doc_id", "start", "words", "other_id").union(mirrored).groupBy("doc_id", "start").agg(
        F.max(F.struct("words", "other_id")).alias("longest")).select("doc_id", "start", "longest.words", "longest.other_id")
    return _runs(longest, ["doc_id"]).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("words")).alias("end"),
        F.max(F.struct("words", "other_id")).alias("longest")).select(
        "doc_id", "start", (F.col("end") - F.col("start")).alias("words"), "longest.other_id")


def _suffixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(2)):
            _, owner, anchor, hashes = window_anchors(words, window)
            fresh = np.ones(len(anchor), bool)
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            owner, anchor = owner[fresh], anchor[fresh]
            texts = len(words.bounds) - 1
            bounds = np.searchsorted(owner, np.arange(texts + 1))
            part = batch.slice(words.first, texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), ragged(hashes[anchor].view(np.int64), bounds, pa.int64()),
                 ragged((anchor - words.bounds[owner]).astype(np.int32), bounds, pa.int32())],
                ["key", "doc_id", "head", "place"])


def _contexts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words from each suffix's start on, and those before it from right to left.

    A passage of ``window`` words holds one of its suffixes with at most
    ``window - ANCHOR_WORDS`` words before it, so no longer stretch is needed.
    """
    for batch in batches:
        for words in hashed_words(batch.column(1)):
            texts = len(words.bounds) - 1
            places = batch.column(2).slice(words.first, texts)
            owner = np.repeat(np.arange(texts), places.value_lengths().to_numpy())
            place = places.flatten().to_numpy().astype(np.int64)
            doc = batch.column(0).slice(words.first, texts)
            for k in range(0, len(place), 4096):
                at, own = place[k:k + 4096] + words.bounds[owner[k:k + 4096]], owner[k:k + 4096]
                after = _codes(words, at[:, None] + np.arange(window), own)
                before = _codes(words, at[:, None] - 1 - np.arange(window - ANCHOR_WORDS), own)
                yield pa.RecordBatch.from_arrays(
                    [doc.take(pa.array(own)), pa.array(place[k:k + 4096].astype(np.int32)), after, before], SUFFIX)


def _codes(words: Words, at: np.ndarray, owner: np.ndarray) -> pa.Array:
    """Words as four bytes each, zero outside the text."""
    inside = (at >= words.bounds[owner][:, None]) & (at < words.bounds[owner + 1][:, None])
    codes = (words.codes[np.where(inside, at, 0)] >> np.uint64(32)) | np.uint64(1)
    data = np.where(inside, codes, 0).astype(">u4")
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(4 * at.shape[1]), len(at), [None, pa.py_buffer(data.tobytes())]).cast(pa.binary())


def _neighbours(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Compare every suffix with the one before it; also pass on the first and last,
    and the windows around a suffix that the one before it lacks."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        fresh = last is None
        if fresh:
            yield _ends(batch.slice(0, 1))
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        last = batch.slice(len(batch) - 1)
        doc, place = rows["doc"].to_numpy(), rows["place"].to_numpy()
        after, before = _matrix(rows["after"], window), _matrix(rows["before"], window - ANCHOR_WORDS)
        right, left = _shared(after), _shared(before)
        match = np.flatnonzero((right + left >= window) & (doc[1:] != doc[:-1]))
        late = np.where(doc[match + 1] > doc[match], match + 1, match)
        early = 2 * match + 1 - late
        columns = [doc[late], place[late] - left[match], (right + left)[match], doc[early], place[early] - left[match]]
        out = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()), strict=True)]
        out += [pa.nulls(len(match), t) for t in (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64())]
        yield pa.RecordBatch.from_arrays(out, [*MATCH, *SUFFIX, "window"])
        row, back, hashes = _new_windows(after, before, right, left, fresh)
        out = [pa.array(doc[row]), pa.array((place[row] - back).astype(np.int32))]
        out += [pa.nulls(len(row), t) for t in (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*out, pa.array(hashes.view(np.int64))], [*MATCH, *SUFFIX, "window"])
    if last is not None:
        yield _ends(last)


def _new_windows(after: np.ndarray, before: np.ndarray, right: np.ndarray, left: np.ndarray,
                 fresh: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows around a suffix that the row before it doesn't hold at the same place: the
    row, how many words before the suffix the window begins, and its hash.

    Two suffixes alone with their first words are compared anyway and have none.
    """
    window, back = after.shape[1], np.arange(before.shape[1] + 1)
    same = np.concatenate(([True] * 2, right >= ANCHOR_WORDS, [True] * 2))  # same[i + 1]: row i is like row i - 1
    several = (same[1:-2] & (same[:-3] | same[2:-1])) | (same[2:-1] & same[3:])
    several[0] &= fresh
    rows = np.flatnonzero(several)
    right, left = np.concatenate(([0], right))[rows, None], np.concatenate(([0], left))[rows, None]
    after, before = after[rows], before[rows]
    whole = (back <= (before != 0).sum(axis=1)[:, None]) & (window - back <= (after != 0).sum(axis=1)[:, None])
    row, back = np.nonzero(whole & ~((back <= left) & (window - back <= right)))
    codes = np.concatenate((before[:, ::-1], after), axis=1).astype(np.uint64)
    start = row * codes.shape[1] + before.shape[1] - back
    return rows[row], back, Words(0, codes.ravel(), np.empty(0, np.int64)).spans(start, start + window)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(-1, width)


def _shared(codes: np.ndarray) -> np.ndarray:
    """How many leading words each row has in common with the one before it."""
    same = (codes[1:] == codes[:-1]) & (codes[1:] != 0)
    return np.logical_and.accumulate(same, axis=1).sum(axis=1).astype(np.int32)


def _ends(row: pa.RecordBatch) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in kinds), *row.columns, pa.nulls(1, pa.int64())],
                                      [*MATCH, *SUFFIX, "window"])
