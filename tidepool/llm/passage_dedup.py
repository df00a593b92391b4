"""Removing passages that an earlier document already has.

In a de Bruijn graph over words, every run of ``window`` consecutive words is an
edge. Edges that follow each other under one anchor (see ``anchors``) are
compacted into a path, so a document contributes some eighteen times fewer paths
than edges. Joins on the anchors keep the paths that several documents touch. A
path that repeats as a whole is settled at once for all its copies; only where
paths with one anchor differ, the graph branches, and the first document of
each such path goes back to its single edges. Paths carry their source
coordinates, which turn repeated edges into word ranges of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.anchors import window_anchors
from tidepool.llm.store import stored
from tidepool.llm.words import hashed_words, ragged


def _key() -> Column:
    return F.xxhash64("doc_id", "text").alias("key")


def repeated_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word ranges of ``docs`` (``doc_id``, ``text``) that earlier documents have.

    A range is covered by runs of ``window`` words whose sequence also starts in a
    document with a smaller doc_id. Returns ``key`` (hash of id and text) and
    ``ranges`` (array of first word and word count, possibly overlapping), only for
    documents with a repeat. Repeats inside one document don't count; rows without a
    doc_id neither lose words nor take any from others.

    Sequences are compared by two independent hashes, 128 bits together.
    """
    paths = stored(docs.where("doc_id is not null").select(_key(), "doc_id", "text").mapInArrow(
        lambda batches: _paths(batches, window),
        "key long, doc_id long, anchor array<long>, content array<long>, start array<int>, edges array<int>"), "paths")
    paths = paths.select("key", "doc_id", F.explode(F.arrays_zip("anchor", "content", "start", "edges")).alias("p")).select(
        "key", "doc_id", "p.*")
    shared = stored(paths.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"), "shared-anchors")
    paths = stored(paths.join(shared, "anchor", "left_semi"), "shared-paths")

    owners = stored(paths.groupBy("anchor", "content").agg(F.min("doc_id").alias("owner")), "path-owners")
    forks = owners.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("fork"))
    paths = paths.join(owners.join(forks, "anchor", "left"), ["anchor", "content"])
    paths = stored(paths.where("owner < doc_id or fork").select("key", "doc_id", "start", "edges", "owner"), "open-paths")
    whole = paths.where("owner < doc_id").select("key", "start", (F.col("edges") + window - 1).alias("words"))

    branches = paths.where("owner = doc_id").groupBy("key").agg(F.collect_set(F.struct("start", "edges")).alias("runs"))
    texts = docs.select(_key(), "doc_id", "text").join(branches, "key")
    edges = stored(texts.select("key", "doc_id", "text", "runs.start", "runs.edges").mapInArrow(
        lambda batches: _edges(batches, window), "key long, doc_id long, start int, a long, b long"), "edges")
    first = edges.groupBy("a", "b").agg(F.min("doc_id").alias("owner"))
    single = edges.join(first, ["a", "b"]).where("owner < doc_id").select("key", "start", F.lit(window).alias("words"))
    return whole.union(single).groupBy("key").agg(F.collect_set(F.struct("start", "words")).alias("ranges"))


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words that ``repeated_ranges`` finds.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the remaining words joined by single spaces. Null text has no words and comes
    back empty. All repeats are judged on the input, not on what is left.
    """
    ranges = stored(repeated_ranges(docs, window), "ranges")
    rows = docs.select(_key(), "doc_id", "text").join(ranges, "key", "left")
    return rows.select("doc_id", "text", "ranges.start", "ranges.words").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string")


def _paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column(2)):
            start, owner, anchor, hashes = window_anchors(words, window)
            lead = np.ones(len(start), bool)
            lead[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            lead = np.flatnonzero(lead)
            edges = np.diff(lead, append=len(start))
            begin, owner = start[lead], owner[lead]
            texts = len(words.bounds) - 1
            bounds = np.searchsorted(owner, np.arange(texts + 1))
            content = words.spans(begin, begin + edges + window - 1)
            anchors = hashes[anchor[lead]]
            part = batch.slice(words.first, texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), ragged(anchors.view(np.int64), bounds, pa.int64()),
                 ragged(content.view(np.int64), bounds, pa.int64()),
                 ragged((begin - words.bounds[owner]).astype(np.int32), bounds, pa.int32()),
                 ragged(edges.astype(np.int32), bounds, pa.int32())],
                ["key", "doc_id", "anchor", "content", "start", "edges"])


def _edges(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, counts = batch.column(3), batch.column(4)
        for words in hashed_words(batch.column(2)):
            texts = len(words.bounds) - 1
            begin, edges = starts.slice(words.first, texts), counts.slice(words.first, texts)
            owner = np.repeat(np.arange(texts), begin.value_lengths().to_numpy())
            begin, edges = begin.flatten().to_numpy().astype(np.int64), edges.flatten().to_numpy().astype(np.int64)
            owner = np.repeat(owner, edges)
            start = np.repeat(begin - np.cumsum(edges) + edges, edges) + np.arange(len(owner))
            at = start + words.bounds[owner]
            half = window // 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner + words.first)), batch.column(1).take(pa.array(owner + words.first)),
                 pa.array(start.astype(np.int32)), pa.array(words.spans(at, at + window).view(np.int64)),
                 pa.array((words.spans(at, at + half) * np.uint64(3) + words.spans(at + half, at + window)).view(np.int64))],
                ["key", "doc_id", "start", "a", "b"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            part = batch.slice(first, 256)
            sizes, removed, texts = [], [], []
            for text, starts, counts in zip(*(part.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                words = (text or "").encode().split()
                sizes.append(len(words))
                if starts:
                    drop = np.zeros(len(words) + 1, np.int64)
                    np.add.at(drop, starts, 1)
                    np.add.at(drop, np.add(starts, counts), -1)
                    keep = np.cumsum(drop)[:-1] == 0
                    words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])
