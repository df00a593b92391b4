"""Packing token sequences of fixed capacity from documents.

Pieces of equal length are interchangeable, so the packing is decided on the
table of how many pieces there are of each length. That table has at most
``capacity`` rows however large the corpus is, and a decision covers a whole run
of equal pieces at once. Spark then numbers the pieces of each length and every
piece looks up its place.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidepool.llm.store import SMALL_BATCHES, settings, stored
from tidepool.llm.tokens import Encoder, encoded, give_back_memory, packed_ids, shared_encoder

#: Pieces of one length are numbered in groups of about this many.
NUMBERED_TOGETHER = 500_000
#: Tokens that leave a Python task at once.
PORTION = 1 << 20


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of ``docs`` (``doc_id``, ``text``), each document followed by
    ``end_id`` and cut every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Null text
    is empty text: one piece with the end id alone.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            yield from _pieces(batch, encoder, end_id, capacity)
            del batch
            give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def _pieces(batch: pa.RecordBatch, encoder: Encoder, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    rows, size = [], 0
    for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1), encoder, end_id), strict=True):
        for k, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            rows.append((doc_id, k, start, len(part), packed_ids(part)))
        size += len(ids)
        if size > PORTION:
            yield _batch(rows, kinds)
            rows, size = [], 0
    yield _batch(rows, kinds)


def _batch(rows: list[tuple], kinds: tuple) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                      ["doc_id", "piece", "start", "length", "ids"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every row of ``pieces`` into a sequence of at most ``capacity``.

    Needs columns ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``), keeps all
    others and adds ``sequence_id`` and ``offset``; the pieces of a sequence stand
    without gaps from offset 0. Repeated rows are placed once each. Equal
    input gives equal places, up to swaps between identical rows.
    """
    with settings(pieces.sparkSession, SMALL_BATCHES):
        pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    steps = packing_plan(counts, capacity)
    groups = 1 + max(counts.values(), default=0) // NUMBERED_TOGETHER
    names = pieces.columns
    others = [c for c in names if c not in ("doc_id", "piece", "length")]
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(16, groups)))
    spread = pieces.withColumn("_group", group)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    content = [F.xxhash64(*others)] if others else []
    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", *content)
    ranked = spread.withColumn("_rank", F.row_number().over(own) - 1).join(sizes, ["length", "_group"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before"))

    # A row per length with some ten steps each, so at most ``capacity`` small rows are broadcast.
    by_length: dict[int, list[tuple[int, ...]]] = {}
    for length, *step in steps.tolist():
        by_length.setdefault(length, []).append(tuple(step))
    plan = pieces.sparkSession.createDataFrame(
        list(by_length.items()), "length long, _steps array<struct<first: bigint, sequence: bigint, offset: bigint, each: bigint>>")
    step = F.element_at(F.filter("_steps", lambda s: s["first"] <= F.col("_rank")), -1)
    placed = ranked.join(F.broadcast(plan), "length").withColumn("_step", step).withColumn("_turn", F.col("_rank") - F.col("_step.first"))
    return placed.select(*names, F.expr("_step.sequence + _turn div _step.each").alias("sequence_id"),
                         F.expr("_step.offset + _turn % _step.each * length").alias("offset"))


STEP = np.dtype([(name, np.int64) for name in ("length", "first", "sequence", "offset", "each")])


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Decide where ``counts[length]`` pieces of each length go.

    At most two pieces longer than a third of the capacity fit together: from the
    longest down, each is matched with the longest one that still fits. Shorter
    pieces, from the longest down, go where they leave the smallest gap.

    Each step places the pieces of ``length`` from number ``first`` on: ``each`` of
    them per sequence, from ``sequence`` and ``offset`` on. Steps are sorted by length
    and first number. A gap more than halves with each use, so there are at most
    some ten steps per length, whatever the counts.
    """
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    steps: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def put(length: int, n: int, sequence: int, offset: int, each: int) -> None:
        steps.append((length, placed[length], sequence, offset, each))
        placed[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in open_runs:
                insort(gaps, gap)
                open_runs[gap] = []
            open_runs[gap].append((sequence, n))

    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        long = large[-1]
        n, mate = left[long], 0
        fits = bisect_right(large, capacity - long)
        if fits == len(large):
            if n > 1:
                n, mate = n // 2, long
            elif fits > 1:
                mate = large[-2]
        elif fits:
            mate = large[fits - 1]
        if mate and mate != long:
            n = min(n, left[mate])
        put(long, n, sequences, 0, 1)
        if mate:
            put(mate, n, sequences, long, 1)
        leave(capacity - long - mate, sequences, n)
        sequences += n
        for x in {long, mate} - {0}:
            if not left[x]:
                large.remove(x)

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while n := left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                run = -(-n // (capacity // length))
                leave(capacity, sequences, run)
                sequences += run
                continue
            gap = gaps[at]
            sequence, run = open_runs[gap].pop()
            if not open_runs[gap]:
                del open_runs[gap], gaps[at]
            each = min(gap // length, n)
            used = min(run, n // each)
            put(length, used * each, sequence, capacity - gap, each)
            leave(gap - each * length, sequence, used)
            leave(gap, sequence + used, run - used)
    return np.sort(np.array(steps, STEP), order=["length", "first"])
