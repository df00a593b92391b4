"""Time windows, sessions, lateness and evictors over event or arrival time.

Windows are epoch-aligned and half-open. Lateness follows one explicit rule:
a row is late for a window when the window's end (plus any allowance) is at or
before the highest event time among rows that arrived earlier. That
high-water mark is an exclusive running max in arrival order, computed with
the bucketed scan in :mod:`tidepool.operators.ordered`, so no step needs all
rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordered import Scan, running


def high_water(df: DataFrame, arrival: str | list[str], event_ms: Column,
               name: str = "max_before", partition_by=(), bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the largest ``event_ms`` among rows that arrived earlier (null for the first)."""
    return running(df, arrival, [Scan(name, "max", event_ms)], partition_by, inclusive=False,
                   bounds_from=bounds_from)


def not_late(window_end_ms: Column, max_before: Column, allowance_ms: int = 0) -> Column:
    """A row may still update a window ending at ``window_end_ms``."""
    return max_before.isNull() | (window_end_ms + F.lit(allowance_ms) > max_before)


def sliding_starts_ms(event_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every ``size_ms`` window, sliding by ``slide_ms``, holding ``event_ms``."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = event_ms - F.pmod(event_ms, F.lit(slide_ms))
    count = size_ms // slide_ms
    return F.array(*[last - F.lit(i * slide_ms) for i in range(count - 1, -1, -1)])


def sliding_starts_ts(ts: Column, size_s: float, slide_s: float) -> Column:
    """Array of window starts (timestamps) of every sliding window holding ``ts``."""
    size_us, slide_us = int(size_s * 1e6), int(slide_s * 1e6)
    micros = F.unix_micros(ts)
    starts = sliding_starts_ms(micros, size_us, slide_us)
    return F.transform(starts, lambda m: F.timestamp_micros(m))


def sessionize(df: DataFrame, event: str, gap, name: str = "session_start",
               partition_by=(), tiebreak: str | None = None,
               bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the first ``event`` value of the row's session.

    Rows sorted by ``event`` (ties by ``tiebreak``) start a new session where
    the step from the previous row exceeds ``gap``; rows exactly ``gap`` apart
    share one. ``gap`` is in the units of ``event`` for numbers, or seconds for
    timestamps. Two bucketed scans: the previous event value, then the latest
    session start at or before each row. Neither holds a key, or the whole
    table, in one task.
    """
    order = [event] + ([tiebreak] if tiebreak else [])
    prev = "__tp_prev_event"
    with_prev = running(df, order, [Scan(prev, "max", F.col(event))], partition_by, inclusive=False,
                        bounds_from=bounds_from)
    dtype = df.schema[event].dataType.typeName()
    if dtype.startswith("timestamp"):
        step = F.unix_micros(F.col(event)) - F.unix_micros(F.col(prev))
        limit = F.lit(int(gap * 1_000_000))
    else:
        step = F.col(event) - F.col(prev)
        limit = F.lit(gap)
    starts = with_prev.withColumn(
        "__tp_start", F.when(F.col(prev).isNull() | (step > limit), F.col(event)))
    out = running(starts, order, [Scan(name, "max", F.col("__tp_start"))], partition_by,
                  bounds_from=bounds_from if bounds_from is not None else df)
    return out.drop(prev, "__tp_start")


def merged_spans(spans: DataFrame, gap: int, figures: dict[str, Callable[[str], Column]], partition_by=()) -> DataFrame:
    """Join ``spans`` that overlap or lie at most ``gap`` apart.

    A span runs from ``first`` to ``last`` (numbers) and carries the columns of ``figures``, each with
    the aggregate that combines it. Single rows are spans of no length, and the result can
    be merged with more spans, so sessions can grow and grow together from batch to
    batch. Two bucketed scans, as in :func:`sessionize`.
    """
    keys = list(partition_by)
    combined = [F.max("last").alias("last"), *[merge(name).alias(name) for name, merge in figures.items()]]
    spans = spans.groupBy(*keys, "first").agg(*combined)
    reach = running(spans, "first", [Scan("__tp_reach", "max", F.col("last"))], keys, inclusive=False)
    apart = F.col("__tp_reach").isNull() | (F.col("first") - F.col("__tp_reach") > gap)
    started = running(reach.withColumn("__tp_start", F.when(apart, F.col("first"))), "first",
                      [Scan("__tp_session", "max", F.col("__tp_start"))], keys, bounds_from=spans)
    return started.groupBy(*keys, F.col("__tp_session").alias("first")).agg(*combined)
