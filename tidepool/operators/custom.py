"""Hooks for a caller's own logic where no built-in expression fits."""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame

from tidepool.functions.time import floor_ts


def per_window(df: DataFrame, keys: list[str], ts: Column, size_s: float,
               fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on all rows of each key and epoch-aligned ``size_s`` window, as a pandas frame.

    ``fn`` sees the rows plus ``window_start`` and returns rows of ``schema``.
    Groups are one key's rows in one window, so their size is bounded by the
    window, not by the key. Prefer column expressions where they can say the
    same thing: they stay in the JVM.
    """
    return (df.withColumn("window_start", floor_ts(ts, size_s))
            .groupBy(*keys, "window_start").applyInPandas(fn, schema))


def per_partition(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` over Arrow batches of each partition (a table function with no grouping)."""

    def apply(batches):
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema)
