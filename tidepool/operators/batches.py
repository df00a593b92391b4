"""Count windows: consecutive groups of a fixed number of rows per key."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordered import row_number


def number_groups(df: DataFrame, keys: list[str], order: str, size: int,
                  batch: str = "batch") -> DataFrame:
    """Add ``n`` (1-based position per key in ``order``) and ``batch`` = group of ``size`` rows."""
    numbered = row_number(df, order, "n", partition_by=keys)
    return numbered.withColumn(batch, (F.floor((F.col("n") - 1) / size) + 1).cast("bigint"))


def full_groups(df: DataFrame, keys: list[str], order: str, size: int,
                aggs: list[Column]) -> DataFrame:
    """One row per key and full group of ``size`` consecutive rows, with ``aggs``.

    A trailing group shorter than ``size`` gives nothing.
    """
    grouped = number_groups(df, keys, order, size).groupBy(*keys, "batch").agg(
        F.count("*").alias("__rows"), *aggs)
    return grouped.where(F.col("__rows") == size).drop("__rows")


def partial_tails(df: DataFrame, keys: list[str], order: str, size: int,
                  aggs: list[Column]) -> DataFrame:
    """One row per key whose last group is short (1 to ``size - 1`` rows), with ``aggs``."""
    grouped = number_groups(df, keys, order, size).groupBy(*keys, "batch").agg(
        F.count("*").alias("__rows"), *aggs)
    return grouped.where(F.col("__rows") < size)


def ordered_values(value: str, order: str) -> Column:
    """The group's ``value``s as an array in ``order`` (aggregate expression)."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                            F.col(value).alias("v")))),
                       lambda s: s.getField("v"))


def fold(values: Column, reducer: Callable[[Column, Column], Column]) -> Column:
    """Left fold of a non-empty array with an associative ``reducer``."""
    rest = F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0)))
    return F.aggregate(rest, F.element_at(values, 1), reducer)
