"""Order-dependent aggregates that stay parallel when keys are few or skewed.

Running totals, previous-row values and high-water marks are defined by an
order (usually arrival ``seq``) within a key. The textbook plan,
``Window.partitionBy(key).orderBy(order)``, puts every row of a key in one
task, and an unkeyed order in one task for the whole table. With a handful of
months, or one customer holding a third of the feed, that is a single task
over a large share of the data.

``running`` instead cuts the order column into ``buckets`` contiguous ranges
and computes the scan in three parallel steps:

1. a window over ``(key, bucket)`` gives each row its aggregate within its
   range (one task per key *and* range);
2. a grouped aggregate over the window's output gives each ``(key, bucket)`` its
   total, combined before it is shuffled; a window over
   these totals (one row per key and range, a small table) gives the carry-in
   from all earlier ranges of the key;
3. the carry-in is joined back on ``(key, bucket)`` and combined with the
   in-range value.

The ranges are cut at approximate quantiles of the order (or evenly over its
min-max span); only the cut points, a few numbers per range, reach the
driver. The only requirement for exact results is that the bucket is a
non-decreasing function of the order, which a search over sorted cut points
(or clamped floor division) guarantees. The
input is read once for the range bounds (see ``bounds_from``), once for the rows and once
for the totals, so store an expensive input first. The carry-in table has one row
per key and range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("sum", "count", "min", "max", "first", "last")
_B = "__tp_bucket"
_K = "__tp_key"
#: How totals of separate stretches combine, for the kinds that can.
_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Scan:
    """One order-dependent aggregate.

    ``kind`` is one of ``sum`` (null when every value is null), ``count``
    (non-null values), ``min``, ``max`` (nulls ignored; structs compare field
    by field, which gives arg-min and arg-max with tie rules), ``first`` and
    ``last`` (the value on the earliest or latest row in order, null or not).
    """

    name: str
    kind: str
    expr: Column

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}; expected one of {KINDS}")


def default_buckets(df: DataFrame) -> int:
    """Ranges per key: a few per shuffle partition keeps every task small."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 4 * parts)


def _as_number(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("double")
    return F.col(name).cast("double")


def order_bounds(df: DataFrame, order_col: str) -> tuple[float | None, float | None]:
    """Smallest and largest ``order_col`` value of ``df`` as numbers (one small aggregate job)."""
    num = _as_number(df, order_col)
    row = df.select(F.min(num).alias("lo"), F.max(num).alias("hi")).first()
    return row["lo"], row["hi"]


def order_cuts(df: DataFrame, order_col: str, buckets: int, sample_rows: int = 200_000) -> list[float]:
    """About ``buckets - 1`` cut points splitting ``order_col`` into ranges of similar row counts.

    Cut points only balance the work (any sorted cuts give exact results), so
    they are taken from a sample of about ``sample_rows`` rows.
    """
    if buckets <= 1:
        return []
    values = df.select(_as_number(df, order_col).alias("__tp_o"))
    total = values.count()
    if total > sample_rows:
        values = values.sample(fraction=sample_rows / total, seed=17)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.approxQuantile("__tp_o", probs, 1.0 / (4 * buckets))
    return sorted(set(c for c in cuts if c is not None))


def _search(num: Column, cuts: list[float], lo: int, hi: int) -> Column:
    """Number of cuts at or below ``num``, found by a balanced comparison tree."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(num < F.lit(cuts[mid]), _search(num, cuts, lo, mid)).otherwise(
        _search(num, cuts, mid + 1, hi))


def cut_bucket(df: DataFrame, order_col: str, cuts: list[float]) -> Column:
    """Range index of ``order_col`` between sorted ``cuts``; non-decreasing in the order."""
    if not cuts:
        return F.lit(0)
    return _search(_as_number(df, order_col), cuts, 0, len(cuts)).cast("int")


def order_bucket(df: DataFrame, order_col: str, buckets: int,
                 bounds: tuple[float | None, float | None]) -> Column:
    """Bucket index in ``[0, buckets)``, non-decreasing in ``order_col``.

    Values outside ``bounds`` are clamped to the first or last bucket, so any
    bounds give exact results; bounds close to the real range balance tasks.
    """
    lo, hi = bounds
    num = _as_number(df, order_col)
    if lo is None or hi is None or not hi > lo:
        return F.lit(0)
    width = (hi - lo) / float(buckets)
    idx = F.floor((num - F.lit(lo)) / F.lit(width))
    return F.greatest(F.least(idx, F.lit(buckets - 1)), F.lit(0)).cast("int")


def _local(scan: Scan, frame) -> Column:
    e = scan.expr
    if scan.kind == "sum":
        return F.sum(e).over(frame)
    if scan.kind == "count":
        return F.count(e).over(frame)
    if scan.kind == "min":
        return F.min(e).over(frame)
    if scan.kind == "max":
        return F.max(e).over(frame)
    if scan.kind == "first":
        return F.first(F.struct(e.alias("v")), ignorenulls=True).over(frame)
    return F.last(F.struct(e.alias("v")), ignorenulls=True).over(frame)


def _total(scan: Scan, order_struct: Column) -> Column:
    e = scan.expr
    if scan.kind == "sum":
        return F.sum(e)
    if scan.kind == "count":
        return F.count(e)
    if scan.kind == "min":
        return F.min(e)
    if scan.kind == "max":
        return F.max(e)
    if scan.kind == "first":
        return F.min_by(F.struct(e.alias("v")), order_struct)
    return F.max_by(F.struct(e.alias("v")), order_struct)


def _carry(scan: Scan, total: Column, frame) -> Column:
    if scan.kind in ("sum", "count"):
        return F.sum(total).over(frame)
    if scan.kind == "min":
        return F.min(total).over(frame)
    if scan.kind == "max":
        return F.max(total).over(frame)
    if scan.kind == "first":
        return F.first(total, ignorenulls=True).over(frame)
    return F.last(total, ignorenulls=True).over(frame)


def _combine(scan: Scan, carry: Column, local: Column) -> Column:
    if scan.kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if scan.kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if scan.kind == "min":
        return F.least(carry, local)
    if scan.kind == "max":
        return F.greatest(carry, local)
    if scan.kind == "first":
        return F.coalesce(carry, local).getField("v")
    return F.coalesce(local, carry).getField("v")


def running(df: DataFrame, order: list[str] | str, scans: list[Scan],
            partition_by: list[str] | tuple = (), inclusive: bool = True,
            buckets: int | None = None, bounds_from: DataFrame | None = None,
            ranges: str = "width") -> DataFrame:
    """Add one column per scan: its aggregate over earlier rows of the same partition.

    ``order`` lists the ordering columns; together they must be unique within a
    partition. The first one (numeric, date or timestamp) defines the ranges.
    With ``inclusive`` the current row counts (a running total); without, only
    rows strictly before it (a high-water mark or previous value).
    Rows whose first order column is null are not allowed.

    Ranges are read from ``bounds_from`` (default ``df``); pass a cheaper
    frame with the same spread of values, such as the source table of a
    derived ``df``. ``ranges="width"`` (default) cuts the min-max span evenly,
    one aggregate that Parquet footers can answer; it balances orders that
    grow steadily, such as arrival positions. ``ranges="count"`` cuts at
    approximate quantiles of a sample, so a burst of rows in a short stretch of
    the order is split like any other stretch, at the cost of two more jobs.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(partition_by)
    n_buckets = buckets or default_buckets(df)
    source = bounds_from if bounds_from is not None else df
    if ranges == "count":
        bucket = cut_bucket(df, order[0], order_cuts(source, order[0], n_buckets))
    elif ranges == "width":
        bucket = order_bucket(df, order[0], n_buckets, order_bounds(source, order[0]))
    else:
        raise ValueError("ranges must be 'count' or 'width'")
    part = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    tagged = df.select("*", part.alias(_K), bucket.alias(_B))

    end = Window.currentRow if inclusive else -1
    frame = (Window.partitionBy(_K, _B).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, end))
    local_names = [f"__tp_local_{i}" for i in range(len(scans))]
    detail = tagged.select("*", *[_local(s, frame).alias(n) for s, n in zip(scans, local_names)])

    # Totals per (key, range) come from the window's output, which is already
    # partitioned by (key, range): no second shuffle of the rows.
    order_struct = F.struct(*[F.col(c) for c in order])
    total_names = [f"__tp_total_{i}" for i in range(len(scans))]
    totals = detail.groupBy(_K, _B).agg(
        *[_total(s, order_struct).alias(n) for s, n in zip(scans, total_names)])
    earlier = Window.partitionBy(_K).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry_names = [f"__tp_carry_{i}" for i in range(len(scans))]
    carries = totals.select(
        _K, _B, *[_carry(s, F.col(t), earlier).alias(c)
                  for s, t, c in zip(scans, total_names, carry_names)])

    joined = detail.join(carries, on=[_K, _B], how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(s, F.col(c), F.col(n)).alias(s.name)
          for s, c, n in zip(scans, carry_names, local_names)])


def row_number(df: DataFrame, order: list[str] | str, name: str = "n",
               partition_by: list[str] | tuple = (), buckets: int | None = None,
               bounds_from: DataFrame | None = None, ranges: str = "width") -> DataFrame:
    """1-based position of each row within its partition, in ``order``."""
    return running(df, order, [Scan(name, "count", F.lit(1))], partition_by, True, buckets,
                   bounds_from, ranges)


def running_totals(df: DataFrame, order: list[str], scans: list[Scan], partition_by: list[str]) -> DataFrame:
    """What ``scans`` come to per key over all of ``df``, combined before the shuffle."""
    return df.groupBy(*partition_by).agg(*[_total(s, F.struct(*order)).alias(s.name) for s in scans])


def merged_totals(totals: DataFrame, scans: list[Scan], partition_by: list[str]) -> DataFrame:
    """:func:`running_totals` of several batches as those of all of them together."""
    return totals.groupBy(*partition_by).agg(*[_MERGE[s.kind](s.name).alias(s.name) for s in scans])


def continued(df: DataFrame, order: list[str], scans: list[Scan], partition_by: list[str],
              before: DataFrame) -> DataFrame:
    """Running figures of ``df`` that go on from ``before``.

    ``before`` holds :func:`running_totals` of any number of earlier batches. Only
    sums, counts, minima and maxima can be carried on like this.
    """
    if any(s.kind in ("first", "last") for s in scans):
        raise ValueError("first and last can't be carried on from totals")
    carried = merged_totals(before, scans, partition_by).select(
        *[F.col(k).alias(f"__tp_{k}") for k in partition_by], *[F.col(s.name).alias(f"__tp_carry_{s.name}") for s in scans])
    same = F.lit(True)
    for k in partition_by:
        same = same & F.col(k).eqNullSafe(F.col(f"__tp_{k}"))
    figures = running(df, order, scans, partition_by, ranges="count").join(carried, same, "left")
    return figures.select(*df.columns, *[
        _combine(s, F.col(f"__tp_carry_{s.name}"), F.col(s.name)).alias(s.name) for s in scans])
