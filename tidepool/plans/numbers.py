"""Numeric feed: event-time windows with lateness, sessions, evictors and count windows.

Input is ``number_feed``: ``seq`` (arrival order), ``key``, ``epoch_ms``
(event time) and ``value``. Event time is ``epoch_ms`` as a UTC instant.
Lateness always uses the high-water mark of event time over rows that
arrived earlier (any key), so batch results equal what an ordered stream with
that watermark would produce.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import floor_ms
from tidepool.operators.batches import fold, full_groups, ordered_values, partial_tails
from tidepool.operators.iterate import iterate_until as iterate_column
from tidepool.operators.windows import high_water, not_late, sessionize, sliding_starts_ms
from tidepool.session import work_dir
from tidepool.sources.tables import read_table

NUMBERS = "number_feed"


def numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NUMBERS)


def _ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def watermark_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time per reading, the highest earlier event time, and whether the reading is behind it."""
    hw = high_water(numbers(spark, tables_dir), "seq", F.col("epoch_ms"))
    return hw.select("seq", _ts(F.col("epoch_ms")).alias("ts"),
                     _ts(F.col("max_before")).alias("max_before"),
                     F.coalesce(F.col("epoch_ms") < F.col("max_before"), F.lit(False)).alias("behind"))


def _window_sums(df: DataFrame, start_ms: str, size_ms: int) -> DataFrame:
    return (df.groupBy(start_ms)
            .agg(F.sum("value").alias("total"), F.count("*").alias("n_rows"))
            .select(_ts(F.col(start_ms)).alias("window_start"),
                    _ts(F.col(start_ms) + size_ms).alias("window_end"), "total", "n_rows"))


def tumbling_sums(df: DataFrame, size_ms: int = 5000, allowance_ms: int = 0) -> DataFrame:
    """Unkeyed sums per tumbling event-time window, dropping rows too late for their window."""
    hw = high_water(df, "seq", F.col("epoch_ms")).withColumn(
        "__ws", floor_ms(F.col("epoch_ms"), size_ms))
    kept = hw.where(not_late(F.col("__ws") + size_ms, F.col("max_before"), allowance_ms))
    return _window_sums(kept, "__ws", size_ms)


def tumbling_event_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum per five seconds of event time, all keys together, late rows dropped."""
    return tumbling_sums(numbers(spark, tables_dir), 5000, 0)


def allowed_lateness(spark: SparkSession, tables_dir: str, allowance_ms: int = 10_000) -> DataFrame:
    """Five-second sums where rows up to ``allowance_ms`` late still update their window."""
    return tumbling_sums(numbers(spark, tables_dir), 5000, allowance_ms)


def late_rows(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """Readings too late for their tumbling window: the side output of ``tumbling_event_sum``."""
    hw = high_water(numbers(spark, tables_dir), "seq", F.col("epoch_ms")).withColumn(
        "__ws", floor_ms(F.col("epoch_ms"), size_ms))
    late = hw.where(~not_late(F.col("__ws") + size_ms, F.col("max_before")))
    return late.select("seq", "key", "epoch_ms", "value", _ts(F.col("__ws")).alias("window_start"))


def sliding_event_sum(spark: SparkSession, tables_dir: str, size_ms: int = 4000,
                      slide_ms: int = 2000) -> DataFrame:
    """Unkeyed sums over sliding event-time windows; lateness is decided per window."""
    hw = high_water(numbers(spark, tables_dir), "seq", F.col("epoch_ms"))
    exploded = hw.withColumn("__ws", F.explode(sliding_starts_ms(F.col("epoch_ms"), size_ms, slide_ms)))
    kept = exploded.where(not_late(F.col("__ws") + size_ms, F.col("max_before")))
    return _window_sums(kept, "__ws", size_ms)


def session_sums(df: DataFrame, gap_ms: int, late: Callable[[Column, Column], Column]) -> DataFrame:
    """Unkeyed sums per burst of event time; ``late(epoch_ms, max_before)`` drops rows first."""
    hw = high_water(df, "seq", F.col("epoch_ms"))
    kept = hw.where(F.col("max_before").isNull() | ~late(F.col("epoch_ms"), F.col("max_before")))
    kept = kept.drop("max_before")
    sess = sessionize(kept, "epoch_ms", gap_ms, name="__start", tiebreak="seq", bounds_from=df)
    return (sess.groupBy("__start")
            .agg(F.max("epoch_ms").alias("__last"), F.sum("value").alias("total"),
                 F.count("*").alias("n_rows"))
            .select(_ts(F.col("__start")).alias("session_start"),
                    _ts(F.col("__last") + gap_ms).alias("session_end"), "total", "n_rows"))


def session_event_sum(spark: SparkSession, tables_dir: str, gap_ms: int = 1000) -> DataFrame:
    """Sums per burst of readings; a burst ends after ``gap_ms`` without readings."""
    return session_sums(numbers(spark, tables_dir), gap_ms,
                        lambda ms, mb: ms + gap_ms <= mb)


def watermark_bounded(spark: SparkSession, tables_dir: str, gap_ms: int = 10_000,
                      delay_ms: int = 3500) -> DataFrame:
    """Session sums (``gap_ms`` gap) under a watermark trailing the highest event time by ``delay_ms``."""
    return session_sums(numbers(spark, tables_dir), gap_ms,
                        lambda ms, mb: ms + gap_ms - 1 <= mb - delay_ms)


def _evicted_sums(rows: DataFrame, keep: Callable[[DataFrame], Column],
                  stats: list[Column], size_ms: int) -> DataFrame:
    with_ws = rows.withColumn("__ws", floor_ms(F.col("epoch_ms"), size_ms))
    per_window = with_ws.groupBy("__ws").agg(*stats)
    joined = with_ws.join(per_window, "__ws")
    return _window_sums(joined.where(keep(joined)), "__ws", size_ms)


def delta_evictor(spark: SparkSession, tables_dir: str, threshold: int = 50,
                  size_ms: int = 5000) -> DataFrame:
    """Five-second sums ignoring readings whose value differs from the window's last by ``threshold`` or more."""
    rows = numbers(spark, tables_dir).where(F.col("value").isNotNull())
    return _evicted_sums(rows, lambda j: F.abs(j["value"] - j["__last"]) < threshold,
                         [F.max_by("value", "seq").alias("__last")], size_ms)


def time_evictor(spark: SparkSession, tables_dir: str, keep_ms: int = 2000,
                 size_ms: int = 5000) -> DataFrame:
    """Five-second sums over only the readings within ``keep_ms`` of the window's latest reading."""
    return _evicted_sums(numbers(spark, tables_dir),
                         lambda j: j["epoch_ms"] >= j["__latest"] - keep_ms,
                         [F.max("epoch_ms").alias("__latest")], size_ms)


def _readings(spark, tables_dir) -> DataFrame:
    return numbers(spark, tables_dir).where(F.col("value").isNotNull())


def count_batch_sum(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Per key, the sum of each full group of ``size`` consecutive readings."""
    return full_groups(_readings(spark, tables_dir), ["key"], "seq", size,
                       [F.sum("value").alias("sum"), F.max("seq").alias("last_seq")])


def count_batch_list(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Per key and full group: the sum and the values in arrival order, each after a space."""
    listed = F.concat_ws("", F.transform(ordered_values("value", "seq"),
                                         lambda v: F.concat(F.lit(" "), v.cast("string"))))
    return full_groups(_readings(spark, tables_dir), ["key"], "seq", size,
                       [F.sum("value").alias("sum"), listed.alias("value_list")])


def count_batch_reduce(spark: SparkSession, tables_dir: str, size: int = 10,
                       reducer: Callable[[Column, Column], Column] = lambda a, b: a + b) -> DataFrame:
    """Per key and full group, the values folded in arrival order with ``reducer`` (addition)."""
    return full_groups(_readings(spark, tables_dir), ["key"], "seq", size,
                       [fold(ordered_values("value", "seq"), reducer).alias("reduced")])


def state_snapshot(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Per key, the readings after its last full group: their sum and count."""
    tails = partial_tails(_readings(spark, tables_dir), ["key"], "seq", size,
                          [F.sum("value").alias("tail_sum")])
    return tails.select("key", "tail_sum", F.col("__rows").alias("tail_rows"))


def route_split(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every reading to route ``main``; even values also to ``even``, odd ones to ``odd``.

    Each route is written as its own folder ``out/route=<name>`` and the
    routed rows are returned as read back.
    """
    df = numbers(spark, tables_dir)
    parity = F.when(F.pmod(F.col("value"), F.lit(2)) == 0, F.lit("even")).when(
        F.col("value").isNotNull(), F.lit("odd"))
    routed = df.select("seq", F.explode(F.array_compact(F.array(F.lit("main"), parity))).alias("route"),
                       "value")
    out = out or work_dir(spark, "routes")
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("seq", "route", "value")


def iterate_until(spark: SparkSession, tables_dir: str, target: int = 10,
                  max_iterations: int = 100) -> DataFrame:
    """Step each non-null reading by +1 until it equals ``target``, at most ``max_iterations`` times."""
    seeds = numbers(spark, tables_dir).where(F.col("value").isNotNull())
    result = iterate_column(F.col("value"), lambda v: v + 1, lambda v: v == target, max_iterations)
    return seeds.select("seq", F.col("value").alias("seed"), result.alias("__r")).select(
        "seq", "seed", F.col("__r.final_value").cast("bigint").alias("final_value"),
        F.col("__r.n_steps").cast("int").alias("n_steps"), F.col("__r.converged").alias("converged"))


def ingestion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp each reading once with the time it entered the job.

    The stamp is taken when the rows are first read and then written to the
    checkpoint folder, so every later use sees the same value.
    """
    from tidepool.sources.stamps import stamp_ingestion
    return stamp_ingestion(numbers(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what each job returns.

_HW = """(SELECT *, MAX(epoch_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                            AND 1 PRECEDING) AS mb
       FROM number_feed)"""

WATERMARK_ASCENDING_SQL = f"""
SELECT seq, make_timestamptz(epoch_ms * 1000) AS ts, make_timestamptz(mb * 1000) AS max_before,
       COALESCE(epoch_ms < mb, false) AS behind
FROM {_HW}
"""


def _tumbling_sql(allowance_ms: int) -> str:
    return f"""
SELECT make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS total, COUNT(*) AS n_rows
FROM (SELECT *, epoch_ms // 5000 * 5000 AS ws FROM {_HW})
WHERE mb IS NULL OR ws + 5000 + {allowance_ms} > mb
GROUP BY ws
"""


TUMBLING_EVENT_SUM_SQL = _tumbling_sql(0)
ALLOWED_LATENESS_SQL = _tumbling_sql(10_000)

ALLOWED_LATENESS_UPDATES_SQL = f"""
WITH kept AS (SELECT *, mb IS NULL OR ws + 5000 > mb AS timely
              FROM (SELECT *, epoch_ms // 5000 * 5000 AS ws FROM {_HW}) WHERE mb IS NULL OR ws + 15000 > mb),
fired AS (SELECT ws, timely, CASE WHEN NOT timely THEN seq END AS late_seq, SUM(value) AS v, COUNT(*) AS n
          FROM kept GROUP BY ALL)
SELECT make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       row_number() OVER w AS firing, CAST(SUM(v) OVER w AS BIGINT) AS total, CAST(SUM(n) OVER w AS BIGINT) AS n_rows
FROM fired WINDOW w AS (PARTITION BY ws ORDER BY timely DESC, late_seq ROWS UNBOUNDED PRECEDING)
"""

LATE_ROWS_SQL = f"""
SELECT seq, key, epoch_ms, value, make_timestamptz(ws * 1000) AS window_start
FROM (SELECT *, epoch_ms // 5000 * 5000 AS ws FROM {_HW})
WHERE NOT (mb IS NULL OR ws + 5000 > mb)
"""

SLIDING_EVENT_SUM_SQL = f"""
SELECT make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 4000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS total, COUNT(*) AS n_rows
FROM (SELECT h.*, epoch_ms // 2000 * 2000 - o.d AS ws
      FROM {_HW} h CROSS JOIN (VALUES (0), (2000)) o(d))
WHERE mb IS NULL OR ws + 4000 > mb
GROUP BY ws
"""


def _session_sql(gap_ms: int, kept: str) -> str:
    return f"""
WITH kept AS (SELECT * FROM {_HW} WHERE mb IS NULL OR {kept}),
marked AS (SELECT *, CASE WHEN epoch_ms - lag(epoch_ms) OVER (ORDER BY epoch_ms, seq) <= {gap_ms}
                         THEN 0 ELSE 1 END AS starts FROM kept),
numbered AS (SELECT *, SUM(starts) OVER (ORDER BY epoch_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND CURRENT ROW) AS sid FROM marked)
SELECT make_timestamptz(MIN(epoch_ms) * 1000) AS session_start,
       make_timestamptz((MAX(epoch_ms) + {gap_ms}) * 1000) AS session_end,
       CAST(SUM(value) AS BIGINT) AS total, COUNT(*) AS n_rows
FROM numbered GROUP BY sid
"""


SESSION_EVENT_SUM_SQL = _session_sql(1000, "epoch_ms + 1000 > mb")
WATERMARK_BOUNDED_SQL = _session_sql(10_000, "NOT (epoch_ms + 10000 - 1 <= mb - 3500)")

READING_WINDOWS_SQL = f"""
SELECT 'tumbling' AS report, * FROM ({TUMBLING_EVENT_SUM_SQL})
UNION ALL SELECT 'sliding', * FROM ({SLIDING_EVENT_SUM_SQL})
UNION ALL SELECT 'session', * FROM ({SESSION_EVENT_SUM_SQL})
"""

DELTA_EVICTOR_SQL = """
WITH r AS (SELECT *, epoch_ms // 5000 * 5000 AS ws FROM number_feed WHERE value IS NOT NULL),
l AS (SELECT ws, arg_max(value, seq) AS last FROM r GROUP BY ws)
SELECT make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS total, COUNT(*) AS n_rows
FROM r JOIN l USING (ws) WHERE abs(value - last) < 50 GROUP BY ws
"""

TIME_EVICTOR_SQL = """
WITH r AS (SELECT *, epoch_ms // 5000 * 5000 AS ws FROM number_feed),
l AS (SELECT ws, MAX(epoch_ms) AS latest FROM r GROUP BY ws)
SELECT make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       CAST(SUM(value) AS BIGINT) AS total, COUNT(*) AS n_rows
FROM r JOIN l USING (ws) WHERE epoch_ms >= latest - 2000 GROUP BY ws
"""

_GROUPS = """(SELECT key, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 10 + 1 AS batch,
        seq, value FROM number_feed WHERE value IS NOT NULL)"""

COUNT_BATCH_SUM_SQL = f"""
SELECT key, CAST(batch AS BIGINT) AS batch, CAST(SUM(value) AS BIGINT) AS sum, MAX(seq) AS last_seq
FROM {_GROUPS} GROUP BY key, batch HAVING COUNT(*) = 10
"""

COUNT_BATCH_LIST_SQL = f"""
SELECT key, CAST(batch AS BIGINT) AS batch, CAST(SUM(value) AS BIGINT) AS sum,
       string_agg(' ' || CAST(value AS VARCHAR), '' ORDER BY seq) AS value_list
FROM {_GROUPS} GROUP BY key, batch HAVING COUNT(*) = 10
"""

COUNT_BATCH_REDUCE_SQL = f"""
SELECT key, CAST(batch AS BIGINT) AS batch, CAST(SUM(value) AS BIGINT) AS reduced
FROM {_GROUPS} GROUP BY key, batch HAVING COUNT(*) = 10
"""

STATE_SNAPSHOT_SQL = f"""
SELECT key, CAST(SUM(value) AS BIGINT) AS tail_sum, COUNT(*) AS tail_rows
FROM {_GROUPS} GROUP BY key, batch HAVING COUNT(*) < 10
"""

ROUTE_SPLIT_SQL = """
SELECT seq, 'main' AS route, value FROM number_feed
UNION ALL SELECT seq, 'even', value FROM number_feed WHERE value % 2 = 0
UNION ALL SELECT seq, 'odd', value FROM number_feed WHERE value % 2 <> 0
"""

ITERATE_UNTIL_SQL = """
SELECT seq, value AS seed,
       CASE WHEN value <= 10 THEN 10 ELSE value + 100 END AS final_value,
       CAST(CASE WHEN value <= 10 THEN 10 - value ELSE 100 END AS INTEGER) AS n_steps,
       value <= 10 AS converged
FROM number_feed WHERE value IS NOT NULL
"""
