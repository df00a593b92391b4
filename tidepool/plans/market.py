"""Market application: typed ticks, one-minute bars and large-move alerts.

Input ``price_ticks`` holds raw trades (``seq`` arrival order, ``symbol``,
``trade_date`` as ``dd/MM/yyyy``, ``trade_time`` as ``HH:mm:ss``, ``price``,
``volume``). Valid ticks get an event time ``ts`` read as UTC. A tick is late,
and left out, when its window's end is at or before the highest ``ts`` among
valid ticks that arrived earlier (any symbol).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import two_decimals
from tidepool.functions.time import day_first_text, floor_ts, parse_day_first
from tidepool.operators.windows import high_water, not_late
from tidepool.session import work_dir
from tidepool.sources.tables import read_table

TICKS = "price_ticks"


def split_ticks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed ticks, raw invalid ticks)."""
    stamped = raw.withColumn("__ts", parse_day_first(F.col("trade_date"), F.col("trade_time")))
    ok = F.col("__ts").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    good = stamped.where(ok).select("seq", "symbol", F.col("__ts").alias("ts"), "price", "volume")
    bad = stamped.where(~ok).select(*raw.columns)
    return good, bad


def valid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_ticks(read_table(spark, tables_dir, TICKS))[0]


def typed_ingest(spark: SparkSession, tables_dir: str, rejects_out: str | None = None) -> DataFrame:
    """Typed ticks with an event timestamp; invalid ticks are written raw to ``rejects_out``."""
    good, bad = split_ticks(read_table(spark, tables_dir, TICKS))
    bad.write.mode("overwrite").parquet(rejects_out or work_dir(spark, "tick_rejects"))
    return good


def _pct(cur: Column, prev: Column) -> Column:
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
        (cur - prev).cast("double") / prev * 100.0)


def on_time(ticks: DataFrame, size_s: float, bounds_from: DataFrame | None = None) -> DataFrame:
    """Ticks that are not late for their ``size_s`` window, with ``window_start``."""
    return in_window(high_water(ticks, "seq", F.unix_millis(F.col("ts")), bounds_from=bounds_from), size_s)


def in_window(marked: DataFrame, size_s: float) -> DataFrame:
    """On-time rows of ticks that carry the highest earlier event time as ``max_before``."""
    ws = floor_ts(F.col("ts"), size_s)
    end_ms = F.unix_millis(ws) + int(size_s * 1000)
    return marked.where(not_late(end_ms, F.col("max_before"))).drop("max_before").withColumn("window_start", ws)


#: Columns of :func:`window_parts`.
PARTS = ("symbol string, window_start timestamp, first struct<seq: bigint, ts: timestamp>, "
         "last struct<seq: bigint, ts: timestamp>, max_price double, min_price double, max_volume int, "
         "min_volume int, top struct<price: double, before: bigint, ts: timestamp>")


def window_parts(kept: DataFrame) -> DataFrame:
    """Extremes per symbol and window, in a form that :func:`merged` can combine."""
    stamp = F.struct("seq", "ts")
    return kept.groupBy("symbol", "window_start").agg(
        F.min(stamp).alias("first"), F.max(stamp).alias("last"),
        F.max("price").alias("max_price"), F.min("price").alias("min_price"),
        F.max("volume").alias("max_volume"), F.min("volume").alias("min_volume"),
        F.max(F.struct("price", (-F.col("seq")).alias("before"), "ts")).alias("top"))


def merged(parts: DataFrame) -> DataFrame:
    """One row per symbol and window from the parts of several batches."""
    return parts.groupBy("symbol", "window_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[(F.max if c.startswith("max") else F.min)(c).alias(c)
          for c in ("max_price", "min_price", "max_volume", "min_volume")], F.max("top").alias("top"))


def bars_of(parts: DataFrame, size_s: float = 60.0) -> DataFrame:
    """Per symbol and window: first/last stamps, extremes and change of each maximum.

    The change compares with the symbol's previous window that holds kept
    ticks. The ordered step runs over the windows, not over ticks.
    """
    w = Window.partitionBy("symbol").orderBy("window_start")
    return parts.select(
        "symbol", "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {int(size_s)} SECONDS")).alias("window_end"),
        F.col("first.ts").alias("first_ts"), F.col("last.ts").alias("last_ts"),
        "max_price", "min_price", "max_volume", "min_volume",
        _pct(F.col("max_price"), F.lag("max_price").over(w)).alias("price_change_pct"),
        _pct(F.col("max_volume"), F.lag("max_volume").over(w)).alias("volume_change_pct"))


def moves_of(parts: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Windows whose highest price moved more than ``threshold_pct`` from the previous window's."""
    w = Window.partitionBy("symbol").orderBy("window_start")
    withprev = parts.withColumn("prev_max", F.lag("max_price").over(w))
    change = (F.col("max_price") - F.col("prev_max")) / F.col("prev_max") * 100.0
    return withprev.where(F.col("prev_max").isNotNull() & (F.col("prev_max") != 0) &
                          (F.abs(change) > threshold_pct)).select(
        "symbol", "window_start", "prev_max", "max_price", change.alias("change_pct"),
        F.when(F.col("max_price") != 0, F.col("top.ts")).alias("max_at"))


def _parts(spark: SparkSession, tables_dir: str, size_s: float) -> DataFrame:
    # The raw feed's seq bounds come from file footers, without parsing any tick.
    return window_parts(on_time(valid_ticks(spark, tables_dir), size_s, read_table(spark, tables_dir, TICKS)))


def price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars per symbol over valid, on-time ticks."""
    return bars_of(_parts(spark, tables_dir, 60.0))


def large_move_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute windows whose highest price moved more than 5% from the previous window's."""
    return moves_of(_parts(spark, tables_dir, 300.0))


def bar_line(bars: DataFrame) -> Column:
    """A bar of ``bars`` as a line of the price report."""
    c = bars.__getitem__
    return F.concat(day_first_text(c("first_ts")), F.lit(" - "), F.concat_ws(
        ", ", day_first_text(c("last_ts")), c("max_price").cast("string"), c("min_price").cast("string"),
        two_decimals(c("price_change_pct")), c("max_volume").cast("string"), c("min_volume").cast("string"),
        two_decimals(c("volume_change_pct"))))


def move_line(moves: DataFrame) -> Column:
    """A large move of ``moves`` as an alert line, whose stamp is empty if there is none."""
    c = moves.__getitem__
    return F.concat(F.lit("Large Change Detected of "), two_decimals(c("change_pct")), F.lit("% ("), c("prev_max").cast("string"),
                    F.lit(" - "), c("max_price").cast("string"), F.lit(") at  "), F.coalesce(day_first_text(c("max_at")), F.lit("")))


def market_report_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The one-minute price report and the large-move alerts as text for people to read.

    Writes UTF-8 lines in order of time to the new folders ``bars`` and ``alerts`` under ``out``, with a
    folder for each symbol. Returns them as read back: ``report``, ``symbol`` and ``line``.
    """
    out = out or work_dir(spark, "market_report")
    bars, moves = price_bars(spark, tables_dir), large_move_alerts(spark, tables_dir)
    written = []
    for name, rows, line in (("bars", bars, bar_line(bars)), ("alerts", moves, move_line(moves))):
        path = os.path.join(out, name)
        lines = rows.select("symbol", "window_start", line.alias("value")).repartition("symbol")
        lines.sortWithinPartitions("symbol", "window_start").drop("window_start").write.partitionBy("symbol").text(path)
        # A report without lines has no folder of any symbol.
        schema, empty = "value string, symbol string", "symbol" not in spark.read.text(path).columns
        read = spark.createDataFrame([], schema) if empty else spark.read.schema(schema).text(path)
        # A symbol without characters has the folder of missing values.
        written.append(read.select(
            F.lit(name).alias("report"), F.coalesce("symbol", F.lit("")).alias("symbol"), F.col("value").alias("line")))
    return written[0].unionByName(written[1])


def market_bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars that late ticks would change, with the new and the published extremes.

    Both versions of a bar come from one aggregate over all valid ticks.
    """
    ticks = high_water(valid_ticks(spark, tables_dir), "seq", F.unix_millis("ts"),
                       bounds_from=read_table(spark, tables_dir, TICKS)).withColumn("window_start", floor_ts(F.col("ts"), 60))
    known = not_late(F.unix_millis("window_start") + 60_000, F.col("max_before"))
    values = {f"{name}_{column}": (pick, column) for column in ("price", "volume")
              for name, pick in (("max", F.max), ("min", F.min))}
    bars = ticks.groupBy("symbol", "window_start").agg(
        F.count_if(~known).alias("late_ticks"), *[pick(column).alias(name) for name, (pick, column) in values.items()],
        *[pick(F.when(known, F.col(column))).alias(f"old_{name}") for name, (pick, column) in values.items()])
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in values])
    return bars.where(~same)


# Reference SQL (DuckDB dialect) stating what each job returns.

_VALID = """(SELECT seq, symbol,
        make_timestamptz(CAST(substr(trade_date, 7, 4) AS INT), CAST(substr(trade_date, 4, 2) AS INT),
                         CAST(substr(trade_date, 1, 2) AS INT), CAST(substr(trade_time, 1, 2) AS INT),
                         CAST(substr(trade_time, 4, 2) AS INT), CAST(substr(trade_time, 7, 2) AS INT),
                         'UTC') AS ts, price, volume
 FROM price_ticks
 WHERE regexp_full_match(trade_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
   AND regexp_full_match(trade_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
   AND try_strptime(trade_date, '%d/%m/%Y') IS NOT NULL
   AND price IS NOT NULL AND volume IS NOT NULL)"""

TYPED_INGEST_SQL = f"SELECT * FROM {_VALID}"


def _kept_sql(size_us: int) -> str:
    return f"""(SELECT *, make_timestamptz(epoch_us(ts) // {size_us} * {size_us}) AS ws
 FROM (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
       FROM {_VALID})
 WHERE mb IS NULL OR epoch_us(ts) // {size_us} * {size_us} + {size_us} > epoch_us(mb))"""


PRICE_BARS_SQL = f"""
WITH g AS (
  SELECT symbol, ws, arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts,
         MAX(price) AS max_price, MIN(price) AS min_price, MAX(volume) AS max_volume,
         MIN(volume) AS min_volume
  FROM {_kept_sql(60_000_000)} GROUP BY symbol, ws),
p AS (SELECT *, lag(max_price) OVER (PARTITION BY symbol ORDER BY ws) AS pp,
             lag(max_volume) OVER (PARTITION BY symbol ORDER BY ws) AS pv FROM g)
SELECT symbol, ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, first_ts, last_ts,
       max_price, min_price, max_volume, min_volume,
       CASE WHEN pp IS NULL OR pp = 0 THEN 0.0 ELSE (max_price - pp) / pp * 100.0 END AS price_change_pct,
       CASE WHEN pv IS NULL OR pv = 0 THEN 0.0 ELSE (max_volume - pv) / pv * 100.0 END AS volume_change_pct
FROM p
"""

LARGE_MOVE_ALERTS_SQL = f"""
WITH k AS {_kept_sql(300_000_000)},
g AS (SELECT symbol, ws, MAX(price) AS max_price FROM k GROUP BY symbol, ws),
a AS (SELECT g.symbol, g.ws, g.max_price, MIN(k.seq) AS first_seq FROM g
      JOIN k ON k.symbol = g.symbol AND k.ws = g.ws AND k.price = g.max_price
      GROUP BY g.symbol, g.ws, g.max_price),
m AS (SELECT a.*, k.ts AS at_ts FROM a JOIN k ON k.seq = a.first_seq),
p AS (SELECT *, lag(max_price) OVER (PARTITION BY symbol ORDER BY ws) AS prev_max FROM m)
SELECT symbol, ws AS window_start, prev_max, max_price,
       (max_price - prev_max) / prev_max * 100.0 AS change_pct,
       CASE WHEN max_price <> 0 THEN at_ts END AS max_at
FROM p WHERE prev_max IS NOT NULL AND prev_max <> 0
  AND abs((max_price - prev_max) / prev_max * 100.0) > 5
"""

_SIDES = ["max_price", "min_price", "max_volume", "min_volume"]
MARKET_BAR_CORRECTIONS_SQL = f"""
WITH t AS (SELECT *, make_timestamptz(epoch_us(ts) // 60000000 * 60000000) AS window_start,
                  MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM {_VALID}),
k AS (SELECT *, mb IS NULL OR window_start + INTERVAL 60 SECOND > mb AS known FROM t),
b AS (SELECT symbol, window_start, COUNT(*) FILTER (NOT known) AS late_ticks,
             {", ".join(f"{c[:3]}({c[4:]}) AS {c}" for c in _SIDES)},
             {", ".join(f"{c[:3]}({c[4:]}) FILTER (known) AS old_{c}" for c in _SIDES)}
      FROM k GROUP BY symbol, window_start)
SELECT * FROM b WHERE {" OR ".join(f"{c} IS DISTINCT FROM old_{c}" for c in _SIDES)}
"""


def _two_decimals_sql(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN '-' ELSE '' END || CAST(CAST(CAST(abs({x}) AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR)"


# Prices from 0.001 up to 10 million, and 0.
MARKET_REPORT_LINES_SQL = f"""
SELECT 'bars' AS report, symbol, strftime(first_ts AT TIME ZONE 'UTC', '%d/%m/%Y:%H:%M:%S') || ' - '
       || concat_ws(', ', strftime(last_ts AT TIME ZONE 'UTC', '%d/%m/%Y:%H:%M:%S'), CAST(max_price AS VARCHAR), CAST(min_price AS VARCHAR),
                    {_two_decimals_sql("price_change_pct")}, max_volume, min_volume, {_two_decimals_sql("volume_change_pct")}) AS line
FROM ({PRICE_BARS_SQL})
UNION ALL
SELECT 'alerts', symbol, 'Large Change Detected of ' || {_two_decimals_sql("change_pct")} || '% (' || CAST(prev_max AS VARCHAR) || ' - '
       || CAST(max_price AS VARCHAR) || ') at  ' || COALESCE(strftime(max_at AT TIME ZONE 'UTC', '%d/%m/%Y:%H:%M:%S'), '')
FROM ({LARGE_MOVE_ALERTS_SQL})
"""
