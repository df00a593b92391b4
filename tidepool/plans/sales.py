"""Sales application: monthly profit reports, running figures and count or time windows.

Input is ``sales_feed``: one row per sale with arrival position ``seq``,
``sale_date``, ``month``, ``category``, ``product``, ``profit`` and
``arrival_ts``. Running figures and count windows follow ``seq`` within each
month (exact text). Rows with a null month or profit take no part in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import floor_ts
from tidepool.operators.ordered import Scan, row_number, running
from tidepool.operators.windows import sessionize, sliding_starts_ts
from tidepool.session import work_dir
from tidepool.sinks.text import write_delimited
from tidepool.sources.tables import read_table, table_path

SALES = "sales_feed"
DEFAULT_CATEGORY = "Category5"
_LONG_MAX = 9223372036854775807


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALES)


def kept_sales(df: DataFrame) -> DataFrame:
    """Sales that take part in per-month figures: month and profit present."""
    return df.where(F.col("month").isNotNull() & F.col("profit").isNotNull())


def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the date, keep the labels and profit, and add a constant ``one``."""
    return sales(spark, tables_dir).select(
        "seq", "month", "category", "product", "profit", F.lit(1).cast("int").alias("one"))


def category_profit(spark: SparkSession, tables_dir: str,
                    category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Monthly profit of one category, ascending by total, from column expressions."""
    return (sales(spark, tables_dir)
            .where(F.col("category") == category)
            .groupBy("month")
            .agg(F.sum("profit").cast("bigint").alias("sum"))
            .orderBy(F.col("sum").asc()))


#: Spark SQL text of the monthly category profit over a declared table.
CATEGORY_PROFIT_STATEMENT = """
SELECT month, CAST(SUM(profit) AS BIGINT) AS sum1
FROM {table}
WHERE category = :category
GROUP BY month
ORDER BY sum1
"""


def declare_sales_table(spark: SparkSession, path: str, name: str = "sales_records",
                        fmt: str = "parquet") -> str:
    """Declare a temporary table ``name`` over the sales files at ``path``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING {fmt} OPTIONS (path '{path}')")
    return name


def category_profit_sql(spark: SparkSession, tables_dir: str,
                        category: str = DEFAULT_CATEGORY, out: str | None = None) -> DataFrame:
    """Monthly profit of one category as SQL text over a declared table.

    The result is also written as ``month,sum1`` lines in ascending order of
    ``sum1`` (part files in name order hold the lines in order).
    """
    name = declare_sales_table(spark, table_path(tables_dir, SALES))
    result = spark.sql(CATEGORY_PROFIT_STATEMENT.format(table=name), args={"category": category})
    write_delimited(result, out or work_dir(spark, "category_profit_lines"), sep=",")
    return result


def sort_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank (category, month) profit totals ascending; nulls last, ties by category then month."""
    totals = (sales(spark, tables_dir).groupBy("category", "month")
              .agg(F.sum("profit").cast("bigint").alias("total")))
    keyed = totals.select(
        "category", "month", "total",
        F.coalesce(F.col("total"), F.lit(_LONG_MAX)).alias("__k_total"),
        F.col("total").isNull().cast("int").alias("__k_total_null"),
        F.col("category").isNull().cast("int").alias("__k_cat_null"),
        F.col("month").isNull().cast("int").alias("__k_month_null"))
    ranked = row_number(keyed, ["__k_total", "__k_total_null", "__k_cat_null", "category",
                                "__k_month_null", "month"], name="position", ranges="count")
    return ranked.select(F.col("position").cast("int"), "category", "month", "total")


def _labels():
    return F.struct("sale_date", "category", "product")


def _running_with_labels(spark, tables_dir, scan: Scan, out_name: str) -> DataFrame:
    kept = kept_sales(sales(spark, tables_dir))
    r = running(kept, "seq", [scan, Scan("__first", "first", _labels())], partition_by=["month"])
    return r.select("seq", "month", F.col("__first.sale_date").alias("sale_date"),
                    F.col("__first.category").alias("category"),
                    F.col("__first.product").alias("product"), F.col(scan.name).alias(out_name))


def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit so far per month after each sale, with the month's first sale's labels."""
    return _running_with_labels(
        spark, tables_dir, Scan("__v", "sum", F.col("profit").cast("bigint")), "profit_sum")


def running_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest profit so far per month, with the month's first sale's labels."""
    return _running_with_labels(spark, tables_dir, Scan("__v", "min", F.col("profit")), "profit_min")


def running_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest profit so far per month, with the month's first sale's labels."""
    return _running_with_labels(spark, tables_dir, Scan("__v", "max", F.col("profit")), "profit_max")


def _record(neg_seq: bool):
    tie = (-F.col("seq")) if neg_seq else F.col("seq")
    return F.struct(F.col("profit").alias("profit"), tie.alias("tie"), F.col("seq").alias("seq"),
                    "sale_date", "category", "product")


def running_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each sale, the month's sale with the lowest profit so far (earliest wins ties)."""
    kept = kept_sales(sales(spark, tables_dir))
    r = running(kept, "seq", [Scan("__m", "min", _record(False))], partition_by=["month"])
    return r.select("seq", "month", F.col("__m.seq").alias("min_seq"), "__m.sale_date",
                    "__m.category", "__m.product", "__m.profit")


def running_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each sale, the month's sale with the highest profit so far (earliest wins ties)."""
    kept = kept_sales(sales(spark, tables_dir))
    r = running(kept, "seq", [Scan("__m", "max", _record(True))], partition_by=["month"])
    return r.select("seq", "month", F.col("__m.seq").alias("max_seq"), "__m.sale_date",
                    "__m.category", "__m.product", "__m.profit")


def running_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average profit per month so far, after each sale."""
    kept = kept_sales(sales(spark, tables_dir))
    r = running(kept, "seq", [Scan("__s", "sum", F.col("profit").cast("bigint")),
                              Scan("__n", "count", F.lit(1))], partition_by=["month"])
    return r.select("seq", "month", (F.col("__s") / F.col("__n")).cast("double").alias("avg_profit"))


def running_stats(df: DataFrame) -> DataFrame:
    """Running sum, min, max and the seq holding each extreme, per month, over kept sales."""
    r = running(kept_sales(df), "seq", [
        Scan("running_sum", "sum", F.col("profit").cast("bigint")),
        Scan("__min", "min", F.struct(F.col("profit").alias("p"), F.col("seq").alias("s"))),
        Scan("__max", "max", F.struct(F.col("profit").alias("p"), (-F.col("seq")).alias("t"),
                                      F.col("seq").alias("s"))),
    ], partition_by=["month"])
    return r.select("seq", "month", "running_sum", F.col("__min.p").alias("running_min"),
                    F.col("__max.p").alias("running_max"), F.col("__min.s").alias("min_seq"),
                    F.col("__max.s").alias("max_seq"))


def sales_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the streaming sales statistics job."""
    return running_stats(sales(spark, tables_dir))


def count_trigger_totals(spark: SparkSession, tables_dir: str, every: int = 5) -> DataFrame:
    """At every ``every``-th sale of a month, the month's cumulative totals; nothing is cleared."""
    kept = kept_sales(sales(spark, tables_dir))
    r = running(kept, "seq", [Scan("n", "count", F.lit(1)),
                              Scan("profit_sum", "sum", F.col("profit").cast("bigint")),
                              Scan("__first", "first", F.struct("category", "product"))],
                partition_by=["month"])
    return (r.where(F.col("n") % every == 0)
            .select("month", F.col("n").cast("bigint"), "seq", "__first.category",
                    "__first.product", "profit_sum"))


def _numbered(spark, tables_dir) -> DataFrame:
    return row_number(kept_sales(sales(spark, tables_dir)), "seq", "n", partition_by=["month"])


def purging_count_window(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Totals of each full group of ``size`` consecutive sales per month; a short tail gives nothing."""
    rows = _numbered(spark, tables_dir).withColumn(
        "batch", F.floor((F.col("n") - 1) / size).cast("bigint") + 1)
    groups = rows.groupBy("month", "batch").agg(
        F.count("*").alias("__rows"), F.max("seq").alias("last_seq"),
        F.min_by(F.struct("category", "product"), F.col("seq")).alias("__first"),
        F.sum(F.col("profit").cast("bigint")).alias("profit_sum"))
    return (groups.where(F.col("__rows") == size)
            .select("month", "batch", "last_seq", "__first.category", "__first.product", "profit_sum"))


def count_evictor(spark: SparkSession, tables_dir: str, every: int = 5, keep: int = 4) -> DataFrame:
    """At every ``every``-th sale of a month, totals over only the latest ``keep`` sales.

    The rows kept at firing ``g`` are the last ``keep`` of each group of
    ``every``, so one grouped aggregate gives every firing; a group that holds
    all ``keep`` rows is one whose ``every``-th row exists.
    """
    if keep > every:
        raise ValueError("keep must not exceed every")
    rows = _numbered(spark, tables_dir).withColumn(
        "__g", F.floor((F.col("n") - 1) / every).cast("bigint"))
    tail = rows.where((F.col("n") - 1) % every >= every - keep)
    groups = tail.groupBy("month", "__g").agg(
        F.count("*").alias("__rows"), F.max("seq").alias("seq"),
        F.min_by(F.struct("category", "product"), F.col("n")).alias("__first"),
        F.sum(F.col("profit").cast("bigint")).alias("profit_sum"))
    return (groups.where(F.col("__rows") == keep)
            .select("month", ((F.col("__g") + 1) * every).cast("bigint").alias("n"), "seq",
                    "__first.category", "__first.product", "profit_sum"))


def _window_totals(df: DataFrame, start: str, end) -> DataFrame:
    return (df.groupBy("month", start).agg(
        F.min_by(F.struct("category", "product"), F.col("seq")).alias("__first"),
        F.sum(F.col("profit").cast("bigint")).alias("profit_sum"),
        F.count("*").alias("n_rows"), *end))


def tumbling_arrival_totals(spark: SparkSession, tables_dir: str, size_s: float = 2.0) -> DataFrame:
    """Per month and epoch-aligned ``size_s`` window of arrival time: first labels, profit, count."""
    kept = kept_sales(sales(spark, tables_dir)).withColumn(
        "window_start", floor_ts(F.col("arrival_ts"), size_s))
    g = _window_totals(kept, "window_start", [])
    return g.select("month", "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {int(size_s * 1e6)} MICROSECONDS"))
                    .alias("window_end"),
                    "__first.category", "__first.product", "profit_sum", "n_rows")


def sliding_arrival_totals(spark: SparkSession, tables_dir: str, size_s: float = 2.0,
                           slide_s: float = 1.0) -> DataFrame:
    """As the tumbling totals over ``size_s`` windows starting every ``slide_s``."""
    kept = kept_sales(sales(spark, tables_dir)).withColumn(
        "window_start", F.explode(sliding_starts_ts(F.col("arrival_ts"), size_s, slide_s)))
    g = _window_totals(kept, "window_start", [])
    return g.select("month", "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {int(size_s * 1e6)} MICROSECONDS"))
                    .alias("window_end"),
                    "__first.category", "__first.product", "profit_sum", "n_rows")


def session_arrival_totals(spark: SparkSession, tables_dir: str, gap_s: float = 1.0) -> DataFrame:
    """Per month and burst of arrivals (gaps above ``gap_s`` split bursts): first labels, profit, count."""
    kept = kept_sales(sales(spark, tables_dir))
    sess = sessionize(kept, "arrival_ts", gap_s, partition_by=["month"], tiebreak="seq")
    g = _window_totals(sess, "session_start", [F.max("arrival_ts").alias("__last")])
    return g.select("month", "session_start",
                    (F.col("__last") + F.expr(f"INTERVAL {int(gap_s * 1e6)} MICROSECONDS"))
                    .alias("session_end"),
                    "__first.category", "__first.product", "profit_sum", "n_rows")



# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns; the tests compare the jobs with them.

PROJECT_SQL = "SELECT seq, month, category, product, profit, 1 AS one FROM sales_feed"

CATEGORY_PROFIT_SQL = """
SELECT month, CAST(SUM(profit) AS BIGINT) AS sum FROM sales_feed
WHERE category = 'Category5' GROUP BY month ORDER BY sum
"""

CATEGORY_PROFIT_SQL1_SQL = """
SELECT month, CAST(SUM(profit) AS BIGINT) AS sum1 FROM sales_feed
WHERE category = 'Category5' GROUP BY month ORDER BY sum1
"""

SORT_BY_TOTAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total ASC NULLS LAST, category ASC NULLS LAST,
                               month ASC NULLS LAST) AS INTEGER) AS position,
       category, month, total
FROM (SELECT category, month, CAST(SUM(profit) AS BIGINT) AS total
      FROM sales_feed GROUP BY category, month)
"""

_KEPT = "(SELECT * FROM sales_feed WHERE month IS NOT NULL AND profit IS NOT NULL)"
_RUN = "(PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_FIRST_LABELS = """arg_min(sale_date, seq) OVER (PARTITION BY month) AS sale_date,
       arg_min(category, seq) OVER (PARTITION BY month) AS category,
       arg_min(product, seq) OVER (PARTITION BY month) AS product"""

RUNNING_SUM_SQL = f"""
SELECT seq, month, {_FIRST_LABELS},
       CAST(SUM(profit) OVER {_RUN} AS BIGINT) AS profit_sum
FROM {_KEPT}
"""

RUNNING_MIN_SQL = f"""
SELECT seq, month, {_FIRST_LABELS}, MIN(profit) OVER {_RUN} AS profit_min FROM {_KEPT}
"""

RUNNING_MAX_SQL = f"""
SELECT seq, month, {_FIRST_LABELS}, MAX(profit) OVER {_RUN} AS profit_max FROM {_KEPT}
"""

RUNNING_MIN_BY_SQL = f"""
SELECT seq, month, m.s AS min_seq, m.d AS sale_date, m.c AS category, m.pr AS product,
       m.p AS profit
FROM (SELECT seq, month,
             MIN({{'p': profit, 's': seq, 'd': sale_date, 'c': category, 'pr': product}})
               OVER {_RUN} AS m
      FROM {_KEPT})
"""

RUNNING_MAX_BY_SQL = f"""
SELECT seq, month, m.s AS max_seq, m.d AS sale_date, m.c AS category, m.pr AS product,
       m.p AS profit
FROM (SELECT seq, month,
             MAX({{'p': profit, 't': -seq, 's': seq, 'd': sale_date, 'c': category,
                  'pr': product}}) OVER {_RUN} AS m
      FROM {_KEPT})
"""

RUNNING_AVG_SQL = f"""
SELECT seq, month, CAST(SUM(profit) OVER {_RUN} AS DOUBLE) / COUNT(*) OVER {_RUN} AS avg_profit
FROM {_KEPT}
"""

SALES_RUNNING_STATS_SQL = f"""
SELECT seq, month, CAST(SUM(profit) OVER {_RUN} AS BIGINT) AS running_sum,
       MIN(profit) OVER {_RUN} AS running_min, MAX(profit) OVER {_RUN} AS running_max,
       (MIN({{'p': profit, 's': seq}}) OVER {_RUN}).s AS min_seq,
       (MAX({{'p': profit, 't': -seq, 's': seq}}) OVER {_RUN}).s AS max_seq
FROM {_KEPT}
"""

_NUMBERED = f"""(SELECT *, row_number() OVER (PARTITION BY month ORDER BY seq) AS n,
        CAST(SUM(profit) OVER {_RUN} AS BIGINT) AS run_sum,
        arg_min(category, seq) OVER (PARTITION BY month) AS first_category,
        arg_min(product, seq) OVER (PARTITION BY month) AS first_product
 FROM {_KEPT})"""

COUNT_TRIGGER_TOTALS_SQL = f"""
SELECT month, CAST(n AS BIGINT) AS n, seq, first_category AS category, first_product AS product,
       run_sum AS profit_sum
FROM {_NUMBERED} WHERE n % 5 = 0
"""

PURGING_COUNT_WINDOW_SQL = f"""
SELECT month, CAST((n - 1) // 5 + 1 AS BIGINT) AS batch, MAX(seq) AS last_seq,
       arg_min(category, seq) AS category, arg_min(product, seq) AS product,
       CAST(SUM(profit) AS BIGINT) AS profit_sum
FROM {_NUMBERED} GROUP BY month, (n - 1) // 5 HAVING COUNT(*) = 5
"""

COUNT_EVICTOR_SQL = f"""
SELECT a.month, CAST(a.n AS BIGINT) AS n, a.seq, b.category, b.product,
       CAST(SUM(c.profit) AS BIGINT) AS profit_sum
FROM {_NUMBERED} a
JOIN {_NUMBERED} b ON b.month = a.month AND b.n = a.n - 3
JOIN {_NUMBERED} c ON c.month = a.month AND c.n BETWEEN a.n - 3 AND a.n
WHERE a.n % 5 = 0
GROUP BY a.month, a.n, a.seq, b.category, b.product
"""

_ARRIVAL_TOTALS = """month, arg_min(category, seq) AS category, arg_min(product, seq) AS product,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS n_rows"""

TUMBLING_ARRIVAL_TOTALS_SQL = f"""
SELECT month, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 2000000) AS window_end,
       {_ARRIVAL_TOTALS.split(', ', 1)[1]}
FROM (SELECT *, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 2000000 AS ws FROM {_KEPT})
GROUP BY month, ws
"""

SLIDING_ARRIVAL_TOTALS_SQL = f"""
SELECT month, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 2000000) AS window_end,
       {_ARRIVAL_TOTALS.split(', ', 1)[1]}
FROM (SELECT k.*, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 1000000 - o.d AS ws
      FROM {_KEPT} k CROSS JOIN (VALUES (0), (1000000)) o(d))
GROUP BY month, ws
"""

SESSION_ARRIVAL_TOTALS_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) <= 1000000
                 THEN 0 ELSE 1 END AS starts
  FROM {_KEPT} WINDOW w AS (PARTITION BY month ORDER BY arrival_ts, seq)),
numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY month ORDER BY arrival_ts, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT month, MIN(arrival_ts) AS session_start,
       MAX(arrival_ts) + INTERVAL 1 SECOND AS session_end,
       {_ARRIVAL_TOTALS.split(', ', 1)[1]}
FROM numbered GROUP BY month, sid
"""

SALES_WINDOWS_SQL = f"""
SELECT 'tumbling' AS report, * FROM ({TUMBLING_ARRIVAL_TOTALS_SQL})
UNION ALL SELECT 'sliding', * FROM ({SLIDING_ARRIVAL_TOTALS_SQL})
UNION ALL SELECT 'session', * FROM ({SESSION_ARRIVAL_TOTALS_SQL})
"""
