"""Card-fraud application: four alert rules over the transaction feed.

Inputs: ``card_txns`` (the feed; ``seq`` is arrival order, ``arrival_ts`` the
arrival stamp), ``alarmed_customers`` and ``lost_cards`` (watch lists). Ids
match exactly. Rules:

* ``alarmed_customer``: the customer is on the watch list;
* ``lost_card``: the card was reported lost or stolen;
* ``velocity``: more than ten transactions by one customer in a 10-second
  arrival window;
* ``city_change``: the customer changed city at least twice within a
  10-second arrival window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import floor_ts
from tidepool.operators.joins import listed_before, on_list
from tidepool.sources.tables import read_table

TXNS, ALARMED, LOST = "card_txns", "alarmed_customers", "lost_cards"
ALERT_COLUMNS = ["rule", "seq", "customer_id", "txn_id", "n"]


def watchlist_hits(txns: DataFrame, alarmed: DataFrame) -> DataFrame:
    return on_list(txns, alarmed.select("customer_id"), "customer_id")


def lost_card_hits(txns: DataFrame, lost: DataFrame) -> DataFrame:
    return on_list(txns, lost.select("card_no"), "card_no")


def velocity(txns: DataFrame, window_s: float = 10.0, more_than: int = 10) -> DataFrame:
    """One alert per customer and arrival window with more than ``more_than`` transactions.

    A grouped aggregate: partial counts are combined before the shuffle, so a
    customer holding a large share of the feed costs no more than any other.
    """
    g = (txns.withColumn("window_start", floor_ts(F.col("arrival_ts"), window_s))
         .groupBy("customer_id", "window_start")
         .agg(F.count("*").alias("n"),
              F.min_by(F.struct("seq", "txn_id"), F.col("seq")).alias("__first")))
    return g.where(F.col("n") > more_than).select(
        "customer_id", "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {int(window_s * 1e6)} MICROSECONDS")).alias("window_end"),
        "n", F.col("__first.seq").alias("first_seq"), F.col("__first.txn_id").alias("first_txn_id"))


def city_changes(txns: DataFrame, window_s: float = 10.0, at_least: int = 2) -> DataFrame:
    """Transactions at or after a customer's ``at_least``-th city change within an arrival window.

    City is Unicode lower-cased with spaces kept, null read as ``""``. A row
    changes city when the previous row's city is not empty and differs.
    Reaching ``at_least`` changes takes more than ``at_least`` rows, so rows
    are first counted per (customer, window) with a map-side-combined
    aggregate, and only rows of groups that are busy enough are shuffled for
    the ordered walk. Groups are one customer's rows in one short window, so
    the walk stays small even for the busiest customer.
    """
    windowed = txns.withColumn("window_start", floor_ts(F.col("arrival_ts"), window_s))
    busy = (windowed.groupBy("customer_id", "window_start").agg(F.count("*").alias("__rows"))
            .where(F.col("__rows") > at_least)
            .select(F.col("customer_id").alias("__c"), F.col("window_start").alias("__w")))
    candidates = windowed.join(
        busy, F.col("customer_id").eqNullSafe(F.col("__c")) & F.col("window_start").eqNullSafe(F.col("__w")),
        "left_semi")
    w = Window.partitionBy("customer_id", "window_start").orderBy("seq")
    marked = (candidates.withColumn("__city", F.lower(F.coalesce(F.col("city"), F.lit(""))))
              .withColumn("__prev", F.lag("__city").over(w)))
    change = ((F.col("__prev").isNotNull()) & (F.col("__prev") != "") &
              (F.col("__city") != F.col("__prev"))).cast("bigint")
    counted = marked.withColumn(
        "changes", F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return counted.where(F.col("changes") >= at_least).select(
        "seq", "customer_id", "txn_id", "window_start", "changes")


def alerts(txns: DataFrame, alarmed: DataFrame, lost: DataFrame) -> DataFrame:
    """Bag union of the four rules, one row per rule firing."""
    nothing = F.lit(None).cast("bigint")
    parts = [
        watchlist_hits(txns, alarmed).select(F.lit("alarmed_customer").alias("rule"), "seq",
                                             "customer_id", "txn_id", nothing.alias("n")),
        lost_card_hits(txns, lost).select(F.lit("lost_card").alias("rule"), "seq", "customer_id",
                                          "txn_id", nothing.alias("n")),
        velocity(txns).select(F.lit("velocity").alias("rule"), F.col("first_seq").alias("seq"),
                              "customer_id", F.col("first_txn_id").alias("txn_id"), "n"),
        city_changes(txns).select(F.lit("city_change").alias("rule"), "seq", "customer_id",
                                  "txn_id", F.col("changes").alias("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tables(spark, d):
    return read_table(spark, d, TXNS), read_table(spark, d, ALARMED), read_table(spark, d, LOST)


def watchlist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions by customers on the alarmed-customer list."""
    txns, alarmed, _ = _tables(spark, tables_dir)
    return watchlist_hits(txns, alarmed).select("seq", "txn_id", "customer_id")


def lost_card_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions made with a card reported lost or stolen."""
    txns, _, lost = _tables(spark, tables_dir)
    return lost_card_hits(txns, lost).select("seq", "txn_id", "customer_id", "card_no")


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than ten transactions in a 10-second arrival window."""
    return velocity(read_table(spark, tables_dir, TXNS))


def city_change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of customers who changed city at least twice in a 10-second arrival window."""
    return city_changes(read_table(spark, tables_dir, TXNS))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four rules merged, one row per firing."""
    return alerts(*_tables(spark, tables_dir))


def fraud_case_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with an alert: alerts per rule, and the alerted transactions' number, amount and times."""
    rules = ["alarmed_customer", "lost_card", "velocity", "city_change"]
    named = fraud_alerts(spark, tables_dir).groupBy("customer_id", "seq").agg(
        *[F.count_if(F.col("rule") == rule).alias(rule) for rule in rules])
    txns = read_table(spark, tables_dir, TXNS).select("seq", "amount", "arrival_ts")
    return named.join(txns, "seq").groupBy("customer_id").agg(
        *[F.sum(rule).alias(rule) for rule in rules], F.count("*").alias("txns"), F.sum("amount").alias("amount"),
        F.min("arrival_ts").alias("first_at"), F.max("arrival_ts").alias("last_at"))


def evolving_watchlist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch-list and lost-card hits against the lists as they stood at each arrival."""
    txns, alarmed, lost = _tables(spark, tables_dir)
    a = listed_before(txns, alarmed, "customer_id", "arrival_ts", "listed_at").select(
        F.lit("alarmed_customer").alias("rule"), "seq", "txn_id", "customer_id")
    b = listed_before(txns, lost, "card_no", "arrival_ts", "reported_at").select(
        F.lit("lost_card").alias("rule"), "seq", "txn_id", "customer_id")
    return a.unionByName(b)


# Reference SQL (DuckDB dialect) stating what each job returns.

WATCHLIST_ALERTS_SQL = """
SELECT seq, txn_id, customer_id FROM card_txns t
WHERE EXISTS (SELECT 1 FROM alarmed_customers a WHERE a.customer_id = t.customer_id)
"""

LOST_CARD_ALERTS_SQL = """
SELECT seq, txn_id, customer_id, card_no FROM card_txns t
WHERE EXISTS (SELECT 1 FROM lost_cards l WHERE l.card_no = t.card_no)
"""

_WIN = "make_timestamptz(epoch_us(arrival_ts) // 10000000 * 10000000)"

VELOCITY_ALERTS_SQL = f"""
SELECT customer_id, ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, COUNT(*) AS n,
       MIN(seq) AS first_seq, arg_min(txn_id, seq) AS first_txn_id
FROM (SELECT *, {_WIN} AS ws FROM card_txns)
GROUP BY customer_id, ws HAVING COUNT(*) > 10
"""

CITY_CHANGE_ALERTS_SQL = f"""
WITH c AS (SELECT *, {_WIN} AS ws, lower(COALESCE(city, '')) AS lc FROM card_txns),
p AS (SELECT *, lag(lc) OVER (PARTITION BY customer_id, ws ORDER BY seq) AS prev FROM c),
s AS (SELECT *, SUM(CASE WHEN prev IS NOT NULL AND prev <> '' AND lc <> prev THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id, ws ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS changes FROM p)
SELECT seq, customer_id, txn_id, ws AS window_start, CAST(changes AS BIGINT) AS changes
FROM s WHERE changes >= 2
"""

FRAUD_ALERTS_SQL = f"""
SELECT 'alarmed_customer' AS rule, seq, customer_id, txn_id, CAST(NULL AS BIGINT) AS n
FROM ({WATCHLIST_ALERTS_SQL})
UNION ALL SELECT 'lost_card', seq, customer_id, txn_id, NULL FROM ({LOST_CARD_ALERTS_SQL})
UNION ALL SELECT 'velocity', first_seq, customer_id, first_txn_id, n FROM ({VELOCITY_ALERTS_SQL})
UNION ALL SELECT 'city_change', seq, customer_id, txn_id, changes FROM ({CITY_CHANGE_ALERTS_SQL})
"""

EVOLVING_WATCHLIST_ALERTS_SQL = """
SELECT 'alarmed_customer' AS rule, seq, txn_id, customer_id FROM card_txns t
WHERE EXISTS (SELECT 1 FROM alarmed_customers a
              WHERE a.customer_id = t.customer_id AND a.listed_at <= t.arrival_ts)
UNION ALL
SELECT 'lost_card', seq, txn_id, customer_id FROM card_txns t
WHERE EXISTS (SELECT 1 FROM lost_cards l WHERE l.card_no = t.card_no AND l.reported_at <= t.arrival_ts)
"""

FRAUD_CASE_REPORT_SQL = f"""
WITH a AS ({FRAUD_ALERTS_SQL}),
s AS (SELECT DISTINCT customer_id, seq FROM a),
t AS (SELECT s.customer_id, COUNT(*) AS txns, CAST(SUM(amount) AS BIGINT) AS amount,
             MIN(arrival_ts) AS first_at, MAX(arrival_ts) AS last_at
      FROM s JOIN card_txns USING (seq) GROUP BY s.customer_id)
SELECT a.customer_id, COUNT(*) FILTER (rule = 'alarmed_customer') AS alarmed_customer,
       COUNT(*) FILTER (rule = 'lost_card') AS lost_card, COUNT(*) FILTER (rule = 'velocity') AS velocity,
       COUNT(*) FILTER (rule = 'city_change') AS city_change, ANY_VALUE(txns) AS txns, ANY_VALUE(amount) AS amount,
       ANY_VALUE(first_at) AS first_at, ANY_VALUE(last_at) AS last_at
FROM a JOIN t USING (customer_id) GROUP BY a.customer_id
"""
