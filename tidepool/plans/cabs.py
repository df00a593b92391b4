"""Cab application: ongoing trips, passenger averages and the busiest destination.

Input ``cab_trips`` holds raw trip records with text fields. A trip is
ongoing when ``status`` equals ``yes`` ignoring case only; on those trips the
passenger count must be a plain integer, and rows where it is not are
rejected (kept raw in a rejects table). Junk counts on other trips are
ignored. Duplicate rows count each time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import plain_int
from tidepool.session import work_dir
from tidepool.sources.tables import read_table

TRIPS = "cab_trips"
TRIP_COLUMNS = ["cab_id", "plate", "cab_type", "driver", "pickup", "destination"]


def _ongoing(df: DataFrame) -> DataFrame:
    return (df.where(F.lower(F.col("status")) == "yes")
            .withColumn("__passengers", plain_int(F.col("passengers"))))


def split_trips(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ongoing trips with an integer passenger count, raw ongoing trips that were rejected)."""
    ongoing = _ongoing(df)
    good = ongoing.where(F.col("__passengers").isNotNull()).select(
        *TRIP_COLUMNS, F.col("__passengers").alias("passengers"))
    bad = ongoing.where(F.col("__passengers").isNull()).select(*df.columns)
    return good, bad


def ongoing(spark: SparkSession, tables_dir: str, rejects_out: str | None = None) -> DataFrame:
    """Ongoing trips with typed passenger counts; rejected rows optionally written raw."""
    good, bad = split_trips(read_table(spark, tables_dir, TRIPS))
    if rejects_out:
        bad.write.mode("overwrite").parquet(rejects_out)
    return good


def ongoing_trips(spark: SparkSession, tables_dir: str, rejects_out: str | None = None) -> DataFrame:
    """Ongoing trips with typed passenger counts; rejected trips are written raw to ``rejects_out``."""
    return ongoing(spark, tables_dir, rejects_out or work_dir(spark, "trip_rejects"))


def average_by(trips: DataFrame, key: str) -> DataFrame:
    return trips.groupBy(key).agg(
        (F.sum("passengers").cast("double") / F.count("*")).alias("avg_passengers"))


def avg_passengers_by_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per ongoing trip for each pickup place."""
    return average_by(ongoing(spark, tables_dir), "pickup")


def avg_passengers_by_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per ongoing trip for each driver name (drivers sharing a name share a row)."""
    return average_by(ongoing(spark, tables_dir), "driver")


def top_destination(trips: DataFrame) -> DataFrame:
    """The destination with most passengers; ties go to the smallest name. A top-1 report."""
    totals = (trips.where(F.col("destination").isNotNull()).groupBy("destination")
              .agg(F.sum("passengers").cast("bigint").alias("passengers")))
    return totals.orderBy(F.col("passengers").desc(), F.col("destination").asc()).limit(1)


def popular_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single destination that received most passengers on ongoing trips."""
    return top_destination(ongoing(spark, tables_dir))


def trip_report(trips: DataFrame) -> DataFrame:
    """The three reports as rows ``(report, name, value)``."""
    top = top_destination(trips).select(
        F.lit("popular_destination").alias("report"), F.col("destination").alias("name"),
        F.col("passengers").cast("double").alias("value"))
    by_pickup = average_by(trips, "pickup").select(
        F.lit("avg_passengers_by_pickup").alias("report"), F.col("pickup").alias("name"),
        F.col("avg_passengers").alias("value"))
    by_driver = average_by(trips, "driver").select(
        F.lit("avg_passengers_by_driver").alias("report"), F.col("driver").alias("name"),
        F.col("avg_passengers").alias("value"))
    return top.unionByName(by_pickup).unionByName(by_driver)


def cab_trip_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Busiest destination and passenger averages per pickup and per driver.

    Rejected trips go to ``out/rejects`` and each report to its own folder
    ``out/reports/report=<name>``; the reports are returned as read back.
    """
    out = out or work_dir(spark, "cab_trip_report")
    good, bad = split_trips(read_table(spark, tables_dir, TRIPS))
    bad.write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    trip_report(good).write.mode("overwrite").partitionBy("report").parquet(os.path.join(out, "reports"))
    return spark.read.parquet(os.path.join(out, "reports")).select("report", "name", "value")


# Reference SQL (DuckDB dialect) stating what each job returns.

_GOOD = """(SELECT cab_id, plate, cab_type, driver, pickup, destination,
        TRY_CAST(passengers AS INTEGER) AS passengers
 FROM cab_trips WHERE lower(status) = 'yes' AND regexp_full_match(passengers, '[+-]?[0-9]+')
   AND TRY_CAST(passengers AS INTEGER) IS NOT NULL)"""

ONGOING_TRIPS_SQL = f"SELECT * FROM {_GOOD}"
AVG_PASSENGERS_BY_PICKUP_SQL = f"""
SELECT pickup, SUM(passengers) / COUNT(*) AS avg_passengers FROM {_GOOD} GROUP BY pickup
"""
AVG_PASSENGERS_BY_DRIVER_SQL = f"""
SELECT driver, SUM(passengers) / COUNT(*) AS avg_passengers FROM {_GOOD} GROUP BY driver
"""
POPULAR_DESTINATION_SQL = f"""
SELECT destination, CAST(SUM(passengers) AS BIGINT) AS passengers FROM {_GOOD}
WHERE destination IS NOT NULL GROUP BY destination ORDER BY passengers DESC, destination LIMIT 1
"""
CAB_TRIP_REPORT_SQL = f"""
SELECT 'popular_destination' AS report, destination AS name, CAST(passengers AS DOUBLE) AS value
FROM ({POPULAR_DESTINATION_SQL})
UNION ALL SELECT 'avg_passengers_by_pickup', pickup, avg_passengers FROM ({AVG_PASSENGERS_BY_PICKUP_SQL})
UNION ALL SELECT 'avg_passengers_by_driver', driver, avg_passengers FROM ({AVG_PASSENGERS_BY_DRIVER_SQL})
"""
