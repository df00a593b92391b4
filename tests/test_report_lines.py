"""Numbers and stamps as text, and the report lines made of them."""

import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidepool.functions.text import two_decimals
from tidepool.functions.time import day_first_text
from tidepool.plans import market


def test_two_decimals_round_the_shortest_form(spark):
    r = random.Random(2)
    values = [0.125, 1.005, -0.001, -0.005, 0.0, 2.675, -12.345, 1e7, 123456789.995] + [r.uniform(-200, 200) for _ in range(500)]
    values += [round(r.uniform(-50, 50), 3) for _ in range(2000)]
    got = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").select("v", two_decimals(F.col("v")).alias("t")).collect()
    for v, text in got:
        assert text == (None if v is None else str(Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_stamps_are_written_in_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stamps = [dt.datetime(2026, 3, 8, 7, 30, 59, 999_999), dt.datetime(1969, 12, 31, 23, 59, 58), dt.datetime(2026, 11, 1, 5, 0)]
        micros = [((s - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1),) for s in stamps]
        rows = spark.createDataFrame([*micros, (None,)], "us long").select(day_first_text(F.timestamp_micros("us"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [row[0] for row in rows] == [s.strftime("%d/%m/%Y:%H:%M:%S") for s in stamps] + [None]


def test_report_lines(spark, tables, tmp_path):
    ticks = [(1, "A/B", "02/02/2026", "10:00:10", 450.0, 8), (2, "A/B", "02/02/2026", "10:00:50", 0.5, 7),
             (3, "A/B", "02/02/2026", "10:05:05", 1.0e7, 9), (4, "", "02/02/2026", "10:05:06", 3.25, 1),
             (5, "A/B", "02/02/2026", "10:10:00", 0.0, 9), (6, "007", "02/02/2026", "10:10:01", 1.0, 1)]
    folder = tables(price_ticks=(ticks, "seq long, symbol string, trade_date string, trade_time string, price double, volume int"))
    out = str(tmp_path / "report")
    day = "02/02/2026:"
    assert {tuple(r) for r in market.market_report_lines(spark, folder, out).collect()} == {
        ("bars", "A/B", f"{day}10:00:10 - {day}10:00:50, 450.0, 0.5, 0.00, 8, 7, 0.00"),
        ("bars", "A/B", f"{day}10:05:05 - {day}10:05:05, 1.0E7, 1.0E7, 2222122.22, 9, 9, 12.50"),
        ("bars", "A/B", f"{day}10:10:00 - {day}10:10:00, 0.0, 0.0, -100.00, 9, 9, 0.00"),
        ("bars", "", f"{day}10:05:06 - {day}10:05:06, 3.25, 3.25, 0.00, 1, 1, 0.00"),
        ("bars", "007", f"{day}10:10:01 - {day}10:10:01, 1.0, 1.0, 0.00, 1, 1, 0.00"),
        ("alerts", "A/B", f"Large Change Detected of 2222122.22% (450.0 - 1.0E7) at  {day}10:05:05"),
        ("alerts", "A/B", "Large Change Detected of -100.00% (1.0E7 - 0.0) at  ")}
    assert sorted(os.listdir(out)) == ["alerts", "bars"]


def test_reports_without_lines(spark, tables):
    schema = "seq long, symbol string, trade_date string, trade_time string, price double, volume int"
    one = tables(price_ticks=([(1, "A", "02/02/2026", "10:00:10", 450.0, 8)], schema))
    assert [r.report for r in market.market_report_lines(spark, one).collect()] == ["bars"]
    assert market.market_report_lines(spark, tables(price_ticks=([], schema))).collect() == []
