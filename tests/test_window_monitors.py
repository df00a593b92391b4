"""Streaming window reports: equal to the batch reports for any cut of the feed and any stop."""

import datetime as dt
import os
import random

import pytest

from tidepool.plans import numbers, sales
from tidepool.streaming import jobs
from tidepool.streaming.io import BatchLog

NUM = "seq long, key long, epoch_ms long, value long"


def readings(count):
    """Bursts with pauses; some readings are late, some connect two bursts, some have no value."""
    r, now, rows = random.Random(4), 1_770_000_000_000, []
    for seq in range(count):
        now += r.choice([50, 50, 50, 400, 999, 1000, 1001, 2500])
        rows.append((seq, seq % 3, now - r.choice([0, 0, 0, 500, 1000, 3000, 9000]), r.choice([None, 1, 5, 9])))
    return rows


def batch_reports(spark, tables):
    rows = []
    for name, job in (("tumbling", numbers.tumbling_event_sum), ("sliding", numbers.sliding_event_sum), ("session", numbers.session_event_sum)):
        rows += [(name, *row) for row in job(spark, tables).collect()]
    return sorted(rows, key=lambda row: row[:2])


@pytest.mark.parametrize("cuts", [[160], [1, 2, 40, 41, 90, 160]])
def test_reading_windows_equal_the_batch_reports(spark, tmp_path, cuts):
    tables, root, rows = str(tmp_path / "tables"), str(tmp_path / "job"), readings(160)
    feed = os.path.join(tables, "number_feed.parquet")
    for k, (start, end) in enumerate(zip([0, *cuts], cuts)):
        spark.createDataFrame(rows[start:end], NUM).coalesce(1).write.mode("append").parquet(feed)
        if k % 2 == 0:  # stops after every other delivery
            got = jobs.reading_window_monitor(spark, tables, root=root, max_files_per_trigger=1)
    got = jobs.reading_window_monitor(spark, tables, root=root, max_files_per_trigger=1)
    assert got.columns == ["report", "window_start", "window_end", "total", "n_rows"]
    assert sorted(map(tuple, got.collect()), key=lambda row: row[:2]) == batch_reports(spark, tables)
    late = spark.read.parquet(os.path.join(root, "out", "late")).drop("batch_id")
    assert sorted(late.collect()) == sorted(numbers.late_rows(spark, tables).collect()) != []
    for name in ("tumbling", "sliding", "session"):
        closed = spark.read.parquet(os.path.join(root, "out", name)).select("window_start")
        assert closed.count() == closed.distinct().count()


def test_sales_windows_are_revised_by_sales_out_of_order(spark, tmp_path):
    """Made-up sales, a third of which arrive long after their neighbours in time."""
    r, now, rows = random.Random(6), dt.datetime(2026, 2, 2, 10), []
    for seq in range(150):
        now += dt.timedelta(milliseconds=r.choice([50, 50, 300, 999, 1000, 1001, 1900]))
        at = now - dt.timedelta(milliseconds=r.choice([0, 0, 1000, 20_500]))
        rows.append((seq, "01-02-2026", r.choice(["May", "June", None]), f"Category{seq % 4}", f"p{seq}", r.choice([None, 4, -2]), at))
    schema = "seq long, sale_date string, month string, category string, product string, profit int, arrival_ts timestamp"
    tables, root = str(tmp_path / "tables"), str(tmp_path / "job")
    feed = os.path.join(tables, "sales_feed.parquet")
    for start, end in ((0, 1), (1, 60), (60, 61), (61, 150)):
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append").parquet(feed)
        if start != 1:
            got = jobs.sales_window_monitor(spark, tables, root=root, max_files_per_trigger=1)
    expected = []
    for name, job in (("tumbling", sales.tumbling_arrival_totals), ("sliding", sales.sliding_arrival_totals), ("session", sales.session_arrival_totals)):
        expected += [(name, *row) for row in job(spark, tables).collect()]
    assert sorted(map(tuple, got.collect()), key=lambda row: row[:3]) == sorted(expected, key=lambda row: row[:3])
    fifth = spark.read.parquet(os.path.join(root, "out", "fifth_sales")).drop("batch_id")
    assert sorted(map(str, fifth.collect())) == sorted(map(str, sales.count_trigger_totals(spark, tables).collect()))


def test_log_reads_few_blocks_and_loses_nothing(spark, tmp_path):
    total = lambda rows: rows.groupBy("key").sum("n").toDF("key", "n")
    log = BatchLog(spark, str(tmp_path / "log"), "key string, n long", total, every=3)
    for k in range(11):
        assert sum(r.n for r in log.before(k).collect()) == sum(range(k))
        log.add(spark.createDataFrame([("a", k), (None, 0)], "key string, n long"), k)
    log.add(spark.createDataFrame([("a", 8)], "key string, n long"), 8)  # a replay
    assert sum(r.n for r in log.all().collect()) == sum(range(11))
    assert max(len(log.blocks(k)) for k in range(1000)) <= 2 * 7
