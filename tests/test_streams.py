"""Streaming jobs: equal to the batch jobs, across several micro-batches and restarts."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from tidepool.plans import fraud, market, numbers
from tidepool.sources.text import read_lines, stream_lines
from tidepool.streaming import jobs

NUM = "seq long, key long, epoch_ms long, value long"


def _land(spark, folder, rows, schema, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _rows(start, count):
    return [(start + i, i % 3, 1_000 * (start + i), None if i % 17 == 5 else (start + i) % 7)
            for i in range(count)]


def test_count_batches_resume_without_loss_or_repeats(spark, tmp_path):
    tables = str(tmp_path / "tables")
    feed = os.path.join(tables, "number_feed.parquet")
    root = str(tmp_path / "job")
    _land(spark, feed, _rows(0, 37), NUM, 0)
    first = jobs.resumable_batch_sum(spark, tables, root=root).count()
    _land(spark, feed, _rows(37, 40), NUM, 1)
    _land(spark, feed, _rows(77, 25), NUM, 2)
    streamed = jobs.resumable_batch_sum(spark, tables, root=root)
    batch = numbers.count_batch_sum(spark, tables)
    assert first > 0
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    tails = sorted(map(tuple, jobs.read_tails(spark, os.path.join(root, "checkpoint")).collect()))
    assert tails == sorted(map(tuple, numbers.state_snapshot(spark, tables).collect()))
    one = jobs.tail_of(spark, os.path.join(root, "checkpoint"), 1).collect()
    assert len(one) <= 1


def test_buffered_sink_caps_files_and_keeps_every_row(spark, tmp_path):
    tables = str(tmp_path / "tables")
    feed = os.path.join(tables, "number_feed.parquet")
    for i in range(3):
        _land(spark, feed, _rows(100 * i, 55), NUM, i)
    root = str(tmp_path / "job")
    got = jobs.buffered_sink(spark, tables, root=root, threshold=20, max_files_per_trigger=1)
    assert sorted(r.seq for r in got.collect()) == sorted(r[0] for i in range(3) for r in _rows(100 * i, 55))
    sizes = (spark.read.parquet(os.path.join(root, "out")).withColumn("f", F.input_file_name())
             .groupBy("f").count().collect())
    assert max(r["count"] for r in sizes) <= 20


def test_stream_file_sink_lines(spark, tmp_path):
    tables = str(tmp_path / "tables")
    _land(spark, os.path.join(tables, "number_feed.parquet"), _rows(0, 30), NUM, 0)
    root = str(tmp_path / "job")
    jobs.stream_file_sink(spark, tables, root=root, max_records_per_file=7)
    _land(spark, os.path.join(tables, "number_feed.parquet"), _rows(30, 5), NUM, 1)
    lines = sorted(r.line for r in jobs.stream_file_sink(spark, tables, root=root).collect())
    assert len(lines) == 35
    assert "5,2,5000," in lines  # a null value is written as an empty field


def test_text_lines_numbered_in_file_order(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    (land / "a.txt").write_text("first\n\nthird\n", encoding="utf-8")
    (land / "b.txt").write_text("ünïcode\nlast\n", encoding="utf-8")
    expected = [(1, "first"), (2, ""), (3, "third"), (4, "ünïcode"), (5, "last")]
    got = sorted((r.line_no, r.line) for r in read_lines(spark, str(land)).collect())
    assert got == expected
    streamed = stream_lines(spark, str(land), root=str(tmp_path / "job"), max_files_per_trigger=1)
    assert sorted((r.line_no, r.line) for r in streamed.collect()) == expected


T0 = dt.datetime(2026, 2, 2, 10, 0, 0)
TXN = ("txn_id string, ts timestamp, city string, customer_id string, account string, "
       "card_no string, amount int, arrival_ts timestamp, seq long")


def _txns(start, count):
    out = []
    for i in range(start, start + count):
        at = T0 + dt.timedelta(milliseconds=300 * i)
        out.append((f"TX{i:06d}", at, ["a", "B", "c"][i % 3], f"c{i % 2}", "acc",
                    "100000000009" if i % 13 == 0 else "100000000001", 5, at, i))
    return out


def test_fraud_monitor_equals_batch_rules_across_a_restart(spark, tmp_path):
    tables = str(tmp_path / "tables")
    feed = os.path.join(tables, "card_txns.parquet")
    spark.createDataFrame([("c1", "a", T0)], "customer_id string, account string, listed_at timestamp") \
        .write.parquet(os.path.join(tables, "alarmed_customers.parquet"))
    spark.createDataFrame([("100000000009", T0, None, "Lost")],
                          "card_no string, reported_at timestamp, holder string, status string") \
        .write.parquet(os.path.join(tables, "lost_cards.parquet"))
    root = str(tmp_path / "job")
    _land(spark, feed, _txns(0, 40), TXN, 0)
    jobs.card_fraud_monitor(spark, tables, root=root)
    _land(spark, feed, _txns(40, 30), TXN, 1)
    _land(spark, feed, _txns(70, 30), TXN, 2)
    streamed = jobs.card_fraud_monitor(spark, f"file://{tables}", root=root, max_files_per_trigger=1)
    batch = fraud.fraud_alerts(spark, tables)
    def key(r):
        return (r.rule, r.seq, r.n or 0)
    assert sorted(map(key, streamed.collect())) == sorted(map(key, batch.collect()))
    assert {r.rule for r in batch.collect()} >= {"alarmed_customer", "lost_card", "velocity", "city_change"}
    written = spark.read.parquet(os.path.join(root, "out", "alerts"))
    assert written.count() == written.select("rule", "seq").distinct().count() == batch.count()


def test_market_monitor_equals_batch_reports_across_a_restart(spark, tmp_path):
    schema = "seq long, symbol string, trade_date string, trade_time string, price double, volume int"
    tables, root = str(tmp_path / "tables"), str(tmp_path / "job")

    def ticks(start, count):
        return [(i, f"S{i % 2}", "03/02/2026" if i % 11 else "3/2/26", f"10:{i // 4:02d}:{(i * 15 - i % 3 * 14) % 60:02d}",
                 100.0 + (i * 37) % 50, i % 5) for i in range(start, start + count)]

    feed = os.path.join(tables, "price_ticks.parquet")
    _land(spark, feed, ticks(0, 50), schema, 0)
    jobs.market_monitor(spark, tables, root=root)
    _land(spark, feed, ticks(50, 70), schema, 1)
    _land(spark, feed, ticks(120, 90), schema, 2)
    alerts = jobs.market_monitor(spark, tables, root=root, max_files_per_trigger=1)
    want = market.large_move_alerts(spark, tables).collect()
    assert len(want) > 4 and sorted(map(tuple, alerts.collect())) == sorted(map(tuple, want))
    bars = jobs.market_bars(spark, root)
    assert sorted(map(tuple, bars.collect())) == sorted(map(tuple, market.price_bars(spark, tables).collect()))
    assert spark.read.parquet(os.path.join(root, "out", "rejects")).count() == 20


def test_lookup_follows_seq_in_any_order_of_landing(spark, tmp_path):
    tables = str(tmp_path / "tables")
    roster, listed = (os.path.join(tables, f"{t}.parquet") for t in ("staff", "staff_exclusions"))
    person = "emp_id string, name string, role string, dept string, dept_code string"
    _land(spark, roster, [(2, "a", "n", "r", "D", "x"), (7, "a", "n", "r", "D", "x"), (3, "b", "n", "r", "D", "x")],
          f"seq long, {person}", 0)
    _land(spark, listed, [("a", "n", "r", "D", "x", 5)], f"{person}, seq long", 0)
    root = str(tmp_path / "job")
    assert sorted(r.seq for r in jobs.evolving_lookup(spark, tables, root=root).collect()) == [2, 3]
    _land(spark, roster, [(4, "a", "n", "r", "D", "x"), (9, "b", "n", "r", "D", "x")], f"seq long, {person}", 1)
    _land(spark, listed, [("b", "n", "r", "D", "x", 1)], f"{person}, seq long", 1)
    assert sorted(r.seq for r in jobs.evolving_lookup(spark, tables, root=root).collect()) == [2, 4]


def test_readings_keep_their_first_stamp(spark, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "job")
    feed = os.path.join(tables, "number_feed.parquet")
    _land(spark, feed, _rows(0, 5), NUM, 0)
    first = {r.seq: r.ingest_ts for r in jobs.ingestion_time(spark, tables, root=root).collect()}
    _land(spark, feed, _rows(5, 5), NUM, 1)
    later = {r.seq: r.ingest_ts for r in jobs.ingestion_time(spark, tables, root=root).collect()}
    assert len(later) == 10 and all(later[k] == v for k, v in first.items())
    assert min(later[k] for k in range(5, 10)) > max(first.values())


def test_allowed_lateness_stream_equals_batch_and_logs_each_update(spark, tmp_path):
    tables = str(tmp_path / "tables")
    feed = os.path.join(tables, "number_feed.parquet")
    rows = [(1, 1, 10_000, 1), (2, 1, 4_999, 2), (3, 1, 9_999, None), (4, 1, 30_000, 4),
            (5, 1, 14_999, 5), (6, 1, 19_000, 6), (7, 1, 2_000, 7)]
    _land(spark, feed, rows[:4], NUM, 0)
    _land(spark, feed, rows[4:], NUM, 1)
    root = str(tmp_path / "job")
    streamed = jobs.allowed_lateness(spark, tables, root=root)
    batch = numbers.allowed_lateness(spark, tables)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    updates = spark.read.parquet(os.path.join(root, "out", "updates"))
    # Too late: seq 5 and 6, whose window end plus the allowance (25000, 30000) is at or
    # before 30000, and seq 7. Seq 2 and 3 are late but allowed; the window of seq 4 is still open.
    assert sorted((r.window_ms, r.firing, r.total, r.n_rows) for r in updates.collect()) == [
        (0, 1, 2, 1), (5_000, 1, None, 1), (10_000, 1, 1, 1)]


def test_watched_folder_polls_and_skips_names_that_fail_the_filter(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, _rows(0, 10), NUM, 0)
    root = str(tmp_path / "job")
    query = jobs.watch_folder(spark, landing, glob="*.parquet", root=root, once=False,
                              interval="1 second")
    try:
        query.processAllAvailable()
        _land(spark, landing, _rows(10, 5), NUM, 1)
        # A file whose name fails the filter; made up for the test.
        (tmp_path / "landing" / "notes.txt").write_text("not data\n", encoding="utf-8")
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(r.seq for r in spark.read.parquet(os.path.join(root, "out")).collect())
    assert got == list(range(15))
    again = jobs.watch_folder(spark, landing, glob="*.parquet", root=root)
    assert again.count() == 15


def test_latest_only_emission_keeps_final_figures(spark, tmp_path):
    from tidepool.plans import staff
    rows = [(i, f"E{i % 7}", "n", "r", ["A", "B", "b "][i % 3], "x") for i in range(40)]
    tables = str(tmp_path / "tables")
    roster = os.path.join(tables, "staff.parquet")
    schema = "seq long, emp_id string, name string, role string, dept string, dept_code string"
    _land(spark, roster, rows[:25], schema, 0)
    _land(spark, roster, rows[25:], schema, 1)
    spark.createDataFrame([("E3", "n", "r", "A", "x", 5)], "emp_id string, name string, role string, "
                          "dept string, dept_code string, seq long").write.parquet(
        os.path.join(tables, "staff_exclusions.parquet"))
    root = str(tmp_path / "job")
    got = jobs.headcount_monitor(spark, tables, root=root, emit="latest", max_files_per_trigger=1)
    want = staff.headcount(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    written = spark.read.parquet(os.path.join(root, "out", "running")).count()
    assert written <= 2 * 3  # one row per department and micro-batch
