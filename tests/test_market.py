"""Market jobs on hand-built ticks: thresholds, lateness, rejects, gaps, and stream equals batch."""

import os

from tidepool.plans import market
from tidepool.streaming import jobs

TICK = "seq long, symbol string, trade_date string, trade_time string, price double, volume int"

ROWS = [
    (1, "XYZ", "02/02/2026", "10:00:10", 100.0, 5),
    (2, "XYZ", "02/02/2026", "10:00:50", 100.0, 7),
    (3, "XYZ", "02/02/2026", "10:05:05", 105.0, 3),   # next 5-min window: exactly +5%, no alert
    (4, "XYZ", "02/02/2026", "10:10:01", 98.7, 0),    # -6%: alert
    (5, "XYZ", "02/02/2026", "10:00:20", 500.0, 9),   # late: its windows ended before 10:10:01
    (6, "XYZ", "31/02/2026", "10:10:02", 1.0, 1),     # not a date
    (7, "XYZ", "02/02/2026", "24:00:00", 1.0, 1),     # not a time
    (8, "XYZ", "02/02/2026", "10:10:03", None, 1),    # no price
    (9, "ABC", "02/02/2026", "10:10:04", 0.0, 4),     # a zero price
    (10, "ABC", "02/02/2026", "10:20:00", 3.0, 2),    # previous maximum is 0: no alert
    (11, "XYZ", "02/02/2026", "10:10:30", 98.7, 2),   # late: a 10:20 tick arrived before it
]


def test_typed_ingest_and_rejects(spark, tables, tmp_path):
    d = tables(price_ticks=(ROWS, TICK))
    rejects = str(tmp_path / "rejects")
    good = market.typed_ingest(spark, d, rejects_out=rejects)
    assert sorted(r.seq for r in good.collect()) == [1, 2, 3, 4, 5, 9, 10, 11]
    assert sorted(r.seq for r in spark.read.parquet(rejects).collect()) == [6, 7, 8]


def test_large_moves_are_strictly_above_five_percent(spark, tables):
    d = tables(price_ticks=(ROWS, TICK))
    got = [(r.symbol, r.prev_max, r.max_price, round(r.change_pct, 6), r.max_at.minute, r.max_at.second)
           for r in market.large_move_alerts(spark, d).collect()]
    assert got == [("XYZ", 105.0, 98.7, -6.0, 10, 1)]


def test_bars_skip_empty_minutes_and_late_ticks(spark, tables):
    d = tables(price_ticks=(ROWS, TICK))
    bars = {(r.symbol, r.window_start.hour, r.window_start.minute): r for r in market.price_bars(spark, d).collect()}
    first = bars[("XYZ", 10, 0)]
    assert (first.max_price, first.min_price, first.max_volume, first.price_change_pct) == (100.0, 100.0, 7, 0.0)
    assert abs(bars[("XYZ", 10, 5)].price_change_pct - 5.0) < 1e-9
    assert bars[("XYZ", 10, 10)].max_volume == 0 and bars[("XYZ", 10, 10)].volume_change_pct == -100.0
    assert bars[("ABC", 10, 20)].price_change_pct == 0.0


def test_market_monitor_stream_equals_batch(spark, tables, tmp_path):
    d = tables(price_ticks=(ROWS, TICK))
    root = str(tmp_path / "job")
    alerts = jobs.market_monitor(spark, d, root=root)
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, market.large_move_alerts(spark, d).collect()))
    bars = jobs.market_bars(spark, root)
    assert sorted(map(tuple, bars.collect())) == sorted(map(tuple, market.price_bars(spark, d).collect()))
    rejects = spark.read.parquet(os.path.join(root, "out", "rejects"))
    assert sorted(r.seq for r in rejects.collect()) == [6, 7, 8]
