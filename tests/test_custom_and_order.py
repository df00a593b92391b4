"""Caller hooks, sessions against a sequential walk, and ordered outputs."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.custom import per_partition, per_window
from tidepool.operators.windows import sessionize
from tidepool.plans import sales


def test_per_window_runs_caller_logic_per_key_and_window(spark):
    t0 = dt.datetime(2026, 2, 2, 10, 0, 0)
    df = spark.createDataFrame([("a", t0 + dt.timedelta(seconds=s), v) for s, v in
                                [(0, 1), (3, 5), (9, 2), (11, 7)]], "k string, ts timestamp, v long")

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "spread": [int(pdf.v.max() - pdf.v.min())]})

    got = sorted(tuple(r) for r in per_window(df, ["k"], F.col("ts"), 10, spread,
                                              "k string, spread long").collect())
    assert got == [("a", 0), ("a", 4)]
    doubled = per_partition(df.select("v"), lambda p: p.assign(v=p.v * 2), "v long")
    assert sorted(r.v for r in doubled.collect()) == [2, 4, 10, 14]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=40), st.integers(0, 5))
def test_sessions_match_a_sequential_walk(spark, times, gap):
    rows = [(i, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r.seq: r.session_start for r in sessionize(df, "t", gap, tiebreak="seq").collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    expected, start, prev = {}, None, None
    for seq, t in ordered:
        if prev is None or t - prev > gap:
            start = t
        expected[seq] = start
        prev = t
    assert got == expected


def test_ordered_results_come_back_in_order(spark, sf001):
    totals = [r.sum for r in sales.category_profit(spark, sf001).collect()]
    assert totals == sorted(totals, key=lambda v: (v is not None, v))
    ranked = sales.sort_by_total(spark, sf001).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(r.total is None, r.total or 0) for r in ranked]
    assert keys == sorted(keys)
