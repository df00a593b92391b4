"""Physical plan shape: JVM-only batch plans, broadcast lookups, ordered scans split by range."""

import importlib

import pytest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watch_lists_are_broadcast(spark, odd):
    from tidepool.plans import fraud
    plan = _plan(fraud.watchlist_alerts(spark, odd))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_ordered_scan_partitions_rows_by_key_and_range(spark, odd):
    from tidepool.plans import sales
    df = sales.running_sum(spark, odd)
    df.collect()
    plan = _plan(df)
    assert "hashpartitioning(__tp_key" in plan and "__tp_bucket" in plan
