"""Windows, lateness, sessions, count windows, iteration and graphs on small built inputs."""

from pyspark.sql import functions as F

from tidepool.operators.graph import shortest_paths, weighted_edges
from tidepool.plans import numbers

NUM = "seq long, key long, epoch_ms long, value long"


def test_late_rows_and_kept_rows_partition_the_feed(spark, tables):
    rows = [(1, 1, 10_000, 1), (2, 1, 4_999, 2), (3, 1, 9_999, 3), (4, 1, 5_000, None), (5, 1, 20_000, 4),
            (6, 1, 14_999, 5), (7, 1, 15_000, 6)]
    d = tables(number_feed=(rows, NUM))
    late = sorted(r.seq for r in numbers.late_rows(spark, d).collect())
    # A window ending exactly at the earlier maximum (10000, then 20000) is already closed.
    assert late == [2, 3, 4, 6, 7]
    sums = {r.window_start.timestamp(): (r.total, r.n_rows) for r in numbers.tumbling_event_sum(spark, d).collect()}
    assert sum(n for _, n in sums.values()) + len(late) == len(rows)
    assert sums == {10.0: (1, 1), 20.0: (4, 1)}
    lenient = {r.window_start.timestamp(): r.n_rows for r in numbers.allowed_lateness(spark, d).collect()}
    assert lenient == {0.0: 1, 5.0: 2, 10.0: 2, 15.0: 1, 20.0: 1}


def test_session_gap_is_inclusive(spark, tables):
    rows = [(1, 1, 1_000, 1), (2, 1, 2_000, 1), (3, 1, 3_001, 1), (4, 1, 3_500, 1)]
    d = tables(number_feed=(rows, NUM))
    got = sorted((r.session_start.timestamp(), r.n_rows) for r in numbers.session_event_sum(spark, d).collect())
    assert got == [(1.0, 2), (3.001, 2)]


def test_count_batches_thresholds(spark, tables):
    rows = [(i, 9, i, 1) for i in range(9)] + [(100 + i, 10, i, 2) for i in range(10)]
    rows += [(200 + i, 20, i, i) for i in range(20)] + [(300, 20, 0, None)]
    d = tables(number_feed=(rows, NUM))
    got = sorted(tuple(r) for r in numbers.count_batch_sum(spark, d).collect())
    assert got == [(10, 1, 20, 109), (20, 1, 45, 209), (20, 2, 145, 219)]
    tails = sorted(tuple(r) for r in numbers.state_snapshot(spark, d).collect())
    assert tails == [(9, 9, 9)]
    lists = {(r.key, r.batch): r.value_list for r in numbers.count_batch_list(spark, d).collect()}
    assert lists[(20, 1)] == " 0 1 2 3 4 5 6 7 8 9"
    reduced = numbers.count_batch_reduce(spark, d, reducer=lambda a, b: F.greatest(a, b))
    assert sorted(tuple(r) for r in reduced.collect()) == [(10, 1, 2), (20, 1, 9), (20, 2, 19)]


def test_iterate_until_reports_non_converging_seeds(spark, tables):
    d = tables(number_feed=([(1, 1, 0, 0), (2, 1, 0, 10), (3, 1, 0, 11), (4, 1, 0, None)], NUM))
    got = sorted(tuple(r) for r in numbers.iterate_until(spark, d).collect())
    assert got == [(1, 0, 10, 10, True), (2, 10, 10, 0, True), (3, 11, 111, 100, False)]


def test_route_split_partitions_values(spark, tables):
    d = tables(number_feed=([(1, 1, 0, 2), (2, 1, 0, 3), (3, 1, 0, None)], NUM))
    got = sorted(tuple(r) for r in numbers.route_split(spark, d).collect())
    assert got == [(1, "even", 2), (1, "main", 2), (2, "main", 3), (2, "odd", 3), (3, "main", None)]


def test_shortest_paths_cycles_unreachable_and_two_hop_friends(spark):
    edges = spark.createDataFrame(
        [("s", "a"), ("s", "b"), ("a", "b"), ("b", "c"), ("c", "s"), ("c", "d"), ("x", "y"), ("s", "s"),
         ("s", "a")], "src string, dst string")
    got = {r.vertex: r.distance for r in shortest_paths(weighted_edges(edges), "s", 10).collect()}
    assert got == {"s": 0.0, "a": 1.0, "b": 1.0, "c": 2.0, "d": 3.0, "x": None, "y": None}
    two = {r.vertex: r.distance for r in shortest_paths(weighted_edges(edges), "s", 2).collect()}
    assert two["d"] is None and two["c"] == 2.0
