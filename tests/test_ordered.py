"""The bucketed ordered scan equals a plain sequential computation."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.ordered import Scan, row_number, running

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "hot"]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=0, max_size=60)


def _expected(rows, inclusive):
    out = {}
    seen = {}
    for seq, (key, value) in enumerate(rows):
        prior = seen.setdefault(key, [])
        frame = prior + [(seq, value)] if inclusive else list(prior)
        vals = [v for _, v in frame if v is not None]
        out[seq] = (
            sum(vals) if vals else None,
            len(vals),
            min(vals) if vals else None,
            max(vals) if vals else None,
            frame[0][1] if frame else None,
            frame[-1][1] if frame else None,
        )
        prior.append((seq, value))
    return out


def _scans():
    v = F.col("v")
    return [Scan("s", "sum", v), Scan("c", "count", v), Scan("lo", "min", v), Scan("hi", "max", v),
            Scan("f", "first", v), Scan("l", "last", v)]


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, inclusive=st.booleans(), buckets=st.sampled_from([1, 2, 3, 7, 64]),
       ranges=st.sampled_from(["count", "width"]))
def test_running_matches_sequential(spark, rows, inclusive, buckets, ranges):
    # Sparse, uneven seq values so buckets hold different numbers of rows.
    seqs = sorted(random.Random(len(rows)).sample(range(10_000), len(rows)))
    df = spark.createDataFrame([(s, k, v) for s, (k, v) in zip(seqs, rows)], "seq long, k string, v long")
    got = running(df, "seq", _scans(), ["k"], inclusive, buckets, ranges=ranges).collect()
    expected = _expected(rows, inclusive)
    by_seq = {s: i for i, s in enumerate(seqs)}
    assert len(got) == len(rows)
    for r in got:
        assert (r.s, r.c, r.lo, r.hi, r.f, r.l) == expected[by_seq[r.seq]]


def test_count_ranges_split_a_burst(spark):
    # 900 rows in a narrow stretch of seq, 100 spread wide: ranges by count split the burst.
    seqs = list(range(1000, 1900)) + [10_000 * i for i in range(1, 101)]
    df = spark.createDataFrame([(s, 1) for s in seqs], "seq long, v long")
    from tidepool.operators.ordered import cut_bucket, order_cuts
    cuts = order_cuts(df, "seq", 8)
    sizes = [r["count"] for r in df.groupBy(cut_bucket(df, "seq", cuts).alias("b")).count().collect()]
    assert max(sizes) <= 250
    got = running(df, "seq", [Scan("s", "sum", F.col("v"))], buckets=8).orderBy("seq").collect()
    assert [r.s for r in got] == list(range(1, 1001))


def test_unkeyed_high_water_mark(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 9), (4, 1), (5, 9)], "seq long, t long")
    got = {r.seq: r.m for r in running(df, "seq", [Scan("m", "max", F.col("t"))], inclusive=False,
                                       buckets=3).collect()}
    assert got == {1: None, 2: 5, 3: 5, 4: 9, 5: 9}


def test_row_number_with_one_hot_key_and_many_buckets(spark):
    pdf = pd.DataFrame({"seq": range(500), "k": ["hot"] * 400 + ["x", "y"] * 50})
    df = spark.createDataFrame(pdf).repartition(7)
    got = row_number(df, "seq", partition_by=["k"], buckets=16).toPandas()
    for key, part in got.groupby("k"):
        assert sorted(part.sort_values("seq")["n"].tolist()) == list(range(1, len(part) + 1))
        assert part.sort_values("seq")["n"].is_monotonic_increasing


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3, (i * 7) % 11) for i in range(200)], "seq long, k long, v long")
    a = running(df, "seq", [Scan("s", "sum", F.col("v"))], ["k"]).orderBy("seq").collect()
    b = running(df.repartition(13), "seq", [Scan("s", "sum", F.col("v"))], ["k"], buckets=5
                ).orderBy("seq").collect()
    assert a == b


def test_struct_min_gives_earliest_arg_min(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 3), (4, 2)], "seq long, v long")
    rec = F.struct(F.col("v").alias("v"), F.col("seq").alias("seq"))
    got = {r.seq: r.m.seq for r in running(df, "seq", [Scan("m", "min", rec)], buckets=2).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4}
