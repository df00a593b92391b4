"""Streams that append final rows only: equal to a sequential walk for any cut of the feeds and any stop."""

import os
import random

import pytest

from tidepool.plans import numbers
from tidepool.streaming import jobs

NUM = "seq long, key long, epoch_ms long, value long"
STAFF = "seq long, emp_id string, name string, role string, dept string, dept_code string"
LISTED = "emp_id string, name string, role string, dept string, dept_code string, seq long"


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def firings(readings, size=5000, allowance=10_000):
    """(window, firing, total, rows) by walking over the readings one by one."""
    on_time, late, mark = {}, [], None
    for _, _, ms, value in readings:
        window = ms - ms % size
        if mark is None or window + size > mark:
            on_time.setdefault(window, []).append(value)
        elif window + size + allowance > mark:
            late.append((window, value))
        mark = ms if mark is None else max(mark, ms)
    result = lambda values: (sum(v for v in values if v is not None) if any(v is not None for v in values) else None, len(values))
    found = [(w, 1, *result(values)) for w, values in on_time.items()]
    count = dict.fromkeys(on_time, 1)
    for window, value in late:
        count[window] = count.get(window, 0) + 1
        on_time.setdefault(window, []).append(value)
        found.append((window, count[window], *result(on_time[window])))
    return sorted(found, key=lambda f: f[:2])


@pytest.mark.parametrize("cuts", [[200], [1, 3, 60, 61, 140, 200]])
def test_every_firing_is_written_once(spark, tmp_path, cuts):
    r, now, rows = random.Random(5), 1_770_000_000_000, []
    for seq in range(200):
        now += r.choice([50, 400, 1000, 2500])
        rows.append((seq, 1, now - r.choice([0, 0, 0, 3000, 7000, 12_000, 30_000]), r.choice([None, 1, 5])))
    tables, root = str(tmp_path / "tables"), str(tmp_path / "job")
    for k, (start, end) in enumerate(zip([0, *cuts], cuts)):
        land(spark, os.path.join(tables, "number_feed.parquet"), rows[start:end], NUM)
        if k % 2 == 0:  # stops after every other delivery
            got = jobs.allowed_lateness_updates(spark, tables, root=root, max_files_per_trigger=1)
    got = jobs.allowed_lateness_updates(spark, tables, root=root, max_files_per_trigger=1)
    want = firings(rows)
    assert max(f[1] for f in want) > 2
    assert sorted(((round(g.window_start.timestamp() * 1000), *g[2:]) for g in got.collect()), key=lambda f: f[:2]) == want
    last = jobs.allowed_lateness(spark, tables, root=root)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, numbers.allowed_lateness(spark, tables).collect()))


def test_rows_wait_for_the_other_feed(spark, tmp_path):
    """Made-up staff; deliveries of either feed run ahead of the other."""
    r = random.Random(8)
    staff = [(seq, f"E{r.randrange(25)}", "n", "r", f"D{seq % 3}", "x") for seq in range(0, 120)]
    listed = [(f"E{r.randrange(25)}", "n", "r", "D", "x", seq) for seq in range(4, 100, 7)]
    listed.append(listed[-1])
    want = {(s, e, d) for s, e, _, _, d, _ in staff if not any(x[0] == e and x[5] < s for x in listed)}
    tables, root = str(tmp_path / "tables"), str(tmp_path / "job")
    feeds = {"staff": (staff, STAFF), "staff_exclusions": (listed, LISTED)}
    deliveries = [("staff", 0, 70), ("staff_exclusions", 0, 1), ("staff_exclusions", 1, 9), ("staff", 70, 71), ("staff", 71, 120), ("staff_exclusions", 9, 15)]
    for k, (name, start, end) in enumerate(deliveries):
        rows, schema = feeds[name]
        land(spark, os.path.join(tables, f"{name}.parquet"), rows[start:end], schema)
        if k not in (0, 3):
            got = jobs.evolving_lookup_stream(spark, tables, root=root, max_files_per_trigger=1)
            final = [tuple(row) for row in spark.read.parquet(os.path.join(root, "out")).drop("batch_id").collect()]
            assert set(final) <= want and len(set(final)) == len(final)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {row for row in want if row[0] <= listed[-1][5]} == set(final)
