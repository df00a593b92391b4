"""Fraud, staff, cab and post rules on small hand-built tables, including odd rows."""

import datetime as dt

from tidepool.plans import cabs, fraud, staff

T0 = dt.datetime(2026, 2, 2, 10, 0, 0)
TXN = ("txn_id string, ts timestamp, city string, customer_id string, account string, "
       "card_no string, amount int, arrival_ts timestamp, seq long")


def _txn(seq, cust, city, sec, card="100000000001", txn=None):
    at = T0 + dt.timedelta(seconds=sec)
    return (txn or f"TX{seq:06d}", at, city, cust, "acc", card, 10, at, seq)


def _lists(tables, txns):
    return tables(
        card_txns=(txns, TXN),
        alarmed_customers=([("c1", "a", T0), ("c1", "a", T0), ("nobody", "b", None)],
                           "customer_id string, account string, listed_at timestamp"),
        lost_cards=([("100000000009", T0, None, "Under review"), ("100000000009", T0, "x", "Card blocked")],
                    "card_no string, reported_at timestamp, holder string, status string"))


def test_velocity_needs_more_than_ten(spark, tables):
    txns = [_txn(i, "c10", "a", 0.1 * i) for i in range(10)]          # exactly 10: nothing
    txns += [_txn(100 + i, "c11", "a", 0.1 * i) for i in range(11)]   # 11: one alert
    txns += [_txn(200 + i, "c20", "a", 0.1 * i) for i in range(20)]   # 20: one alert, n=20
    d = _lists(tables, txns)
    got = {r.customer_id: (r.n, r.first_seq) for r in fraud.velocity_alerts(spark, d).collect()}
    assert got == {"c11": (11, 100), "c20": (20, 200)}


def test_city_changes_a_b_a_a_and_empty_city(spark, tables):
    cities = ["A", "b", "a", "a", "", "C", "d"]
    # A->b change 1, b->a change 2 (alert), a->a none (alert), a->'' change 3 (alert),
    # ''->C none, C->d change 4
    txns = [_txn(i, "c1", c, i * 0.5) for i, c in enumerate(cities)]
    got = sorted((r.seq, r.changes) for r in fraud.city_change_alerts(spark, _lists(tables, txns)).collect())
    assert got == [(2, 2), (3, 2), (4, 3), (5, 3), (6, 4)]


def test_city_change_groups_by_window(spark, tables):
    txns = [_txn(0, "c1", "a", 8), _txn(1, "c1", "b", 9), _txn(2, "c1", "a", 10), _txn(3, "c1", "b", 11)]
    assert fraud.city_change_alerts(spark, _lists(tables, txns)).count() == 0


def test_watch_lists_ignore_duplicates_and_count_redeliveries(spark, tables):
    txns = [_txn(1, "c1", "a", 0), _txn(2, "c1", "a", 1, txn="TX000001"),
            _txn(3, "c2", "a", 2, card="100000000009"), _txn(4, "C1", "a", 3)]
    d = _lists(tables, txns)
    assert sorted(r.seq for r in fraud.watchlist_alerts(spark, d).collect()) == [1, 2]
    assert [r.seq for r in fraud.lost_card_alerts(spark, d).collect()] == [3]
    rules = sorted((r.rule, r.seq) for r in fraud.fraud_alerts(spark, d).collect())
    assert rules == [("alarmed_customer", 1), ("alarmed_customer", 2), ("lost_card", 3)]


def test_evolving_list_sees_only_earlier_entries(spark, tables):
    d = tables(
        staff=([(1, "E1", "Nia", "r", "D", "x"), (5, "E1", "Nia", "r", "D", "x"), (6, "E2", None, "r", "D", "x")],
               "seq long, emp_id string, name string, role string, dept string, dept_code string"),
        staff_exclusions=([("E1", "Nia", "r", "D", "x", 3), ("E1", "Nia", "r", "D", "x", 3)],
                          "emp_id string, name string, role string, dept string, dept_code string, seq long"),
        staff_locations=([("E1", "CA")], "emp_id string, state string"))
    assert sorted(r.seq for r in staff.evolving_lookup(spark, d).collect()) == [1, 6]
    assert sorted(r.seq for r in staff.exclusion_join(spark, d).collect()) == [6]


def test_outer_joins_write_null_text(spark, tables):
    d = tables(
        staff=([(1, "E1", "Ann", "r", "D", "x"), (2, "E2", None, "r", "D", "x")],
               "seq long, emp_id string, name string, role string, dept string, dept_code string"),
        staff_locations=([("E1", "CA"), ("E1", None), ("E9", "TX")], "emp_id string, state string"),
        staff_exclusions=([], "emp_id string, name string, role string, dept string, dept_code string, seq long"))
    full = sorted(tuple(r) for r in staff.join_full(spark, d).collect())
    assert full == [("E1", "Ann", "CA"), ("E1", "Ann", "NULL"), ("E2", "NULL", "NULL"), ("E9", "NULL", "TX")]
    inner = sorted([tuple(r) for r in staff.join_inner(spark, d).collect()], key=str)
    assert inner == sorted([("E1", "Ann", "CA"), ("E1", "Ann", None)], key=str)
    for strategy in ("broadcast", "shuffle_hash", "merge"):
        for side in ("left", "right"):
            got = [tuple(r) for r in staff.join_hinted(spark, d, strategy, side).collect()]
            assert sorted(got, key=str) == inner


def test_ongoing_trips_reject_bad_counts_only_when_ongoing(spark, tables, tmp_path):
    rows = [("c1", "p", "t", "Dee", "yes", "A", "X", "2"), ("c1", "p", "t", "Dee", "YES", "A", "X", "4"),
            ("c2", "p", "t", "Eve", " yes", "A", "Y", "9"), ("c3", "p", "t", "Eve", "no", "B", "Y", "x"),
            ("c4", "p", "t", "Eve", "Yes", "B", None, "two"), ("c5", "p", "t", "Eve", None, "B", "Z", "1"),
            ("c6", "p", "t", "Eve", "yes", "B", "Y", "6")]
    d = tables(cab_trips=(rows, "cab_id string, plate string, cab_type string, driver string, status string, "
                                "pickup string, destination string, passengers string"))
    rejects = str(tmp_path / "rejects")
    good = cabs.ongoing(spark, d, rejects_out=rejects)
    assert sorted(r.passengers for r in good.collect()) == [2, 4, 6]
    assert [r.cab_id for r in spark.read.parquet(rejects).collect()] == ["c4"]
    top = cabs.popular_destination(spark, d).collect()
    assert [(r.destination, r.passengers) for r in top] == [("X", 6)]
