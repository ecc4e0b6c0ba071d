"""Delta history operators against day-by-day brute force on small built rows."""

import datetime as dt

from fleetsnap.operators.history import as_of, backfill, carry_forward
from fleetsnap.operators.joins import not_in, not_in_by_date

D = lambda day: dt.date(2025, 4, day)
SCHEMA = "CALC_DT date, ASSET_ID string, V string"

# Deliveries with repeats, a key twice in one day, a NULL key, and missed days (5 and 8).
ROWS = [(D(1), "a", "1"), (D(1), "b", "1"), (D(1), "c", "1"), (D(1), "c", "1"),
        (D(2), "a", "2"), (D(2), "a", "2b"),
        (D(3), "d", "3"), (D(3), None, "n"),
        (D(4), "b", "4"),
        (D(6), "e", "6"),
        (D(7), "a", "7"),
        (D(9), "b", "9")]


def brute_carry(rows):
    snaps, out = {}, []
    for day in sorted({r[0] for r in rows}):
        deliv = [r for r in rows if r[0] == day]
        snap = list(deliv)
        prev = snaps.get(day - dt.timedelta(days=1))
        keys = {r[1] for r in deliv}
        if prev is not None and None not in keys:
            snap += [(day,) + r[1:] for r in prev if r[1] is not None and r[1] not in keys]
        snaps[day] = snap
        out += snap
    return sorted(out, key=str)


def brute_backfill(rows, end):
    out = []
    keys = {r[1] for r in rows if r[1] is not None}
    for k in keys:
        dates = sorted({r[0] for r in rows if r[1] == k})
        day = dates[0]
        while day <= end:
            latest = max(x for x in dates if x <= day)
            out += [(day,) + r[1:] for r in rows if r[1] == k and r[0] == latest]
            day += dt.timedelta(days=1)
    return sorted(out, key=str)


def test_carry_forward_matches_day_by_day(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((tuple(r) for r in carry_forward(df, "ASSET_ID").collect()), key=str)
    assert got == brute_carry(ROWS)


def test_backfill_matches_latest_row_per_day(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((tuple(r) for r in backfill(df, "ASSET_ID", D(10)).collect()), key=str)
    assert got == brute_backfill(ROWS, D(10))


def test_as_of_keeps_all_rows_of_latest_delivery(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in as_of(df, "ASSET_ID", D(3)).collect())
    assert got == sorted([(D(2), "a", "2"), (D(2), "a", "2b"), (D(1), "b", "1"), (D(1), "c", "1"),
                          (D(1), "c", "1"), (D(3), "d", "3")])


def test_not_in_sql_semantics(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    with_null = spark.createDataFrame([("a",), (None,)], "k2 string")
    without_null = spark.createDataFrame([("a",)], "k2 string")
    empty = spark.createDataFrame([], "k2 string")
    assert not_in(left, with_null, "k", "k2").count() == 0
    assert [r.k for r in not_in(left, without_null, "k", "k2").collect()] == ["b"]
    assert not_in(left, empty, "k", "k2").count() == 3


def test_not_in_by_date_only_for_consecutive_days(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.TARGET_DT, r.ASSET_ID) for r in not_in_by_date(df, "ASSET_ID").collect()}
    # Day 3 holds a NULL key, so nothing from day 2 qualifies; day 5 has no delivery.
    assert (D(2), "b") in got and (D(2), "c") in got and (D(2), "a") not in got
    assert not any(t == D(3) for t, _ in got)
    assert not any(t == D(5) for t, _ in got)


def test_left_join_hot_right_equals_left_join(spark):
    from fleetsnap.operators.joins import left_join_hot_right
    from pyspark.sql import functions as F
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, 10), (1, 11)] + [(2, i) for i in range(50)] + [(None, 0)], "rk int, x int")
    got = left_join_hot_right(left, right, [F.col("k")], [F.col("rk")])
    want = left.join(right, left["k"] == right["rk"], "left")
    assert sorted(map(str, got.select("k", "v", "rk", "x").collect())) == sorted(map(str, want.collect()))
