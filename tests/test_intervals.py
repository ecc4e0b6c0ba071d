"""Interval histories and joins against plain replays; all rows are made up for the test."""

import datetime as dt
import random

from fleetsnap.operators.history import backfill
from fleetsnap.operators.intervals import apply_deliveries, join_in_force, valid_on
from fleetsnap.operators.joins import effective_join
from fleetsnap.sources.tables import read_snapshot
from tests.helpers import canon

START = dt.date(2025, 1, 20)
SCHEMA = "CALC_DT date, ID string, A string, B string"


def test_history_equals_daily_snapshots_after_late_deliveries(spark, scratch):
    rng = random.Random(7)
    rows = [(START + dt.timedelta(d), f"k{rng.randint(0, 6)}", *rng.choice([("x", None), (None, "x"), ("y", "z")]))
            for d in rng.sample(range(60), 25) for _ in range(rng.randint(1, 6))]
    rows += rows[:5] + [(START, None, "no key", None)]
    late = [r for r in rows if (r[0] - START).days % 5 == 0]
    first = [r for r in rows if r not in late]
    for arrival, part in (("1", first), ("2", late), ("2", late), ("3", [])):  # the late part also twice, and nothing
        path = apply_deliveries(spark.createDataFrame(part, SCHEMA), scratch, "ID", arrival)
        history = read_snapshot(spark, path).drop("ENDS")
        if arrival == "1":
            assert history.count() > 0
    daily = backfill(spark.createDataFrame(sorted(set(rows), key=str), SCHEMA), "ID", START + dt.timedelta(70)).collect()
    for day in (START + dt.timedelta(d) for d in range(0, 71, 3)):
        held = valid_on(history, day).select("ID", "A", "B").collect()
        assert canon(held) == canon([(r.ID, r.A, r.B) for r in daily if r.CALC_DT == day])
    # A state that is sent again doesn't end: neighbouring intervals of a key always differ.
    spans = {}
    for r in history.collect():
        spans.setdefault((r.ID, r.VALID_FROM, r.VALID_TO), set()).add((r.A, r.B))
    for (key, _, end), state in spans.items():
        assert end is None or state != next(s for (k, begin, _), s in spans.items() if k == key and begin == end + dt.timedelta(1))


def test_join_in_force_equals_effective_join(spark):
    rng = random.Random(3)
    day = lambda: dt.date(2010, 1, 1) + dt.timedelta(rng.randint(0, 6000))
    periods = [(rng.choice("abc"), begin := day(), begin + dt.timedelta(rng.choice([-1, 0, 6, 300, 5000])), i) for i in range(150)]
    periods += [("a", day(), None, 900), (None, day(), None, 901), ("d", dt.date(1901, 1, 1), None, 902)]
    rows = [(rng.choice("abcde"), day()) for _ in range(300)] + [(None, day())]
    rows += rows[:9]
    left = spark.createDataFrame(rows, "K string, CALC_DT date")
    lookup = spark.createDataFrame(periods, "K string, START_DT date, END_DT date, N int")
    found = join_in_force(left, lookup, "K").select("K", "CALC_DT", "N").collect()
    plain = effective_join(left, lookup.withColumnRenamed("K", "L"), "K", "L", how="left", open_end=True).select("K", "CALC_DT", "N")
    assert canon(found) == canon(plain.collect())
