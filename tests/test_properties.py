"""Property tests on generated deliveries (few examples: each one runs Spark jobs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetsnap.operators.history import backfill, carry_forward
from tests.test_history import SCHEMA, brute_backfill, brute_carry

day = st.integers(min_value=1, max_value=8).map(lambda d: dt.date(2025, 4, d))
key = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
rows = st.lists(st.tuples(day, key, st.sampled_from(["x", "y"])), min_size=1, max_size=14)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(rows)
def test_carry_forward_equals_replay(spark, deliveries):
    df = spark.createDataFrame(deliveries, SCHEMA)
    got = sorted((tuple(r) for r in carry_forward(df, "ASSET_ID").collect()), key=str)
    assert got == brute_carry(deliveries)


@SLOW
@given(rows)
def test_backfill_equals_latest_state_per_day(spark, deliveries):
    df = spark.createDataFrame(deliveries, SCHEMA)
    end = dt.date(2025, 4, 9)
    got = sorted((tuple(r) for r in backfill(df, "ASSET_ID", end).collect()), key=str)
    assert got == brute_backfill(deliveries, end)
