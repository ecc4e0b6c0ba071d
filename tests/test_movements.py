"""Comparisons of neighbouring deliveries and snapshots, on stored tables and on small built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetsnap.operators.history import carry_until
from fleetsnap.plans import movements
from fleetsnap.plans.history import client_snapshots
from tests.helpers import canon, duck

CASES = [
    (movements.key_churn, movements.KEY_CHURN_SQL),
    (movements.pool_moves, movements.POOL_MOVES_SQL),
    (movements.receivables_bridge, movements.RECEIVABLES_BRIDGE_SQL),
    (movements.unsold_vehicles, movements.UNSOLD_VEHICLES_SQL),
    (movements.sold_vehicles, movements.SOLD_VEHICLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    assert canon(query(spark, folder).collect()) == canon(duck(folder, sql))


def test_a_leaving_key_is_not_carried_until_delivered_again(spark):
    rows = [("2025-01-01", "a", None), ("2025-01-01", "b", "x"), ("2025-01-01", "b", None), ("2025-01-03", None, None),
            ("2025-01-07", "b", None), ("2025-01-09", "c", None), ("2025-01-09", "c", None)]
    deliveries = spark.createDataFrame(rows, "CALC_DT string, k string, sold string")
    found = sorted((r.CALC_DT[-1], r.k) for r in carry_until(deliveries, "k", F.col("sold").isNotNull()).collect())
    assert found == [("1", "a"), ("1", "b"), ("1", "b"), ("3", "a"), ("7", "a"), ("7", "b"),
                     ("9", "a"), ("9", "b"), ("9", "c"), ("9", "c")]


def test_comparison_counts_null_as_a_value_and_repeats_once(spark):
    rows = [(1, 2, None, "x"), (1, 2, None, "x"), (2, None, None, "x"), (1, 2, "a", None), (2, None, "a", "y"), (1, 2, "b", "z")]
    found = movements.compared(spark.createDataFrame(rows, "CALC_DT int, NEXT_DT int, k string, v string"), ["k"])
    assert {r.k: (r.now, r.before, r.same) for r in found.where("CALC_DT = 2").collect()} == {
        None: (True, True, True), "a": (True, True, False), "b": (False, True, False)}


def test_client_snapshots_lose_no_row_or_column(spark):
    path = lambda day: f"/landing/2025_01/2025_01_{day}/Fleet_Client_Data_202501{day}.000.txt"
    files = {"01": ["FLEET_ID|FLEET_NAME|SIC6_CODE", "001|Oslo|07", "002|Rome|", "|none|1"],
             "02": ["fleet_name|FLEET_ID", "Bonn|002", "Bonn|002"],
             "03": ["FLEET_ID|FLEET_NAME", "001|a|b"],  # a line that doesn't fit its header
             "05": ["FLEET_ID"]}
    lines = [(path(day), n, line) for day, text in files.items() for n, line in enumerate(text, 1)]
    found = client_snapshots(spark.createDataFrame(lines, "FILE_PATH string, LINE_NO int, LINE string")).collect()
    kept = [("001", "Oslo", "07"), ("002", "Bonn", None), ("002", "Bonn", None)]
    rows = lambda day: sorted(((r.FLEET_ID, r.FLEET_NAME, r.SIC6_CODE) for r in found if r.CALC_DT.day == day), key=str)
    assert rows(1) == [("001", "Oslo", "07"), ("002", "Rome", None), (None, "none", "1")]
    assert rows(2) == rows(5) == kept and not rows(3)
