"""Feeds that load at the same time and their carry rules, on made-up deliveries."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F
from fleetsnap.plans.feeds import CarryRule, Feed, build_histories, write_history
from fleetsnap.sources.tables import read_snapshot

D = lambda d: dt.date(2025, 4, d)


def deliveries(spark):
    return spark.createDataFrame([(D(1), "a", None), (D(1), "b", "sold"), (D(1), None, None), (D(3), "c", None), (D(3), "c", None),
                                  (D(4), "b", None)], "CALC_DT date, ID string, SOLD string")


@pytest.mark.parametrize("rule,expected", [
    ((), {1: "ab-", 3: "cc", 4: "b"}),
    (("ID",), {1: "ab", 3: "abcc", 4: "abcc"}),
    (("ID", "SOLD IS NOT NULL"), {1: "ab", 3: "acc", 4: "abcc"}),
    (("ID", "false", True), {1: "ab-", 3: "abcc", 4: "abcc"})], ids=["none", "all", "unsold", "keyless"])
def test_each_feed_has_its_own_carry_rule(spark, scratch, rule, expected):
    carry = CarryRule(*[F.expr(value) if at == 1 else value for at, value in enumerate(rule)])
    write_history(Feed(deliveries(spark), carry), scratch)
    found = {}
    for r in read_snapshot(spark, scratch).collect():
        found.setdefault(r.CALC_DT.day, []).append(r.ID or "-")
    assert {d: "".join(sorted(ids, key=lambda i: (i == "-", i))) for d, ids in found.items()} == expected


def test_report_of_histories_with_a_failed_feed(spark, scratch):
    def broken(target: str) -> None:
        raise ValueError("made up")

    rows = deliveries(spark)
    builders = {"GOOD": lambda target: write_history(Feed(rows, CarryRule("ID")), target), "BROKEN": broken}
    delivered = rows.select(F.lit("GOOD").alias("BASE_NAME"), "CALC_DT").union(rows.select(F.lit("BROKEN"), "CALC_DT").limit(1))
    report, failures = build_histories(spark, builders, delivered, scratch)
    assert {(r[0], r[1].day, *r[2:]) for r in report.collect()} == {
        ("GOOD", 1, 2, 0, 2), ("GOOD", 3, 2, 2, 4), ("GOOD", 4, 1, 3, 4), ("BROKEN", 1, 0, 0, 0)}
    assert list(failures) == ["BROKEN"]
