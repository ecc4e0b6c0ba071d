import datetime as dt

from pyspark.sql import functions as F

from fleetsnap.operators.sinks import delete_and_insert, delete_where, replace_partitions, replace_snapshot
from fleetsnap.sources.tables import read_snapshot

D = lambda day: dt.date(2025, 4, day)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_replace_is_repeatable_and_empty_clears(spark, scratch):
    base = spark.createDataFrame([(D(1), "a"), (D(1), "a"), (D(2), "b")], "CALC_DT date, K string")
    replace_partitions(base, scratch)
    new = spark.createDataFrame([("c",)], "K string")
    replace_snapshot(new, scratch, D(2))
    replace_snapshot(new, scratch, D(2))
    assert rows(read_snapshot(spark, scratch)) == [(D(1), "a"), (D(1), "a"), (D(2), "c")]
    replace_snapshot(new.limit(0), scratch, D(1))
    assert rows(read_snapshot(spark, scratch)) == [(D(2), "c")]


def test_new_columns_widen_the_history(spark, scratch):
    replace_partitions(spark.createDataFrame([(D(1), "a")], "CALC_DT date, K string"), scratch)
    replace_snapshot(spark.createDataFrame([("b", 5)], "k string, n int"), scratch, D(2))
    assert rows(read_snapshot(spark, scratch)) == sorted([(D(1), "a", None), (D(2), "b", 5)], key=str)


def test_delete_keeps_null_condition_rows(spark, scratch):
    base = spark.createDataFrame([(D(1), "Y"), (D(1), None), (D(1), " "), (D(2), "Y")], "CALC_DT date, F string")
    replace_partitions(base, scratch)
    assert delete_where(spark, scratch, (F.col("F") == "Y") & (F.col("CALC_DT") < F.lit(D(2)))) == 1
    assert rows(read_snapshot(spark, scratch)) == sorted([(D(1), None), (D(1), " "), (D(2), "Y")], key=str)


def test_delete_and_insert_keeps_one_copy(spark, scratch):
    base = spark.createDataFrame([(D(1), "old"), (D(2), "keep")], "CALC_DT date, V string")
    replace_partitions(base, scratch)
    new = spark.createDataFrame([(D(1), "new")], "CALC_DT date, V string")
    for _ in range(2):
        delete_and_insert(spark, scratch, "CALC_DT = DATE'2025-04-01'", new)
    assert rows(read_snapshot(spark, scratch)) == [(D(1), "new"), (D(2), "keep")]


def test_timestamp_literals_ignore_the_session_time_zone(spark):
    from fleetsnap.sources.tables import as_timestamp
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(as_timestamp(dt.datetime(2025, 5, 2, 8, 0)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2025, 5, 2, 8, 0)
