"""Two stored copies compared by their checksums; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from fleetsnap.operators.checksums import differing_buckets, differing_rows, write_checked

SCHEMA = "CALC_DT date, K string, V int"
D = lambda day: dt.date(2025, 4, day)


def test_only_differing_buckets_are_compared(spark, scratch):
    rows = [(D(1 + i % 3), f"k{i}", i) for i in range(600)] + [(D(1), None, 1), (D(1), None, 1), (None, "x", None)]
    changed = [r for r in rows if r[1] not in ("k7", "k9")] + [(D(2), "k7", -1), (D(1), None, 1)]
    write_checked(spark.createDataFrame(rows, SCHEMA), f"{scratch}/a", ["K"])
    write_checked(spark.createDataFrame(changed[::-1], SCHEMA).select("V", "K", "CALC_DT"), f"{scratch}/b", ["K"])
    assert differing_buckets(spark, f"{scratch}/a", f"{scratch}/b").count() == 3
    found = differing_rows(spark, f"{scratch}/a", f"{scratch}/b")
    assert {tuple(r) for r in found.select("CALC_DT", "K", "V", "LEFT_ROWS", "RIGHT_ROWS").collect()} == {
        (D(2), "k7", 7, 1, 0), (D(2), "k7", -1, 0, 1), (D(1), "k9", 9, 1, 0), (D(1), None, 1, 2, 3)}
    plan = found._jdf.queryExecution().toString()
    assert "In(_BUCKET" in plan or "EqualTo(_BUCKET" in plan
    write_checked(spark.createDataFrame(rows, SCHEMA).orderBy(F.rand(1)), f"{scratch}/c", ["K"])
    assert differing_rows(spark, f"{scratch}/a", f"{scratch}/c").count() == 0


def test_a_copy_without_rows(spark, scratch):
    rows = spark.createDataFrame([(D(1), "k", 1)], SCHEMA)
    write_checked(rows, f"{scratch}/a", ["K"])
    write_checked(rows.limit(0), f"{scratch}/b", ["K"])
    assert [r.RIGHT_ROWS for r in differing_rows(spark, f"{scratch}/a", f"{scratch}/b").collect()] == [0]


def test_all_dates_of_a_key_are_stored_together(spark, scratch):
    rows = spark.range(400).select(F.date_add(F.lit(D(1)), (F.col("id") % 20).cast("int")).alias("CALC_DT"),
                                   F.concat(F.lit("k"), (F.col("id") / 20).cast("int")).alias("K"), F.lit(1).alias("V"))
    write_checked(rows, f"{scratch}/a", ["K"])
    files = spark.read.parquet(f"{scratch}/a/rows").groupBy("K").agg(F.count_distinct("_metadata.file_path").alias("n"), F.count("*").alias("rows"))
    # A key at the border of two files stands in both.
    assert files.count() == 20 and files.where("rows <> 20 OR n > 2").count() == 0
