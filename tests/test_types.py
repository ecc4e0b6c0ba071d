from pyspark.sql import functions as F

from fleetsnap.functions.types import (compatibility, fits, inference_aggs, inferred_type, value_shapes,
                                       warehouse_type)


def infer(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(*value_shapes(F.col("v"))).agg(*inference_aggs()).select(inferred_type()).first()[0]


def test_inference_rules(spark):
    assert infer(spark, [".00", "-12.30", "5"]) == "decimal(4,2)"
    assert infer(spark, [".5", "0.25"]) == "decimal(3,2)"
    assert infer(spark, ["0012", "5"]) == "string"          # leading zero keeps text
    assert infer(spark, ["2025-04-30 00:00:00", "2025-01-01"]) == "date"
    assert infer(spark, ["2025-04-30 10:00:00"]) == "timestamp_ntz"
    assert infer(spark, [None, None]) == "string"
    assert infer(spark, ["N/A", "1.00"]) == "string"
    assert infer(spark, [" "]) == "string"                   # a lone space is a value
    assert infer(spark, ["-0.5", "10", "5."]) == "decimal(3,1)"
    assert infer(spark, ["-", "."]) == "string"


def test_fits(spark):
    rows = [("12345678901234567.1",), ("1234567890123456.12",), (".5",), ("2025-02-30",), ("2025-02-28 00:00:00",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(fits(F.col("v"), "decimal(18,2)").alias("d"), fits(F.col("v"), "date").alias("t")).collect()
    assert [r.d for r in got] == [False, True, True, False, False]
    assert [r.t for r in got] == [False, False, False, False, True]


def test_compatibility_rules(spark):
    pairs = [("decimal(10,2)", "decimal(18,2)", "OK"), ("decimal(18,3)", "decimal(18,2)", "ERROR"),
             ("decimal(18,0)", "decimal(18,2)", "ERROR"), ("varchar(16)", "varchar(12)", "ERROR"),
             ("varchar(16)", "string", "OK"), ("timestamp_ntz", "date", "ERROR"), ("date", "timestamp_ntz", "OK"),
             ("string", "decimal(18,2)", "OK"), ("boolean", "boolean", "OK")]
    df = spark.createDataFrame(pairs, "s string, t string, want string")
    verdict, reason = compatibility(F.col("s"), F.col("t"))
    for r in df.select("want", verdict.alias("got"), reason.alias("why")).collect():
        assert r.got == r.want and ((r.why is None) == (r.want == "OK"))


def test_warehouse_spellings(spark):
    df = spark.createDataFrame([("NUMBER(18,2)",), ("NUMBER(6)",), ("VARCHAR(12)",), ("DATE",)], "t string")
    assert [r[0] for r in df.select(warehouse_type(F.col("t"))).collect()] == [
        "decimal(18,2)", "decimal(6,0)", "string", "date"]
    assert df.select(warehouse_type(F.col("t"), keep_varchar=True)).collect()[2][0] == "varchar(12)"


def test_drift_over_several_tables(spark):
    from fleetsnap.operators.schema import drift
    src = spark.createDataFrame([("T1", "a", "decimal(10,2)"), ("T1", "new", "string"), ("T2", "A", "timestamp_ntz")],
                                "TABLE_NAME string, COLUMN_NAME string, SOURCE_TYPE string")
    tgt = spark.createDataFrame([("T1", "A", "decimal(18,2)"), ("T2", "a", "date"), ("T2", "only", "string")],
                                "TABLE_NAME string, COLUMN_NAME string, TARGET_TYPE string")
    got = {(r.TABLE_NAME, r.COLUMN_NAME): r.ACTION for r in drift(src, tgt, ["TABLE_NAME"], ["TABLE_NAME"]).collect()}
    assert got == {("T1", "a"): "INFO", ("T1", "new"): "ADD_COLUMN", ("T2", "A"): "ERROR"}


def test_compare_layout_and_audit_rows(spark):
    import datetime as dt
    from fleetsnap.plans.landing import audit_rows, compare_layout
    report = compare_layout(spark, [("ID", "string"), ("AMT", "decimal(18,3)"), ("NEW", "date"), ("D", "date")],
                            {"ID": "string", "AMT": "decimal(18,2)", "D": "timestamp_ntz"})
    assert [a for *_, a in report] == ["INFO", "ERROR", "ADD_COLUMN", "INFO"]
    rows = audit_rows(report, "f", dt.datetime(2025, 4, 30, 6), "T_HIST")
    assert [(r[1], r[4], r[7]) for r in rows] == [(0, "START", "STARTED"), (1, "INFO", "SUCCESS"),
                                                  (2, "ERROR", "ERROR"), (3, "ADD_COLUMN", "SUCCESS"),
                                                  (4, "INFO", "SUCCESS"), (5, "SUMMARY", "ERROR")]
