"""Loads lose no column, row or folder. All deliveries here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetsnap.operators.history import backfill
from fleetsnap.operators.schema import infer_types, store_type_states, types_to_date
from fleetsnap.operators.sinks import replace_partitions
from fleetsnap.plans.landing import SchemaGateError, compare_layout, load_history, require_compatible
from fleetsnap.sources.landing import read_text_landing, resolved_root
from fleetsnap.sources.tables import read_snapshot

REGISTRY = "BASE_NAME string, DELTA_IND boolean, KEY_COLUMNS array<string>, TEMPLATE_DELTA_SQL string, DYNAMIC_RAW_IND boolean"
OVERRIDES = ("SCHEMA_NAME string, TABLE_NAME string, COLUMN_NAME string, DATA_TYPE string, START_DT string, "
             "END_DT string, LAST_UPDATE_DTTM timestamp, LAST_UPDATE_BY string")


def deliver(root, day, name, text):
    folder = root / f"{day:%Y_%m}" / f"{day:%Y_%m_%d}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{name}_{day:%Y%m%d}.a.txt").write_text(text, encoding="utf-8")


def test_history_takes_undeclared_columns_and_skips_empty_dates(spark, scratch, tmp_path):
    days = [dt.date(2025, 4, 1), dt.date(2025, 4, 2), dt.date(2025, 4, 3)]
    deliver(tmp_path, days[0], "Tyres", "ID|BRANDNEW\na|7\n")
    deliver(tmp_path, days[1], "Tyres", "")
    deliver(tmp_path, days[2], "Tyres", "ID|BRANDNEW\nb|8\n")
    files, lines = read_text_landing(spark, str(tmp_path))
    status = load_history(files, lines, "TYRES", [("ID", "string")], f"{scratch}/hist", f"{scratch}/raw", dates=days,
                          root=resolved_root(spark, str(tmp_path)))
    assert [status[d] for d in days] == ["LOADED", "no file has a header", "LOADED"]
    rows = read_snapshot(spark, f"{scratch}/hist").select("ID", F.col("BRANDNEW").cast("int")).collect()
    assert sorted(map(tuple, rows)) == [("a", 7), ("b", 8)]


def test_lossy_type_change_stops_before_any_write(spark, scratch, tmp_path):
    days = [dt.date(2025, 4, 1), dt.date(2025, 4, 2)]
    deliver(tmp_path, days[0], "Tyres", "ID|SIZE\na|7\n")
    deliver(tmp_path, days[1], "Tyres", "ID|SIZE|BRANDNEW\nb|7.1234|1\n")
    files, lines = read_text_landing(spark, str(tmp_path))
    with pytest.raises(SchemaGateError, match="SIZE"):
        require_compatible(compare_layout(spark, [("ID", "string"), ("SIZE", "decimal(12,4)")], {"ID": "string", "SIZE": "decimal(12,2)"}))
    status = {}
    for day, kind in zip(days, ("decimal(12,2)", "decimal(12,4)")):
        status |= load_history(files, lines, "TYRES", [("ID", "string"), ("SIZE", kind)], f"{scratch}/hist", f"{scratch}/raw",
                               dates=[day], root=resolved_root(spark, str(tmp_path)))
    assert status == {days[0]: "LOADED", days[1]: "lossy type change in columns: ['SIZE']"}
    kept = read_snapshot(spark, f"{scratch}/hist")
    assert [(r.ID, r.SIZE) for r in kept.collect()] == [("a", 7)] and "BRANDNEW" not in kept.columns


def test_backfill_stops_at_its_end(spark):
    rows = spark.createDataFrame([("k", dt.date(2025, 4, 28)), ("k", dt.date(2025, 5, 5))], "K string, CALC_DT date")
    days = [r.CALC_DT.day for r in backfill(rows, "K", "2025-04-30").orderBy("CALC_DT").collect()]
    assert days == [28, 29, 30]


def test_partitioned_writes_make_few_files(spark, scratch):
    rows = spark.range(4000, numPartitions=8).select(
        "id", F.date_add(F.lit("2025-04-01").cast("date"), F.pmod("id", F.lit(10)).cast("int")).alias("CALC_DT"))
    replace_partitions(rows, scratch)
    files = spark.read.parquet(scratch).select(F.input_file_name()).distinct().count()
    assert files == 10


def test_types_to_date_need_no_file_twice(spark, scratch, tmp_path):
    days = [dt.date(2025, 4, 1), dt.date(2025, 4, 2), dt.date(2025, 4, 3)]
    for day, row in zip(days, ("7|2025-04-01|x", "1.25|2025-04-02|", "12345||007")):
        deliver(tmp_path, day, "Tyres", f"SIZE|MADE|NOTE\n{row}\n")
    _, lines = read_text_landing(spark, str(tmp_path))
    for day in days:  # each delivery is read when it comes
        store_type_states(lines.where(F.col("FILE_PATH").contains(f"{day:%Y%m%d}")), scratch)
    found = {(r.CALC_DT.day, r.COLUMN_NAME): (r.DELIVERED_TYPE, r.TYPE_TO_DATE) for r in types_to_date(read_snapshot(spark, scratch)).collect()}
    assert [found[d, "SIZE"] for d in (1, 2, 3)] == [
        ("decimal(1,0)", "decimal(1,0)"), ("decimal(3,2)", "decimal(3,2)"), ("decimal(5,0)", "decimal(7,2)")]
    assert found[3, "MADE"] == ("string", "date") and found[3, "NOTE"] == ("string", "string")
    at_once = {r.COLUMN_NAME: r.DATA_TYPE for r in infer_types(lines, ["BASE_NAME"]).collect()}
    assert at_once == {column: kind for (day, column), (_, kind) in found.items() if day == 3}
