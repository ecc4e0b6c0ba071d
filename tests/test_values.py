"""Results worked out by hand for small made-up tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetsnap.operators.documents import attach_children, nest, pack_without_nulls, section_keys
from fleetsnap.operators.quality import column_catalog, column_value_checks
from fleetsnap.operators.schema import apply_overrides
from fleetsnap.operators.sinks import update_where, upsert
from fleetsnap.plans.documents import as_variant_documents, combine_documents
from fleetsnap.plans.landing import LOG_SCHEMA, latest_runs
from tests.helpers import canon

DAY, RUN = dt.date(2025, 4, 30), dt.datetime(2025, 5, 1, 6)


def test_combined_documents(spark):
    assets = spark.createDataFrame([(DAY, "007", "01", "L1"), (DAY, "007", "01", "L1"), (DAY, "008", "02", "L1"), (DAY, "009", "01", "none")],
                                   "CALC_DT date, ASSETNUMBER string, CLIENTNUMBER string, LENDERCODE string")
    clients = spark.createDataFrame([(DAY, "01", "One")], "CALC_DT date, CLIENTID string, CLIENTNAME string")
    leases = spark.createDataFrame([(DAY, "007", "01", "c1"), (DAY, "007", "01", "c2")],
                                   "CALC_DT date, ASSETNUMBER string, CLIENTNUMBER string, CONTRACTNUMBER string")
    invoices = spark.createDataFrame([(DAY, 7, 1, 5), (DAY, 7, 1, 5), (DAY, 7, 2, 6), (DAY - dt.timedelta(1), 7, 1, 4)],
                                     "CALC_DT date, ASSETNUMBER long, CLIENTNUMBER long, INVOICENUMBER long")
    lookup = spark.createDataFrame([("L1", DAY, DAY, Decimal(10), "E"), ("L1", DAY, None, Decimal(11), "E")],
                                   "FLEETCO_ID_INPUT string, START_DT date, END_DT date, FLEETCO_ID decimal(38,0), FLEETCO_ENTITY string")
    docs = combine_documents(assets, clients, leases, invoices, lookup, RUN)
    rows = docs.select("ASSET_ID", "FLEETCO_ID", "ASSET_JSON.CLIENT_DATA.CLIENTNAME", "ASSET_JSON.LEASE_DATA.CONTRACTNUMBER",
                       F.transform("RECV_JSON", lambda i: i["INVOICENUMBER"]), "LOAD_TIMESTAMP").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("007", Decimal(10), "One", "c1", [5, 5], RUN), ("007", Decimal(10), "One", "c2", [5, 5], RUN),
        ("008", Decimal(10), None, None, [], RUN)]
    stored = as_variant_documents(docs).where("ASSET_ID = '008'").select(
        F.variant_get("ASSET_JSON", "$.ASSET_DATA.CLIENTNUMBER", "string"), section_keys(F.col("ASSET_JSON"), "CLIENT_DATA")).first()
    assert stored[0] == "02" and sorted(stored[1]) == ["CALC_DT", "CLIENTID", "CLIENTNAME"]


def test_children_and_packing(spark):
    parents = spark.createDataFrame([(1, "a", None), (2, None, None)], "k int, x string, y string")
    children = spark.createDataFrame([(1, 3), (1, None), (1, 2)], "k int, v int")
    joined = attach_children(parents, nest(children, ["k"], ["v"], "vs"), "k", "vs", "struct<v:int>")
    assert {r.k: [c.v for c in r.vs] for r in joined.collect()} == {1: [None, 2, 3], 2: []}
    packed = parents.select("k", F.map_keys(pack_without_nulls(["x", "y"])).alias("names"))
    assert {r.k: r.names for r in packed.collect()} == {1: ["x"], 2: []}


def test_overrides_in_force(spark):
    types = spark.createDataFrame([("T", DAY, "A", 1, "int"), ("T", DAY, "B", 2, "int"), ("T", DAY, "C", 3, "int")],
                                  "BASE_NAME string, CALC_DT date, COLUMN_NAME string, POSITION int, DATA_TYPE string")
    rows = [("STAGE", "T", "a", "NUMBER(9,2)", "2025-01-01", "2025-12-31"), ("STAGE", "T", "A", "DATE", "2025-04-01", "2025-04-30"),
            ("STAGE", "T", "B", "DATE", "2025-01-01", "2025-04-29"), ("STAGE", "T", "B", "DATE", "2025-01-01", None),
            ("OTHER", "T", "C", "DATE", "2025-01-01", "2025-12-31")]
    overrides = spark.createDataFrame([(*r, RUN, "x") for r in rows], "SCHEMA_NAME string, TABLE_NAME string, COLUMN_NAME string, "
                                      "DATA_TYPE string, START_DT string, END_DT string, LAST_UPDATE_DTTM timestamp_ntz, LAST_UPDATE_BY string")
    found = {r.COLUMN_NAME: (r.OVERRIDE_TYPE, r.FINAL_TYPE) for r in apply_overrides(types, overrides).collect()}
    assert found == {"A": ("date", "date"), "B": (None, "int"), "C": (None, "int")}


def test_upsert_and_conditional_update(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (None, "n", "keep"), (3, "c", "keep")], "k int, v string, w string")
    source = spark.createDataFrame([(1, "A", "no"), (None, None, "no"), (4, "D", "no")], "k int, v string, w string")
    merged = upsert(target, source, ["k"], ["v"])
    assert canon(merged.collect()) == canon([(1, "A", "keep"), (None, None, "keep"), (3, "c", "keep"), (4, "D", None)])
    updated = update_where(target, F.col("k") > 1, {"v": "new", "w": F.upper("v")})
    assert canon(updated.collect()) == canon([(1, "a", "keep"), (None, "n", "keep"), (3, "new", "C")])


def test_latest_run_of_each_table(spark):
    names = LOG_SCHEMA.fieldNames()
    entry = lambda table, file, hour, action: tuple({"TARGET_TABLE": table, "SOURCE_FILE": file, "ACTION_TYPE": action,
                                                     "RUN_TS": dt.datetime(2025, 5, 1, hour)}.get(n) for n in names)
    log = spark.createDataFrame([entry("T", "f1", 1, "START"), entry("T", "f1", 1, "ADD"), entry("T", "f2", 2, "START"),
                                 entry("T", "f2", 2, "SUMMARY"), entry("U", "f1", 1, "START")], LOG_SCHEMA)
    assert sorted((r.TARGET_TABLE, r.SOURCE_FILE, r.ACTION_TYPE) for r in latest_runs(log).collect()) == [
        ("T", "f2", "START"), ("T", "f2", "SUMMARY"), ("U", "f1", "START")]


def test_column_checks_and_catalog(spark):
    values = spark.createDataFrame([("f", "N", "1.25"), ("f", "N", "x"), ("f", "N", None), ("f", "T", "x")], "F string, COLUMN_NAME string, VALUE string")
    found = {r.COLUMN_NAME: tuple(r)[2:] for r in column_value_checks(values, {"N": "decimal(5,2)"}, ["N"], ["F"]).collect()}
    assert found == {"N": (3, 1, 1, False), "T": (1, 0, 0, None)}
    schema = spark.createDataFrame([], "a decimal(5,2), b date").schema
    assert [tuple(r) for r in column_catalog(spark, {"T1": schema}).orderBy("POSITION").collect()] == [
        ("t1", "A", 1, "decimal(5,2)", 5, 2, True), ("t1", "B", 2, "date", None, None, True)]
