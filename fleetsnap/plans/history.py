"""Vehicle and asset histories: delta snapshots, point-in-time views and
snapshot maintenance (replace, evolve, delete, append)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from fleetsnap.functions.names import feed_name, folder_date
from fleetsnap.operators.history import as_of, backfill, carry_forward, carry_until
from fleetsnap.operators.joins import not_in_by_date
from fleetsnap.operators.sinks import (append_by_name, create_empty, delete_where,
                                       replace_partitions, replace_snapshot)
from fleetsnap.session import work_dir
from fleetsnap.sources.landing import headers, split_lines
from fleetsnap.sources.tables import as_date, read_snapshot, read_table

VEHICLE_KEY = "ASSET_ID"
HISTORY_END = dt.date(2025, 4, 30)
AS_OF_DATE = dt.date(2025, 4, 20)
CLIENT_COLUMNS = ["FLEET_ID", "RELATIONSHIP", "FLEET_NAME", "BANKRUPTCY_TYPE", "RELATIONSHIP_FITCH_LONG_TERM_CODE",
                  "RELATIONSHIP_MOODYS_LONG_TERM_CODE", "RELATIONSHIP_SP_LONG_TERM_CODE", "SIC6_CODE",
                  "INVESTMENT_GRADE", "SIC6_NAME"]


def vehicle_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of yesterday's vehicle delivery whose key is NOT IN today's delivery."""
    d = read_table(spark, folder, "vehicle_deltas")
    r = not_in_by_date(d, VEHICLE_KEY)
    return r.select("TARGET_DT", "CALC_DT", "ASSET_ID", "MAKE", "MONTHS_IN_SERVICE_NUM")


def client_deliveries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client rating rows from the lines of their delta files, and the dates (CALC_DT) that give a snapshot.

    Values stay text and columns match by header name. A date without any header,
    or with a line that doesn't fit its header, gives none.
    """
    date = folder_date(F.col("FILE_PATH")).alias("CALC_DT")
    lines = lines.where(feed_name(F.col("FILE_PATH")) == "FLEET_CLIENT_DATA")
    split = split_lines(lines)
    faulty = split.where(F.size("FIELDS") != F.size("NAMES")).select(date).distinct()
    dates = headers(lines).where(F.size("NAMES") > 0).select(date).distinct().join(faulty, "CALC_DT", "left_anti")

    def field(name: str) -> Column:
        return F.nullif(F.get("FIELDS", (F.array_position("NAMES", name) - 1).cast("int")), F.lit("")).alias(name)

    rows = split.select(date, *map(field, CLIENT_COLUMNS)).join(dates, "CALC_DT", "left_semi")
    return rows, dates


def client_snapshots(lines: DataFrame) -> DataFrame:
    """A full snapshot of client ratings per delivery date; rows without a FLEET_ID appear on their own date only."""
    rows, dates = client_deliveries(lines)
    return carry_until(rows, "FLEET_ID", F.lit(False), dates=dates).unionByName(rows.where("FLEET_ID IS NULL"))


def client_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Client ratings as a daily history, written partitioned by date."""
    target = work_dir(spark, "client_rating_hist")
    replace_partitions(client_snapshots(read_table(spark, folder, "landing_lines")), target)
    return read_snapshot(spark, target).select("CALC_DT", *CLIENT_COLUMNS)


def vehicle_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Daily vehicle snapshots by the one-day NOT IN rule, written as a history."""
    d = read_table(spark, folder, "vehicle_deltas")
    target = work_dir(spark, "vehicle_hist")
    replace_partitions(carry_forward(d, VEHICLE_KEY), target)
    return read_snapshot(spark, target).select(*d.columns)


def vehicle_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A full vehicle snapshot for every April day, rebuilt from all deliveries."""
    d = read_table(spark, folder, "vehicle_deltas")
    target = work_dir(spark, "vehicle_backfill")
    replace_partitions(backfill(d, VEHICLE_KEY, HISTORY_END), target)
    return read_snapshot(spark, target).select(*d.columns)


def vehicle_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's latest delivered state on or before a chosen date."""
    d = read_table(spark, folder, "vehicle_deltas")
    r = as_of(d, VEHICLE_KEY, AS_OF_DATE)
    return r.select("ASSET_ID", F.col("CALC_DT").alias("DELIVERY_DT"), "MAKE", "MODEL",
                    "INTEREST_RATE", "MANAGEMENT_FEE_AMT", "SOLD_DT", "MONTHS_IN_SERVICE_NUM",
                    "GARAGESTATE", "VIN")


def asset_snapshot_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Replace dates of an asset history: 04-30 from 04-29's in-service rows, clear 04-25, repeat."""
    assets = read_table(spark, folder, "fleet_assets")
    target = work_dir(spark, "asset_hist")
    replace_partitions(assets, target)

    def in_service_from_29():
        h = read_snapshot(spark, target, dt.date(2025, 4, 29))
        return h.where(F.col("VEHICLESTATUS") == "IN SERVICE").drop("CALC_DT")

    replace_snapshot(in_service_from_29(), target, dt.date(2025, 4, 30))
    replace_snapshot(assets.limit(0).drop("CALC_DT"), target, dt.date(2025, 4, 25))
    replace_snapshot(in_service_from_29(), target, dt.date(2025, 4, 30))
    return read_snapshot(spark, target).select("CALC_DT", "ASSETNUMBER", "CLIENTNUMBER", "LENDERCODE",
                                               "VEHICLESTATUS", "GVWR", "INSERTDATE")


EVOLVE_FROM = dt.date(2025, 4, 25)


def lease_history_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """A lease history started without two columns; later loads add them by name."""
    leases = read_table(spark, folder, "fleet_leases")
    target = work_dir(spark, "lease_hist")
    replace_partitions(leases.where(F.col("CALC_DT") <= as_date(EVOLVE_FROM))
                       .drop("RESIDUALVALUE", "TERMINATIONDATE"), target)
    later = [r[0] for r in leases.where(F.col("CALC_DT") > as_date(EVOLVE_FROM))
             .select("CALC_DT").distinct().orderBy("CALC_DT").collect()]
    for d in later:
        day = leases.where(F.col("CALC_DT") == as_date(d)).drop("CALC_DT")
        # Deliveries name columns in any case and order; loads match them by name.
        day = day.select(*[F.col(c).alias(c.lower()) for c in reversed(day.columns)])
        replace_snapshot(day, target, d)
    return read_snapshot(spark, target).select(
        "CALC_DT", "ASSETNUMBER", "CLIENTNUMBER", "CONTRACTNUMBER", "REMAININGBOOKVALUE",
        "RESIDUALVALUE", "TERMINATIONDATE")


def invoice_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Delete invoice lines flagged 'Y' before 04-25 from an invoice history."""
    inv = read_table(spark, folder, "open_invoices")
    target = work_dir(spark, "invoice_hist")
    replace_partitions(inv, target)
    delete_where(spark, target, (F.col("JDE_FLAG") == "Y") & (F.col("CALC_DT") < as_date("2025-04-25")))
    return read_snapshot(spark, target).select("CALC_DT", "INVOICENUMBER", "JDE_FLAG", "CLIENTNUMBER",
                                               "ASSETNUMBER", "ASSETSUFFIX", "ASSETINVOICEOPENAR")


OPEN_AR_TARGET = StructType([
    StructField("CALC_DT", DateType()), StructField("CLIENTNUMBER", LongType()),
    StructField("OPEN_AR", DecimalType(18, 2)), StructField("OPEN_INVOICES", LongType()),
    StructField("NOTE", StringType()), StructField("RUN_DTTM", TimestampNTZType())])


def open_ar_appends(spark: SparkSession, folder: str) -> DataFrame:
    """Append per-client open amounts twice to an empty target, by column name."""
    inv = read_table(spark, folder, "open_invoices")
    target = work_dir(spark, "open_ar_target")
    create_empty(spark, target, OPEN_AR_TARGET)
    sums = inv.groupBy("CALC_DT", "CLIENTNUMBER").agg(
        F.sum("ASSETINVOICEOPENAR").cast("decimal(18,2)").alias("OPEN_AR"))
    first = sums.select("OPEN_AR", "CLIENTNUMBER", "CALC_DT")
    append_by_name(first, target, OPEN_AR_TARGET)
    second = first.where(F.col("CALC_DT") == as_date("2025-04-30")).withColumn("NOTE", F.lit("month end"))
    append_by_name(second, target, OPEN_AR_TARGET)
    return spark.read.schema(OPEN_AR_TARGET).parquet(target)


VEHICLE_NOT_IN_SQL = """
SELECT CAST(d.CALC_DT AS DATE) AS TARGET_DT, p.CALC_DT, p.ASSET_ID, p.MAKE, p.MONTHS_IN_SERVICE_NUM
FROM vehicle_deltas p
JOIN (SELECT DISTINCT CALC_DT FROM vehicle_deltas) d ON d.CALC_DT = p.CALC_DT + 1
WHERE p.ASSET_ID NOT IN (SELECT ASSET_ID FROM vehicle_deltas x WHERE x.CALC_DT = d.CALC_DT)
"""

VEHICLE_AS_OF_SQL = """
WITH r AS (SELECT * FROM vehicle_deltas WHERE CALC_DT <= DATE '2025-04-20' AND ASSET_ID IS NOT NULL),
m AS (SELECT ASSET_ID, max(CALC_DT) AS D FROM r GROUP BY ASSET_ID)
SELECT r.ASSET_ID, r.CALC_DT AS DELIVERY_DT, MAKE, MODEL, INTEREST_RATE, MANAGEMENT_FEE_AMT, SOLD_DT,
       MONTHS_IN_SERVICE_NUM, GARAGESTATE, VIN
FROM r JOIN m ON r.ASSET_ID = m.ASSET_ID AND r.CALC_DT = m.D
"""

VEHICLE_BACKFILL_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS D FROM range(DATE '2025-04-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)),
k AS (SELECT DISTINCT ASSET_ID, CALC_DT FROM vehicle_deltas WHERE ASSET_ID IS NOT NULL),
pick AS (SELECT k.ASSET_ID, days.D, max(k.CALC_DT) AS P FROM k JOIN days ON k.CALC_DT <= days.D
         GROUP BY k.ASSET_ID, days.D)
SELECT pick.D AS CALC_DT, v.* EXCLUDE (CALC_DT)
FROM pick JOIN vehicle_deltas v ON v.ASSET_ID = pick.ASSET_ID AND v.CALC_DT = pick.P
"""

INVOICE_DELETION_SQL = """
SELECT CALC_DT, INVOICENUMBER, JDE_FLAG, CLIENTNUMBER, ASSETNUMBER, ASSETSUFFIX, ASSETINVOICEOPENAR
FROM open_invoices WHERE NOT coalesce(JDE_FLAG = 'Y' AND CALC_DT < DATE '2025-04-25', false)
"""

ASSET_SNAPSHOT_REPLACEMENT_SQL = """
SELECT CALC_DT, ASSETNUMBER, CLIENTNUMBER, LENDERCODE, VEHICLESTATUS, GVWR, INSERTDATE
FROM fleet_assets WHERE CALC_DT NOT IN (DATE '2025-04-25', DATE '2025-04-30')
UNION ALL
SELECT DATE '2025-04-30', ASSETNUMBER, CLIENTNUMBER, LENDERCODE, VEHICLESTATUS, GVWR, INSERTDATE
FROM fleet_assets WHERE CALC_DT = DATE '2025-04-29' AND VEHICLESTATUS = 'IN SERVICE'
"""

LEASE_HISTORY_EVOLUTION_SQL = """
SELECT CALC_DT, ASSETNUMBER, CLIENTNUMBER, CONTRACTNUMBER, REMAININGBOOKVALUE,
       CASE WHEN CALC_DT > DATE '2025-04-25' THEN RESIDUALVALUE END AS RESIDUALVALUE,
       CASE WHEN CALC_DT > DATE '2025-04-25' THEN TERMINATIONDATE END AS TERMINATIONDATE
FROM fleet_leases
"""

OPEN_AR_APPENDS_SQL = """
WITH s AS (SELECT CALC_DT, CLIENTNUMBER, CAST(sum(ASSETINVOICEOPENAR) AS DECIMAL(18,2)) AS OPEN_AR
           FROM open_invoices GROUP BY CALC_DT, CLIENTNUMBER)
SELECT CALC_DT, CLIENTNUMBER, OPEN_AR, CAST(NULL AS BIGINT) AS OPEN_INVOICES, CAST(NULL AS VARCHAR) AS NOTE,
       CAST(NULL AS TIMESTAMP) AS RUN_DTTM FROM s
UNION ALL
SELECT CALC_DT, CLIENTNUMBER, OPEN_AR, NULL, 'month end', NULL FROM s WHERE CALC_DT = DATE '2025-04-30'
"""


def raw_history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and date: delivery and history counts agree, allowing carried rows."""
    from fleetsnap.plans.landing import ASSET_VALUES, ASSET_VALUES_LAYOUT, _landing, load_history
    from fleetsnap.plans.landing import raw_table_path
    files, lines = _landing(spark, folder)
    root = work_dir(spark, "reconcile")
    status = load_history(files, lines, ASSET_VALUES, ASSET_VALUES_LAYOUT, f"{root}/hist", f"{root}/raw")
    raw_counts = []
    for d, s in status.items():
        n = spark.read.parquet(raw_table_path(f"{root}/raw", ASSET_VALUES, d)).count() if s == "LOADED" else 0
        raw_counts.append((ASSET_VALUES, d, n))
    raw_av = spark.createDataFrame(raw_counts, "BASE_NAME string, CALC_DT date, RAW_ROWS bigint")
    hist_av = (read_snapshot(spark, f"{root}/hist").groupBy("CALC_DT").agg(F.count(F.lit(1)).alias("HIST_ROWS"))
               .select(F.lit(ASSET_VALUES).alias("BASE_NAME"), "CALC_DT", "HIST_ROWS", F.lit(0).cast("bigint").alias("CARRIED"))
               if status and any(s == "LOADED" for s in status.values()) else
               spark.createDataFrame([], "BASE_NAME string, CALC_DT date, HIST_ROWS bigint, CARRIED bigint"))
    d = read_table(spark, folder, "vehicle_deltas")
    raw_v = d.groupBy("CALC_DT").agg(F.count(F.lit(1)).alias("RAW_ROWS")).select(
        F.lit("FLEET_VEHICLE_DATA").alias("BASE_NAME"), "CALC_DT", "RAW_ROWS")
    snaps = carry_forward(d, VEHICLE_KEY, origin_col="_FROM")
    hist_v = snaps.groupBy("CALC_DT").agg(F.count(F.lit(1)).alias("HIST_ROWS"),
                                          F.count_if(F.col("_FROM") != F.col("CALC_DT")).alias("CARRIED")).select(
        F.lit("FLEET_VEHICLE_DATA").alias("BASE_NAME"), "CALC_DT", "HIST_ROWS", "CARRIED")
    raw = raw_av.unionByName(raw_v)
    hist = hist_av.unionByName(hist_v)
    j = raw.join(hist, ["BASE_NAME", "CALC_DT"], "full_outer")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("BASE_NAME", "CALC_DT", z("RAW_ROWS").alias("RAW_ROWS"), z("HIST_ROWS").alias("HIST_ROWS"),
                    z("CARRIED").alias("CARRIED")).withColumn(
        "STATUS", F.when((F.col("RAW_ROWS") > 0) & (F.col("HIST_ROWS") > 0)
                         & (F.col("HIST_ROWS") == F.col("RAW_ROWS") + F.col("CARRIED")), "PASS").otherwise("FAIL"))
