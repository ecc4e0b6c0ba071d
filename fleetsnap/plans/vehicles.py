"""The vehicle feed as a history of validity intervals, its late deliveries, and its terms for each asset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsnap.operators.checksums import differing_rows, write_checked
from fleetsnap.operators.history import backfill
from fleetsnap.operators.intervals import apply_deliveries, join_in_force, row_prints, state
from fleetsnap.plans.history import HISTORY_END
from fleetsnap.plans.movements import vehicle_feed
from fleetsnap.session import work_dir
from fleetsnap.sources.tables import read_snapshot, read_table

KEY = "ASSET_ID"
TERMS = ["INTEREST_RATE", "FIXED_FLOAT", "MANAGEMENT_FEE_AMT", "GARAGESTATE"]


def in_time() -> Column:
    """Whether a delivery arrived by the end of the day after its date."""
    return F.to_date("RECEIVED_TS") <= F.date_add("CALC_DT", 1)


def vehicle_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The interval history after all deliveries in time, corrected by those that came late."""
    feed = vehicle_feed(spark, folder)
    root = work_dir(spark, "vehicle-intervals")
    for arrival, rows in (("in-time", feed.where(in_time())), ("late", feed.where(~in_time()))):
        path = apply_deliveries(rows.drop("RECEIVED_TS"), root, KEY, arrival)
    return read_snapshot(spark, path).drop("ENDS")


VEHICLE_INTERVALS_SQL = """
WITH feed AS (SELECT DISTINCT * EXCLUDE (RECEIVED_TS) FROM (FROM vehicle_deltas UNION ALL FROM leased_vehicle_deltas)
              WHERE ASSET_ID IS NOT NULL),
prints AS (SELECT ASSET_ID, CALC_DT, list_sort(list(to_json({'a': VEHICLE_TYPE_DESCRIPTION, 'b': MAKE, 'c': MODEL, 'd': INTEREST_RATE,
             'e': FIXED_FLOAT, 'f': IN_SERVICE_DATE, 'g': MANAGEMENT_FEE_AMT, 'h': TERM_DT, 'i': SOLD_DT, 'j': ORIGINAL_TERM_NUM,
             'k': MONTHS_IN_SERVICE_NUM, 'l': GARAGESTATE, 'm': VIN, 'n': MODELYEAR, 'o': DELDATE})::VARCHAR)) AS rows
           FROM feed GROUP BY ALL),
begun AS (SELECT * FROM prints QUALIFY rows IS DISTINCT FROM lag(rows) OVER (PARTITION BY ASSET_ID ORDER BY CALC_DT)),
spans AS (SELECT ASSET_ID, CALC_DT, CAST(lead(CALC_DT) OVER (PARTITION BY ASSET_ID ORDER BY CALC_DT) - 1 AS DATE) AS VALID_TO FROM begun)
SELECT ASSET_ID, CALC_DT AS VALID_FROM, VALID_TO, f.* EXCLUDE (ASSET_ID, CALC_DT)
FROM feed AS f JOIN spans USING (ASSET_ID, CALC_DT)
"""


def stale_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that a stored daily snapshot shows wrongly, because a delivery came after it was written.

    Only dates between a late delivery's own date and its arrival can be wrong, so just
    those are compared.
    """
    feed = vehicle_feed(spark, folder).where(F.col(KEY).isNotNull())
    values = [c for c in feed.columns if c not in ("CALC_DT", "RECEIVED_TS")]
    rows = feed.groupBy("CALC_DT", *values).agg(F.min("RECEIVED_TS").alias("RECEIVED_TS"))  # repeats count as their first
    missed = F.explode(F.sequence("CALC_DT", F.date_sub(F.to_date("RECEIVED_TS"), 2))).alias("SNAPSHOT_DT")
    asked = (rows.where(~in_time()).select(KEY, missed).distinct()
             .join(feed.select(F.col("CALC_DT").alias("SNAPSHOT_DT")).distinct(), "SNAPSHOT_DT"))
    used = F.to_date("RECEIVED_TS") <= F.date_add("SNAPSHOT_DT", 1)
    prints = row_prints([c for c in values if c != KEY])
    states = (asked.join(rows, KEY).where("CALC_DT <= SNAPSHOT_DT").groupBy("SNAPSHOT_DT", KEY, "CALC_DT")
              .agg(state(prints).alias("right"), state(prints, used).alias("stored")))
    latest = states.groupBy("SNAPSHOT_DT", KEY).agg(
        F.max(F.struct("CALC_DT", "right")).alias("right"),
        F.max(F.when(F.col("stored.n") > 0, F.struct("CALC_DT", "stored"))).alias("stored"))
    return latest.where(~F.col("right.right").eqNullSafe(F.col("stored.stored"))).select(
        F.col("SNAPSHOT_DT").alias("CALC_DT"), KEY,
        F.when(F.col("stored").isNull(), "MISSING").otherwise("STALE").alias("RESULT"),
        F.col("stored.CALC_DT").alias("STORED_DT"), F.col("right.CALC_DT").alias("RIGHT_DT"))


def history_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that a rebuild of the daily vehicle history takes out or puts in.

    The stored history knows the deliveries that came in time, the rebuild all of them.
    Both are kept with checksums, so only the parts that late deliveries changed are compared.
    """
    feed = vehicle_feed(spark, folder)
    root = work_dir(spark, "vehicle-histories")
    for name, rows in (("stored", feed.where(in_time())), ("rebuilt", feed)):
        write_checked(backfill(rows.drop("RECEIVED_TS"), KEY, HISTORY_END), f"{root}/{name}", [KEY])
    found = differing_rows(spark, f"{root}/stored", f"{root}/rebuilt")
    return found.withColumnsRenamed({"LEFT_ROWS": "STORED_ROWS", "RIGHT_ROWS": "REBUILT_ROWS"}).select(
        "CALC_DT", KEY, "VIN", "SOLD_DT", *TERMS, "STORED_ROWS", "REBUILT_ROWS")


HISTORY_CORRECTIONS_SQL = """
WITH feed AS (SELECT *, CAST(RECEIVED_TS AS DATE) <= CALC_DT + 1 AS in_time
              FROM (FROM vehicle_deltas UNION ALL FROM leased_vehicle_deltas) WHERE ASSET_ID IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-04-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)),
latest AS (SELECT d, ASSET_ID, max(CALC_DT) FILTER (in_time) AS stored_dt, max(CALC_DT) AS rebuilt_dt
           FROM (SELECT DISTINCT ASSET_ID, CALC_DT, in_time FROM feed) JOIN days ON CALC_DT <= d GROUP BY ALL),
shown AS (SELECT d, f.* EXCLUDE (CALC_DT, RECEIVED_TS, in_time), (f.CALC_DT = stored_dt AND in_time)::INT AS s, (f.CALC_DT = rebuilt_dt)::INT AS r
          FROM latest JOIN feed AS f ON f.ASSET_ID = latest.ASSET_ID AND f.CALC_DT IN (stored_dt, rebuilt_dt)),
counted AS (SELECT * EXCLUDE (s, r), coalesce(sum(s), 0) AS s, sum(r) AS r FROM shown GROUP BY ALL)
SELECT d, ASSET_ID, VIN, SOLD_DT, INTEREST_RATE, FIXED_FLOAT, MANAGEMENT_FEE_AMT, GARAGESTATE, s, r FROM counted WHERE s <> r
"""


def asset_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset snapshot row with the terms of its VIN's latest vehicle delivery up to that date."""
    vin = F.nullif(F.upper(F.trim("VIN")), F.lit("")).alias("_VIN")
    delivered = vehicle_feed(spark, folder).select(vin, F.col("CALC_DT").alias("TERMS_DT"), *TERMS).where("_VIN IS NOT NULL").distinct()
    following = F.lead("TERMS_DT").over(Window.partitionBy("_VIN").orderBy("TERMS_DT"))
    dates = delivered.select("_VIN", "TERMS_DT").distinct().withColumn("END_DT", F.date_sub(following, 1))
    assets = read_table(spark, folder, "fleet_assets").select("CALC_DT", "ASSETNUMBER", "CLIENTNUMBER", "VIN", vin)
    found = join_in_force(assets, delivered.join(dates, ["_VIN", "TERMS_DT"]), "_VIN", start="TERMS_DT")
    return found.select("CALC_DT", "ASSETNUMBER", "CLIENTNUMBER", "VIN", "TERMS_DT", *TERMS)


ASSET_TERMS_SQL = """
WITH terms AS (SELECT DISTINCT upper(trim(VIN)) AS v, CALC_DT AS TERMS_DT, INTEREST_RATE, FIXED_FLOAT, MANAGEMENT_FEE_AMT, GARAGESTATE
               FROM (FROM vehicle_deltas UNION ALL FROM leased_vehicle_deltas) WHERE trim(VIN) <> ''),
assets AS (SELECT CALC_DT, ASSETNUMBER, CLIENTNUMBER, VIN, (SELECT max(TERMS_DT) FROM terms
             WHERE v = upper(trim(a.VIN)) AND TERMS_DT <= a.CALC_DT) AS TERMS_DT FROM fleet_assets AS a)
SELECT CALC_DT, ASSETNUMBER, CLIENTNUMBER, VIN, a.TERMS_DT, INTEREST_RATE, FIXED_FLOAT, MANAGEMENT_FEE_AMT, GARAGESTATE
FROM assets AS a LEFT JOIN terms AS t ON v = upper(trim(VIN)) AND t.TERMS_DT = a.TERMS_DT
"""

STALE_SNAPSHOTS_SQL = """
WITH feed AS (SELECT ASSET_ID, CALC_DT, RECEIVED_TS, to_json({'a': VEHICLE_TYPE_DESCRIPTION, 'b': MAKE, 'c': MODEL, 'd': INTEREST_RATE,
             'e': FIXED_FLOAT, 'f': IN_SERVICE_DATE, 'g': MANAGEMENT_FEE_AMT, 'h': TERM_DT, 'i': SOLD_DT, 'j': ORIGINAL_TERM_NUM,
             'k': MONTHS_IN_SERVICE_NUM, 'l': GARAGESTATE, 'm': VIN, 'n': MODELYEAR, 'o': DELDATE})::VARCHAR AS row
           FROM (FROM vehicle_deltas UNION ALL FROM leased_vehicle_deltas) WHERE ASSET_ID IS NOT NULL),
states AS (SELECT d.CALC_DT AS d, ASSET_ID, f.CALC_DT AS c, list_sort(list(DISTINCT row)) AS r,
                  list_sort(list(DISTINCT row) FILTER (CAST(RECEIVED_TS AS DATE) <= d.CALC_DT + 1)) AS s
           FROM (SELECT DISTINCT CALC_DT FROM feed) AS d JOIN feed AS f ON f.CALC_DT <= d.CALC_DT GROUP BY ALL),
latest AS (SELECT d, ASSET_ID, max(c) AS right_dt, arg_max(r, c) AS r, max(c) FILTER (s IS NOT NULL) AS stored_dt,
                  arg_max(s, c) FILTER (s IS NOT NULL) AS s FROM states GROUP BY ALL)
SELECT d, ASSET_ID, CASE WHEN s IS NULL THEN 'MISSING' ELSE 'STALE' END, stored_dt, right_dt FROM latest WHERE r IS DISTINCT FROM s
"""
