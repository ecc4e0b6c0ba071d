"""What changed between deliveries or snapshots: keys, funding pools, receivables and sold vehicles.

Every row is counted once for its own date and once for the date that follows it,
so two grouped aggregates compare neighbouring dates without joining a table to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsnap.operators.history import carry_until
from fleetsnap.operators.joins import effective_join
from fleetsnap.operators.sinks import replace_partitions
from fleetsnap.session import work_dir
from fleetsnap.sources.tables import read_snapshot, read_table

ASSET = ["ASSETNUMBER", "CLIENTNUMBER"]


def snapshot_dates(rows: DataFrame) -> DataFrame:
    """Each distinct CALC_DT with the one before (PREV_DT) and after it (NEXT_DT)."""
    order = Window.orderBy("CALC_DT")  # one row per date
    return rows.select("CALC_DT").distinct().select(
        "CALC_DT", F.lag("CALC_DT").over(order).alias("PREV_DT"), F.lead("CALC_DT").over(order).alias("NEXT_DT"))


def on_both_dates(rows: DataFrame) -> DataFrame:
    """Each row for its CALC_DT (``now`` is true) and again for its NEXT_DT (``now`` is false), if it has one."""
    side = lambda date, now: F.struct(F.col(date).alias("CALC_DT"), F.lit(now).alias("now"))
    others = [c for c in rows.columns if c not in ("CALC_DT", "NEXT_DT")]
    return (rows.select(*others, F.explode(F.array(side("CALC_DT", True), side("NEXT_DT", False))).alias("side"))
            .select("side.*", *others).where("CALC_DT IS NOT NULL"))


def compared(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per CALC_DT and key: whether it has rows ``now`` and had some ``before``, and whether both are the ``same`` set.

    NULL equals NULL and repeated rows count once.
    """
    both = on_both_dates(rows)
    each = both.groupBy(*(c for c in both.columns if c != "now")).agg(
        F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    return each.groupBy("CALC_DT", *key).agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
                                             F.bool_and(F.col("now") & F.col("before")).alias("same"))


def vehicle_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Owned and leased vehicles, which arrive as two tables of one feed."""
    return read_table(spark, folder, "vehicle_deltas").unionByName(read_table(spark, folder, "leased_vehicle_deltas"))


def with_next_delivery(rows: DataFrame, key: str) -> DataFrame:
    """Add NEXT_DT, the date on which the row's key is delivered next. Rows without a key are left out."""
    dates = rows.select(key, "CALC_DT").distinct().withColumn(
        "NEXT_DT", F.lead("CALC_DT").over(Window.partitionBy(key).orderBy("CALC_DT")))
    return rows.join(dates, [key, "CALC_DT"])


def key_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle delivery: keys that are new, changed or unchanged against what was last delivered for them."""
    feed = vehicle_feed(spark, folder)
    keys = compared(with_next_delivery(feed.drop("RECEIVED_TS").distinct(), "ASSET_ID"), ["ASSET_ID"])
    counts = keys.groupBy("CALC_DT").agg(
        F.count_if(~F.col("before")).alias("NEW_KEYS"), F.count_if(F.col("before") & ~F.col("same")).alias("CHANGED_KEYS"),
        F.count_if("same").alias("UNCHANGED_KEYS"))
    return feed.select("CALC_DT").distinct().join(counts, "CALC_DT", "left").fillna(0)


KEY_CHURN_SQL = """
WITH feed AS (SELECT DISTINCT * EXCLUDE (RECEIVED_TS) FROM (FROM vehicle_deltas UNION ALL FROM leased_vehicle_deltas)),
sets AS (SELECT CALC_DT, ASSET_ID, list_sort(list(CAST(f AS VARCHAR))) AS rows
         FROM (SELECT CALC_DT, ASSET_ID, struct_pack(VEHICLE_TYPE_DESCRIPTION, MAKE, MODEL, INTEREST_RATE, FIXED_FLOAT,
                 IN_SERVICE_DATE, MANAGEMENT_FEE_AMT, TERM_DT, SOLD_DT, ORIGINAL_TERM_NUM, MONTHS_IN_SERVICE_NUM,
                 GARAGESTATE, VIN, MODELYEAR, DELDATE) AS f FROM feed WHERE ASSET_ID IS NOT NULL)
         GROUP BY ALL),
steps AS (SELECT *, lag(rows) OVER (PARTITION BY ASSET_ID ORDER BY CALC_DT) AS old FROM sets)
SELECT CALC_DT, count(ASSET_ID) FILTER (old IS NULL), count(ASSET_ID) FILTER (old <> rows),
       count(ASSET_ID) FILTER (old = rows)
FROM (SELECT DISTINCT CALC_DT FROM feed) LEFT JOIN steps USING (CALC_DT) GROUP BY CALC_DT
"""


def pool_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Assets that joined or left a funding entity's pool since the snapshot before, with the cause."""
    assets = read_table(spark, folder, "fleet_assets")
    dates = snapshot_dates(assets)
    codes = assets.select("CALC_DT", *ASSET, "LENDERCODE").distinct().join(dates.drop("PREV_DT"), "CALC_DT")
    pools = effective_join(codes, read_table(spark, folder, "lender_lookup"), "LENDERCODE", "FLEETCO_ID_INPUT")
    pool = ["CALC_DT", *ASSET, "FLEETCO_ENTITY"]
    moves = (compared(pools.select(*pool, "NEXT_DT"), pool[1:]).where("NOT same")
             .select(*pool, F.when(F.col("now"), "JOINED").otherwise("LEFT").alias("MOVE")).alias("m"))
    same_asset = F.col("m.CALC_DT") == F.col("a.CALC_DT")
    for c in ASSET:
        same_asset &= F.col(f"m.{c}").eqNullSafe(F.col(f"a.{c}"))
    cause = F.when(~(F.col("now") & F.col("before")), "ASSET").when(~F.col("same"), "LENDER_CODE").otherwise("WINDOW")
    return (moves.join(compared(codes, ASSET).alias("a"), same_asset).select("m.*", cause.alias("CAUSE"))
            .join(dates.where("PREV_DT IS NOT NULL"), "CALC_DT")
            .select("CALC_DT", "PREV_DT", *pool[1:], "MOVE", "CAUSE"))


POOL_MOVES_SQL = """
WITH dates AS (SELECT CALC_DT, lag(CALC_DT) OVER (ORDER BY CALC_DT) AS PREV_DT
               FROM (SELECT DISTINCT CALC_DT FROM fleet_assets)),
codes AS (SELECT CALC_DT, ASSETNUMBER AS a, CLIENTNUMBER AS c,
                 list_sort(list(DISTINCT coalesce('=' || LENDERCODE, ''))) AS codes
          FROM fleet_assets GROUP BY ALL),
pools AS (SELECT DISTINCT f.CALC_DT, ASSETNUMBER AS a, CLIENTNUMBER AS c, FLEETCO_ENTITY AS e
          FROM fleet_assets f JOIN lender_lookup ON LENDERCODE = FLEETCO_ID_INPUT AND CALC_DT BETWEEN START_DT AND END_DT),
moves AS (
  (SELECT d.CALC_DT, PREV_DT, a, c, e, 'JOINED' AS move FROM pools JOIN dates d USING (CALC_DT) WHERE PREV_DT IS NOT NULL
   EXCEPT SELECT d.CALC_DT, PREV_DT, a, c, e, 'JOINED' FROM pools p JOIN dates d ON p.CALC_DT = PREV_DT)
  UNION ALL
  (SELECT d.CALC_DT, PREV_DT, a, c, e, 'LEFT' FROM pools p JOIN dates d ON p.CALC_DT = PREV_DT
   EXCEPT SELECT d.CALC_DT, PREV_DT, a, c, e, 'LEFT' FROM pools JOIN dates d USING (CALC_DT)))
SELECT m.CALC_DT, m.PREV_DT, m.a, m.c, e, move,
       CASE WHEN n.codes IS NULL OR o.codes IS NULL THEN 'ASSET' WHEN n.codes <> o.codes THEN 'LENDER_CODE' ELSE 'WINDOW' END
FROM moves m
LEFT JOIN codes n ON n.CALC_DT = m.CALC_DT AND n.a IS NOT DISTINCT FROM m.a AND n.c IS NOT DISTINCT FROM m.c
LEFT JOIN codes o ON o.CALC_DT = m.PREV_DT AND o.a IS NOT DISTINCT FROM m.a AND o.c IS NOT DISTINCT FROM m.c
"""


def receivables_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and snapshot: opening receivables, new, changed and cleared invoices, closing receivables."""
    lines = read_table(spark, folder, "open_invoices").distinct()
    dates = snapshot_dates(lines)
    balances = lines.groupBy("CALC_DT", "CLIENTNUMBER", "INVOICENUMBER").agg(
        F.sum(F.coalesce("ASSETINVOICEOPENAR", F.lit(0))).alias("balance"))
    of = lambda side: F.coalesce(F.sum(F.when(side, F.col("balance"))), F.lit(0))
    now = F.col("now")
    invoices = on_both_dates(balances.join(dates.drop("PREV_DT"), "CALC_DT")).groupBy(
        "CALC_DT", "CLIENTNUMBER", "INVOICENUMBER").agg(
        of(~now).alias("old"), of(now).alias("new"), F.bool_or(now).alias("is_open"), F.bool_or(~now).alias("was_open"))

    def total(amount: str, when: str = "true") -> Column:
        return F.sum(F.when(F.expr(when), F.expr(amount)).otherwise(F.lit(0))).cast("decimal(18,2)")

    return (invoices.groupBy("CALC_DT", "CLIENTNUMBER").agg(
        total("old").alias("OPENING_AR"), total("new", "NOT was_open").alias("NEW_AR"),
        total("new - old", "is_open AND was_open").alias("CHANGED_AR"), total("old", "NOT is_open").alias("CLEARED_AR"),
        total("new").alias("CLOSING_AR"))
        .join(dates.where("PREV_DT IS NOT NULL").drop("NEXT_DT"), "CALC_DT")
        .select("CALC_DT", "PREV_DT", "CLIENTNUMBER", "OPENING_AR", "NEW_AR", "CHANGED_AR", "CLEARED_AR", "CLOSING_AR"))


RECEIVABLES_BRIDGE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM open_invoices),
dates AS (SELECT CALC_DT, lag(CALC_DT) OVER (ORDER BY CALC_DT) AS PREV_DT FROM (SELECT DISTINCT CALC_DT FROM lines)),
b AS (SELECT CALC_DT, CLIENTNUMBER AS c, INVOICENUMBER AS i, sum(coalesce(ASSETINVOICEOPENAR, 0)) AS b FROM lines GROUP BY ALL),
pairs AS (SELECT coalesce(n.CALC_DT, o.CALC_DT) AS d, CASE WHEN n.CALC_DT IS NULL THEN o.c ELSE n.c END AS c, n.b AS new, o.b AS old
          FROM (SELECT b.* FROM b JOIN dates USING (CALC_DT) WHERE PREV_DT IS NOT NULL) n
          FULL JOIN (SELECT dates.CALC_DT, c, i, b FROM b JOIN dates ON b.CALC_DT = PREV_DT) o
          ON n.CALC_DT = o.CALC_DT AND n.c IS NOT DISTINCT FROM o.c AND n.i IS NOT DISTINCT FROM o.i)
SELECT d, PREV_DT, c, coalesce(sum(old), 0), coalesce(sum(new) FILTER (old IS NULL), 0), coalesce(sum(new - old), 0),
       coalesce(sum(old) FILTER (new IS NULL), 0), coalesce(sum(new), 0)
FROM pairs JOIN dates ON d = dates.CALC_DT GROUP BY ALL
"""


def unsold_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle snapshots per delivery date; a sold vehicle leaves after the delivery that reports the sale."""
    deltas = read_table(spark, folder, "vehicle_deltas")
    target = work_dir(spark, "unsold_vehicle_hist")
    replace_partitions(carry_until(deltas, "ASSET_ID", F.col("SOLD_DT").isNotNull()), target)
    return read_snapshot(spark, target).select(*deltas.columns)


UNSOLD_VEHICLES_SQL = """
WITH days AS (SELECT DISTINCT CALC_DT AS d FROM vehicle_deltas),
keys AS (SELECT ASSET_ID AS k, CALC_DT AS s, count(SOLD_DT) > 0 AS sold,
                lead(CALC_DT) OVER (PARTITION BY ASSET_ID ORDER BY CALC_DT) AS e
         FROM vehicle_deltas WHERE ASSET_ID IS NOT NULL GROUP BY ASSET_ID, CALC_DT)
SELECT d, v.* EXCLUDE (CALC_DT) FROM vehicle_deltas v JOIN keys ON ASSET_ID = k AND CALC_DT = s
JOIN days ON d = s OR (NOT sold AND d > s AND (e IS NULL OR d < e))
"""


def sold_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that the vehicle feed reports as sold, with their status in each asset snapshot."""
    vin = F.upper(F.trim("VIN"))
    assets = read_table(spark, folder, "fleet_assets")
    dates = assets.select("CALC_DT").distinct()
    last = F.lit(assets.agg(F.max("CALC_DT")).first()[0]).cast("date")
    reports = (with_next_delivery(vehicle_feed(spark, folder).select("CALC_DT", "ASSET_ID", "VIN", "SOLD_DT"), "ASSET_ID")
               .where(F.col("SOLD_DT").isNotNull() & (vin != ""))
               .groupBy(vin.alias("VIN"), "CALC_DT", "NEXT_DT")
               .agg(F.max(F.try_to_timestamp("SOLD_DT", F.lit("MM/dd/yyyy")).cast("date")).alias("SOLD_ON")))
    until = F.least(F.date_sub("NEXT_DT", 1), last)  # least() skips NULL
    days = F.when((F.col("CALC_DT") <= until) & last.isNotNull(), F.sequence("CALC_DT", until, F.expr("INTERVAL 1 DAY")))
    sold = (reports.select("VIN", "SOLD_ON", F.explode(days).alias("CALC_DT")).join(dates, "CALC_DT", "left_semi")
            .groupBy("CALC_DT", "VIN").agg(F.max("SOLD_ON").alias("SOLD_ON")))
    status = F.when(F.bool_or(F.col("VEHICLESTATUS") == "SOLD"), "SOLD").otherwise(F.min("VEHICLESTATUS"))
    known = assets.groupBy("CALC_DT", vin.alias("VIN")).agg(status.alias("ASSET_STATUS"), F.lit(True).alias("known"))
    result = (F.when(F.col("known").isNull(), "NOT_IN_ASSETS").when(F.col("ASSET_STATUS") == "SOLD", "AGREES")
              .otherwise("DIFFERS"))
    return (sold.join(known, ["CALC_DT", "VIN"], "left")
            .select("CALC_DT", "VIN", "SOLD_ON", "ASSET_STATUS", result.alias("RESULT")))


SOLD_VEHICLES_SQL = """
WITH feed AS (FROM vehicle_deltas UNION ALL FROM leased_vehicle_deltas),
days AS (SELECT DISTINCT CALC_DT AS d FROM fleet_assets),
latest AS (SELECT d, ASSET_ID AS k, max(CALC_DT) AS s FROM feed JOIN days ON CALC_DT <= d WHERE ASSET_ID IS NOT NULL GROUP BY ALL),
sold AS (SELECT d, upper(trim(VIN)) AS vin, max(CAST(try_strptime(SOLD_DT, '%m/%d/%Y') AS DATE)) AS sold_on
         FROM feed JOIN latest ON ASSET_ID = k AND CALC_DT = s WHERE SOLD_DT IS NOT NULL AND trim(VIN) <> '' GROUP BY ALL),
assets AS (SELECT CALC_DT AS d, upper(trim(VIN)) AS vin, count(*) AS n,
                  CASE WHEN bool_or(VEHICLESTATUS = 'SOLD') THEN 'SOLD' ELSE min(VEHICLESTATUS) END AS status
           FROM fleet_assets GROUP BY ALL)
SELECT d, vin, sold_on, status,
       CASE WHEN n IS NULL THEN 'NOT_IN_ASSETS' WHEN status = 'SOLD' THEN 'AGREES' ELSE 'DIFFERS' END
FROM sold LEFT JOIN assets USING (d, vin)
"""
