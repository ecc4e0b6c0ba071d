"""Portfolio and monitoring reports over the lease snapshots and deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsnap.functions.names import folder_date
from fleetsnap.operators.hierarchy import top_parents
from fleetsnap.operators.joins import effective_join, exact_integer, window_holds
from fleetsnap.plans.movements import ASSET, compared, snapshot_dates
from fleetsnap.sources.tables import as_date, read_table

def _zero():
    return F.lit(0).cast("decimal(18,2)")


def client_open_ar(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and date: open receivables split by level, past due, lines and invoices."""
    i = read_table(spark, folder, "open_invoices")
    amt = F.col("ASSETINVOICEOPENAR")
    return i.groupBy("CALC_DT", "CLIENTNUMBER").agg(
        F.sum(amt).cast("decimal(18,2)").alias("OPEN_AR"),
        F.coalesce(F.sum(F.when(F.col("ASSETNUMBER") == 0, amt)), _zero()).cast("decimal(18,2)").alias("CLIENT_LEVEL_AR"),
        F.coalesce(F.sum(F.when(F.col("INVOICEDUEDATE") < F.col("CALC_DT"), amt)), _zero())
        .cast("decimal(18,2)").alias("PAST_DUE_AR"),
        F.count(F.lit(1)).alias("LINES"),
        F.count_distinct("INVOICENUMBER").alias("INVOICES"))


def lender_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and funding entity: assets, remaining book value and open receivables.

    Book value and receivables are first summed per asset key (partial
    aggregates), then joined to the keys' entities and rolled up.
    """
    assets = read_table(spark, folder, "fleet_assets")
    keys = ["CALC_DT", "ASSETNUMBER", "CLIENTNUMBER"]
    entity = (effective_join(assets, read_table(spark, folder, "lender_lookup"), "LENDERCODE", "FLEETCO_ID_INPUT")
              .select(*[assets[k] for k in keys], "FLEETCO_ENTITY").distinct())
    leases = read_table(spark, folder, "fleet_leases")
    book = (leases.select(*keys, "CONTRACTNUMBER", "REMAININGBOOKVALUE").distinct()
            .groupBy(*keys).agg(F.sum("REMAININGBOOKVALUE").alias("_BOOK")))
    inv = read_table(spark, folder, "open_invoices")
    ar_by_num = inv.groupBy(F.col("CALC_DT").alias("_D"), F.col("ASSETNUMBER").cast("decimal(38,0)").alias("_AK"),
                            F.col("CLIENTNUMBER").cast("decimal(38,0)").alias("_CK")).agg(
        F.sum("ASSETINVOICEOPENAR").alias("_AR"))
    akeys = assets.select(*keys).distinct().withColumns(
        {"_AK": exact_integer(F.col("ASSETNUMBER")), "_CK": exact_integer(F.col("CLIENTNUMBER"))})
    ar = akeys.join(ar_by_num, (akeys["CALC_DT"] == ar_by_num["_D"]) & (akeys["_AK"] == ar_by_num["_AK"])
                    & (akeys["_CK"] == ar_by_num["_CK"])).select(*[akeys[k] for k in keys], "_AR")
    j = entity.join(book, keys, "left").join(ar, keys, "left")
    return j.groupBy("CALC_DT", "FLEETCO_ENTITY").agg(
        F.count(F.lit(1)).alias("ASSETS"),
        F.coalesce(F.sum("_BOOK"), _zero()).cast("decimal(18,2)").alias("BOOK_VALUE"),
        F.coalesce(F.sum("_AR"), _zero()).cast("decimal(18,2)").alias("OPEN_AR"))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Assets added, removed or changed between consecutive snapshot dates, as sets of distinct rows."""
    assets = read_table(spark, folder, "fleet_assets")
    dates = F.broadcast(snapshot_dates(assets))  # one row per date
    keys = compared(assets.join(dates.select("CALC_DT", "NEXT_DT"), "CALC_DT"), ASSET).where("NOT same")
    change = F.when(~F.col("before"), "ADDED").when(~F.col("now"), "REMOVED").otherwise("CHANGED").alias("CHANGE")
    return keys.join(dates.where("PREV_DT IS NOT NULL"), "CALC_DT").select("CALC_DT", "PREV_DT", *ASSET, change)


def status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive snapshot dates on which an asset keeps the same status."""
    a = read_table(spark, folder, "fleet_assets")
    key = ["ASSETNUMBER", "CLIENTNUMBER"]
    dates = a.select("CALC_DT").distinct()
    dates = F.broadcast(dates.withColumn("_IDX", F.row_number().over(Window.orderBy("CALC_DT"))))
    last = dates.agg(F.max("CALC_DT")).first()[0]
    per = a.groupBy("CALC_DT", *key).agg(F.min("VEHICLESTATUS").alias("VEHICLESTATUS")).join(dates, "CALC_DT")
    w = Window.partitionBy(*key).orderBy("_IDX")
    start = (F.coalesce(F.lag("_IDX").over(w) != F.col("_IDX") - 1, F.lit(True))
             | ~F.coalesce(F.lag("VEHICLESTATUS").over(w).eqNullSafe(F.col("VEHICLESTATUS")), F.lit(False)))
    per = per.withColumn("_START", start.cast("int"))
    per = per.withColumn("_RUN", F.sum("_START").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = per.groupBy(*key, "_RUN").agg(F.first("VEHICLESTATUS").alias("VEHICLESTATUS"),
                                        F.min("CALC_DT").alias("VALID_FROM"), F.max("CALC_DT").alias("VALID_TO"))
    return out.select(*key, "VEHICLESTATUS", "VALID_FROM", "VALID_TO",
                      (F.col("VALID_TO") == F.lit(last)).alias("IS_CURRENT"))


def parents(clients: DataFrame) -> DataFrame:
    """Each client's top-level parent per snapshot date (smallest parent link per client)."""
    c = clients.where(F.col("CLIENTID").isNotNull())
    edges = c.groupBy("CALC_DT", "CLIENTID").agg(F.min("PARENTCLIENTID").alias("PARENTCLIENTID"))
    r = top_parents(edges, "CALC_DT", "CLIENTID", "PARENTCLIENTID")
    return r.select("CALC_DT", "CLIENTID", F.col("TOP").alias("TOP_CLIENTID"), "DEPTH", "ORPHAN", "CYCLE")


def client_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's top-level parent per snapshot date, with orphans and cycles flagged."""
    return parents(read_table(spark, folder, "fleet_clients"))


def exposure(tops: DataFrame, invoices: DataFrame) -> DataFrame:
    """Open receivables rolled up to top-level parents per date.

    Invoice amounts are first summed per (date, client) map-side, then routed
    to the client's top; unknown or cyclic clients go to the NULL top.
    """
    tops = tops.withColumn("_CK", exact_integer(F.col("CLIENTID")))
    ar = invoices.groupBy(F.col("CALC_DT").alias("_D"), F.col("CLIENTNUMBER").cast("decimal(38,0)").alias("_C")).agg(
        F.sum("ASSETINVOICEOPENAR").alias("_AR"))
    nodes = tops.select(F.col("CALC_DT").alias("_ND"), "_CK", "TOP_CLIENTID", "CYCLE", "CLIENTID")
    j = ar.join(nodes, (ar["_D"] == nodes["_ND"]) & (ar["_C"] == nodes["_CK"]), "left")
    routed = j.select(F.col("_D").alias("CALC_DT"),
                      F.when(F.coalesce(F.col("CYCLE"), F.lit(True)), F.lit(None)).otherwise(F.col("TOP_CLIENTID"))
                      .alias("TOP_CLIENTID"), "_AR")
    ar_top = routed.groupBy("CALC_DT", "TOP_CLIENTID").agg(F.sum("_AR").alias("_AR"))
    clients = (tops.where(~F.col("CYCLE")).groupBy("CALC_DT", "TOP_CLIENTID")
               .agg(F.count_distinct("CLIENTID").alias("CLIENTS")))
    out = clients.alias("c").join(ar_top.alias("a"), (F.col("c.CALC_DT") == F.col("a.CALC_DT"))
                                  & F.col("c.TOP_CLIENTID").eqNullSafe(F.col("a.TOP_CLIENTID")), "full_outer")
    return out.select(F.coalesce("c.CALC_DT", "a.CALC_DT").alias("CALC_DT"),
                      F.coalesce("c.TOP_CLIENTID", "a.TOP_CLIENTID").alias("TOP_CLIENTID"),
                      F.coalesce("c.CLIENTS", F.lit(0)).cast("bigint").alias("CLIENTS"),
                      F.coalesce("a._AR", _zero()).cast("decimal(18,2)").alias("OPEN_AR"))


def hierarchy_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Open receivables rolled up to each top-level parent per date."""
    return exposure(client_parents(spark, folder), read_table(spark, folder, "open_invoices"))


def lender_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date and lender code: windows in force, the id when exactly one is."""
    assets = read_table(spark, folder, "fleet_assets")
    lookup = read_table(spark, folder, "lender_lookup")
    dates = assets.select("CALC_DT").distinct()
    lo, hi = dates.agg(F.min("CALC_DT"), F.max("CALC_DT")).first()
    if lo is None:
        return spark.createDataFrame([], "CALC_DT date, FLEETCO_ID_INPUT string, WINDOWS bigint, "
                                     "FLEETCO_ID decimal(38,0), OPEN_END_WINDOWS bigint")
    codes = lookup.select("FLEETCO_ID_INPUT").distinct()
    grid = codes.select("FLEETCO_ID_INPUT", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("CALC_DT"))
    grid = grid.join(dates, "CALC_DT", "left_semi")
    lk = lookup
    j = grid.join(lk, grid["FLEETCO_ID_INPUT"] == lk["FLEETCO_ID_INPUT"], "left")
    strict = window_holds(F.col("CALC_DT"), F.col("START_DT"), F.col("END_DT"))
    open_end = window_holds(F.col("CALC_DT"), F.col("START_DT"), F.col("END_DT"), open_end=True)
    g = j.groupBy("CALC_DT", grid["FLEETCO_ID_INPUT"]).agg(
        F.count_if(strict).alias("WINDOWS"),
        F.max(F.when(strict, F.col("FLEETCO_ID"))).alias("_ID"),
        F.count_if(open_end).alias("OPEN_END_WINDOWS"))
    return g.select("CALC_DT", "FLEETCO_ID_INPUT", "WINDOWS",
                    F.when(F.col("WINDOWS") == 1, F.col("_ID")).cast("decimal(38,0)").alias("FLEETCO_ID"),
                    "OPEN_END_WINDOWS")


MONTH_START, MONTH_END = dt.date(2025, 4, 1), dt.date(2025, 4, 30)


def timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Late landing files, late vehicle deliveries and April days without a delivery."""
    files = read_table(spark, folder, "landing_files")
    deltas = read_table(spark, folder, "vehicle_deltas")
    f = files.select(F.lit("FILE").alias("KIND"), F.col("FILE_PATH").alias("ITEM"),
                     folder_date(F.col("FILE_PATH")).alias("BUSINESS_DT"),
                     F.col("MODIFIED_TS").cast("timestamp_ntz").alias("ARRIVED"))
    d = deltas.groupBy(F.col("CALC_DT").alias("BUSINESS_DT")).agg(
        F.max("RECEIVED_TS").cast("timestamp_ntz").alias("ARRIVED"))
    d = d.select(F.lit("DELTA").alias("KIND"), F.lit("FLEET_VEHICLE_DATA").alias("ITEM"), "BUSINESS_DT", "ARRIVED")
    days = spark.range(1).select(F.explode(F.sequence(as_date(MONTH_START), as_date(MONTH_END))).alias("BUSINESS_DT"))
    missing = days.join(deltas.select(F.col("CALC_DT").alias("BUSINESS_DT")).distinct(), "BUSINESS_DT", "left_anti")
    m = missing.select(F.lit("MISSING").alias("KIND"), F.lit("FLEET_VEHICLE_DATA").alias("ITEM"), "BUSINESS_DT",
                       F.lit(None).cast("timestamp_ntz").alias("ARRIVED"))
    u = f.unionByName(d).unionByName(m)
    late = F.greatest(F.datediff(F.to_date("ARRIVED"), F.date_add("BUSINESS_DT", 1)), F.lit(0))
    days_late = F.when(F.col("KIND") == "MISSING", F.lit(None)).otherwise(late).cast("int")
    return u.select("KIND", "ITEM", "BUSINESS_DT", "ARRIVED", days_late.alias("DAYS_LATE"),
                    F.when(F.col("KIND") == "MISSING", F.lit(True)).otherwise(days_late > 0).alias("LATE"))


CLIENT_OPEN_AR_SQL = """
SELECT CALC_DT, CLIENTNUMBER, CAST(sum(ASSETINVOICEOPENAR) AS DECIMAL(18,2)) AS OPEN_AR,
  CAST(coalesce(sum(ASSETINVOICEOPENAR) FILTER (WHERE ASSETNUMBER = 0), 0) AS DECIMAL(18,2)) AS CLIENT_LEVEL_AR,
  CAST(coalesce(sum(ASSETINVOICEOPENAR) FILTER (WHERE INVOICEDUEDATE < CALC_DT), 0) AS DECIMAL(18,2)) AS PAST_DUE_AR,
  CAST(count(*) AS BIGINT) AS LINES, CAST(count(DISTINCT INVOICENUMBER) AS BIGINT) AS INVOICES
FROM open_invoices GROUP BY CALC_DT, CLIENTNUMBER
"""

LENDER_PORTFOLIO_SQL = """
WITH k AS (SELECT DISTINCT A.CALC_DT, A.ASSETNUMBER, A.CLIENTNUMBER, F.FLEETCO_ENTITY FROM fleet_assets A
           JOIN lender_lookup F ON A.LENDERCODE = F.FLEETCO_ID_INPUT AND A.CALC_DT BETWEEN F.START_DT AND F.END_DT),
b AS (SELECT CALC_DT, ASSETNUMBER, CLIENTNUMBER, sum(REMAININGBOOKVALUE) AS BV FROM
      (SELECT DISTINCT CALC_DT, ASSETNUMBER, CLIENTNUMBER, CONTRACTNUMBER, REMAININGBOOKVALUE FROM fleet_leases)
      GROUP BY ALL),
ak AS (SELECT DISTINCT CALC_DT, ASSETNUMBER, CLIENTNUMBER FROM fleet_assets),
r AS (SELECT ak.CALC_DT, ak.ASSETNUMBER, ak.CLIENTNUMBER, sum(i.ASSETINVOICEOPENAR) AS AR FROM ak JOIN open_invoices i
      ON i.CALC_DT = ak.CALC_DT
      AND i.ASSETNUMBER = CASE WHEN regexp_full_match(ak.ASSETNUMBER, '-?[0-9]{1,38}') THEN CAST(ak.ASSETNUMBER AS DECIMAL(38,0)) END
      AND i.CLIENTNUMBER = CASE WHEN regexp_full_match(ak.CLIENTNUMBER, '-?[0-9]{1,38}') THEN CAST(ak.CLIENTNUMBER AS DECIMAL(38,0)) END
      GROUP BY ALL)
SELECT k.CALC_DT, k.FLEETCO_ENTITY, CAST(count(*) AS BIGINT) AS ASSETS,
       CAST(coalesce(sum(b.BV), 0) AS DECIMAL(18,2)) AS BOOK_VALUE, CAST(coalesce(sum(r.AR), 0) AS DECIMAL(18,2)) AS OPEN_AR
FROM k LEFT JOIN b USING (CALC_DT, ASSETNUMBER, CLIENTNUMBER) LEFT JOIN r USING (CALC_DT, ASSETNUMBER, CLIENTNUMBER)
GROUP BY k.CALC_DT, k.FLEETCO_ENTITY
"""

SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT CALC_DT, lag(CALC_DT) OVER (ORDER BY CALC_DT) AS PREV_DT FROM (SELECT DISTINCT CALC_DT FROM fleet_assets)),
s AS (SELECT CALC_DT, ASSETNUMBER, CLIENTNUMBER,
        list_sort(list_distinct(list(struct_pack(ASSETSUFFIX, VIN, LENDERCODE, MAKE, BASEMODEL, MODELYEAR, VEHICLETYPE,
          GVWR, VEHICLEDELIVERYDATE, SOLDDATE, GROSSSALEAMOUNT, NETGAINLOSS, VEHICLESTATUS, VEHICLESTATUSDESCRIPTION,
          INSERTDATE, FUELTYPE)))) AS R, count(*) AS N
      FROM fleet_assets GROUP BY ALL),
c AS (SELECT d.CALC_DT, d.PREV_DT, s.ASSETNUMBER, s.CLIENTNUMBER, s.R FROM d JOIN s ON s.CALC_DT = d.CALC_DT WHERE d.PREV_DT IS NOT NULL),
p AS (SELECT d.CALC_DT, d.PREV_DT, s.ASSETNUMBER, s.CLIENTNUMBER, s.R FROM d JOIN s ON s.CALC_DT = d.PREV_DT)
SELECT coalesce(c.CALC_DT, p.CALC_DT) AS CALC_DT, coalesce(c.PREV_DT, p.PREV_DT) AS PREV_DT,
       coalesce(c.ASSETNUMBER, p.ASSETNUMBER) AS ASSETNUMBER, coalesce(c.CLIENTNUMBER, p.CLIENTNUMBER) AS CLIENTNUMBER,
       CASE WHEN p.R IS NULL THEN 'ADDED' WHEN c.R IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS CHANGE
FROM c FULL JOIN p ON c.CALC_DT = p.CALC_DT AND c.ASSETNUMBER IS NOT DISTINCT FROM p.ASSETNUMBER
  AND c.CLIENTNUMBER IS NOT DISTINCT FROM p.CLIENTNUMBER
WHERE p.R IS NULL OR c.R IS NULL OR c.R IS DISTINCT FROM p.R
"""

LENDER_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT CALC_DT FROM fleet_assets), c AS (SELECT DISTINCT FLEETCO_ID_INPUT FROM lender_lookup)
SELECT d.CALC_DT, c.FLEETCO_ID_INPUT,
  CAST(count(*) FILTER (WHERE d.CALC_DT BETWEEN l.START_DT AND l.END_DT) AS BIGINT) AS WINDOWS,
  CASE WHEN count(*) FILTER (WHERE d.CALC_DT BETWEEN l.START_DT AND l.END_DT) = 1
       THEN max(l.FLEETCO_ID) FILTER (WHERE d.CALC_DT BETWEEN l.START_DT AND l.END_DT) END AS FLEETCO_ID,
  CAST(count(*) FILTER (WHERE d.CALC_DT >= l.START_DT AND (l.END_DT IS NULL OR d.CALC_DT <= l.END_DT)) AS BIGINT)
    AS OPEN_END_WINDOWS
FROM d CROSS JOIN c LEFT JOIN lender_lookup l ON l.FLEETCO_ID_INPUT = c.FLEETCO_ID_INPUT
GROUP BY d.CALC_DT, c.FLEETCO_ID_INPUT
"""

TIMELINESS_SQL = """
SELECT KIND, ITEM, BUSINESS_DT, ARRIVED, DAYS_LATE, coalesce(LATE, DAYS_LATE > 0) AS LATE FROM (
SELECT 'FILE' AS KIND, FILE_PATH AS ITEM, strptime(regexp_extract(FILE_PATH, '/([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*$', 1), '%Y_%m_%d')::DATE AS BUSINESS_DT,
       MODIFIED_TS AS ARRIVED,
       CAST(greatest(date_diff('day', strptime(regexp_extract(FILE_PATH, '/([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*$', 1), '%Y_%m_%d')::DATE + 1, CAST(MODIFIED_TS AS DATE)), 0) AS INT) AS DAYS_LATE,
       NULL::BOOLEAN AS LATE
FROM landing_files
UNION ALL
SELECT 'DELTA', 'FLEET_VEHICLE_DATA', CALC_DT, max(RECEIVED_TS),
       CAST(greatest(date_diff('day', CALC_DT + 1, CAST(max(RECEIVED_TS) AS DATE)), 0) AS INT), NULL
FROM vehicle_deltas GROUP BY CALC_DT
UNION ALL
SELECT 'MISSING', 'FLEET_VEHICLE_DATA', d::DATE, NULL, NULL, TRUE
FROM range(DATE '2025-04-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)
WHERE d::DATE NOT IN (SELECT CALC_DT FROM vehicle_deltas))
"""


AGING_BUCKETS = [("CURRENT_AR", None, 0), ("PAST_DUE_1_30", 1, 30), ("PAST_DUE_31_60", 31, 60),
                 ("PAST_DUE_61_90", 61, 90), ("PAST_DUE_91_PLUS", 91, None)]


def invoice_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and client: open receivables by days past due, with a check that buckets add up.

    Days past due = CALC_DT - INVOICEDUEDATE; a line without a due date or not
    yet due is current. One grouped aggregate with partial sums map-side.
    """
    i = read_table(spark, folder, "open_invoices")
    late = F.datediff(F.col("CALC_DT"), F.col("INVOICEDUEDATE"))
    amt = F.coalesce(F.col("ASSETINVOICEOPENAR"), F.lit(0))
    aggs = []
    for name, lo, hi in AGING_BUCKETS:
        cond = late.isNull() | (late <= hi) if lo is None else (late >= lo) if hi is None else late.between(lo, hi)
        aggs.append(F.sum(F.when(cond, amt).otherwise(F.lit(0))).cast("decimal(18,2)").alias(name))
    g = i.groupBy("CALC_DT", "CLIENTNUMBER").agg(F.sum(amt).cast("decimal(18,2)").alias("OPEN_AR"), *aggs)
    total = sum((F.col(n) for n, _, _ in AGING_BUCKETS[1:]), F.col(AGING_BUCKETS[0][0]))
    return g.withColumn("BUCKETS_MATCH", total == F.col("OPEN_AR"))


INVOICE_AGING_SQL = """
WITH x AS (SELECT CALC_DT, CLIENTNUMBER, coalesce(ASSETINVOICEOPENAR, 0) AS A,
                  date_diff('day', INVOICEDUEDATE, CALC_DT) AS L FROM open_invoices)
SELECT CALC_DT, CLIENTNUMBER, CAST(sum(A) AS DECIMAL(18,2)) AS OPEN_AR,
  CAST(sum(CASE WHEN L IS NULL OR L <= 0 THEN A ELSE 0 END) AS DECIMAL(18,2)) AS CURRENT_AR,
  CAST(sum(CASE WHEN L BETWEEN 1 AND 30 THEN A ELSE 0 END) AS DECIMAL(18,2)) AS PAST_DUE_1_30,
  CAST(sum(CASE WHEN L BETWEEN 31 AND 60 THEN A ELSE 0 END) AS DECIMAL(18,2)) AS PAST_DUE_31_60,
  CAST(sum(CASE WHEN L BETWEEN 61 AND 90 THEN A ELSE 0 END) AS DECIMAL(18,2)) AS PAST_DUE_61_90,
  CAST(sum(CASE WHEN L >= 91 THEN A ELSE 0 END) AS DECIMAL(18,2)) AS PAST_DUE_91_PLUS,
  true AS BUCKETS_MATCH
FROM x GROUP BY CALC_DT, CLIENTNUMBER
"""


STATUS_INTERVALS_SQL = """
WITH d AS (SELECT CALC_DT, row_number() OVER (ORDER BY CALC_DT) AS I FROM (SELECT DISTINCT CALC_DT FROM fleet_assets)),
s AS (SELECT a.ASSETNUMBER, a.CLIENTNUMBER, a.CALC_DT, d.I, min(a.VEHICLESTATUS) AS ST
      FROM fleet_assets a JOIN d USING (CALC_DT) GROUP BY ALL),
f AS (SELECT *, CASE WHEN lag(I) OVER w = I - 1 AND lag(ST) OVER w IS NOT DISTINCT FROM ST THEN 0 ELSE 1 END AS NEW
      FROM s WINDOW w AS (PARTITION BY ASSETNUMBER, CLIENTNUMBER ORDER BY I)),
r AS (SELECT *, sum(NEW) OVER (PARTITION BY ASSETNUMBER, CLIENTNUMBER ORDER BY I) AS RUN FROM f)
SELECT ASSETNUMBER, CLIENTNUMBER, any_value(ST) AS VEHICLESTATUS, min(CALC_DT) AS VALID_FROM, max(CALC_DT) AS VALID_TO,
       max(CALC_DT) = (SELECT max(CALC_DT) FROM fleet_assets) AS IS_CURRENT
FROM r GROUP BY ASSETNUMBER, CLIENTNUMBER, RUN
"""


FILLER_DATE = dt.date(1900, 1, 1)


def lease_maturities(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date and termination month: leases ending then, their book and residual value.

    The 1900-01-01 filler (and a missing date) means the termination is
    unknown; those leases form the NULL month. Exact decimal sums; one
    grouped aggregate with partial sums map-side.
    """
    l = read_table(spark, folder, "fleet_leases")
    known = F.when(F.col("TERMINATIONDATE") != F.lit(FILLER_DATE), F.col("TERMINATIONDATE"))
    month = F.date_trunc("month", known).cast("date")
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")
    return l.groupBy("CALC_DT", month.alias("TERMINATION_MONTH")).agg(
        F.count(F.lit(1)).alias("LEASES"), F.count_distinct("CONTRACTNUMBER").alias("CONTRACTS"),
        zero("REMAININGBOOKVALUE").alias("REMAINING_BOOK_VALUE"), zero("RESIDUALVALUE").alias("RESIDUAL_VALUE"))


LEASE_MATURITIES_SQL = """
SELECT CALC_DT, CAST(date_trunc('month', CASE WHEN TERMINATIONDATE <> DATE '1900-01-01' THEN TERMINATIONDATE END) AS DATE)
         AS TERMINATION_MONTH,
       CAST(count(*) AS BIGINT) AS LEASES, CAST(count(DISTINCT CONTRACTNUMBER) AS BIGINT) AS CONTRACTS,
       CAST(coalesce(sum(REMAININGBOOKVALUE), 0) AS DECIMAL(20,2)) AS REMAINING_BOOK_VALUE,
       CAST(coalesce(sum(RESIDUALVALUE), 0) AS DECIMAL(20,2)) AS RESIDUAL_VALUE
FROM fleet_leases GROUP BY ALL
"""


LARGEST = 10


def client_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The largest client groups by book value in each funding entity's pool, with their share of it."""
    t = lambda n: read_table(spark, folder, n)
    asset, pool = ["CALC_DT", "ASSETNUMBER", "CLIENTNUMBER"], ["CALC_DT", "FLEETCO_ENTITY"]
    pooled = effective_join(t("fleet_assets").select(*asset, "LENDERCODE").distinct(), t("lender_lookup"), "LENDERCODE",
                            "FLEETCO_ID_INPUT").select(*asset, "FLEETCO_ENTITY").distinct()
    value = F.coalesce("REMAININGBOOKVALUE", F.lit(0).cast("decimal(14,2)"))
    books = (t("fleet_leases").select(*asset, "CONTRACTNUMBER", "REMAININGBOOKVALUE").distinct()
             .groupBy(*asset).agg(F.sum(value).alias("BOOK_VALUE")))
    tops = client_parents(spark, folder).select("CALC_DT", F.col("CLIENTID").alias("CLIENTNUMBER"), "TOP_CLIENTID")
    groups = (pooled.join(books, asset).join(tops, ["CALC_DT", "CLIENTNUMBER"], "left")
              .groupBy(*pool, F.coalesce("TOP_CLIENTID", "CLIENTNUMBER").alias("CLIENT_GROUP"))
              .agg(F.sum("BOOK_VALUE").cast("decimal(18,2)").alias("BOOK_VALUE")))
    totals = groups.groupBy(F.col("CALC_DT").alias("_D"), F.col("FLEETCO_ENTITY").alias("_E")).agg(F.sum("BOOK_VALUE").alias("_ALL"))
    largest = groups.withColumn("POSITION", F.rank().over(Window.partitionBy(*pool).orderBy(F.desc("BOOK_VALUE"))))
    share = F.try_divide(F.col("BOOK_VALUE").cast("double"), F.col("_ALL").cast("double"))
    return (largest.where((F.col("POSITION") <= LARGEST) & (F.col("BOOK_VALUE") > 0))
            .join(totals, (F.col("CALC_DT") == F.col("_D")) & F.col("FLEETCO_ENTITY").eqNullSafe(F.col("_E")))
            .select(*pool, "CLIENT_GROUP", "POSITION", "BOOK_VALUE", share.alias("SHARE")))


CLIENT_CONCENTRATION_SQL = """
WITH RECURSIVE nodes AS (SELECT CALC_DT AS d, CLIENTID AS c, min(PARENTCLIENTID) AS p FROM fleet_clients WHERE CLIENTID IS NOT NULL GROUP BY ALL),
walk AS (SELECT d, c, c AS seen, 0 AS depth FROM nodes
         UNION ALL SELECT w.d, w.c, n.p, depth + 1 FROM walk AS w JOIN nodes AS n ON n.d = w.d AND n.c = w.seen JOIN nodes AS up ON up.d = n.d AND up.c = n.p
         WHERE n.p <> n.c AND depth < 60),
tops AS (SELECT d, c, CASE WHEN max(depth) < 60 THEN arg_max(seen, depth) END AS top FROM walk GROUP BY ALL),
pooled AS (SELECT DISTINCT CALC_DT AS d, ASSETNUMBER AS a, CLIENTNUMBER AS c, FLEETCO_ENTITY AS e FROM fleet_assets
           JOIN lender_lookup ON LENDERCODE = FLEETCO_ID_INPUT AND CALC_DT BETWEEN START_DT AND END_DT),
books AS (SELECT d, a, c, sum(coalesce(v, 0)) AS v FROM (SELECT DISTINCT CALC_DT AS d, ASSETNUMBER AS a, CLIENTNUMBER AS c,
            CONTRACTNUMBER, REMAININGBOOKVALUE AS v FROM fleet_leases) GROUP BY ALL),
sums AS (SELECT d, e, coalesce(top, c) AS g, sum(v) AS v FROM pooled JOIN books USING (d, a, c) LEFT JOIN tops USING (d, c) GROUP BY ALL)
SELECT d, e, g, rank() OVER w AS pos, v, CAST(v AS DOUBLE) / CAST(sum(v) OVER (PARTITION BY d, e) AS DOUBLE) FROM sums
WINDOW w AS (PARTITION BY d, e ORDER BY v DESC) QUALIFY pos <= 10 AND v > 0
"""
