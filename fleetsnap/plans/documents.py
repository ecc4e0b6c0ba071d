"""Lease documents: snapshot enrichment and the combined asset documents.

Per asset and date the combine job builds one nested document (asset, client
and lease sections), attaches the lender funding id valid on that date and an
array of the asset's open invoice lines, then replaces the date in the
combined table.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetsnap.operators.documents import attach_children, layout, layout_changes, nest, pack, pack_without_nulls
from fleetsnap.operators.joins import (effective_join, exact_integer, left_join_hot_right,
                                      window_holds)
from fleetsnap.operators.sinks import replace_partitions
from fleetsnap.sources.tables import as_date, as_timestamp, read_snapshot, read_table

MAPPING_ID = "Inputs_Combined_V1"
INVOICE_FIELDS = ["INVOICENUMBER", "INVOICEDATE", "INVOICEDUEDATE", "ASSETINVOICEOPENAR"]


def _dates(df: DataFrame, dates) -> DataFrame:
    if dates is None:
        return df
    return df.where(F.col("CALC_DT").isin([as_date(d) for d in dates]))


def enrich_assets(assets: DataFrame, clients: DataFrame, leases: DataFrame, attach=lambda leased: leased) -> DataFrame:
    """Assets left-joined to clients and leases of the same date, exact text keys.

    ``attach`` may add columns to the leased assets before their clients are joined.
    """
    a, c, l = assets.alias("A"), clients.alias("C"), leases.alias("L")
    # Clients last: their wide rows repeat for every asset and needn't be moved again.
    j = a.join(l, (F.col("L.CALC_DT") == F.col("A.CALC_DT"))
               & (F.col("L.ASSETNUMBER") == F.col("A.ASSETNUMBER"))
               & (F.col("L.CLIENTNUMBER") == F.col("A.CLIENTNUMBER")), "left")
    return attach(j).join(c, (F.col("A.CALC_DT") == F.col("C.CALC_DT"))
                          & (F.col("A.CLIENTNUMBER") == F.col("C.CLIENTID")), "left")


def asset_client_lease(spark: SparkSession, folder: str) -> DataFrame:
    """Every asset row of every date with its client and lease rows."""
    t = lambda n: read_table(spark, folder, n)
    j = enrich_assets(t("fleet_assets"), t("fleet_clients"), t("fleet_leases"))
    return j.select("A.CALC_DT", "A.ASSETNUMBER", "A.CLIENTNUMBER", "A.LENDERCODE",
                    "C.CLIENTKEY", "C.CLIENTNAME", "L.CONTRACTNUMBER", "L.REMAININGBOOKVALUE")


def effective_lender(spark: SparkSession, folder: str) -> DataFrame:
    """Assets with the lender funding id whose window covers the snapshot date."""
    assets = read_table(spark, folder, "fleet_assets")
    lookup = read_table(spark, folder, "lender_lookup")
    j = effective_join(assets, lookup, "LENDERCODE", "FLEETCO_ID_INPUT")
    return j.select("CALC_DT", "ASSETNUMBER", "CLIENTNUMBER", "LENDERCODE",
                    "FLEETCO_ID", "FLEETCO_ENTITY")


def invoice_key(df: DataFrame) -> DataFrame:
    """Add exact numeric asset and client keys (``_AK``, ``_CK``) to text-keyed rows."""
    return df.withColumns({"_AK": exact_integer(F.col("ASSETNUMBER")),
                           "_CK": exact_integer(F.col("CLIENTNUMBER"))})


def mixed_key_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Assets (zero-padded text keys) left-joined to invoice lines (integer keys).

    Keys compare as exact decimals. Client-level lines (asset number 0) can
    make one key very hot, so the join is skew-safe (see left_join_hot_right).
    """
    assets = read_table(spark, folder, "fleet_assets").select("CALC_DT", "ASSETNUMBER", "CLIENTNUMBER")
    inv = read_table(spark, folder, "open_invoices").select(
        F.col("CALC_DT").alias("_D"), F.col("ASSETNUMBER").alias("_IA"), F.col("CLIENTNUMBER").alias("_IC"),
        "INVOICENUMBER", "ASSETINVOICEOPENAR")
    j = left_join_hot_right(
        assets, inv,
        [F.col("CALC_DT"), exact_integer(F.col("ASSETNUMBER")), exact_integer(F.col("CLIENTNUMBER"))],
        [F.col("_D"), F.col("_IA").cast("decimal(38,0)"), F.col("_IC").cast("decimal(38,0)")])
    return j.select("CALC_DT", "ASSETNUMBER", "CLIENTNUMBER", "INVOICENUMBER", "ASSETINVOICEOPENAR")


def invoice_arrays(invoices: DataFrame, fields: list[str], name: str = "INVOICES") -> DataFrame:
    """Invoice lines nested per (date, numeric asset key, numeric client key)."""
    keyed = invoices.select(F.col("CALC_DT").alias("_D"),
                            F.col("ASSETNUMBER").cast("decimal(38,0)").alias("_AK"),
                            F.col("CLIENTNUMBER").cast("decimal(38,0)").alias("_CK"), *fields)
    return nest(keyed, ["_D", "_AK", "_CK"], fields, name)


def asset_invoice_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct asset key of each date with its sorted invoice array (empty when none)."""
    assets = invoice_key(read_table(spark, folder, "fleet_assets")
                         .select("CALC_DT", "ASSETNUMBER", "CLIENTNUMBER").distinct())
    invoices = read_table(spark, folder, "open_invoices")
    arrays = invoice_arrays(invoices, INVOICE_FIELDS)
    element = invoices.select(F.struct(*INVOICE_FIELDS).alias("s")).schema["s"].dataType.simpleString()
    on = ((assets["CALC_DT"] == arrays["_D"]) & (assets["_AK"] == arrays["_AK"])
          & (assets["_CK"] == arrays["_CK"]))
    j = attach_children(assets, arrays, on, "INVOICES", element)
    return j.select(assets["CALC_DT"], "ASSETNUMBER", "CLIENTNUMBER", "INVOICES")


def funded_assets(assets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Assets with the lender id (``_FLEETCO_ID``) of each window that holds on their date."""
    lk = lookup.select("FLEETCO_ID_INPUT", "START_DT", "END_DT", "FLEETCO_ID")
    a = assets.alias("A")
    a = a.join(lk, (F.col("A.LENDERCODE") == lk["FLEETCO_ID_INPUT"])
               & window_holds(F.col("A.CALC_DT"), lk["START_DT"], lk["END_DT"]), "inner")
    return a.select("A.*", lk["FLEETCO_ID"].cast("decimal(38,0)").alias("_FLEETCO_ID"))


def sections(assets: DataFrame, clients: DataFrame, leases: DataFrame) -> Column:
    """The document of a row of ``enrich_assets``: all columns of the three tables."""
    return F.struct(pack(assets, alias="A").alias("ASSET_DATA"),
                    pack(clients, alias="C").alias("CLIENT_DATA"),
                    pack(leases, alias="L").alias("LEASE_DATA"))


def joined_documents(assets: DataFrame, clients: DataFrame, leases: DataFrame,
                     lookup: DataFrame) -> DataFrame:
    """The combine joins before de-duplication, one row per match.

    The selective inner lookup join (broadcast, proven small) runs first, then
    the left joins on (date, client) and (date, asset, client).
    Columns: CALC_DT, ASSET_ID, FLEETCO_ID, ASSET_JSON (struct of the three
    sections, NULLs kept).
    """
    j = enrich_assets(funded_assets(assets, lookup), clients, leases)
    return j.select(F.col("A.CALC_DT").alias("CALC_DT"), F.col("A.ASSETNUMBER").alias("ASSET_ID"),
                    F.col("A._FLEETCO_ID").alias("FLEETCO_ID"),
                    sections(assets, clients, leases).alias("ASSET_JSON"))


def combine_documents(assets: DataFrame, clients: DataFrame, leases: DataFrame,
                      invoices: DataFrame, lookup: DataFrame, run_ts) -> DataFrame:
    """Combined asset documents for every date present in the inputs (struct form).

    A document holds the whole rows it is made of, so identical documents come
    only from repeated rows. These collapse before the joins, while they are narrow
    and on the keys they are joined by, and no whole document has to be moved.
    ``RECV_JSON`` holds all invoice columns per line, sorted, empty when none.
    """
    key = ["CALC_DT", "ASSETNUMBER", "CLIENTNUMBER"]
    once = lambda rows, *keys: rows.repartition(*keys).distinct()
    fields = invoices.columns
    arrays = invoice_arrays(invoices, fields, "RECV_JSON")
    element = invoices.select(F.struct(*fields).alias("s")).schema["s"].dataType.simpleString()
    on = ((F.col("A.CALC_DT") == arrays["_D"]) & (exact_integer(F.col("A.ASSETNUMBER")) == arrays["_AK"])
          & (exact_integer(F.col("A.CLIENTNUMBER")) == arrays["_CK"]))
    j = enrich_assets(once(funded_assets(assets, lookup), *key), once(clients, "CALC_DT", "CLIENTID"), once(leases, *key),
                      lambda leased: attach_children(leased, arrays, on, "RECV_JSON", element))
    return j.select(F.col("A.CALC_DT").alias("CALC_DT"), F.col("A.ASSETNUMBER").alias("ASSET_ID"),
                    F.col("A._FLEETCO_ID").alias("FLEETCO_ID"), F.lit(False).alias("INELIGIBLE_IND"),
                    sections(assets, clients, leases).alias("ASSET_JSON"), "RECV_JSON",
                    as_timestamp(run_ts).alias("LOAD_TIMESTAMP"), F.lit(MAPPING_ID).alias("MAPPING_ID"))


def as_variant_documents(df: DataFrame) -> DataFrame:
    """Convert the document columns to VARIANT (last, since VARIANT cannot be compared)."""
    return df.withColumns({"ASSET_JSON": F.to_variant_object("ASSET_JSON"),
                           "RECV_JSON": F.to_variant_object("RECV_JSON")})


def load_lease_inputs(spark: SparkSession, folder: str, dates=None):
    """The five lease inputs, restricted to the given dates (pushed to the scans)."""
    t = lambda n: read_table(spark, folder, n)
    return (_dates(t("fleet_assets"), dates), _dates(t("fleet_clients"), dates),
            _dates(t("fleet_leases"), dates), _dates(t("open_invoices"), dates),
            t("lender_lookup"))


def combine_into(spark: SparkSession, folder: str, target: str, calc_dt, run_ts) -> int:
    """Replace ``calc_dt`` in the combined table at ``target``; returns rows written."""
    assets, clients, leases, invoices, lookup = load_lease_inputs(spark, folder, [calc_dt])
    docs = as_variant_documents(combine_documents(assets, clients, leases, invoices, lookup, run_ts))
    obs = Observation("combined_rows")
    docs = docs.observe(obs, F.count(F.lit(1)).alias("rows"))
    replace_partitions(docs, target, clear_dates=[calc_dt], gather=False)
    return int(obs.get.get("rows", 0))


COMBINE_DATE = dt.date(2025, 4, 30)
COMBINE_RUN_TS = dt.datetime(2025, 5, 1, 6, 0)


def combined_asset_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the latest snapshot date into a fresh combined table and read it back."""
    from fleetsnap.session import work_dir
    target = work_dir(spark, "combined")
    combine_into(spark, folder, target, COMBINE_DATE, COMBINE_RUN_TS)
    return read_snapshot(spark, target, COMBINE_DATE).select(
        "CALC_DT", "ASSET_ID", "FLEETCO_ID", "INELIGIBLE_IND", "ASSET_JSON", "RECV_JSON",
        "LOAD_TIMESTAMP", "MAPPING_ID")


def documents_for(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Combined documents (variant form) for the given dates, without writing."""
    assets, clients, leases, invoices, lookup = load_lease_inputs(spark, folder, dates)
    return as_variant_documents(
        combine_documents(assets, clients, leases, invoices, lookup, COMBINE_RUN_TS))


def document_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen fields read out of the documents by (case-sensitive) path."""
    d = documents_for(spark, folder, [COMBINE_DATE])
    g = lambda path, t="string": F.variant_get("ASSET_JSON", path, t)
    return d.select("ASSET_ID", g("$.ASSET_DATA.VIN").alias("VIN"),
                    g("$.ASSET_DATA.CLIENTNUMBER").alias("CLIENTNUMBER"),
                    g("$.CLIENT_DATA.CLIENTNAME").alias("CLIENTNAME"),
                    g("$.LEASE_DATA.CONTRACTNUMBER").alias("CONTRACTNUMBER"),
                    g("$.LEASE_DATA.REMAININGBOOKVALUE", "decimal(14,2)").alias("REMAININGBOOKVALUE"))


def document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per section, each field name found in the documents and how many documents hold it."""
    from fleetsnap.operators.documents import section_keys
    d = documents_for(spark, folder, [COMBINE_DATE])
    sections = ["ASSET_DATA", "CLIENT_DATA", "LEASE_DATA"]
    per = d.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("SECTION"), section_keys(F.col("ASSET_JSON"), s).alias("KEYS"))
        for s in sections])).alias("x"))
    return (per.select("x.SECTION", F.explode("x.KEYS").alias("KEY"))
            .groupBy("SECTION", "KEY").agg(F.count(F.lit(1)).alias("DOC_COUNT")))


def document_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of the combined documents of each date with their types, and what changed since the date before."""
    assets, clients, leases, _, lookup = load_lease_inputs(spark, folder)
    docs = joined_documents(assets, clients, leases, lookup)
    fields = [(section.name, field) for section in docs.schema["ASSET_JSON"].dataType for field in section.dataType.names]
    docs = docs.select("CALC_DT", F.to_variant_object("ASSET_JSON").alias("ASSET_JSON"))
    return layout_changes(layout(docs, "ASSET_JSON", ["ASSET_DATA", "CLIENT_DATA", "LEASE_DATA"], ["CALC_DT"], fields))


def invoice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice elements per combined document, for every snapshot date."""
    assets, clients, leases, invoices, lookup = load_lease_inputs(spark, folder)
    d = combine_documents(assets, clients, leases, invoices, lookup, COMBINE_RUN_TS)
    return d.select("CALC_DT", "ASSET_ID",
                    F.col("ASSET_JSON.ASSET_DATA.CLIENTNUMBER").alias("CLIENTNUMBER"),
                    "FLEETCO_ID", F.size("RECV_JSON").cast("int").alias("INVOICE_COUNT"))


def dedupe_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, joined documents before and after exact de-duplication."""
    assets, clients, leases, _, lookup = load_lease_inputs(spark, folder)
    j = joined_documents(assets, clients, leases, lookup)
    per_doc = j.groupBy("CALC_DT", "ASSET_ID", "FLEETCO_ID", "ASSET_JSON").agg(
        F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("CALC_DT").agg(F.sum("n").cast("bigint").alias("ROWS_BEFORE"),
                                          F.count(F.lit(1)).alias("ROWS_AFTER"))


PACK_DATE = dt.date(2025, 4, 30)


def packed_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset row of a date packed into an object without its NULL fields."""
    assets = read_table(spark, folder, "fleet_assets").where(F.col("CALC_DT") == as_date(PACK_DATE))
    cols = [c for c in assets.columns if c != "CALC_DT"]
    m = pack_without_nulls(cols)
    return assets.select("ASSETNUMBER", "CLIENTNUMBER",
                         F.array_join(F.array_sort(F.map_keys(m)), ",").alias("KEYS"),
                         F.to_variant_object(m).alias("OBJ"))


# Reference SQL (DuckDB) for the flat queries of this module, over views named
# like the tables.
ASSET_CLIENT_LEASE_SQL = """
SELECT A.CALC_DT, A.ASSETNUMBER, A.CLIENTNUMBER, A.LENDERCODE, C.CLIENTKEY, C.CLIENTNAME,
       L.CONTRACTNUMBER, L.REMAININGBOOKVALUE
FROM fleet_assets A
LEFT JOIN fleet_clients C ON A.CALC_DT = C.CALC_DT AND A.CLIENTNUMBER = C.CLIENTID
LEFT JOIN fleet_leases L ON L.CALC_DT = A.CALC_DT AND L.ASSETNUMBER = A.ASSETNUMBER
     AND L.CLIENTNUMBER = A.CLIENTNUMBER
"""

EFFECTIVE_LENDER_SQL = """
SELECT A.CALC_DT, A.ASSETNUMBER, A.CLIENTNUMBER, A.LENDERCODE, F.FLEETCO_ID, F.FLEETCO_ENTITY
FROM fleet_assets A
JOIN lender_lookup F ON A.LENDERCODE = F.FLEETCO_ID_INPUT
 AND A.CALC_DT BETWEEN F.START_DT AND F.END_DT
"""

MIXED_KEY_INVOICES_SQL = """
SELECT A.CALC_DT, A.ASSETNUMBER, A.CLIENTNUMBER, I.INVOICENUMBER, I.ASSETINVOICEOPENAR
FROM fleet_assets A
LEFT JOIN open_invoices I ON I.CALC_DT = A.CALC_DT
 AND CAST(I.ASSETNUMBER AS DECIMAL(38,0)) = CASE WHEN regexp_full_match(A.ASSETNUMBER, '-?[0-9]{1,38}')
                                   THEN CAST(A.ASSETNUMBER AS DECIMAL(38,0)) END
 AND CAST(I.CLIENTNUMBER AS DECIMAL(38,0)) = CASE WHEN regexp_full_match(A.CLIENTNUMBER, '-?[0-9]{1,38}')
                                   THEN CAST(A.CLIENTNUMBER AS DECIMAL(38,0)) END
"""

DEDUPE_COUNTS_SQL = """
WITH j AS (
  SELECT A.CALC_DT, A.ASSETNUMBER AS ASSET_ID, F.FLEETCO_ID,
         struct_pack(a := A, c := C, l := L) AS doc
  FROM fleet_assets A
  JOIN lender_lookup F ON A.LENDERCODE = F.FLEETCO_ID_INPUT AND A.CALC_DT BETWEEN F.START_DT AND F.END_DT
  LEFT JOIN fleet_clients C ON A.CALC_DT = C.CALC_DT AND A.CLIENTNUMBER = C.CLIENTID
  LEFT JOIN fleet_leases L ON L.CALC_DT = A.CALC_DT AND L.ASSETNUMBER = A.ASSETNUMBER
       AND L.CLIENTNUMBER = A.CLIENTNUMBER)
SELECT CALC_DT, CAST(count(*) AS BIGINT) AS ROWS_BEFORE,
       CAST(count(DISTINCT (ASSET_ID, FLEETCO_ID, doc)) AS BIGINT) AS ROWS_AFTER
FROM j GROUP BY CALC_DT
"""


PREVIEW_ROWS = 5


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first combined documents of the latest date, the same ones on every run.

    Ordered by everything that is shown, so ties are between equal rows. Spark keeps the
    first rows of each task and never sorts the whole.
    """
    docs = combine_documents(*load_lease_inputs(spark, folder, [COMBINE_DATE]), COMBINE_RUN_TS)
    shown = docs.select("ASSET_ID", F.col("ASSET_JSON.ASSET_DATA.ASSETNUMBER").alias("ASSET_NUMBER"),
                        F.col("ASSET_JSON.CLIENT_DATA.CLIENTNAME").alias("CLIENT_NAME"),
                        F.col("ASSET_JSON.LEASE_DATA.CONTRACTNUMBER").alias("CONTRACT_NUMBER"),
                        F.size("RECV_JSON").cast("int").alias("RECEIVABLES_COUNT"))
    order = ["ASSET_ID", "CLIENT_NAME", "CONTRACT_NUMBER", "RECEIVABLES_COUNT"]
    return shown.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(PREVIEW_ROWS)


PREVIEW_SQL = """
WITH a AS (SELECT * FROM fleet_assets JOIN lender_lookup ON LENDERCODE = FLEETCO_ID_INPUT AND CALC_DT BETWEEN START_DT AND END_DT
           WHERE CALC_DT = DATE '2025-04-30'),
c AS (SELECT * FROM fleet_clients WHERE CALC_DT = DATE '2025-04-30'), l AS (SELECT * FROM fleet_leases WHERE CALC_DT = DATE '2025-04-30'),
docs AS (SELECT DISTINCT a, c, l, a.ASSETNUMBER AS n, a.CLIENTNUMBER AS k, c.CLIENTNAME AS name, l.CONTRACTNUMBER AS contract
         FROM a LEFT JOIN c ON a.CLIENTNUMBER = c.CLIENTID LEFT JOIN l ON a.ASSETNUMBER = l.ASSETNUMBER AND a.CLIENTNUMBER = l.CLIENTNUMBER)
SELECT n, n, name, contract, (SELECT count(*) FROM open_invoices AS i WHERE i.CALC_DT = DATE '2025-04-30'
    AND i.ASSETNUMBER = TRY_CAST(n AS BIGINT) AND i.CLIENTNUMBER = TRY_CAST(k AS BIGINT)) AS lines
FROM docs ORDER BY n NULLS FIRST, name NULLS FIRST, contract NULLS FIRST, lines LIMIT 5
"""

#: A load of one date should take less.
LIMIT_SECONDS = 300
REBUILD_SCHEMA = ("CALC_DT date, DOCUMENTS bigint, DROPPED_ASSETS bigint, UNPLACED_LINES bigint, STARTED_AT timestamp_ntz, "
                  "ELAPSED_SECONDS bigint, WITHIN_LIMIT boolean")


def left_out(spark: SparkSession, folder: str, target: str, calc_dt) -> tuple[int, int]:
    """Assets of a date without a stored document, and invoice lines that stand in none."""
    key = ["ASSETNUMBER", "CLIENTNUMBER"]
    stored = read_snapshot(spark, target, calc_dt).select(
        *[F.variant_get("ASSET_JSON", f"$.ASSET_DATA.{c}", "string").alias(f"_{c}") for c in key]).distinct()
    assets, _, _, invoices, _ = load_lease_inputs(spark, folder, [calc_dt])
    same = F.lit(True)
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    dropped = assets.select(*key).distinct().join(stored, same, "left_anti").count()
    numbers = stored.select(*[exact_integer(F.col(f"_{c}")).alias(f"_{c}") for c in key]).distinct()
    lines = invoices.select(*[exact_integer(F.col(c)).alias(c) for c in key])
    unplaced = lines.join(numbers, [F.col(c) == F.col(f"_{c}") for c in key], "left_anti").count()
    return dropped, unplaced


def rebuild_documents(spark: SparkSession, folder: str, target: str, dates=None) -> DataFrame:
    """Store the combined documents of every snapshot date in place of earlier ones; one log row per date."""
    if dates is None:
        dates = [r[0] for r in read_table(spark, folder, "fleet_assets").select("CALC_DT").distinct().orderBy("CALC_DT").collect()]
    log = []
    for day in dates:
        started, clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time.monotonic()
        written = combine_into(spark, folder, target, day, started)
        seconds = int(time.monotonic() - clock)
        log.append((day, written, *left_out(spark, folder, target, day), started, seconds, seconds < LIMIT_SECONDS))
    return spark.createDataFrame(log, REBUILD_SCHEMA)


def all_combined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log of rebuilding the combined table for all dates."""
    from fleetsnap.session import work_dir
    return rebuild_documents(spark, folder, work_dir(spark, "combined"))
