"""Checks over the stored tables: keys, statistics, catalogs and a check log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.operators.quality import column_catalog, key_check, table_stat, union_all
from fleetsnap.operators.sinks import append_by_name, create_empty
from fleetsnap.session import work_dir
from fleetsnap.sources.tables import as_timestamp, read_table
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Natural keys of the history and control tables.
NATURAL_KEYS = {
    "fleet_assets": ["CALC_DT", "ASSETNUMBER", "CLIENTNUMBER"],
    "fleet_clients": ["CALC_DT", "CLIENTKEY"],
    "fleet_leases": ["CALC_DT", "CONTRACTNUMBER"],
    "open_invoices": ["CALC_DT", "INVOICENUMBER", "ASSETNUMBER", "ASSETSUFFIX"],
    "vehicle_deltas": ["CALC_DT", "ASSET_ID"],
    "lender_lookup": ["FLEETCO_ID_INPUT", "START_DT"],
    "type_overrides": ["SCHEMA_NAME", "TABLE_NAME", "COLUMN_NAME", "START_DT"],
    "landing_files": ["FILE_PATH"],
}

STORED_TABLES = ["lender_lookup", "feed_registry", "type_overrides", "load_specs", "spec_variables",
                 "fleet_clients", "fleet_assets", "fleet_leases", "open_invoices", "vehicle_deltas",
                 "landing_files", "landing_lines"]


def unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key uniqueness and completeness per table."""
    return union_all([key_check(read_table(spark, folder, t), t, keys)
                      for t, keys in NATURAL_KEYS.items()])


def stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row, column and snapshot-date counts per table."""
    return union_all([table_stat(read_table(spark, folder, t), t) for t in STORED_TABLES])


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Stored column layout of every table."""
    return column_catalog(spark, {t: read_table(spark, folder, t).schema for t in STORED_TABLES})


CHECK_LOG_SCHEMA = StructType([
    StructField("TEST_NAME", StringType()), StructField("EXPECTED", StringType()),
    StructField("ACTUAL", StringType()), StructField("STATUS", StringType()),
    StructField("ERROR_MESSAGE", StringType()), StructField("EXECUTION_TIME", TimestampNTZType())])


def check_rows(checks: DataFrame, run_ts) -> DataFrame:
    """Key checks as stored outcomes: name, expected, actual, status and error."""
    return checks.select(
        F.concat(F.lit("unique_"), F.col("TABLE_NAME")).alias("TEST_NAME"),
        F.col("ROW_COUNT").cast("string").alias("EXPECTED"),
        F.col("DISTINCT_KEYS").cast("string").alias("ACTUAL"),
        F.when(F.col("PASSED"), "PASS").otherwise("FAIL").alias("STATUS"),
        F.when(~F.col("PASSED"), F.concat(F.lit("duplicate keys: "), F.col("DUPLICATE_KEYS").cast("string"),
                                          F.lit(", null keys: "), F.col("NULL_KEY_ROWS").cast("string")))
        .alias("ERROR_MESSAGE"),
        as_timestamp(run_ts).alias("EXECUTION_TIME"))


CHECK_RUNS = [dt.datetime(2025, 5, 2, 8, 0), dt.datetime(2025, 5, 2, 9, 0)]


def check_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the key checks twice, append each run to a check table, newest first."""
    target = work_dir(spark, "check_log")
    create_empty(spark, target, CHECK_LOG_SCHEMA)
    for run_ts in CHECK_RUNS:
        append_by_name(check_rows(unique_keys(spark, folder), run_ts), target, CHECK_LOG_SCHEMA)
    return (spark.read.schema(CHECK_LOG_SCHEMA).parquet(target)
            .orderBy(F.col("EXECUTION_TIME").desc(), F.col("TEST_NAME").asc()))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct assets, clients and invoices per snapshot date."""
    a = read_table(spark, folder, "fleet_assets")
    i = read_table(spark, folder, "open_invoices")
    pair = F.when(F.col("ASSETNUMBER").isNotNull() & F.col("CLIENTNUMBER").isNotNull(),
                  F.struct("ASSETNUMBER", "CLIENTNUMBER"))
    sa = a.groupBy("CALC_DT").agg(F.count_distinct(pair).alias("ASSET_KEYS"),
                                  F.count_distinct("ASSETNUMBER").alias("ASSET_NUMBERS"),
                                  F.count_distinct("CLIENTNUMBER").alias("CLIENTS"))
    si = i.groupBy("CALC_DT").agg(F.count_distinct("INVOICENUMBER").alias("INVOICES"))
    j = sa.join(si, "CALC_DT", "full_outer")
    return j.select("CALC_DT", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ["ASSET_KEYS", "ASSET_NUMBERS", "CLIENTS", "INVOICES"]])


def approx_keys(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ distinct estimates per date (2% target error), exact row counts."""
    i = read_table(spark, folder, "open_invoices")
    tup = F.when(F.col("INVOICENUMBER").isNotNull() & F.col("ASSETNUMBER").isNotNull()
                 & F.col("ASSETSUFFIX").isNotNull(),
                 F.struct("INVOICENUMBER", "ASSETNUMBER", "ASSETSUFFIX"))
    return i.groupBy("CALC_DT").agg(
        F.count(F.lit(1)).alias("ROW_COUNT"),
        F.approx_count_distinct("INVOICENUMBER", 0.02).cast("double").alias("APPROX_INVOICES"),
        F.approx_count_distinct(tup, 0.02).cast("double").alias("APPROX_LINE_KEYS"))


UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS TABLE_NAME, '{",".join(k)}' AS KEY_COLUMNS, CAST(sum(n) AS BIGINT) AS ROW_COUNT,
    CAST(count(*) AS BIGINT) AS DISTINCT_KEYS, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS DUPLICATE_KEYS,
    CAST(coalesce(sum(n) FILTER (WHERE nk), 0) AS BIGINT) AS NULL_KEY_ROWS,
    sum(n) = count(*) AND coalesce(sum(n) FILTER (WHERE nk), 0) = 0 AS PASSED
    FROM (SELECT {", ".join(k)}, count(*) AS n, bool_or({" OR ".join(c + " IS NULL" for c in k)}) AS nk
          FROM {t} GROUP BY ALL)""" for t, k in NATURAL_KEYS.items())

DISTINCT_KEYS_SQL = """
WITH a AS (SELECT CALC_DT, count(DISTINCT (ASSETNUMBER, CLIENTNUMBER)) FILTER (WHERE ASSETNUMBER IS NOT NULL
             AND CLIENTNUMBER IS NOT NULL) AS ASSET_KEYS,
           count(DISTINCT ASSETNUMBER) AS ASSET_NUMBERS, count(DISTINCT CLIENTNUMBER) AS CLIENTS
           FROM fleet_assets GROUP BY CALC_DT),
i AS (SELECT CALC_DT, count(DISTINCT INVOICENUMBER) AS INVOICES FROM open_invoices GROUP BY CALC_DT)
SELECT coalesce(a.CALC_DT, i.CALC_DT) AS CALC_DT, CAST(coalesce(ASSET_KEYS, 0) AS BIGINT) AS ASSET_KEYS,
       CAST(coalesce(ASSET_NUMBERS, 0) AS BIGINT) AS ASSET_NUMBERS, CAST(coalesce(CLIENTS, 0) AS BIGINT) AS CLIENTS,
       CAST(coalesce(INVOICES, 0) AS BIGINT) AS INVOICES
FROM a FULL JOIN i ON a.CALC_DT = i.CALC_DT
"""

STATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, CAST(count(*) AS BIGINT) AS ROW_COUNT, "
    f"(SELECT CAST(count(*) AS INT) FROM (DESCRIBE {t})) AS COLUMN_COUNT, "
    + ("CAST(count(DISTINCT CALC_DT) AS BIGINT)" if t in ("fleet_clients", "fleet_assets", "fleet_leases",
                                                          "open_invoices", "vehicle_deltas", "spec_variables")
       else "CAST(NULL AS BIGINT)")
    + f" AS DATE_COUNT, count(*) > 0 AS NOT_EMPTY FROM {t}" for t in STORED_TABLES)
