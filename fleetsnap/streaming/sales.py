"""Reported vehicle sales and withdrawn sales, kept up to date as deliveries stream in.

Each micro-batch stores what it says about each vehicle and date under its own
number, so a replayed batch replaces exactly what it wrote. The notices follow from
those reports when they are read: a late delivery corrects later ones by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsnap.plans.movements import vehicle_feed
from fleetsnap.session import work_dir

REPORTS = "ASSET_ID string, CALC_DT date, SOLD boolean, SOLD_ON date, BATCH_ID long"
ARRIVALS_AT_ONCE = 8


def sale_reports(rows: DataFrame) -> DataFrame:
    """Per vehicle and delivery date: whether any row reports a sale, and the latest readable sale date."""
    day = F.when(F.col("SOLD_DT").rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp("SOLD_DT", F.lit("MM/dd/yyyy"))).cast("date")
    return (rows.where("ASSET_ID IS NOT NULL").groupBy("ASSET_ID", "CALC_DT")
            .agg(F.bool_or(F.col("SOLD_DT").isNotNull()).alias("SOLD"), F.max(day).alias("SOLD_ON")))


def store_reports(path: str):
    """The foreachBatch function that files a batch's reports."""

    def run(batch: DataFrame, batch_id: int) -> None:
        (sale_reports(batch).withColumn("BATCH_ID", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("BATCH_ID").parquet(path))

    return run


def sale_notices(reports: DataFrame) -> DataFrame:
    """A row where a vehicle turns to sold, or back, along its delivery dates."""
    days = reports.groupBy("ASSET_ID", "CALC_DT").agg(F.bool_or("SOLD").alias("SOLD"), F.max("SOLD_ON").alias("SOLD_ON"))
    before = F.lag("SOLD", 1, False).over(Window.partitionBy("ASSET_ID").orderBy("CALC_DT"))
    return (days.withColumn("_BEFORE", before).where("SOLD <> _BEFORE")
            .select("ASSET_ID", "CALC_DT", F.when(F.col("SOLD"), "SOLD").otherwise("WITHDRAWN").alias("NOTICE"),
                    F.when(F.col("SOLD"), F.col("SOLD_ON")).alias("SOLD_ON")))


def follow_sales(stream: DataFrame, root: str) -> DataFrame:
    """Read the stream until it is drained and return the notices; a restart goes on after the last stored batch."""
    path = f"{root}/reports"
    (stream.writeStream.foreachBatch(store_reports(path)).option("checkpointLocation", f"{root}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return sale_notices(stream.sparkSession.read.schema(REPORTS).parquet(path))


def arrivals(feed: DataFrame, path: str) -> DataFrame:
    """The feed as a stream of files, one for each day on which something arrived."""
    feed.withColumn("ARRIVED", F.to_date("RECEIVED_TS")).repartition("ARRIVED").write.partitionBy("ARRIVED").parquet(path)
    return (feed.sparkSession.readStream.schema(feed.schema).option("maxFilesPerTrigger", ARRIVALS_AT_ONCE)
            .option("recursiveFileLookup", True).parquet(path))


def vehicle_sale_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Notices of the owned and leased vehicles' deliveries, streamed by the day they arrived."""
    root = work_dir(spark, "sale-notices")
    return follow_sales(arrivals(vehicle_feed(spark, folder), f"{root}/arrivals"), root)


SALE_NOTICES_SQL = """
WITH days AS (SELECT ASSET_ID, CALC_DT, bool_or(SOLD_DT IS NOT NULL) AS sold, max(CAST(try_strptime(SOLD_DT, '%m/%d/%Y') AS DATE)) AS day
              FROM (FROM vehicle_deltas UNION ALL FROM leased_vehicle_deltas) WHERE ASSET_ID IS NOT NULL GROUP BY ALL)
SELECT ASSET_ID, CALC_DT, CASE WHEN sold THEN 'SOLD' ELSE 'WITHDRAWN' END, CASE WHEN sold THEN day END FROM days
QUALIFY sold <> coalesce(lag(sold) OVER (PARTITION BY ASSET_ID ORDER BY CALC_DT), FALSE)
"""
