"""Vehicle snapshots maintained from the delta feed read as a stream.

Deliveries arrive in any order (a business date may land days late). Each
micro-batch stores its rows in a delivery store keyed by (business date,
batch id), so a replayed batch overwrites exactly what it wrote before, and
then rebuilds the daily snapshots from the earliest business date in the
batch onwards. Snapshots are keyed by business date, never by arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.operators.history import as_of, backfill
from fleetsnap.operators.sinks import replace_partitions
from fleetsnap.sources.tables import path_exists, read_snapshot, read_table
from fleetsnap.session import materialize
from fleetsnap.streaming.sales import arrivals


def rebuild_from(deliveries: DataFrame, key: str, start, end, date_col: str = "CALC_DT",
                 base: DataFrame | None = None) -> DataFrame:
    """Snapshots for ``start``..``end``.

    Only each key's latest state before ``start`` and the deliveries from
    ``start`` on are needed, so a late batch does not replay the whole past.
    ``base`` is the stored snapshot of the day before ``start`` (each key's
    latest rows as of that day); without it the state comes from the
    deliveries themselves.
    """
    day_before = dt.date.fromisoformat(str(start)) - dt.timedelta(days=1)
    before = base if base is not None else as_of(deliveries, key, day_before, date_col)
    later = deliveries.where(F.col(date_col) >= F.lit(start))
    out = backfill(before.unionByName(later), key, end, date_col)
    return out.where(F.col(date_col) >= F.lit(start))


def snapshot_batch(store: str, history: str, key: str, end, date_col: str = "CALC_DT"):
    """The foreachBatch function that files a batch and rebuilds affected snapshots."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earliest = batch.agg(F.min(date_col)).first()[0]
        if earliest is None:
            return
        (batch.withColumn("BATCH_ID", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(date_col, "BATCH_ID").parquet(store))
        deliveries = spark.read.parquet(store).drop("BATCH_ID").select(*batch.columns)
        end_d = dt.date.fromisoformat(str(end))
        days = [earliest + dt.timedelta(days=i) for i in range((end_d - earliest).days + 1)]
        base = None
        if path_exists(spark, history):
            # The stored snapshot of the previous day already holds every
            # key's latest rows; only that one partition is read.
            base = read_snapshot(spark, history, earliest - dt.timedelta(days=1)).select(*batch.columns)
        rebuilt = rebuild_from(deliveries, key, earliest, end_d, date_col, base)
        replace_partitions(materialize(rebuilt), history, date_col, clear_dates=days)

    return run


def maintain_snapshots(stream: DataFrame, root: str, key: str, end, date_col: str = "CALC_DT") -> str:
    """Run the stream until its input is drained; returns the history path.

    Progress is kept in ``<root>/checkpoint``, so a restarted run resumes after
    the last committed batch.
    """
    store, history = f"{root}/deliveries", f"{root}/history"
    q = (stream.writeStream.foreachBatch(snapshot_batch(store, history, key, end, date_col))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return history


def vehicle_stream_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle snapshots maintained from the delivery stream, read back after it drains."""
    from fleetsnap.plans.history import HISTORY_END, VEHICLE_KEY
    from fleetsnap.session import work_dir
    feed = read_table(spark, folder, "vehicle_deltas")
    root = work_dir(spark, "vehicle_stream")
    history = maintain_snapshots(arrivals(feed, f"{root}/arrivals"), root, VEHICLE_KEY, HISTORY_END)
    cols = ["CALC_DT", "RECEIVED_TS", "ASSET_ID", "MAKE", "MODEL", "INTEREST_RATE", "MANAGEMENT_FEE_AMT", "SOLD_DT",
            "MONTHS_IN_SERVICE_NUM", "VIN"]
    if not path_exists(spark, history):
        return spark.createDataFrame([], feed.select(*cols).schema)
    return read_snapshot(spark, history).select(*cols)
