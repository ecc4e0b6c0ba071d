"""Streams driven through several arrival-ordered micro-batches."""

import datetime as dt
import glob
import os

from fleetsnap.operators.history import backfill
from fleetsnap.sources.tables import read_snapshot
from fleetsnap.streaming.vehicles import maintain_snapshots

D = lambda day: dt.date(2025, 4, day)
SCHEMA = "CALC_DT date, ASSET_ID string, V string"


def land(spark, folder, batches):
    """Write each batch as its own Parquet file with increasing modification times."""
    for i, rows in enumerate(batches):
        out = f"{folder}/b{i}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(out)
        for f in glob.glob(f"{out}/*.parquet"):
            os.replace(f, f"{folder}/arrival_{i:03d}.parquet")
            os.utime(f"{folder}/arrival_{i:03d}.parquet", (1_700_000_000 + i * 100,) * 2)


def test_late_delivery_rebuilds_later_snapshots(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    day1 = [(D(1), "a", "1"), (D(1), "b", "1")]
    day2 = [(D(2), "a", "2"), (D(2), None, "x")]
    day3 = [(D(3), "b", "3"), (D(3), "c", "3"), (D(3), "c", "3")]
    land(spark, src, [day1, day3, day2])          # day 2 arrives after day 3
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
              .option("pathGlobFilter", "arrival_*.parquet").parquet(src))
    history = maintain_snapshots(stream, f"{scratch}/out", "ASSET_ID", D(5))
    got = sorted((tuple(r) for r in read_snapshot(spark, history).select("CALC_DT", "ASSET_ID", "V").collect()),
                 key=str)
    want = backfill(spark.createDataFrame(day1 + day2 + day3, SCHEMA), "ASSET_ID", D(5))
    assert got == sorted((tuple(r) for r in want.collect()), key=str)
