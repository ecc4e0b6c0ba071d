"""Comparing two stored copies of a table without reading the parts that agree.

Each copy keeps its rows by key bucket, all dates of a key together, so that rows
which stay the same from date to date take little room. Beside them is one checksum
for each date and bucket. Checksums don't depend on the order of rows or columns. Only buckets
whose checksums differ are read again, and compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.operators.intervals import row_prints
from fleetsnap.operators.sinks import save_schema
from fleetsnap.session import materialize
from fleetsnap.sources.tables import read_snapshot

BUCKETS = 256
BUCKET = "_BUCKET"


def write_checked(rows: DataFrame, path: str, keys: list[str], buckets: int = BUCKETS, date_col: str = "CALC_DT") -> None:
    """Write a new copy to ``path`` with its checksums. Copies to compare need the same keys and buckets."""
    placed = rows.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    values = [c for c in rows.columns if c not in (date_col, *keys)]
    order = [BUCKET, *keys, *values, date_col]
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{path}/rows")
    save_schema(rows.sparkSession, f"{path}/rows", placed.schema)
    written = read_snapshot(rows.sparkSession, f"{path}/rows")
    sums = [F.sum(p.cast("decimal(20,0)")).alias(f"SUM{i}") for i, p in enumerate(row_prints(sorted(rows.columns)))]
    written.groupBy(date_col, BUCKET).agg(F.count("*").alias("ROWS"), *sums).coalesce(1).write.parquet(f"{path}/sums")


def differing_buckets(spark: SparkSession, left: str, right: str, date_col: str = "CALC_DT") -> DataFrame:
    """Date and bucket where the two copies don't hold the same rows equally often."""
    both = spark.read.parquet(f"{left}/sums").union(spark.read.parquet(f"{right}/sums"))
    # A bucket that agrees gives the same row twice.
    once = both.groupBy(*both.columns).count().where("count = 1")
    return once.select(date_col, BUCKET).distinct()


def differing_rows(spark: SparkSession, left: str, right: str, date_col: str = "CALC_DT") -> DataFrame:
    """The rows that one copy holds more often than the other, with LEFT_ROWS and RIGHT_ROWS."""
    parts = materialize(differing_buckets(spark, left, right, date_col))
    # At most one value for each date, and one for each bucket: they prune what is read.
    dates, buckets = (F.col(c).isin([r[0] for r in parts.select(c).where(F.col(c).isNotNull()).distinct().collect()])
                      for c in (date_col, BUCKET))
    asked = F.broadcast(parts.select(F.col(date_col).alias("_date"), F.col(BUCKET).alias("_part")))

    def read(path: str, side: int) -> DataFrame:
        rows = read_snapshot(spark, f"{path}/rows").where((dates | F.col(date_col).isNull()) & buckets)
        kept = rows.join(asked, F.col(date_col).eqNullSafe(F.col("_date")) & (F.col(BUCKET) == F.col("_part")), "left_semi")
        return kept.drop(BUCKET).withColumns({"_left": F.lit(1 - side), "_right": F.lit(side)})

    rows = read(left, 0).unionByName(read(right, 1))
    values = [c for c in rows.columns if c not in ("_left", "_right")]
    # Equal rows of all dates move together, which compresses well.
    return (rows.repartition(*[c for c in values if c != date_col]).groupBy(*values).agg(F.sum("_left").alias("LEFT_ROWS"), F.sum("_right").alias("RIGHT_ROWS"))
            .where("LEFT_ROWS <> RIGHT_ROWS"))
