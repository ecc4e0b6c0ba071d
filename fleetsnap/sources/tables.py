"""Reading stored tables and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp(value) -> Column:
    """A timestamp_ntz literal from a ``datetime`` or ISO text.

    Built from text, so no session or machine time zone shifts the value.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def load_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema recorded beside a table's data, or None when there is none."""
    if not path_exists(spark, f"{path}/_schema"):
        return None
    rows = spark.read.text(f"{path}/_schema").collect()
    if not rows:
        return None
    return StructType.fromJson(__import__("json").loads(rows[0][0]))


def read_snapshot(spark: SparkSession, path: str, calc_dt=None,
                  date_col: str = "CALC_DT") -> DataFrame:
    """Scan a date-partitioned table, or one date of it (partition-pruned).

    The schema recorded beside the data is always passed to the reader, so
    snapshots written before a column was added read it as NULL.
    """
    schema = load_schema(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    if calc_dt is not None:
        df = df.where(F.col(date_col) == as_date(calc_dt))
    return df


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read comma-separated exports and configuration rows into a typed table.

    Fields may be quoted and span lines; columns bind by header name (any case,
    any order), absent columns are NULL, and values are cast under ANSI rules
    so a value that does not fit fails the read instead of becoming NULL.
    """
    from fleetsnap.operators.sinks import conform_to
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).csv(path))
    return conform_to(raw, schema)
