"""Data checks that return DataFrames: key uniqueness, table statistics, catalogs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, StringType, StructField,
                               StructType)


def key_check(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """One row: row count, distinct key tuples (NULL equal to NULL), duplicated
    tuples and rows with a NULL key column. Keys are counted with one grouped
    aggregate (partial counts map-side), never collected."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    F.max(any_null.cast("int")).alias("_null"))
    return per_key.agg(
        F.lit(table).alias("TABLE_NAME"), F.lit(",".join(keys)).alias("KEY_COLUMNS"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ROW_COUNT"),
        F.count(F.lit(1)).alias("DISTINCT_KEYS"),
        F.count_if(F.col("_n") > 1).alias("DUPLICATE_KEYS"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("NULL_KEY_ROWS")
    ).withColumn("PASSED", (F.col("ROW_COUNT") == F.col("DISTINCT_KEYS")) & (F.col("NULL_KEY_ROWS") == 0))


def table_stat(df: DataFrame, table: str, date_col: str = "CALC_DT") -> DataFrame:
    """One row: rows, stored columns, distinct non-NULL dates (NULL without a date column)."""
    has_date = date_col in df.columns
    dates = F.count_distinct(F.col(date_col)) if has_date else F.lit(None).cast("bigint")
    return df.agg(F.lit(table).alias("TABLE_NAME"), F.count(F.lit(1)).alias("ROW_COUNT"),
                  F.lit(len(df.columns)).cast("int").alias("COLUMN_COUNT"),
                  dates.cast("bigint").alias("DATE_COUNT")
                  ).withColumn("NOT_EMPTY", F.col("ROW_COUNT") > 0)


CATALOG_SCHEMA = StructType([
    StructField("TABLE_NAME", StringType()), StructField("COLUMN_NAME", StringType()),
    StructField("POSITION", IntegerType()), StructField("DATA_TYPE", StringType()),
    StructField("PRECISION", IntegerType()), StructField("SCALE", IntegerType()),
    StructField("NULLABLE", BooleanType())])


def column_catalog(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """One row per table and column of the given stored schemas (metadata only)."""
    rows = []
    for table, schema in schemas.items():
        for i, f in enumerate(schema.fields, start=1):
            dec = isinstance(f.dataType, DecimalType)
            rows.append((table.lower(), f.name.upper(), i, f.dataType.simpleString(),
                         f.dataType.precision if dec else None, f.dataType.scale if dec else None,
                         bool(f.nullable)))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_value_checks(parsed: DataFrame, types: dict[str, str], required: list[str], group_cols: list[str]) -> DataFrame:
    """Per group and column of long-format values (COLUMN_NAME, VALUE): rows, NULLs and unfit values.

    ``types`` gives each column's declared type (others accept any text);
    REQUIRED_OK is true for a required column without NULLs, NULL for the rest.
    One grouped aggregate with partial counts map-side.
    """
    from fleetsnap.functions.types import fits
    bad = F.lit(False)
    for c, t in types.items():
        bad = F.when(F.col("COLUMN_NAME") == c, ~fits(F.col("VALUE"), t)).otherwise(bad)
    out = parsed.groupBy(*group_cols, "COLUMN_NAME").agg(
        F.count(F.lit(1)).alias("ROWS"), F.count_if(F.col("VALUE").isNull()).alias("NULLS"),
        F.count_if(F.col("VALUE").isNotNull() & bad).alias("BAD"))
    return out.withColumn("REQUIRED_OK", F.when(F.col("COLUMN_NAME").isin(required), F.col("NULLS") == 0))
