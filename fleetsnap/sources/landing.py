"""The landing area: file listings and the delivered text lines.

A landing area is described by two DataFrames: a listing
(``FILE_PATH, SIZE_BYTES, MODIFIED_TS``) and the files' text lines
(``FILE_PATH, LINE_NO, LINE``; ``LINE_NO`` from 1, line 1 the header). Both
are ordinary distributed tables, so a day's deliveries are scanned, split and
typed in parallel however many files or lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsnap.functions.names import (ascii_upper, feed_name, file_name, folder_date,
                                       hist_table_name, landing_folder, raw_table_name)
from fleetsnap.sources.tables import as_date
from fleetsnap.session import materialize

BOM = "﻿"
SEP = "|"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root`` (zero-byte files included): path, size, modification time.

    File metadata comes from the Hadoop file system API; a missing root gives
    an empty listing.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(path):
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            rows.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    df = spark.createDataFrame(rows, "FILE_PATH string, SIZE_BYTES bigint, _MS bigint")
    return df.select("FILE_PATH", "SIZE_BYTES",
                     F.timestamp_millis("_MS").cast("timestamp_ntz").alias("MODIFIED_TS"))


def resolved_root(spark: SparkSession, root: str) -> str:
    """``root`` as the file system writes it in listings: with scheme, without a trailing slash."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Text lines of the given files with exact line numbers per file (from 1).

    Files are read split by split in parallel. Each split's lines are
    numbered by their position inside the split (ids are consecutive within a
    task), and each split is offset by the line counts of the splits before
    it in the same file (a small per-split table), so no file is ever read by
    a single task or shuffled by name.
    """
    if not paths:
        return spark.createDataFrame([], "FILE_PATH string, LINE_NO int, LINE string")
    raw = materialize(spark.read.text(paths)
           .select(F.col("_metadata.file_path").alias("FILE_PATH"),
                   F.col("_metadata.file_block_start").alias("_B"),
                   F.monotonically_increasing_id().alias("_ID"), F.col("value").alias("LINE")))
    splits = raw.groupBy("FILE_PATH", "_B").agg(F.count(F.lit(1)).alias("_N"), F.min("_ID").alias("_FIRST"))
    w = Window.partitionBy("FILE_PATH").orderBy("_B").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_OFF", F.coalesce(F.sum("_N").over(w), F.lit(0)))
    # One row per split: small next to the lines, and joined on (file, split).
    j = raw.join(splits.select("FILE_PATH", "_B", "_FIRST", "_OFF"), ["FILE_PATH", "_B"])
    return j.select("FILE_PATH", (F.col("_OFF") + F.col("_ID") - F.col("_FIRST") + 1).cast("int").alias("LINE_NO"),
                    "LINE")


def read_text_landing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Listing and lines of real files under ``root`` (``yyyy_MM/yyyy_MM_dd/*``).

    Zero-byte files appear in the listing with no lines.
    """
    listing = list_files(spark, root)
    paths = [r[0] for r in listing.where(F.col("SIZE_BYTES") > 0).select("FILE_PATH").collect()]
    return listing, read_lines(spark, paths)


def manifest(files: DataFrame, root: str, calc_dt) -> DataFrame:
    """Files directly in the dated folder of ``calc_dt``, zero-byte files included.

    The folder prefix is pushed down to the listing's scan; a date with no
    folder gives no rows.
    """
    folder = landing_folder(root, calc_dt)
    return (files.where(F.col("FILE_PATH").startswith(folder))
            .where(~F.substring(F.col("FILE_PATH"), len(folder) + 1, 1 << 20).contains("/"))
            .select(as_date(calc_dt).alias("CALC_DT"), "FILE_PATH",
                    file_name(F.col("FILE_PATH")).alias("FILE_NAME"),
                    "SIZE_BYTES", F.col("MODIFIED_TS").cast("timestamp_ntz").alias("MODIFIED_TS")))


def with_feed(files: DataFrame) -> DataFrame:
    """Add ``FOLDER_DT`` and ``BASE_NAME`` derived from ``FILE_PATH``."""
    return files.withColumns({"FOLDER_DT": folder_date(F.col("FILE_PATH")),
                              "BASE_NAME": feed_name(F.col("FILE_PATH"))})


def feed_names(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed, business date, table names and registration of each landing file.

    The registry is a control table with one row per feed; Spark broadcasts it
    when it is small.
    """
    reg = registry.select(F.col("BASE_NAME").alias("_REG"), F.col("DELTA_IND"))
    f = with_feed(files.select("FILE_PATH"))
    return (f.join(reg, f["BASE_NAME"] == reg["_REG"], "left")
            .select("FILE_PATH", "FOLDER_DT", "BASE_NAME",
                    raw_table_name(F.col("BASE_NAME"), F.col("FOLDER_DT")).alias("RAW_TABLE"),
                    hist_table_name(F.col("BASE_NAME")).alias("HIST_TABLE"),
                    F.col("_REG").isNotNull().alias("REGISTERED"), "DELTA_IND"))


def header_names(line: F.Column) -> F.Column:
    """Header line to an array of upper-cased names, with a leading BOM removed."""
    clean = F.regexp_replace(line, f"^{BOM}", "")
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(clean, r"\|", -1), lambda n: ascii_upper(n)))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file that has a line 1: ``FILE_PATH, NAMES`` (array of upper-cased names)."""
    return (lines.where(F.col("LINE_NO") == 1)
            .groupBy("FILE_PATH").agg(F.min("LINE").alias("LINE"))
            .select("FILE_PATH", header_names(F.col("LINE")).alias("NAMES")))


def header_frame(spark: SparkSession, heads: list[tuple[str, list[str]]]) -> DataFrame:
    """Headers already read to the driver (one row per file), ready to broadcast."""
    return F.broadcast(spark.createDataFrame(heads, "FILE_PATH string, NAMES array<string>"))


def split_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines with their file's header: ``FILE_PATH, LINE_NO, FIELDS, NAMES``.

    Fields split on '|' with no quoting; trailing empty fields are kept.
    ``heads`` may pass headers already collected for a delivery.
    """
    data = (lines.where(F.col("LINE_NO") > 1)
            .select("FILE_PATH", "LINE_NO", F.split("LINE", r"\|", -1).alias("FIELDS")))
    # One header row per file: broadcast after a size check, so data lines are
    # never shuffled by file (a single huge file would be one hot key).
    if heads is None:
        heads = headers(lines)
    return data.join(heads, "FILE_PATH")


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per data line and header column.

    ``VALUE`` is the field at ``POSITION``; an empty or missing field is NULL,
    a lone space stays. ``FIELD_COUNT`` and ``HEADER_COUNT`` expose malformed
    lines; fields beyond the header are dropped.
    """
    s = split_lines(lines)
    exploded = s.select("FILE_PATH", "LINE_NO", "FIELDS", "NAMES",
                        F.posexplode("NAMES").alias("_i", "COLUMN_NAME"))
    value = F.get(F.col("FIELDS"), F.col("_i"))
    return exploded.select(
        "FILE_PATH", F.col("LINE_NO").cast("int").alias("LINE_NO"),
        (F.col("_i") + 1).cast("int").alias("POSITION"), "COLUMN_NAME",
        F.when(value != "", value).alias("VALUE"),
        F.size("FIELDS").cast("int").alias("FIELD_COUNT"),
        F.size("NAMES").cast("int").alias("HEADER_COUNT"))


def probe_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: line count, header column count, data rows and validity.

    A file with no header columns (zero bytes or an empty first line) is not a
    valid delivery and its ledger row is disabled; a header-only file is valid.
    """
    stats = (lines.groupBy("FILE_PATH")
             .agg(F.count(F.lit(1)).alias("_LINES"),
                  F.max(F.when(F.col("LINE_NO") == 1, F.col("LINE"))).alias("_HEADER")))
    j = files.select("FILE_PATH").join(stats, "FILE_PATH", "left")
    line_count = F.coalesce(F.col("_LINES"), F.lit(0)).cast("bigint")
    col_count = F.coalesce(F.size(header_names(F.col("_HEADER"))), F.lit(0)).cast("int")
    return j.select(
        "FILE_PATH", line_count.alias("LINE_COUNT"), col_count.alias("COLUMN_COUNT"),
        F.when(line_count > 0, line_count - 1).otherwise(F.lit(0)).cast("bigint").alias("DATA_ROWS"),
        (col_count > 0).alias("VALID"),
        F.when(col_count > 0, "Y").otherwise("N").alias("ENABLE_IND"))


def file_groups(files: DataFrame) -> DataFrame:
    """Per folder date and feed: file names in code-point order, counts and bytes."""
    f = with_feed(files)
    return (f.groupBy(F.col("FOLDER_DT").alias("CALC_DT"), "BASE_NAME")
            .agg(F.array_join(F.sort_array(F.collect_list(file_name(F.col("FILE_PATH")))), ",")
                 .alias("FILE_NAMES"),
                 F.count(F.lit(1)).alias("FILE_COUNT"),
                 F.sum("SIZE_BYTES").cast("bigint").alias("TOTAL_BYTES"),
                 F.count_if(F.col("SIZE_BYTES") == 0).alias("EMPTY_FILES")))
