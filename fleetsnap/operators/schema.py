"""Delivery schemas: inference, overrides, conformance by name, drift and gating.

A delivery is every file of one feed and business date. Its rows are read as
text (fields split on '|', matched to columns by header name, never by
position), then typed. Inference and validation are single grouped
aggregates over the delivery, so they cost one pass however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsnap.functions.types import (compatibility, convert, fits, inference_aggs, inferred_type, merged_states,
                                       spark_type, value_shapes, warehouse_type)
from fleetsnap.operators.sinks import replace_partitions
from fleetsnap.sources.landing import headers, parse_lines, split_lines, with_feed


def column_order(lines: DataFrame, group_cols: list[str]) -> DataFrame:
    """Header columns per delivery, numbered by first appearance (files in path order)."""
    h = with_feed(headers(lines)).withColumnRenamed("FOLDER_DT", "CALC_DT")
    cols = h.select(*group_cols, "FILE_PATH", F.posexplode("NAMES").alias("_i", "COLUMN_NAME"))
    first = cols.groupBy(*group_cols, "COLUMN_NAME").agg(F.min(F.struct("FILE_PATH", "_i")).alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_first")
    return first.withColumn("POSITION", F.row_number().over(w).cast("int")).drop("_first")


def file_type_states(lines: DataFrame) -> DataFrame:
    """What the values of each file's columns have in common, small enough to keep and ready to merge."""
    parsed = parse_lines(lines).select("FILE_PATH", "COLUMN_NAME", *value_shapes(F.col("VALUE")))
    return parsed.groupBy("FILE_PATH", "COLUMN_NAME").agg(*inference_aggs())


def store_type_states(lines: DataFrame, path: str) -> None:
    """Keep the type states of whole deliveries, in place of older ones of the same dates."""
    replace_partitions(with_feed(file_type_states(lines)).withColumnRenamed("FOLDER_DT", "CALC_DT"), path)


def types_to_date(states: DataFrame) -> DataFrame:
    """Per delivery and column, the type that its own values need, and the one that all values up to then need.

    Works on stored states alone: no file is read again when another is added.
    """
    keys = ["BASE_NAME", "CALC_DT", "COLUMN_NAME"]
    parts = ["_values", "_num", "_frac", "_int", "_date", "_ts"]
    own = states.groupBy(*keys).agg(*inference_aggs(merge=True)).withColumn("DELIVERED_TYPE", inferred_type())
    so_far = Window.partitionBy("BASE_NAME", "COLUMN_NAME").orderBy("CALC_DT")
    merged = own.select(*keys, "DELIVERED_TYPE", *[a.over(so_far).alias(c) for a, c in zip(merged_states(), parts)])
    return merged.select(*keys, "DELIVERED_TYPE", inferred_type().alias("TYPE_TO_DATE"))


def infer_types(lines: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Inferred type of every column of every delivery, from all of its values.

    ``group_cols`` defaults to a delivery (BASE_NAME, CALC_DT); pass
    ``["FILE_PATH"]`` to infer per file.
    """
    group_cols = group_cols or ["BASE_NAME", "CALC_DT"]
    # Shapes once per value, partial results per file, then feed names on the
    # small per-file result and a merge per delivery.
    per_file = file_type_states(lines)
    if group_cols == ["FILE_PATH"]:
        agg = per_file
    else:
        agg = (with_feed(per_file).withColumnRenamed("FOLDER_DT", "CALC_DT")
               .groupBy(*group_cols, "COLUMN_NAME").agg(*inference_aggs(merge=True)))
    types = agg.select(*group_cols, "COLUMN_NAME", inferred_type().alias("DATA_TYPE"))
    if group_cols == ["FILE_PATH"]:
        order = (headers(lines).select("FILE_PATH", F.posexplode("NAMES").alias("_i", "COLUMN_NAME"))
                 .groupBy("FILE_PATH", "COLUMN_NAME").agg((F.min("_i") + 1).cast("int").alias("POSITION")))
    else:
        order = column_order(lines, group_cols)
    # Header-only deliveries have no values: their columns are text.
    return order.join(types, [*group_cols, "COLUMN_NAME"], "left").select(
        *group_cols, "COLUMN_NAME", "POSITION", F.coalesce("DATA_TYPE", F.lit("string")).alias("DATA_TYPE"))


def overrides_in_force(overrides: DataFrame, schema_name: str = "STAGE") -> DataFrame:
    """Override rows of one schema with their window as dates and a Spark type."""
    o = overrides.where(F.col("SCHEMA_NAME") == schema_name)
    return o.select(F.col("TABLE_NAME").alias("_T"), F.upper(F.col("COLUMN_NAME")).alias("_C"),
                    F.try_to_date(F.col("START_DT").cast("string"), "yyyy-MM-dd").alias("_S"),
                    F.try_to_date(F.col("END_DT").cast("string"), "yyyy-MM-dd").alias("_E"),
                    warehouse_type(F.col("DATA_TYPE")).alias("_TYPE"),
                    F.col("LAST_UPDATE_DTTM").alias("_U"))


def apply_overrides(types: DataFrame, overrides: DataFrame, schema_name: str = "STAGE") -> DataFrame:
    """Add OVERRIDE_TYPE (latest start in force on the row's CALC_DT) and FINAL_TYPE.

    A NULL end date never matches. The override table is a small control table
    (broadcast after a size check).
    """
    o = overrides_in_force(overrides, schema_name)
    cond = ((types["BASE_NAME"] == o["_T"]) & (F.upper(types["COLUMN_NAME"]) == o["_C"])
            & (o["_S"] <= types["CALC_DT"]) & (types["CALC_DT"] <= o["_E"]))
    j = types.join(o, cond, "left")
    keys = ["BASE_NAME", "CALC_DT", "COLUMN_NAME"]
    picked = j.groupBy(*keys).agg(
        F.first("POSITION").alias("POSITION"), F.first("DATA_TYPE").alias("INFERRED_TYPE"),
        F.max_by("_TYPE", F.struct("_S", "_U")).alias("OVERRIDE_TYPE"))
    return picked.withColumn("FINAL_TYPE", F.coalesce("OVERRIDE_TYPE", "INFERRED_TYPE"))


def text_rows(lines: DataFrame, columns: list[str], heads: DataFrame | None = None) -> DataFrame:
    """Data lines as text columns chosen by header name (case-insensitive).

    Empty fields are NULL; a column missing from a file's header is NULL for
    its rows. ``_WELL`` tells whether the line has as many fields as its header.
    """
    s = split_lines(lines, heads)
    # One SQL expression per column: the field under the header name, '' as NULL.
    quote = lambda c: c.upper().replace("\\", "\\\\").replace("'", "\\'")
    cols = [F.expr(f"nullif(get(FIELDS, array_position(NAMES, '{quote(c)}') - 1), '')").alias(c) for c in columns]
    return s.select("FILE_PATH", F.col("LINE_NO").cast("int").alias("LINE_NO"),
                    (F.size("FIELDS") == F.size("NAMES")).alias("_WELL"), *cols)


def validation(text: DataFrame, layout: list[tuple[str, str]], extra: dict[str, str] | None = None) -> dict:
    """One aggregate over a delivery: malformed lines and unfit values per column.

    ``extra`` maps columns to a second type their values must also fit (the
    history type). Returns {"malformed": n, "bad": {column: n}, "rows": n}.
    """
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(~F.col("_WELL")).alias("_malformed")]
    for i, (c, t) in enumerate(layout):
        ok = fits(F.col(c), t)
        if extra and c in extra and extra[c] != t:
            ok = ok & fits(F.col(c), extra[c])
        aggs.append(F.count_if(F.col(c).isNotNull() & ~ok).alias(f"_bad{i}"))
    r = text.agg(*aggs).first()
    bad = {c: r[f"_bad{i}"] for i, (c, _) in enumerate(layout) if r[f"_bad{i}"]}
    return {"rows": r["_rows"], "malformed": r["_malformed"], "bad": bad}


def typed_rows(text: DataFrame, layout: list[tuple[str, str]], keep: list[str] = ()) -> DataFrame:
    """Cast the text columns to their layout types (storage types for varchar)."""
    return text.select(*keep, *[convert(F.col(c), t).cast(spark_type(t)).alias(c) for c, t in layout])


def drift(source: DataFrame, target: DataFrame, group_cols: list[str], table_cols: list[str] = ()) -> DataFrame:
    """Compare source columns (COLUMN_NAME, SOURCE_TYPE) with target schemas.

    Each source column is ADD_COLUMN (not in its target, ignoring case),
    ERROR (the type would lose data) or INFO. Target-only columns are ignored.
    ``target`` has COLUMN_NAME and TARGET_TYPE, plus ``table_cols`` naming the
    table when many tables are compared at once. Targets are schemas (one row
    per column), so they are broadcast.
    """
    t = F.broadcast(target.select(*[F.col(c).alias(f"_t_{c}") for c in table_cols],
                                  F.upper("COLUMN_NAME").alias("_TC"), "TARGET_TYPE"))
    cond = F.upper(source["COLUMN_NAME"]) == t["_TC"]
    for c in table_cols:
        cond = cond & (source[c] == t[f"_t_{c}"])
    j = source.join(t, cond, "left")
    verdict, _ = compatibility(F.col("SOURCE_TYPE"), F.col("TARGET_TYPE"))
    action = (F.when(F.col("_TC").isNull(), "ADD_COLUMN").when(verdict == "ERROR", "ERROR")
              .otherwise("INFO"))
    return j.select(*group_cols, *[c for c in table_cols if c not in group_cols], "COLUMN_NAME", "SOURCE_TYPE",
                    "TARGET_TYPE", action.alias("ACTION"))
