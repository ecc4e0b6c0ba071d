"""Writes: snapshot replacement, conditional delete and update, upsert, append.

Parquet files cannot be changed in place, so every change is a DataFrame
transform followed by a rewrite of only the partitions it touches. Spark's
dynamic partition overwrite stages the new files and swaps them in when the
job commits, so a failed job leaves the old rows in place.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsnap.sources.tables import as_date, load_schema
from fleetsnap.session import materialize


def save_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Record a table's current schema beside its data (in ``_schema``)."""
    (spark.createDataFrame([(json.dumps(schema.jsonValue()),)], "schema string")
     .coalesce(1).write.mode("overwrite").text(f"{path}/_schema"))


def widen_schema(current: StructType | None, incoming: StructType) -> StructType:
    """Current columns in their order and types, then new incoming columns.

    Columns are matched ignoring case; none is dropped, renamed or retyped.
    """
    if current is None:
        return incoming
    known = {f.name.upper() for f in current.fields}
    fields = list(current.fields)
    for f in incoming.fields:
        if f.name.upper() not in known:
            fields.append(f)
            known.add(f.name.upper())
    return StructType(fields)


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name (ignoring case) and cast; absent ones are NULL."""
    by_upper = {c.upper(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_upper.get(f.name.upper())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def replace_partitions(df: DataFrame, path: str, date_col: str = "CALC_DT",
                       clear_dates=(), evolve: bool = True, schema: StructType | None = None,
                       gather: bool = True) -> StructType:
    """Replace the dates present in ``df`` in a date-partitioned table.

    Other dates are untouched. Dates listed in ``clear_dates`` that ``df`` does
    not fill are cleared by writing an empty partition. With ``evolve`` the
    stored schema is widened by ``df``'s new columns first (an older snapshot
    then reads them as NULL). A known, unchanged ``schema`` can be passed to
    skip reading the stored one. Rows of a single date needn't be moved together
    first: pass ``gather=False``. Returns the table schema after the write.
    """
    spark = df.sparkSession
    if schema is None or evolve:
        stored = load_schema(spark, path)
        schema = widen_schema(stored, df.schema) if evolve else (stored or df.schema)
        if stored is None or schema != stored:
            save_schema(spark, path, schema)
    out = conform_to(df, schema)
    if gather:
        # Brings each date's rows together, splitting large dates, so files don't number tasks times dates.
        out = out.hint("rebalance", date_col)
    obs = None
    if clear_dates:
        # The set of dates this write fills is observed during the write itself
        # (one entry per date, so it stays small).
        obs = Observation("written_dates")
        out = out.observe(obs, F.collect_set(F.col(date_col).cast("string")).alias("dates"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))
    if obs is not None:
        written = set(obs.get.get("dates") or [])
        data_schema = StructType([f for f in schema.fields if f.name != date_col])
        for d in sorted({str(d) for d in clear_dates} - written):
            (spark.createDataFrame([], data_schema).write.mode("overwrite")
             .parquet(f"{path}/{date_col}={d}"))
    return schema


def replace_snapshot(df: DataFrame, path: str, calc_dt, date_col: str = "CALC_DT") -> StructType:
    """Replace one date of a history with ``df`` restamped to that date.

    Repeatable: running it twice leaves one copy. An empty ``df`` clears the date.
    """
    stamped = df.withColumn(date_col, as_date(calc_dt))
    return replace_partitions(stamped, path, date_col, clear_dates=[calc_dt])


def delete_where(spark: SparkSession, path: str, condition: Column | str,
                 date_col: str = "CALC_DT") -> int:
    """Delete rows where ``condition`` is TRUE; NULL or FALSE rows stay.

    Only the date partitions that lose rows are rewritten. Returns the number
    of rewritten dates.
    """
    from fleetsnap.sources.tables import read_snapshot
    cond = F.expr(condition) if isinstance(condition, str) else condition
    table = read_snapshot(spark, path)
    hit = F.coalesce(cond, F.lit(False))
    touched = [r[0] for r in table.where(hit).select(date_col).distinct().collect()]
    if not touched:
        return 0
    survivors = table.where(F.col(date_col).isin(touched)).where(~hit)
    # Materialise the survivors in the shared checkpoint folder before
    # overwriting the files they are read from.
    survivors = materialize(survivors)
    replace_partitions(survivors, path, date_col, clear_dates=touched, evolve=False)
    return len(touched)


def append_by_name(df: DataFrame, path: str, schema: StructType, partition_col: str | None = None) -> None:
    """Append rows by column name; target columns ``df`` does not name are NULL."""
    w = conform_to(df, schema).write.mode("append")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)


def delete_and_insert(spark: SparkSession, path: str, condition: Column | str | None, rows: DataFrame | None,
                      date_col: str = "CALC_DT") -> None:
    """Delete rows matching ``condition`` and insert ``rows`` in one partition rewrite.

    Each touched date is rewritten once with its surviving rows plus the new
    rows, so a failure leaves the old partition in place. Rows where the
    condition is NULL stay.
    """
    from fleetsnap.sources.tables import read_snapshot
    table = read_snapshot(spark, path)
    cond = (F.expr(condition) if isinstance(condition, str) else condition) if condition is not None else F.lit(False)
    hit = F.coalesce(cond, F.lit(False))
    deleted = {r[0] for r in table.where(hit).select(date_col).distinct().collect()}
    new_dates = set()
    if rows is not None:
        rows = materialize(conform_to(rows, table.schema))
        new_dates = {r[0] for r in rows.select(date_col).distinct().collect()}
    touched = sorted(deleted | new_dates)
    if not touched:
        return
    survivors = table.where(F.col(date_col).isin(touched)).where(~hit)
    content = survivors if rows is None else survivors.unionByName(rows)
    # Materialise before overwriting the partitions the survivors are read from.
    content = materialize(content)
    replace_partitions(content, path, date_col, clear_dates=touched, evolve=False)


def create_empty(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create or replace a table with no rows."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    save_schema(spark, path, schema)


def update_where(df: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Conditional update: listed columns take new values where ``condition`` is TRUE."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({
        name: F.when(hit, value if isinstance(value, Column) else F.lit(value))
        .otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, value in assignments.items()})


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           update_cols: list[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    Matched rows take the source's ``update_cols``; unmatched source rows are
    inserted with the target's other columns NULL; unmatched target rows stay.
    Keys compare null-safely.
    """
    t = target.alias("t")
    s = source.withColumn("_src", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    matched = F.col("s._src").isNotNull()
    cols = []
    src_cols = set(source.columns)
    for f in target.schema.fields:
        name = f.name
        if name in keys:
            value = F.coalesce(F.col(f"t.{name}"), F.col(f"s.{name}"))
            value = F.when(matched, F.col(f"s.{name}")).otherwise(F.col(f"t.{name}"))
        elif name in update_cols and name in src_cols:
            value = F.when(matched, F.col(f"s.{name}")).otherwise(F.col(f"t.{name}"))
        else:
            value = F.col(f"t.{name}")
        cols.append(value.cast(f.dataType).alias(name))
    return joined.select(*cols)
