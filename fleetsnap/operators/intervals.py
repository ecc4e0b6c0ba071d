"""Validity intervals: a history that stores each state once, and joins with what was in force on a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsnap.operators.sinks import conform_to, replace_partitions
from fleetsnap.session import materialize
from fleetsnap.sources.tables import as_date, path_exists, read_snapshot

#: Intervals are stored by the month in which they end; those that still hold are together here.
STILL = dt.date(9999, 12, 1)
#: Periods are cut into blocks of 1, 8, 64, ... days.
STEP, LEVELS = 8, 6


def row_prints(columns: list[str]) -> list[Column]:
    """Two 64-bit prints of a row; NULL differs from every value, wherever it stands."""
    told = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *told) for seed in (1, 2)]


def state(prints: list[Column], where: Column | None = None) -> Column:
    """A print of a set of distinct rows, whatever their order; the count is 0 without any."""
    chosen = [p if where is None else F.when(where, p) for p in prints]
    return F.struct(F.count(chosen[0]).alias("n"), *[F.bit_xor(p).alias(f"p{i}") for i, p in enumerate(chosen)])


def intervals(deliveries: DataFrame, key: str, date_col: str = "CALC_DT") -> DataFrame:
    """Each key's states with VALID_FROM and VALID_TO (NULL while it holds) in place of ``date_col``.

    A state is the set of a key's distinct rows in one delivery. It holds until a
    delivery brings another one. Rows without a key are left out.
    """
    rows = deliveries.where(F.col(key).isNotNull()).distinct()
    values = [c for c in rows.columns if c not in (key, date_col)]
    by_date = Window.partitionBy(key).orderBy(date_col)
    states = rows.groupBy(key, date_col).agg(state(row_prints(values)).alias("_now"))
    begun = states.withColumn("_new", ~F.col("_now").eqNullSafe(F.lag("_now").over(by_date))).where("_new")
    spans = begun.select(key, date_col, F.date_sub(F.lead(date_col).over(by_date), 1).alias("VALID_TO"))
    return rows.join(spans, [key, date_col]).select(key, F.col(date_col).alias("VALID_FROM"), "VALID_TO", *values)


def valid_on(history: DataFrame, day) -> DataFrame:
    """The rows of an interval history that hold on a day."""
    d = as_date(day)
    return history.where((F.col("VALID_FROM") <= d) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") >= d)))


def apply_deliveries(batch: DataFrame, root: str, key: str, arrival: str, date_col: str = "CALC_DT") -> str:
    """Bring the interval history below ``root`` up to date with one arrival; returns its path.

    Deliveries may be late: only the keys that arrived, and only the months from the
    batch's first date on, are worked out again. What lies before is taken from the
    stored intervals. The same ``arrival`` again replaces what it brought, so a run
    that was cut off can be repeated.
    """
    spark: SparkSession = batch.sparkSession
    log, path = f"{root}/deliveries", f"{root}/intervals"
    rows = materialize(batch.where(F.col(key).isNotNull()).distinct())
    first = rows.agg(F.min(date_col)).first()[0]
    if first is None:
        return path
    (rows.withColumn("ARRIVAL", F.lit(arrival)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col, "ARRIVAL").parquet(log))
    keys = rows.select(key).distinct()
    schema = rows.withColumn("ARRIVAL", F.lit("")).schema
    known = (spark.read.schema(schema).parquet(log).where(F.col(date_col) >= as_date(first)).select(*rows.columns)
             .join(keys, key, "left_semi"))
    touched = (first - dt.timedelta(days=1)).replace(day=1)
    others, months = None, {STILL}
    if path_exists(spark, path):
        stored = read_snapshot(spark, path)
        before = stored.join(keys, key, "left_semi").where(F.col("VALID_FROM") < as_date(first))
        known = known.unionByName(before.withColumnRenamed("VALID_FROM", date_col).select(*rows.columns))
        later = stored.where(F.col("ENDS") >= as_date(touched))
        others = later.join(keys, key, "left_anti")
        months |= {r.ENDS for r in later.select("ENDS").distinct().collect()}
    ends = F.coalesce(F.trunc("VALID_TO", "month"), as_date(STILL))
    fresh = intervals(known, key, date_col).withColumn("ENDS", ends).where(F.col("ENDS") >= as_date(touched))
    content = fresh if others is None else fresh.unionByName(conform_to(others, fresh.schema))
    replace_partitions(materialize(content), path, "ENDS", clear_dates=sorted(months))
    return path


def blocks_of(start: Column, end: Column) -> Column:
    """The fewest aligned blocks (level, block) that make up the days from ``start`` to ``end``."""
    begin, after = F.unix_date(start), F.unix_date(end) + 1
    parts = []
    reach = [(F.ceil(begin / STEP ** k).cast("long"), F.floor(after / STEP ** k).cast("long")) for k in range(LEVELS)]
    at_level = lambda k: lambda block: F.struct(F.lit(k).alias("_level"), block.alias("_block"))
    run = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<long>"))
    for k, (low, high) in enumerate(reach):
        whole = run(low, high)
        if k + 1 < LEVELS:
            up_low, up_high = reach[k + 1]
            whole = F.when(up_low < up_high, F.concat(run(low, up_low * STEP), run(up_high * STEP, high))).otherwise(whole)
        parts.append(F.transform(whole, at_level(k)))
    return F.concat(*parts)


def join_in_force(rows: DataFrame, periods: DataFrame, key: str, date_col: str = "CALC_DT", start: str = "START_DT",
                  end: str = "END_DT") -> DataFrame:
    """Every row with the columns of each period of its key that holds on its date; NULL without one.

    For lookups too large to broadcast. A period is cut into few aligned blocks of days
    and a date lies in one block of each size, so both sides meet by equal keys and a key
    with many periods isn't paired with all dates. ``periods`` has ``key`` under the same name; NULL
    keys match nothing, a NULL ``end`` holds for good. Repeated rows stay repeated.
    """
    last = F.lit(rows.agg(F.max(date_col)).first()[0]).cast("date")
    until = F.least(F.coalesce(F.col(end), last), last)
    cut = periods.select("*", F.inline(F.when(F.col(start) <= until, blocks_of(F.col(start), until)).otherwise(F.array())
                                       .cast("array<struct<_level:int,_block:bigint>>")))
    days = rows.select(key, F.col(date_col).alias("_day")).where(F.col(key).isNotNull()).distinct()
    sizes = F.array(*[F.struct(F.lit(k).alias("_level"), F.floor(F.unix_date("_day") / STEP ** k).cast("long").alias("_block"))
                      for k in range(LEVELS)])
    held = days.select(key, "_day", F.inline(sizes)).join(cut, [key, "_level", "_block"]).drop("_level", "_block")
    return rows.join(held.withColumnRenamed("_day", date_col), [key, date_col], "left")
