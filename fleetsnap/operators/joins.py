"""Join operators: enrichment, effective-dated lookups, mixed key types, NOT IN."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def exact_integer(col: Column) -> Column:
    """Text or integer key as an exact decimal(38,0); non-digit text gives NULL.

    '0000012345' equals 12345. Nothing goes through floating point.
    """
    text = col.cast("string")
    return F.when(text.rlike(r"^-?[0-9]{1,38}$"), text.try_cast("decimal(38,0)"))


def window_holds(date: Column, start: Column, end: Column, open_end: bool = False) -> Column:
    """``start <= date <= end``, inclusive. A NULL end never matches unless ``open_end``."""
    upper = (end.isNull() | (date <= end)) if open_end else (date <= end)
    return (start <= date) & upper


def effective_join(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                   date_col: str = "CALC_DT", start: str = "START_DT", end: str = "END_DT",
                   how: str = "inner", open_end: bool = False) -> DataFrame:
    """Equi-join on a code plus an inclusive validity window on the row's date.

    Unmatched rows drop (inner) and overlapping windows give one row per
    window. The lookup is broadcast when its size is proven small, which
    keeps a hot code from skewing a shuffle.
    """
    lk = lookup
    cond = (df[key] == lk[lookup_key]) & window_holds(df[date_col], lk[start], lk[end], open_end)
    return df.join(lk, cond, how)


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """SQL ``left_key NOT IN (SELECT right_key FROM right)``.

    Planned as an ordinary anti join plus a one-row guard instead of Spark's
    null-aware broadcast of the whole key set: a NULL on the right keeps
    nothing, a NULL on the left never qualifies (unless the right is empty),
    and an empty right keeps every row.
    """
    guard = right.agg(F.count(F.lit(1)).alias("_n"),
                      F.count_if(F.col(right_key).isNull()).alias("_nulls"))
    keys = right.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias("_k")).distinct()
    kept = left.join(keys, left[left_key] == keys["_k"], "left_anti")
    g = F.broadcast(guard)
    return (kept.join(g, how="left")
            .where((F.col("_n") == 0) | ((F.col("_nulls") == 0) & F.col(left_key).isNotNull()))
            .drop("_n", "_nulls"))


def not_in_by_date(rows: DataFrame, key: str, date_col: str = "CALC_DT",
                   offset_days: int = 1) -> DataFrame:
    """Per date d: rows of date d - ``offset_days`` whose key is NOT IN date d's keys.

    Only dates d that have rows themselves qualify. SQL NULL meaning per date:
    a NULL key on date d keeps nothing; a NULL key on the earlier date never
    qualifies. The guard has one row per date, so it is broadcast.
    """
    guard = (rows.groupBy(F.col(date_col).alias("TARGET_DT"))
             .agg(F.count_if(F.col(key).isNull()).alias("_nulls")))
    keys = (rows.where(F.col(key).isNotNull())
            .select(F.col(date_col).alias("TARGET_DT"), F.col(key).alias("_k")).distinct())
    prev = rows.withColumn("TARGET_DT", F.date_add(F.col(date_col), offset_days))
    prev = prev.join(F.broadcast(guard), "TARGET_DT").where(F.col("_nulls") == 0).drop("_nulls")
    prev = prev.where(F.col(key).isNotNull())
    return prev.join(keys, (prev["TARGET_DT"] == keys["TARGET_DT"]) & (prev[key] == keys["_k"]),
                     "left_anti")


def left_join_hot_right(left: DataFrame, right: DataFrame, left_keys: list, right_keys: list) -> DataFrame:
    """A left equi-join whose right side may hold very hot keys.

    AQE cannot split the non-preserved side of an outer join, so the join is
    written as an inner join (whose skewed partitions AQE splits) plus the
    left rows without any match (an anti join against the right's distinct
    keys). The result equals ``left.join(right, keys, "left")``; right
    columns are NULL for unmatched rows.
    """
    names = [f"_k{i}" for i in range(len(left_keys))]
    lk = left.withColumns(dict(zip(names, left_keys)))
    rk = right.withColumns(dict(zip(names, right_keys)))
    inner = lk.join(rk, names, "inner")
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    # A key with a NULL part never matches an equi-join, so it is dropped here.
    keys = rk.select(*names).where(complete).distinct()
    unmatched = lk.join(keys, names, "left_anti")
    unmatched = unmatched.select(*names, *left.columns,
                                 *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns])
    return inner.select(*names, *left.columns, *right.columns).unionByName(unmatched).drop(*names)
