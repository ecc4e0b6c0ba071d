"""Daily history from delta deliveries: carry-forward, backfill and point-in-time views.

A delta feed delivers only changed rows. A day's full snapshot is that day's
delivery plus the earlier rows whose key did not arrive again. Instead of
rebuilding snapshots one day after another, each delivered row gets the span
of dates it stays visible, computed from the next delivery of its key (a
``lead`` over distinct key-dates), and is expanded over that span. The work is
one shuffle by key plus a join back, and grows with the output, not with the
number of days replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsnap.sources.tables import as_date


def _next_key_date(rows: DataFrame, key: str, date_col: str) -> DataFrame:
    """Distinct (key, date) with the key's next later delivery date (``_NEXT``).

    Reducing to distinct key-dates first bounds each key's window partition by
    the number of dates, however many rows a hot key has.
    """
    kd = rows.where(F.col(key).isNotNull()).select(key, date_col).distinct()
    w = Window.partitionBy(key).orderBy(date_col)
    return kd.withColumn("_NEXT", F.lead(date_col).over(w))


def _expand(rows: DataFrame, spans: DataFrame, key: str, date_col: str, origin_col: str | None = None) -> DataFrame:
    """Join rows to their (key, date, _END) span and emit one row per visible date."""
    j = rows.join(spans, [key, date_col], "left")
    end = F.coalesce(F.col("_END"), F.col(date_col))
    out = j.withColumn("_D", F.explode(F.sequence(F.col(date_col), end)))
    if origin_col:
        out = out.withColumn(origin_col, F.col(date_col))
    return out.withColumn(date_col, F.col("_D")).drop("_D", "_END", "_NEXT")


def backfill(deliveries: DataFrame, key: str, end_date, date_col: str = "CALC_DT") -> DataFrame:
    """A full snapshot for every calendar day from each key's first delivery to ``end_date``.

    On day d each key shows every row of its latest delivery on or before d.
    Rows with a NULL key are left out; keys are never deleted. Equals applying
    the one-day carry-forward day by day with null-safe keys and "previous"
    meaning the latest earlier snapshot.
    """
    rows = deliveries.where(F.col(key).isNotNull())
    spans = _next_key_date(rows, key, date_col)
    spans = spans.withColumn("_END", F.least(F.date_sub(F.col("_NEXT"), 1), as_date(end_date)))
    rows = rows.where(F.col(date_col) <= as_date(end_date))
    return _expand(rows, spans.select(key, date_col, "_END"), key, date_col).select(*deliveries.columns)


def carry_forward(deliveries: DataFrame, key: str, date_col: str = "CALC_DT",
                  origin_col: str | None = None) -> DataFrame:
    """All daily snapshots of a delta feed by the one-day NOT IN rule.

    snapshot(d) = delivery(d) as delivered plus the rows of snapshot(d - 1)
    whose key is NOT IN delivery(d)'s keys. A NULL key in delivery(d) carries
    nothing into d, a carried row with a NULL key is never carried, and a
    missed day (no delivery on d - 1) carries nothing. Snapshots exist only for
    delivery dates.

    Closed form: a row of delivery p with key k is visible on every date from p
    up to the day before the first of: k's next delivery, the next delivery
    holding a NULL key, or the first day after p without a delivery. The
    per-date table has one row per delivery date, so it is broadcast.
    """
    dates = (deliveries.groupBy(date_col)
             .agg((F.count_if(F.col(key).isNull()) > 0).alias("_HAS_NULL")))
    w = Window.orderBy(date_col)
    day = F.col(date_col)
    # A row stops being carried on the first later date that either has a
    # NULL key in its delivery or follows a day without a delivery.
    run_gap = F.when(F.coalesce(F.lead(date_col).over(w) != F.date_add(day, 1), F.lit(True)),
                     F.date_add(day, 1))
    dates = dates.withColumn("_GAP", run_gap)
    dates = dates.withColumn("_CAND", F.least(F.when(F.col("_HAS_NULL"), day), F.col("_GAP")))
    following = Window.orderBy(date_col).rowsBetween(1, Window.unboundedFollowing)
    dates = dates.withColumn("_STOP", F.least(F.col("_GAP"), F.min("_CAND").over(following)))
    spans = _next_key_date(deliveries, key, date_col)
    spans = spans.join(F.broadcast(dates.select(date_col, "_STOP")), date_col)
    stop = F.least(F.coalesce(F.col("_NEXT"), F.col("_STOP")), F.col("_STOP"))
    spans = spans.select(key, date_col, F.date_sub(stop, 1).alias("_END"))
    extra = [origin_col] if origin_col else []
    return _expand(deliveries, spans, key, date_col, origin_col).select(*deliveries.columns, *extra)


def as_of(deliveries: DataFrame, key: str, as_of_date, date_col: str = "CALC_DT") -> DataFrame:
    """Each key's rows from its latest delivery on or before ``as_of_date``.

    All rows of that key on that date are kept; keys first delivered later are
    absent. The latest date per key is an aggregate (partial, map-side) joined
    back on (key, date).
    """
    rows = deliveries.where((F.col(date_col) <= as_date(as_of_date)) & F.col(key).isNotNull())
    latest = rows.groupBy(key).agg(F.max(date_col).alias(date_col))
    return rows.join(latest, [key, date_col], "left_semi").select(*deliveries.columns)


def carry_until(deliveries: DataFrame, key: str, leaves: Column, date_col: str = "CALC_DT",
                dates: DataFrame | None = None) -> DataFrame:
    """One snapshot per delivery date: that day's rows and the last rows of keys not delivered since.

    ``leaves`` is the feed's own carry rule: a key with a row for which it is true is
    not carried on from there. Pass ``F.lit(False)`` to carry every key. Rows without a
    key are left out; repeated rows stay. ``dates`` names the delivery dates where some brought no rows.
    """
    dates = (deliveries if dates is None else dates).select(date_col).distinct().withColumn("_at", F.row_number().over(Window.orderBy(date_col)))
    keyed = deliveries.where(F.col(key).isNotNull()).join(dates, date_col)
    count = F.lit(dates.count())
    following = F.lead("_at", 1).over(Window.partitionBy(key).orderBy("_at"))
    spans = (keyed.groupBy(key, "_at").agg(F.bool_or(F.coalesce(leaves, F.lit(False))).alias("_leaves"))
             .withColumn("_last", F.when(F.col("_leaves"), F.col("_at")).otherwise(F.coalesce(following - 1, count)))
             .drop("_leaves"))
    spread = (keyed.join(spans, [key, "_at"]).drop(date_col)
              .withColumn("_at", F.explode(F.sequence("_at", "_last"))).join(dates, "_at"))
    return spread.select(*deliveries.columns)
