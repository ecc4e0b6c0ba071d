"""The histories of several feeds in one run, each by its own rule for what is carried."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.functions.names import folder_date
from fleetsnap.operators.concurrent import run_together
from fleetsnap.operators.history import carry_until
from fleetsnap.operators.sinks import replace_partitions
from fleetsnap.plans.history import client_deliveries
from fleetsnap.plans.landing import ASSET_VALUES, ASSET_VALUES_LAYOUT, load_history
from fleetsnap.session import work_dir
from fleetsnap.sources.landing import with_feed
from fleetsnap.sources.tables import path_exists, read_snapshot, read_table

#: Which delivery a stored snapshot row comes from.
DELIVERED = "DELIVERED_DT"


@dataclass(frozen=True)
class CarryRule:
    """Which rows of the last snapshot stay when a delivery doesn't bring their key.

    Without a ``key`` none do. Keys with a row for which ``leaves`` is true don't. Rows
    without a value in ``key`` are left out, or kept on their own date with ``keyless``.
    """

    key: str | None = None
    leaves: Column | None = None
    keyless: bool = False


@dataclass(frozen=True)
class Feed:
    """A feed's deliveries, the dates that give a snapshot (None: all in ``rows``) and its carry rule."""

    rows: DataFrame
    carry: CarryRule
    dates: DataFrame | None = None


def write_history(feed: Feed, target: str) -> None:
    """Write one snapshot per delivery date. Rows without a key stay on their own date if the rule keeps them."""
    rows = feed.rows.withColumn(DELIVERED, F.col("CALC_DT"))
    if feed.carry.key:
        leaves = F.lit(False) if feed.carry.leaves is None else feed.carry.leaves
        snapshots = carry_until(rows, feed.carry.key, leaves, dates=feed.dates)
        rows = snapshots.union(rows.where(F.col(feed.carry.key).isNull())) if feed.carry.keyless else snapshots
    replace_partitions(rows, target)


def snapshot_counts(spark: SparkSession, target: str) -> DataFrame:
    """Per date: rows that its own delivery brought, carried rows and all."""
    history = read_snapshot(spark, target)
    own = F.col(DELIVERED) == F.col("CALC_DT") if DELIVERED in history.columns else F.lit(True)
    return history.groupBy("CALC_DT").agg(F.count_if(own).alias("DELIVERED_ROWS"), F.count_if(~own).alias("CARRIED_ROWS"),
                                          F.count("*").alias("HIST_ROWS"))


def build_histories(spark: SparkSession, builders: dict[str, Callable[[str], None]], delivered: DataFrame,
                    root: str) -> tuple[DataFrame, dict[str, Exception]]:
    """Build all histories at the same time below ``root``; (report, failures by feed).

    A builder gets the path to write. ``delivered`` has BASE_NAME and CALC_DT of all
    deliveries; each is reported, with zeros where it gave no snapshot.
    """
    targets = {name: f"{root}/{name}_HIST" for name in builders}
    done = run_together(spark, {name: lambda name=name: builders[name](targets[name]) for name in builders})
    counts = None
    for name, target in targets.items():
        if path_exists(spark, target):
            one = snapshot_counts(spark, target).withColumn("BASE_NAME", F.lit(name))
            counts = one if counts is None else counts.union(one)
    report = delivered.distinct()
    names = ["DELIVERED_ROWS", "CARRIED_ROWS", "HIST_ROWS"]
    report = (report.withColumns({n: F.lit(0).cast("long") for n in names}) if counts is None
              else report.join(counts, ["BASE_NAME", "CALC_DT"], "left").fillna(0, names))
    return report.select("BASE_NAME", "CALC_DT", *names), {n: r for n, r in done.items() if isinstance(r, Exception)}


def all_feed_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Asset values (nothing carried), client data (all keys) and vehicles (unsold ones) with what each date brought."""
    files, lines, vehicles = (read_table(spark, folder, n) for n in ("landing_files", "landing_lines", "vehicle_deltas"))
    clients, client_dates = client_deliveries(lines)
    root = work_dir(spark, "feed-histories")

    def asset_values(target: str) -> None:
        load_history(files, lines, ASSET_VALUES, ASSET_VALUES_LAYOUT, target, f"{root}/raw")

    def client_data(target: str) -> None:
        write_history(Feed(clients, CarryRule("FLEET_ID", keyless=True), client_dates), target)

    def vehicle_data(target: str) -> None:
        write_history(Feed(vehicles, CarryRule("ASSET_ID", F.col("SOLD_DT").isNotNull())), target)

    builders = {ASSET_VALUES: asset_values, "FLEET_CLIENT_DATA": client_data, "FLEET_VEHICLE_DATA": vehicle_data}
    delivered = (with_feed(files.select("FILE_PATH")).select("BASE_NAME", folder_date(F.col("FILE_PATH")).alias("CALC_DT"))
                 .where(F.col("BASE_NAME").isin(ASSET_VALUES, "FLEET_CLIENT_DATA"))
                 .union(vehicles.select(F.lit("FLEET_VEHICLE_DATA"), "CALC_DT")))
    report, failures = build_histories(spark, builders, delivered, root)
    for name, error in failures.items():
        print(f"{name} was not built: {error}")
    return report
