"""Landing-area jobs: manifests, feed names, parsing, typing, raw deliveries,
the asset-values history with its schema drift checks and audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from fleetsnap.functions.names import folder_date, landing_folder
from fleetsnap.functions.types import compatibility, fits, is_number, spark_type, warehouse_type, with_room
from fleetsnap.operators.quality import column_value_checks
from fleetsnap.operators.schema import (apply_overrides, drift, infer_types, store_type_states, text_rows, typed_rows,
                                        types_to_date, validation)
from fleetsnap.operators.sinks import append_by_name, create_empty, replace_partitions
from fleetsnap.session import materialize, work_dir
from fleetsnap.sources.landing import (feed_names, file_groups, manifest, parse_lines, probe_files,
                                       with_feed)
from fleetsnap.sources.tables import as_date, as_timestamp, read_snapshot, read_table

LANDING_ROOT = "/data/landing"
ASSET_VALUES = "FLEET_ASSET_VALUES"

# Declared history layout of the asset-values feed: column, type, in order.
ASSET_VALUES_LAYOUT = [
    ("ASSETID", "string"), ("FLEETID", "string"), ("ASSETSALEID", "decimal(38,0)"),
    ("ASSETSTATUS", "string"), ("STIPCOSTAMT", "decimal(18,2)"), ("BOOKVALUEAMT", "decimal(18,2)"),
    ("OPEN_RENTAL_RESERVE_ALL", "decimal(18,2)"), ("GRAND_TOTAL_PAST_DUE_0_60_DAYS", "decimal(18,2)"),
    ("GRAND_TOTAL_PAST_DUE_61_270_DAYS", "decimal(18,2)"), ("GRAND_TOTAL_PAST_DUE_270_PLUS_DAYS", "decimal(18,2)"),
    ("GRAND_TOTAL_PAST_DUE_ALL", "decimal(18,2)"), ("CHARGEOFFFLAG", "string"), ("BANKRUPTCYFLAG", "string"),
    ("SALEAMT", "decimal(18,2)"), ("PURCHASEDATE", "date"), ("DIPFLAG", "string"),
    ("TRUE_DAILY_STIP_DEC_COLLECTIONS", "decimal(18,2)"),
]


class DeliveryError(RuntimeError):
    """A delivery that cannot be loaded: malformed lines or values that do not fit."""


def _landing(spark, folder):
    return read_table(spark, folder, "landing_files"), read_table(spark, folder, "landing_lines")


def feed_files(files: DataFrame, base_name: str, calc_dt=None, root: str = LANDING_ROOT) -> DataFrame:
    """Listed files of one feed (and date, when given)."""
    f = files if calc_dt is None else files.where(F.col("FILE_PATH").startswith(landing_folder(root, calc_dt)))
    f = with_feed(f)
    f = f.where(F.col("BASE_NAME") == base_name)
    if calc_dt is not None:
        f = f.where(F.col("FOLDER_DT") == as_date(calc_dt))
    return f


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files (a semi join on the path)."""
    return lines.join(files.select("FILE_PATH"), "FILE_PATH", "left_semi")


# ---------------------------------------------------------------- listings

MANIFEST_DATE = dt.date(2025, 4, 30)


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered in one business date's folder, zero-byte files included."""
    files, _ = _landing(spark, folder)
    return manifest(files, LANDING_ROOT, MANIFEST_DATE)


def landing_feed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Feed, date, table names and registration of every landing file."""
    files, _ = _landing(spark, folder)
    return feed_names(files, read_table(spark, folder, "feed_registry"))


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line split into named fields by its file's header."""
    _, lines = _landing(spark, folder)
    return parse_lines(lines)


def empty_file_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files that yield no columns, for disabling their ledger rows."""
    files, lines = _landing(spark, folder)
    return probe_files(files, lines)


def delivery_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and date: file names joined in order, counts and bytes."""
    files, _ = _landing(spark, folder)
    return file_groups(files)


# ---------------------------------------------------------------- typing

def delivery_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred column names, order and types of every delivery."""
    _, lines = _landing(spark, folder)
    return infer_types(lines)


def feed_types_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Column types that fit all deliveries of a feed so far, from a small stored state for each file."""
    _, lines = _landing(spark, folder)
    path = work_dir(spark, "type-states")
    store_type_states(lines, path)
    return types_to_date(read_snapshot(spark, path))


def overridden_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred types replaced by the overrides in force on each delivery date."""
    _, lines = _landing(spark, folder)
    r = apply_overrides(infer_types(lines), read_table(spark, folder, "type_overrides"))
    return r.select("BASE_NAME", "CALC_DT", "COLUMN_NAME", "POSITION", "INFERRED_TYPE", "OVERRIDE_TYPE",
                    "FINAL_TYPE")


CONFORM_DATE = dt.date(2025, 4, 29)


def conformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Files of one delivery with differing header order and case, combined by name."""
    files, lines = _landing(spark, folder)
    f = feed_files(files, ASSET_VALUES, CONFORM_DATE)
    cols = ["ASSETID", "FLEETID", "BOOKVALUEAMT", "PURCHASEDATE", "DIPFLAG"]
    t = text_rows(lines_of(lines, f), cols).where("_WELL")
    return t.select("FILE_PATH", "LINE_NO", "ASSETID", "FLEETID",
                    F.when(is_number(F.col("BOOKVALUEAMT")), F.col("BOOKVALUEAMT"))
                    .try_cast("decimal(18,2)").alias("BOOKVALUEAMT"),
                    F.try_to_date(F.substring("PURCHASEDATE", 1, 10), "yyyy-MM-dd").alias("PURCHASEDATE"),
                    "DIPFLAG")


HISTORY_START = dt.date(2025, 4, 24)


def _history_layout(spark, files, lines, start=HISTORY_START) -> DataFrame:
    """(COLUMN_NAME, TARGET_TYPE) of the first asset-values delivery with declared types."""
    f = feed_files(files, ASSET_VALUES, start)
    cols = infer_types(lines_of(lines, f)).select("COLUMN_NAME")
    declared = spark.createDataFrame(ASSET_VALUES_LAYOUT, "COLUMN_NAME string, TARGET_TYPE string")
    return cols.join(F.broadcast(declared), "COLUMN_NAME", "left").select(
        "COLUMN_NAME", F.coalesce("TARGET_TYPE", F.lit("string")).alias("TARGET_TYPE"))


def load_schema_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset-values file and column: the history's type, or one inferred from the file."""
    files, lines = _landing(spark, folder)
    hist = _history_layout(spark, files, lines)
    f = feed_files(files, ASSET_VALUES)
    per_file = infer_types(lines_of(lines, f), ["FILE_PATH"])
    h = F.broadcast(hist.select(F.col("COLUMN_NAME").alias("_H"), "TARGET_TYPE"))
    j = per_file.join(h, F.upper(per_file["COLUMN_NAME"]) == F.upper(h["_H"]), "left")
    return j.select("FILE_PATH", "COLUMN_NAME", "POSITION",
                    F.coalesce("TARGET_TYPE", "DATA_TYPE").alias("DATA_TYPE"),
                    F.when(F.col("_H").isNotNull(), "HISTORY").otherwise("INFERRED").alias("ORIGIN"))


def column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and delivered column: rows, empty values and values that do not fit its type."""
    files, lines = _landing(spark, folder)
    f = feed_files(files, ASSET_VALUES)
    p = parse_lines(lines_of(lines, f)).withColumn("CALC_DT", folder_date(F.col("FILE_PATH")))
    return column_value_checks(p, dict(ASSET_VALUES_LAYOUT), ["ASSETID"], ["CALC_DT"])


# ---------------------------------------------------------------- raw deliveries and history

def delivery_headers(lines: DataFrame) -> list[tuple[str, list[str]]]:
    """Each delivery file's header names, read to the driver (one small row per file)."""
    from fleetsnap.sources.landing import headers
    return sorted((r.FILE_PATH, list(r.NAMES)) for r in headers(lines).collect())


def delivery_layout(heads, layout: list[tuple[str, str]], present_only: bool) -> list[tuple[str, str]]:
    """The layout's columns, optionally only those named by the delivery's headers."""
    if not present_only:
        return layout
    names = {n for _, names in heads for n in names}
    return [(c, t) for c, t in layout if c in names]


def typed_delivery(lines: DataFrame, layout: list[tuple[str, str]], heads=None) -> DataFrame:
    """Validate then type a delivery's rows; raises :class:`DeliveryError` when it cannot load."""
    from fleetsnap.sources.landing import header_frame
    hdf = header_frame(lines.sparkSession, heads) if heads is not None else None
    text = text_rows(lines, [c for c, _ in layout], hdf)
    check = validation(text, layout)
    if check["malformed"] or check["bad"]:
        raise DeliveryError(f"{check['malformed']} malformed lines; unfit values: {check['bad']}")
    return typed_rows(text, layout)


def raw_table_path(raw_root: str, base: str, calc_dt) -> str:
    d = dt.date.fromisoformat(str(calc_dt))
    return f"{raw_root.rstrip('/')}/{base}_{d:%Y%m%d}_RAW"


def load_raw(files: DataFrame, lines: DataFrame, base: str, calc_dt, layout, raw_root: str,
             present_only: bool = False) -> DataFrame:
    """Parse one date's files of a feed into a typed delivery table (replacing an older one)."""
    f = feed_files(files, base, calc_dt)
    day_lines = lines_of(lines, f)
    heads = delivery_headers(day_lines)
    lay = delivery_layout(heads, layout, present_only)
    df = typed_delivery(day_lines, lay, heads)
    path = raw_table_path(raw_root, base, calc_dt)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


RAW_DATE = dt.date(2025, 4, 25)


def raw_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The asset-values delivery of one date, typed; no rows when it cannot load."""
    files, lines = _landing(spark, folder)
    try:
        return load_raw(files, lines, ASSET_VALUES, RAW_DATE, ASSET_VALUES_LAYOUT, work_dir(spark, "raw"))
    except DeliveryError:
        schema = StructType([StructField(c, _type(t)) for c, t in ASSET_VALUES_LAYOUT])
        return spark.createDataFrame([], schema)


def _type(t: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(spark_type(t))


LOG_SCHEMA = StructType([
    StructField("RUN_TS", TimestampNTZType()), StructField("SEQ", IntegerType()),
    StructField("SOURCE_FILE", StringType()), StructField("TARGET_TABLE", StringType()),
    StructField("ACTION_TYPE", StringType()), StructField("COLUMN_NAME", StringType()),
    StructField("MODE", StringType()), StructField("STATUS", StringType())])


def log_rows(report: DataFrame, run_ts, target_table: str, mode: str = "EXECUTE") -> DataFrame:
    """Audit rows of one comparison run: START, one row per column, SUMMARY.

    ``report`` holds one file's drift rows with their header POSITION.
    """
    spark = report.sparkSession
    ts = as_timestamp(run_ts)
    src = report.select("FILE_PATH").limit(1)
    cols = report.select(
        ts.alias("RUN_TS"), F.col("POSITION").cast("int").alias("SEQ"), F.col("FILE_PATH").alias("SOURCE_FILE"),
        F.lit(target_table).alias("TARGET_TABLE"), F.col("ACTION").alias("ACTION_TYPE"), "COLUMN_NAME",
        F.lit(mode).alias("MODE"), F.when(F.col("ACTION") == "ERROR", "ERROR").otherwise("SUCCESS").alias("STATUS"))
    summary = report.groupBy("FILE_PATH").agg(
        (F.max("POSITION") + 1).cast("int").alias("SEQ"), F.max((F.col("ACTION") == "ERROR").cast("int")).alias("_e"))
    summary = summary.select(ts.alias("RUN_TS"), "SEQ", F.col("FILE_PATH").alias("SOURCE_FILE"),
                             F.lit(target_table).alias("TARGET_TABLE"), F.lit("SUMMARY").alias("ACTION_TYPE"),
                             F.lit(None).cast("string").alias("COLUMN_NAME"), F.lit(mode).alias("MODE"),
                             F.when(F.col("_e") == 1, "ERROR").otherwise("SUCCESS").alias("STATUS"))
    start = src.select(ts.alias("RUN_TS"), F.lit(0).alias("SEQ"), F.col("FILE_PATH").alias("SOURCE_FILE"),
                       F.lit(target_table).alias("TARGET_TABLE"), F.lit("START").alias("ACTION_TYPE"),
                       F.lit(None).cast("string").alias("COLUMN_NAME"), F.lit(mode).alias("MODE"),
                       F.lit("STARTED").alias("STATUS"))
    return start.unionByName(cols).unionByName(summary)


def drift_report(files: DataFrame, lines: DataFrame, target: DataFrame) -> DataFrame:
    """Per asset-values file and column: source type (from that file alone), target type, action."""
    f = feed_files(files, ASSET_VALUES)
    src = infer_types(lines_of(lines, f), ["FILE_PATH"]).withColumnRenamed("DATA_TYPE", "SOURCE_TYPE")
    d = drift(src, target, ["FILE_PATH"])
    return d.join(src.select("FILE_PATH", "COLUMN_NAME", "POSITION"), ["FILE_PATH", "COLUMN_NAME"])


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset-values file's columns and types compared with the history schema."""
    files, lines = _landing(spark, folder)
    r = drift_report(files, lines, _history_layout(spark, files, lines))
    return r.select("FILE_PATH", "COLUMN_NAME", "SOURCE_TYPE", "TARGET_TYPE", "ACTION")


def gate(report: DataFrame) -> DataFrame:
    """Per file: blocked when any column would lose data; error and new columns listed."""
    listed = lambda action: F.array_join(F.sort_array(F.collect_list(
        F.when(F.col("ACTION") == action, F.col("COLUMN_NAME")))), ",")
    g = report.groupBy("FILE_PATH").agg(
        F.max((F.col("ACTION") == "ERROR").cast("int")).alias("_e"),
        listed("ERROR").alias("ERROR_COLUMNS"), listed("ADD_COLUMN").alias("ADD_COLUMNS"))
    return g.select("FILE_PATH", (F.col("_e") == 1).alias("BLOCKED"),
                    F.when(F.col("ERROR_COLUMNS") != "", F.col("ERROR_COLUMNS")).alias("ERROR_COLUMNS"),
                    F.when(F.col("ADD_COLUMNS") != "", F.col("ADD_COLUMNS")).alias("ADD_COLUMNS"))


class SchemaGateError(RuntimeError):
    """The delivery would change a column type with loss; nothing was written."""


def require_compatible(report: list[tuple]) -> None:
    """Raise when a comparison (rows as from ``compare_layout``) holds an ERROR; loads call it before any write."""
    errors = {column for column, _, _, action in report if action == "ERROR"}
    if errors:
        raise SchemaGateError(f"lossy type change in columns: {sorted(errors)}")


def drift_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Which asset-values files the schema gate blocks, with their error and new columns.

    Nothing is written here; ``load_history`` stops at the same errors through
    ``require_compatible``.
    """
    files, lines = _landing(spark, folder)
    return gate(drift_report(files, lines, _history_layout(spark, files, lines)))


def append_drift_log(report: DataFrame, log_path: str, target_table: str, run_ts_of=None,
                     hours_after: int = 6) -> None:
    """Append one comparison run per file, in path order, one write per run."""
    report = materialize(report)
    paths = [r[0] for r in report.select("FILE_PATH").distinct().orderBy("FILE_PATH").collect()]
    for p in paths:
        run_ts = run_ts_of(p) if run_ts_of else None
        if run_ts is None:
            d = dt.date.fromisoformat(p.rsplit("/", 2)[-2].replace("_", "-"))
            run_ts = dt.datetime(d.year, d.month, d.day, hours_after)
        append_by_name(log_rows(report.where(F.col("FILE_PATH") == p), run_ts, target_table), log_path, LOG_SCHEMA)


HIST_TABLE = "FLEET_ASSET_VALUES_HIST"
ARCHIVE_TABLE = "FLEET_ASSET_VALUES_ARCHIVE"


def drift_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only audit log of one comparison run per asset-values file."""
    files, lines = _landing(spark, folder)
    report = drift_report(files, lines, _history_layout(spark, files, lines))
    log = work_dir(spark, "drift_log")
    create_empty(spark, log, LOG_SCHEMA)
    append_drift_log(report, log, HIST_TABLE)
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def latest_runs(log: DataFrame) -> DataFrame:
    """Rows of each target table's most recent run: at or after its last START marker.

    Runs are ordered by (RUN_TS, SOURCE_FILE). The last marker per table is
    an aggregate (one row per table, broadcast back), not a window over a
    whole table's log.
    """
    order = F.struct("RUN_TS", "SOURCE_FILE")
    last = (log.where(F.col("ACTION_TYPE") == "START").groupBy("TARGET_TABLE")
            .agg(F.max(order).alias("_LAST")))
    j = log.join(F.broadcast(last), "TARGET_TABLE")
    return j.where(order >= F.col("_LAST")).select(*log.columns)


def latest_drift_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Latest comparison run per target, with runs logged for the history and its archive."""
    files, lines = _landing(spark, folder)
    report = drift_report(files, lines, _history_layout(spark, files, lines))
    log = work_dir(spark, "drift_log")
    create_empty(spark, log, LOG_SCHEMA)
    append_drift_log(report, log, HIST_TABLE, hours_after=6)
    append_drift_log(report, log, ARCHIVE_TABLE, hours_after=7)
    return latest_runs(spark.read.schema(LOG_SCHEMA).parquet(log))


TYPE_SOURCES = ["fleet_assets", "fleet_leases", "open_invoices", "vehicle_deltas", "fleet_clients"]


def type_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Loss-free loading verdict for every ordered pair of known column types."""
    declared = sorted({f.dataType.simpleString() for t in TYPE_SOURCES
                       for f in read_table(spark, folder, t).schema.fields})
    o = read_table(spark, folder, "type_overrides")
    types = o.agg(F.collect_set(warehouse_type(F.col("DATA_TYPE"), keep_varchar=True)).alias("_o"))
    types = types.select(F.array_distinct(F.concat(F.array(*[F.lit(t) for t in declared]), "_o")).alias("_t"))
    pairs = (types.select(F.explode("_t").alias("SOURCE_TYPE"), "_t")
             .select("SOURCE_TYPE", F.explode("_t").alias("TARGET_TYPE")))
    verdict, reason = compatibility(F.col("SOURCE_TYPE"), F.col("TARGET_TYPE"))
    return pairs.select("SOURCE_TYPE", "TARGET_TYPE", verdict.alias("VERDICT"), reason.alias("REASON"))


def load_history(files: DataFrame, lines: DataFrame, base: str, layout, hist_path: str, raw_root: str,
                 log_path: str | None = None, dates=None, root: str = LANDING_ROOT) -> dict:
    """Load every date of a feed in order into its history, one full snapshot per date.

    Per date: type the delivery, compare its columns with the history schema
    (logged), stop before writing on a lossy change, then replace the date
    (adding new columns). A failed date leaves its old snapshot and does not
    stop later dates. Returns {date: "LOADED" | error text}.
    """
    spark = files.sparkSession
    if dates is None:
        dates = [r[0] for r in feed_files(files, base).select("FOLDER_DT").distinct()
                 .orderBy("FOLDER_DT").collect() if r[0] is not None]
    status = {}
    for d in dates:
        try:
            f = feed_files(files, base, d, root)
            day_lines = lines_of(lines, f)
            heads = delivery_headers(day_lines)
            if not any(names for _, names in heads):
                status[d] = "no file has a header"
                continue
            from fleetsnap.sources.tables import load_schema
            stored = load_schema(spark, hist_path)
            known = {fl.name.upper(): fl.dataType.simpleString() for fl in (stored.fields if stored else [])
                     if fl.name != "CALC_DT"}
            lay = delivery_layout(heads, layout, present_only=True)
            declared = {c for c, _ in lay}
            extra = list(dict.fromkeys(n for _, names in heads for n in names if n not in declared))
            if extra:  # columns without a declared type come along with the type of their values
                inferred = {r.COLUMN_NAME: r.DATA_TYPE for r in infer_types(day_lines).collect()}
                lay = lay + [(n, inferred.get(n, "string")) for n in extra]
            report_rows = compare_layout(spark, lay, known)
            if log_path:
                run_ts = dt.datetime.combine(d, dt.time(6))
                append_by_name(spark.createDataFrame(audit_rows(report_rows, f"{base}/{d}", run_ts, f"{base}_HIST"),
                                                     LOG_SCHEMA), log_path, LOG_SCHEMA)
            require_compatible(report_rows)
            df = typed_delivery(day_lines, lay, heads)
            df.write.mode("overwrite").parquet(raw_table_path(raw_root, base, d))
            raw = spark.read.parquet(raw_table_path(raw_root, base, d))
            kinds = dict(lay)
            snap = raw.withColumns({c: F.col(c).cast(with_room(kinds[c])) for c in extra if c.upper() not in known})
            replace_partitions(snap.withColumn("CALC_DT", as_date(d)).select("CALC_DT", *raw.columns),
                               hist_path, clear_dates=[d])
            status[d] = "LOADED"
        except (DeliveryError, SchemaGateError, PySparkException) as e:
            status[d] = str(e).partition("\n")[0]
    return status


def compare_layout(spark: SparkSession, layout: list[tuple[str, str]], known: dict[str, str]) -> list[tuple]:
    """(column, source type, target type, action) for a delivery layout against a history schema.

    New columns are ADD_COLUMN and unchanged types INFO; only changed types go
    through the loss-free compatibility rule (one small Spark evaluation).
    """
    out, changed = [], []
    for c, t in layout:
        target = known.get(c.upper())
        if target is None:
            out.append((c, t, None, "ADD_COLUMN"))
        elif target == t:
            out.append((c, t, target, "INFO"))
        else:
            out.append((c, t, target, None))
            changed.append((c, t, target))
    if changed:
        df = spark.createDataFrame(changed, "COLUMN_NAME string, SOURCE_TYPE string, TARGET_TYPE string")
        verdict, _ = compatibility(F.col("SOURCE_TYPE"), F.col("TARGET_TYPE"))
        bad = {r[0] for r in df.where(verdict == "ERROR").select("COLUMN_NAME").collect()}
        out = [(c, s_, t_, a or ("ERROR" if c in bad else "INFO")) for c, s_, t_, a in out]
    return out


def audit_rows(report: list[tuple], source: str, run_ts, target_table: str, mode: str = "EXECUTE") -> list[tuple]:
    """Audit log rows of one comparison run: START, one per column in order, SUMMARY."""
    rows = [(run_ts, 0, source, target_table, "START", None, mode, "STARTED")]
    for i, (c, _, _, action) in enumerate(report, start=1):
        rows.append((run_ts, i, source, target_table, action, c, mode, "ERROR" if action == "ERROR" else "SUCCESS"))
    failed = any(a == "ERROR" for *_, a in report)
    rows.append((run_ts, len(report) + 1, source, target_table, "SUMMARY", None, mode,
                 "ERROR" if failed else "SUCCESS"))
    return rows


def _exists(spark, path):
    from fleetsnap.sources.tables import path_exists
    return path_exists(spark, path)


def asset_values_history(spark: SparkSession, folder: str) -> DataFrame:
    """The asset-values history built by loading every landing date in order."""
    files, lines = _landing(spark, folder)
    root = work_dir(spark, "asset_values")
    hist = f"{root}/hist"
    create_empty(spark, f"{root}/log", LOG_SCHEMA)
    load_history(files, lines, ASSET_VALUES, ASSET_VALUES_LAYOUT, hist, f"{root}/raw", f"{root}/log")
    cols = ["CALC_DT"] + [c for c, _ in ASSET_VALUES_LAYOUT]
    if not _exists(spark, hist):
        return spark.createDataFrame([], StructType([StructField("CALC_DT", DateType())] +
                                                    [StructField(c, _type(t)) for c, t in ASSET_VALUES_LAYOUT]))
    h = read_snapshot(spark, hist)
    return h.select(*[F.col(c) if c in h.columns else F.lit(None).cast(_type(t)).alias(c)
                      for c, t in [("CALC_DT", "date")] + ASSET_VALUES_LAYOUT])


def past_due(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and fleet: past-due buckets from the asset-values history, with a sum check."""
    h = asset_values_history(spark, folder)
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    b1, b2, b3, tot = ("GRAND_TOTAL_PAST_DUE_0_60_DAYS", "GRAND_TOTAL_PAST_DUE_61_270_DAYS",
                       "GRAND_TOTAL_PAST_DUE_270_PLUS_DAYS", "GRAND_TOTAL_PAST_DUE_ALL")
    d = lambda e: e.cast("decimal(20,2)")
    return h.groupBy("CALC_DT", "FLEETID").agg(
        F.count_distinct("ASSETID").alias("ASSETS"),
        d(F.sum(z(b1))).alias("PAST_DUE_0_60"), d(F.sum(z(b2))).alias("PAST_DUE_61_270"),
        d(F.sum(z(b3))).alias("PAST_DUE_270_PLUS"), d(F.sum(z(tot))).alias("PAST_DUE_ALL"),
        F.count_if(z(b1) + z(b2) + z(b3) != z(tot)).alias("MISMATCHES"))


DELIVERY_TYPES_SQL = r"""
WITH h AS (SELECT FILE_PATH, string_split(upper(regexp_replace(LINE, '^' || chr(65279), '')), '|') AS NAMES
           FROM landing_lines WHERE LINE_NO = 1),
d AS (SELECT FILE_PATH, string_split(LINE, '|') AS F FROM landing_lines WHERE LINE_NO > 1),
v AS (SELECT h.FILE_PATH, h.NAMES[i] AS COLUMN_NAME, nullif(d.F[i], '') AS V
      FROM d JOIN h USING (FILE_PATH), range(1, len(h.NAMES) + 1) r(i)),
k AS (SELECT *, upper(regexp_replace(split_part(regexp_extract(FILE_PATH, '[^/]*$'), '.', 1), '_[0-9]{8}$', '')) AS BASE_NAME,
             strptime(regexp_extract(FILE_PATH, '/([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*$', 1), '%Y_%m_%d')::DATE AS CALC_DT
      FROM v),
a AS (SELECT BASE_NAME, CALC_DT, COLUMN_NAME, count(V) AS N,
        bool_and(regexp_full_match(V, '-?[0-9]*\.?[0-9]*') AND regexp_matches(V, '[0-9]')
                 AND NOT regexp_matches(V, '^-?0[0-9]')) FILTER (WHERE V IS NOT NULL) AS NUM,
        max(length(regexp_extract(V, '\.([0-9]*)$', 1))) FILTER (WHERE regexp_full_match(V, '-?[0-9]*\.?[0-9]*')) AS S,
        max(length(regexp_extract(V, '^-?([0-9]*)', 1))) FILTER (WHERE regexp_full_match(V, '-?[0-9]*\.?[0-9]*')) AS I,
        bool_and(regexp_full_match(V, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')) FILTER (WHERE V IS NOT NULL) AS DT,
        bool_and(regexp_full_match(V, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) FILTER (WHERE V IS NOT NULL) AS TS
      FROM k GROUP BY ALL),
o AS (SELECT *, upper(regexp_replace(split_part(regexp_extract(FILE_PATH, '[^/]*$'), '.', 1), '_[0-9]{8}$', '')) AS BASE_NAME,
             strptime(regexp_extract(FILE_PATH, '/([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*$', 1), '%Y_%m_%d')::DATE AS CALC_DT
      FROM (SELECT FILE_PATH, unnest(NAMES) AS COLUMN_NAME, generate_subscripts(NAMES, 1) AS P FROM h)),
f AS (SELECT BASE_NAME, CALC_DT, COLUMN_NAME, min((FILE_PATH, P)) AS FIRST FROM o GROUP BY ALL),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY BASE_NAME, CALC_DT ORDER BY FIRST) AS INT) AS POSITION FROM f)
SELECT p.BASE_NAME, p.CALC_DT, p.COLUMN_NAME, p.POSITION,
  CASE WHEN coalesce(N, 0) > 0 AND NUM AND greatest(coalesce(S, 0) + coalesce(I, 0), coalesce(S, 0) + 1) <= 38
         THEN 'decimal(' || greatest(coalesce(S, 0) + coalesce(I, 0), coalesce(S, 0) + 1) || ',' || coalesce(S, 0) || ')'
       WHEN coalesce(N, 0) > 0 AND DT THEN 'date'
       WHEN coalesce(N, 0) > 0 AND TS THEN 'timestamp_ntz'
       ELSE 'string' END AS DATA_TYPE
FROM p LEFT JOIN a USING (BASE_NAME, CALC_DT, COLUMN_NAME)
"""
