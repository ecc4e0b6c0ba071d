"""Column types: value shapes, inference, warehouse spellings and compatibility.

Types are handled as Spark simple type strings (``decimal(18,2)``, ``date``,
``timestamp_ntz``, ``string``, ``varchar(12)``) so that they can live in
DataFrame columns, be compared and be joined like any other value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of delivered text values.
NUMBER_SHAPE = r"^-?[0-9]*\.?[0-9]*$"
LEADING_ZERO = r"^-?0[0-9]"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PART = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?: 00:00:00)?$"


def int_digits(v: Column) -> Column:
    """Digits before the point of a number-shaped value (sign excluded)."""
    return F.length(F.regexp_extract(v, r"^-?([0-9]*)", 1))


def frac_digits(v: Column) -> Column:
    """Digits after the point of a number-shaped value."""
    return F.length(F.regexp_extract(v, r"\.([0-9]*)$", 1))


def is_number(v: Column) -> Column:
    return v.rlike(NUMBER_SHAPE) & v.rlike("[0-9]")


NUMBER_ONE_PASS = r"^-?(?=[0-9]|\.[0-9])[0-9]*(\.[0-9]*)?$"


def value_shapes(v: Column) -> list[Column]:
    """Per-value shape facts, computed once per value (four pattern tests).

    ``_has``: non-empty; ``_num``: a plain number without a leading zero;
    ``_int``/``_frac``: digits before/after the point of a number;
    ``_date``/``_ts``: date or timestamp shape.
    """
    num = v.rlike(NUMBER_ONE_PASS)
    point = F.instr(v, ".")
    sign = F.when(v.startswith("-"), 1).otherwise(0)
    return [
        v.isNotNull().alias("_has"),
        (num & ~v.rlike(LEADING_ZERO)).alias("_num"),
        F.when(num, F.when(point > 0, point - 1).otherwise(F.length(v)) - sign).alias("_int"),
        F.when(num, F.when(point > 0, F.length(v) - point).otherwise(0)).alias("_frac"),
        v.rlike(DATE_SHAPE).alias("_date"),
        v.rlike(TIMESTAMP_SHAPE).alias("_ts"),
    ]


def merged_states() -> list[Column]:
    """Partial results of :func:`inference_aggs` merged, in the same order."""
    return [F.sum("_values"), F.bool_and("_num"), F.max("_frac"), F.max("_int"), F.bool_and("_date"), F.bool_and("_ts")]


def inference_aggs(merge: bool = False) -> list[Column]:
    """Per-column aggregates from which :func:`inferred_type` decides a type.

    Over :func:`value_shapes` columns, or, with ``merge``, over partial
    results of this same aggregate, so files can be aggregated first and
    deliveries after. All are plain mergeable aggregates with map-side
    partial results.
    """
    if merge:
        return [a.alias(c) for a, c in zip(merged_states(), ("_values", "_num", "_frac", "_int", "_date", "_ts"))]
    col = F.col
    has = col("_has")
    return [
        F.count_if(has).alias("_values"),
        F.bool_and(F.when(has, col("_num"))).alias("_num"),
        F.max(F.when(has, col("_frac"))).alias("_frac"),
        F.max(F.when(has, col("_int"))).alias("_int"),
        F.bool_and(F.when(has, col("_date"))).alias("_date"),
        F.bool_and(F.when(has, col("_ts"))).alias("_ts"),
    ]


def inferred_type() -> Column:
    """Type string from the :func:`inference_aggs` columns.

    Numbers become exact ``decimal(p,s)`` (s the most fractional digits,
    p = s + the most integer digits, at least s + 1); values with a leading
    zero stay text; then ``date``, ``timestamp_ntz``, else ``string``.
    """
    s = F.coalesce(F.col("_frac"), F.lit(0))
    p = F.greatest(s + F.coalesce(F.col("_int"), F.lit(0)), s + 1)
    dec = F.format_string("decimal(%d,%d)", p, s)
    has = F.coalesce(F.col("_values"), F.lit(0)) > 0
    flag = lambda c: F.coalesce(F.col(c), F.lit(False))
    return (F.when(has & flag("_num") & (p <= 38), dec)
            .when(has & flag("_date"), "date")
            .when(has & flag("_ts"), "timestamp_ntz")
            .otherwise("string"))


def decimal_parts(t: Column) -> tuple[Column, Column]:
    """(precision, scale) of a ``decimal(p,s)`` type string, NULL otherwise."""
    m = r"^decimal\(([0-9]+),([0-9]+)\)$"
    return (F.when(t.rlike(m), F.regexp_extract(t, m, 1).cast("int")),
            F.when(t.rlike(m), F.regexp_extract(t, m, 2).cast("int")))


def fits(v: Column, t: str) -> Column:
    """Whether a non-NULL text value can be loaded as type ``t`` without loss.

    Each shape is one regular expression, so a wide validation stays a small
    generated-code expression per column.
    """
    t = t.lower()
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", t)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        if s == 0:
            return v.rlike(f"^-?[0-9]{{1,{p}}}$")
        return v.rlike(f"^-?(?=\\.?[0-9])[0-9]{{0,{p - s}}}(\\.[0-9]{{0,{s}}})?$")
    if t == "date":
        return F.try_to_date(F.regexp_extract(v, DATE_PART, 1), "yyyy-MM-dd").isNotNull()
    if t in ("timestamp_ntz", "timestamp"):
        return v.rlike(TIMESTAMP_SHAPE) & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    if t in ("bigint", "int", "smallint", "tinyint"):
        return v.rlike(r"^-?[0-9]+$") & v.try_cast(t).isNotNull()
    if t == "boolean":
        return F.lower(v).isin("true", "false")
    m = re.fullmatch(r"(?:var)?char\((\d+)\)", t)
    if m:
        return F.length(v) <= int(m.group(1))
    return F.lit(True)


def convert(v: Column, t: str) -> Column:
    """Load a text value as type ``t`` (call after :func:`fits` has passed)."""
    t = t.lower()
    if t.startswith("decimal"):
        return v.try_cast(t)
    if t == "date":
        return F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd")
    if t in ("timestamp_ntz", "timestamp"):
        return F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    if re.fullmatch(r"(?:var)?char\(\d+\)", t):
        return v
    return v.try_cast(t)


def spark_type(t: str) -> str:
    """Storage type for a type string (``varchar(n)`` and ``char(n)`` store as string)."""
    return "string" if re.fullmatch(r"(?:var)?char\(\d+\)", t.lower()) else t.lower()


def with_room(t: str) -> str:
    """The type that a history gives a new column: numbers may grow to the most digits there are."""
    return re.sub(r"^decimal\(\d+,", "decimal(38,", spark_type(t))


def warehouse_type(text: Column, keep_varchar: bool = False) -> Column:
    """Warehouse spelling to a Spark type string.

    ``NUMBER(p,s)`` to ``decimal(p,s)``, ``NUMBER(p)`` to ``decimal(p,0)``,
    ``VARCHAR(n)`` to ``string`` (or ``varchar(n)`` with ``keep_varchar``),
    ``DATE`` to ``date``; other spellings are lower-cased.
    """
    u = F.upper(F.trim(text))
    num2 = r"^NUMBER\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$"
    num1 = r"^NUMBER\(\s*([0-9]+)\s*\)$"
    var = r"^VARCHAR\(\s*([0-9]+)\s*\)$"
    varchar = (F.concat(F.lit("varchar("), F.regexp_extract(u, var, 1), F.lit(")"))
               if keep_varchar else F.lit("string"))
    return (F.when(u.rlike(num2), F.concat(F.lit("decimal("), F.regexp_extract(u, num2, 1), F.lit(","),
                                           F.regexp_extract(u, num2, 2), F.lit(")")))
            .when(u.rlike(num1), F.concat(F.lit("decimal("), F.regexp_extract(u, num1, 1), F.lit(",0)")))
            .when(u == "NUMBER", F.lit("decimal(38,0)"))
            .when(u.rlike(var), varchar)
            .when(u.isin("VARCHAR", "STRING", "TEXT"), F.lit("string"))
            .when(u == "DATE", F.lit("date"))
            .when(u.isin("TIMESTAMP_NTZ", "DATETIME"), F.lit("timestamp_ntz"))
            .when(u.isNotNull(), F.lower(u)))


def compatibility(src: Column, tgt: Column) -> tuple[Column, Column]:
    """Whether a source type loads into a target type without loss: (VERDICT, REASON).

    Rules in order: equal types, or string/varchar into string, are OK; two
    decimals fail when the source has more scale or more integer digits;
    varchar(n) into a shorter varchar(m) fails; a timestamp into a date fails;
    everything else is OK (values are checked when cast).
    """
    sp, ss = decimal_parts(src)
    tp, ts = decimal_parts(tgt)
    vlen = lambda t: F.when(t.rlike(r"^varchar\([0-9]+\)$"),
                            F.regexp_extract(t, r"^varchar\(([0-9]+)\)$", 1).cast("int"))
    text = lambda t: (t == "string") | t.rlike(r"^varchar\([0-9]+\)$")
    reason = (F.when((src == tgt) | (text(src) & (tgt == "string")), F.lit(None))
              .when(sp.isNotNull() & tp.isNotNull() & (ss > ts), F.lit("SCALE_WOULD_SHRINK"))
              .when(sp.isNotNull() & tp.isNotNull() & ((sp - ss) > (tp - ts)), F.lit("INTEGER_DIGITS_WOULD_SHRINK"))
              .when(vlen(src).isNotNull() & vlen(tgt).isNotNull() & (vlen(src) > vlen(tgt)),
                    F.lit("LENGTH_WOULD_SHRINK"))
              .when(src.startswith("timestamp") & (tgt == "date"), F.lit("TIME_OF_DAY_WOULD_BE_LOST")))
    return F.when(reason.isNull(), "OK").otherwise("ERROR"), reason
