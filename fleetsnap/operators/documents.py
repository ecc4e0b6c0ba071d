"""Nested documents: packing rows into objects, child arrays and path reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsnap.session import materialize


def pack(df: DataFrame, columns: list[str] | None = None, alias: str | None = None) -> Column:
    """A struct of the given columns (default: all), keeping NULL fields.

    With ``alias`` the columns are read from that DataFrame alias, so a whole
    table's row can be packed after joins and new columns flow through.
    """
    names = columns if columns is not None else df.columns
    prefix = f"{alias}." if alias else ""
    return F.struct(*[F.col(f"{prefix}`{n}`").alias(n) for n in names])


def pack_without_nulls(columns: list[str]) -> Column:
    """A map of column name to value (as variant) holding only non-NULL values.

    Values keep their types inside the variant (decimals exact, dates as dates).
    """
    pairs = []
    for n in columns:
        pairs += [F.lit(n), F.col(f"`{n}`").cast("variant")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def nest(children: DataFrame, keys: list[str], fields: list[str], name: str) -> DataFrame:
    """One sorted array of child structs per key (ascending by all fields, NULLs first).

    Children are aggregated before any join to their parents, so the parent
    join is one-to-one and partial aggregation runs map-side.
    """
    return (children.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name)))


def attach_children(parent: DataFrame, nested: DataFrame, on, name: str,
                    element_type: str) -> DataFrame:
    """Left join a nested aggregate; parents without children get an empty array."""
    j = parent.join(nested, on, "left")
    return j.withColumn(name, F.coalesce(F.col(name), F.array().cast(f"array<{element_type}>")))


def section_keys(doc: Column, section: str) -> Column:
    """Field names of one object section of a variant document."""
    return F.json_object_keys(F.to_json(F.variant_get(doc, f"$.{section}", "variant")))


def layout(docs: DataFrame, doc: str, sections: list[str], by: list[str], fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per group ``by`` and field of the object sections of a variant document: DOC_COUNT and the TYPE of all its values.

    A field that is always NULL has the type VOID; documents without a section count nowhere.
    ``fields`` names every (section, field) that may occur; without it they are looked up first.
    Each document is one row of the aggregate, however many fields it has.
    """
    if fields is None:
        parts = F.explode(F.array(*[F.struct(F.lit(s).alias("SECTION"), F.variant_get(doc, f"$.{s}", "variant").alias("_PART"))
                                    for s in sections])).alias("_x")
        found = (docs.select(parts).select("_x.SECTION", "_x._PART")
                 .lateralJoin(docs.sparkSession.tvf.variant_explode(F.col("_PART").outer())))
        fields = [tuple(r) for r in found.where("key IS NOT NULL").select("SECTION", "key").distinct().collect()]

    def told(section: str, field: str) -> Column:
        quote = '"' if "'" in field else "'"
        value = F.variant_get(doc, f"$.{section}[{quote}{field}{quote}]", "variant")
        return F.struct(F.lit(section).alias("SECTION"), F.lit(field).alias("FIELD"), F.count(value).alias("DOC_COUNT"),
                        F.schema_of_variant_agg(value).alias("TYPE"))

    each = F.array(*[told(*f) for f in sorted(fields)]).cast("array<struct<SECTION:string,FIELD:string,DOC_COUNT:bigint,TYPE:string>>")
    return docs.groupBy(*by).agg(each.alias("_fields")).select(*by, F.inline("_fields")).where("DOC_COUNT > 0")


def layout_changes(layouts: DataFrame, date_col: str = "CALC_DT") -> DataFrame:
    """Add CHANGE: whether a field is NEW, GONE, RETYPED or (NULL) as on the date before. Digits of numbers may vary.

    On the first date nothing is new. A field that is gone is listed once.
    """
    layouts = materialize(layouts)  # few rows, read three times
    order = Window.orderBy(date_col)  # one row per date
    dates = F.broadcast(layouts.select(date_col).distinct().select(
        date_col, F.lag(date_col).over(order).alias("_BEFORE"), F.lead(date_col).over(order).alias("_AFTER")))
    placed = layouts.join(dates, date_col)
    old = placed.where("_AFTER IS NOT NULL").select(F.col("_AFTER").alias(date_col), "SECTION", "FIELD", F.col("TYPE").alias("_OLD"))
    kind = lambda c: F.regexp_replace(c, r"\(\d+,\s*\d+\)", "")
    change = (F.when(F.col("TYPE").isNull(), "GONE").when(F.col("_BEFORE").isNull(), None).when(F.col("_OLD").isNull(), "NEW")
              .when(kind("TYPE") != kind("_OLD"), "RETYPED"))
    return (placed.drop("_AFTER").join(old, [date_col, "SECTION", "FIELD"], "full_outer")
            .select(*layouts.columns, change.alias("CHANGE")))
