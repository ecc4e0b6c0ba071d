"""Resolution of not-modified revisits in web archives.

A crawler that is told "not modified" stores a revisit record without a body. This
finds, for each revisit, the latest earlier full response of the same canonical
URL, checks that their validators agree, and merges the headers that such an
answer may update into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsnap.llm.storage import stored

#: Headers that a 304 answer carries to update the stored response; all others keep their stored values.
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "set-cookie", "vary"]
BUSY_ROWS = 1000
SPANS = 256


def canonical_url(url: Column) -> Column:
    """Scheme and a leading www. dropped, host in lower case, no default port or fragment; a URL without query ends in no slash."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://(?:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r":(?:80|443)$", "")
    rest = F.regexp_extract(bare, "^[^/?]*(.*)$", 1)
    return F.concat(host, F.when(rest.contains("?"), rest).otherwise(F.regexp_replace(rest, "(?<!/)/++$", "")))


def lower_headers(headers: Column) -> Column:
    """Header names in lower case; of repeated names the last one counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(n, F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url_key, captured_at, refers_to, outcome, headers, payload_digest.

    ``records`` has record_id, url, captured_at, kind ('response' or 'revisit'),
    status, headers (map of text) and payload_digest; more columns are ignored.
    A full response is one of status 200. Of responses at the same moment the
    largest record_id counts; a response at the revisit's own moment is not
    earlier. ``outcome`` is 'resolved', 'no_earlier_response', or
    'validator_mismatch' when both sides have an ETag (compared weakly) and they
    differ, or, without ETags on both sides, have differing Last-Modified dates.
    Unresolved revisits keep their own headers and have no payload digest. Records without URL
    or time are never resolved and never used.

    A URL may hold most records: the time line of a busy one is cut into 256 even
    spans, and only the last response of each span is carried to the next.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "kind", "status",
                          lower_headers(F.col("headers")).alias("headers"), "payload_digest")
    rows = stored(rows.where("kind = 'revisit' OR (kind = 'response' AND status = 200)"), "captures")
    placed = rows.where(F.col("url_key").isNotNull() & F.col("captured_at").isNotNull())
    busy = (placed.groupBy("url_key").agg(F.count("*").alias("captures")).where(F.col("captures") > BUSY_ROWS))
    # Numbered time slices of busy URLs; equal times always share a slice.
    seconds = F.unix_micros(F.col("captured_at").cast("timestamp_ltz"))
    sliced = (placed.join(busy, "url_key").select("url_key", seconds.alias("time"))
              .groupBy("url_key").agg(F.percentile_approx("time", [i / SPANS for i in range(1, SPANS)], 10_000).alias("cuts")))
    sliced = stored(sliced.select("url_key", F.array_distinct("cuts").alias("cuts")), "time-slices")
    spans = placed.join(sliced, "url_key", "left").withColumn(
        "span", F.coalesce(F.size(F.filter("cuts", lambda cut: cut < seconds)), F.lit(0))).drop("cuts")

    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id", "headers", "payload_digest"))
    in_time = Window.partitionBy("url_key", "span").orderBy("captured_at", F.col("kind") == "response", "record_id")
    within = spans.withColumn("found", F.last(response, ignorenulls=True).over(in_time))
    lasts = (spans.where("kind = 'response'").groupBy("url_key", "span")
             .agg(F.max(F.struct("captured_at", "record_id")).alias("last")))
    by_span = Window.partitionBy("url_key").orderBy("span")
    ends = spans.select("url_key", "span").distinct().join(lasts, ["url_key", "span"], "left")
    carried = ends.withColumn("carried", F.last("last", ignorenulls=True).over(
        by_span.rowsBetween(Window.unboundedPreceding, -1))).select("url_key", "span", "carried")
    bodies = spans.where("kind = 'response'").select(
        F.col("url_key").alias("body_url"), F.struct("captured_at", "record_id").alias("body"), response.alias("before")).dropDuplicates(
        ["body_url", "body"])
    carried = (carried.join(bodies, (F.col("url_key") == F.col("body_url")) & (F.col("carried") == F.col("body")))
               .select("url_key", "span", "before"))
    revisits = (within.where("kind = 'revisit'").join(carried, ["url_key", "span"], "left")
                .withColumn("found", F.coalesce("found", "before")))
    alone = rows.where("kind = 'revisit' AND (url_key IS NULL OR captured_at IS NULL)").withColumn(
        "found", F.lit(None).cast(revisits.schema["found"].dataType))
    return judged(revisits.select(*alone.columns).unionByName(alone))


def judged(revisits: DataFrame) -> DataFrame:
    """Compare validators and merge headers of revisits with the response ``found`` for them."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    new, old = F.col("headers"), F.col("found.headers")
    tags = tag(new).isNotNull() & tag(old).isNotNull()
    differ = F.when(tags, tag(new) != tag(old)).otherwise(
        F.coalesce(new["last-modified"] != old["last-modified"], F.lit(False)))
    outcome = (F.when(F.col("found").isNull(), "no_earlier_response").when(differ, "validator_mismatch")
               .otherwise("resolved"))
    updates = F.map_filter(new, lambda name, _: name.isin(UPDATED))
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(updates, name)), updates)
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", F.when(resolved, F.col("found.record_id")).alias("refers_to"), "outcome",
        F.when(resolved, merged).otherwise(new).alias("headers"),
        F.when(resolved, F.col("found.payload_digest")).alias("payload_digest"))
