"""Exact duplicates, with the most copied texts resolved without a shuffle.

A Misra-Gries pass over the text digests finds every digest that holds more than
``support`` of the rows (and at most ``1 / support`` candidates). Their true
winners are counted and broadcast, so their copies are settled where they are
read. All other digests are shuffled; none of their groups can exceed
``support`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table

SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with each run of ASCII white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = SUPPORT) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of the rows with equal normalised text, the smallest id stays. A NULL text
    counts as empty, and empty texts are equal to each other. Rows without an id
    count in the group but never stay, unless no row of the group has one; rows
    that repeat an id share its verdict. Other columns are ignored. An empty
    table gives an empty result.
    """
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")),
                     "text-digests")
    frequent = digests.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = stored(digests.join(F.broadcast(frequent), "text_sha256")
                     .groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                     "frequent-texts")
    group = Window.partitionBy("text_sha256")
    settled = digests.join(F.broadcast(winners), "text_sha256")
    rest = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumn("keep_id", F.min("doc_id").over(group))
            .withColumn("group_size", F.count("*").over(group)))
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, all columns, without the copies that ``exact_duplicates`` drops.

    Rows without an id can't be told apart by it and all stay.
    """
    dropped = stored(exact_duplicates(docs, id_col, text_col).where(~F.col("kept") & F.col("doc_id").isNotNull())
                     .select(F.col("doc_id").alias("__dropped_id")), "exact-copies")
    return docs.join(dropped, docs[id_col] == dropped["__dropped_id"], "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its exact copies."""
    return exact_duplicates(read_table(spark, folder, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM texts WINDOW w AS (PARTITION BY text_sha256)
"""
