"""Nearest neighbours by inner product through low-dimensional stable projections.

Vectors get one more component that gives all of them the same length, so the
largest inner product is the smallest distance. Gaussian projections to a few
dimensions keep distances in expectation: the squared projected distance over the
squared true one follows a chi-square distribution. Each block of vectors is
indexed by a kd-tree over its projections. A query visits leaves in the order of
their projected distance, verifies their vectors on the original components, and
stops once the test says that a closer vector would, with the asked confidence,
have shown up already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetsnap.llm.storage import stored
from fleetsnap.sources.tables import read_table

DIMENSIONS = 8
#: 97.5 % point of the chi-square distribution with 8 degrees of freedom.
CHI_SQUARE = 17.535
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 128
QUERY_EVERY = 20


def leaves(points: np.ndarray, rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """The leaves of a kd-tree: row numbers, split at the median of the widest dimension."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        part = open_.pop()
        if len(part) <= rows:
            done.append(part)
            continue
        wide = np.ptp(points[part], axis=0).argmax()
        half = len(part) // 2
        part = part[np.argpartition(points[part, wide], half)]
        open_ += [part[:half], part[half:]]
    return done


class Index:
    """A kd-tree over the projections of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.longest = ids[order], vectors[order], longest
        extra = np.sqrt(np.maximum(longest ** 2 - (self.vectors ** 2).sum(axis=1), 0))
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
        points = np.column_stack([self.vectors, extra]) @ self.directions
        self.leaves = leaves(points)
        self.low = np.stack([points[leaf].min(axis=0) for leaf in self.leaves])
        self.high = np.stack([points[leaf].max(axis=0) for leaf in self.leaves])

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k nearest found, without the query itself."""
        length = np.sqrt(query @ query)
        scaled = query * (self.longest / length)  # neither order nor test depend on a query's length
        point = scaled @ self.directions[:-1]
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        near = (gap ** 2).sum(axis=1)
        order = np.argsort(near)
        rows, scores, kth, at, step = np.empty(0, np.int64), np.empty(0), -np.inf, 0, 2
        while at < len(order):
            # Twice the squared length less twice the inner product is the squared distance.
            if near[order[at]] > CHI_SQUARE * max(2 * self.longest * (self.longest - kth / length), 0.0):
                break
            more = np.concatenate([self.leaves[i] for i in order[at:at + step]])
            more = more[self.ids[more] != query_id]
            rows, scores = np.concatenate([rows, more]), np.concatenate([scores, self.vectors[more] @ query])
            at, step = at + step, step * 2
            if len(rows) > k:
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                close = scores >= kth - 1e-9 * length * self.longest
                rows, scores = rows[close], scores[close]
        exact = (self.vectors[rows] * query).sum(axis=1)  # the same sum for equal vectors, so ties are exact
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows][best], exact[best]


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and without NULL or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors found for each query: query_id, rank (from 1), vec_id, score.

    Nearness is the inner product in double precision, ties going to the smaller
    id. Rows without an id, vectors that are NULL, zero or not finite, and those
    of another than the most common length take no part. Rows that repeat an id
    are candidates each, but never of their own id. Queries and vectors meet in
    pairs of blocks of bounded size, dealt by the hash of their ids, so equal
    vectors don't gather anywhere.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = stored(rows.where(F.col("vec_id").isNotNull() & usable(F.col("v"))), "vectors")
    width, longest = rows.agg(F.mode(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    rows = rows.where(F.size("v") == F.lit(width or 0))
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, groups = -(-total // BLOCK_ROWS) or 1, -(-queries // QUERY_ROWS) or 1
    longest = float(longest or 1.0) ** 0.5
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.select(dealt(blocks).alias("block"), every(groups).alias("group"), "vec_id", "v")
    asking = rows.where("is_query").select(every(blocks).alias("block"), dealt(groups).alias("group"), "vec_id", "v")

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: Iterator = ()
        if len(block) and len(queries):
            index = Index(block["vec_id"].to_numpy(), np.stack(block["v"]), longest)
            found = ((q, *index.nearest(q, v, k)) for q, v in zip(queries["vec_id"], queries["v"]))
        parts = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (indexed.groupBy("block", "group").cogroup(asking.groupBy("block", "group"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
