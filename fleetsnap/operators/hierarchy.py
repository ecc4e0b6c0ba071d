"""Parent-link resolution by pointer jumping.

Each round joins every node to its pointer's pointer, doubling the distance
covered, so a hierarchy of depth h resolves in about log2(h) distributed
joins instead of h. Each round's result is checkpointed to the shared
checkpoint folder to keep the lineage short and survive executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsnap.session import materialize


def top_parents(edges: DataFrame, group_col: str, node_col: str, parent_col: str) -> DataFrame:
    """Resolve each node's top-level ancestor within its group.

    ``edges`` has one row per (group, node) with its parent (or NULL). From a
    node, links are followed while the parent is present in the group and
    differs from the current node. Output: group, node, TOP (NULL in a cycle),
    DEPTH (links followed; NULL in a cycle), ORPHAN (stopped at an absent
    parent) and CYCLE (a node is revisited).
    """
    nodes = edges.select(group_col, node_col).distinct()
    present = nodes.select(F.col(group_col).alias("_g"), F.col(node_col).alias("_p"), F.lit(True).alias("_present"))
    e = edges.join(present, (edges[group_col] == present["_g"]) & (edges[parent_col] == present["_p"]), "left")
    stops_here = (F.col(parent_col).isNull() | F.col("_present").isNull()
                  | (F.col(parent_col) == F.col(node_col)))
    # State per node: current pointer, hops so far, whether the pointer is a stop node.
    state = e.select(
        group_col, node_col,
        F.when(stops_here, F.col(node_col)).otherwise(F.col(parent_col)).alias("_ptr"),
        F.when(stops_here, F.lit(0)).otherwise(F.lit(1)).alias("_hops"),
        stops_here.alias("_done"),
        (F.col(parent_col).isNotNull() & F.col("_present").isNull()
         & (F.col(parent_col) != F.col(node_col))).alias("_orphan"))
    stop_info = state.where("_done").select(
        F.col(group_col).alias("_g"), F.col(node_col).alias("_n"), F.col("_orphan").alias("_top_orphan"))
    largest = nodes.groupBy(group_col).count().agg(F.max("count")).first()[0] or 1
    rounds = max(1, math.ceil(math.log2(largest + 1)) + 1)
    state = materialize(state)
    for _ in range(rounds):
        if state.where(~F.col("_done")).limit(1).count() == 0:
            break
        nxt = state.select(F.col(group_col).alias("_g"), F.col(node_col).alias("_n"),
                           F.col("_ptr").alias("_ptr2"), F.col("_hops").alias("_hops2"),
                           F.col("_done").alias("_done2"))
        j = state.join(nxt, (state[group_col] == nxt["_g"]) & (state["_ptr"] == nxt["_n"]), "left")
        move = ~F.col("_done")
        state = materialize(j.select(
            group_col, node_col,
            F.when(move, F.col("_ptr2")).otherwise(F.col("_ptr")).alias("_ptr"),
            F.when(move, F.col("_hops") + F.col("_hops2")).otherwise(F.col("_hops")).alias("_hops"),
            F.when(move, F.col("_done2")).otherwise(F.col("_done")).alias("_done"),
            "_orphan"))
    out = state.join(stop_info, (state[group_col] == stop_info["_g"]) & (state["_ptr"] == stop_info["_n"]), "left")
    cycle = ~F.col("_done")
    return out.select(
        group_col, node_col,
        F.when(cycle, F.lit(None)).otherwise(F.col("_ptr")).alias("TOP"),
        F.when(cycle, F.lit(None)).otherwise(F.col("_hops")).cast("int").alias("DEPTH"),
        F.when(cycle, F.lit(False)).otherwise(F.coalesce(F.col("_top_orphan"), F.lit(False))).alias("ORPHAN"),
        cycle.alias("CYCLE"))
