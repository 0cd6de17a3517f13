"""Compute each node's position in a linked list using pointer jumping (Wyllie, 1979).

Sequential traversal would need one join per hop, or one task per list. Instead, each iteration
propagates ranks from ranked nodes to their pointer targets and doubles the distance each pointer
spans. A list of n nodes takes log2(n) iterations. Pointers past the end of a list are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourledger.operators.joins import lookup
from hourledger.workspace import materialize, scratch


def rank_lists(nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``rank`` for the ``nodes(node, successor, is_head)`` reachable from a head.

    The rank is the minimum number of hops from a head. A node with no successor ends its list.
    Lists may merge or end in a cycle, and any number of nodes may share a successor.
    """
    initial_rank = F.when(F.col("is_head"), 0).cast("long").alias("rank")
    with scratch(nodes.sparkSession) as persist_result:
        state = materialize(
            nodes.select("node", F.col("successor").alias("jump"), initial_rank),
            "links",
        )
        stride, max_rank = 1, 0
        # All ranks below the stride are assigned. If no node has rank stride - 1, none ranks higher.
        while max_rank == stride - 1:
            state = materialize(_pointer_jump(state, stride), "links")
            stride, max_rank = 2 * stride, state.agg(F.max("rank")).first()[0]
        return persist_result(state.select("node", "rank").dropna(), "ranks")


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-jumping iteration over nodes whose ``jump`` points ``stride`` hops ahead."""
    known_ranks, jumps = (
        state.select("node", column).dropna() for column in ("rank", "jump")
    )
    propagated_ranks = state.dropna().select("jump", F.col("rank") + stride)
    first_jump = jumps.toDF("node", "via")
    second_jump = jumps.toDF("via", "jump")
    doubled_jumps = lookup(first_jump, second_jump, "via", "inner", row_id="node")
    return (
        known_ranks.union(propagated_ranks)
        .unionByName(doubled_jumps.drop("via"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("jump").alias("jump"), F.min("rank").alias("rank"))
    )
