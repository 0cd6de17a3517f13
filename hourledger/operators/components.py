"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours,
then relabels the edges. On average this removes at least a quarter of the nodes for any graph
topology, so a chain of n nodes takes O(log n) iterations and the edge list never grows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourledger.operators.joins import lookup
from hourledger.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph with edges ``(a, b)``.

    Returns ``node`` and ``component``, the id of a representative node in the component. Nodes
    with no edge to another node are omitted.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges), "edges")
    for iteration in count():
        if edges.isEmpty():
            break
        mappings.append(materialize(_find_min_neighbours(edges, iteration), "moves"))
        relabelled = edges.withColumn("edge", F.xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabelled = _relabel_nodes(
                relabelled, endpoint, mappings[-1], row_id="edge"
            )
        edges = materialize(_normalize_edges(relabelled), "edges")

    if not mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "target", labels, row_id="node")
    return labels.select("node", F.col("target").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("rank"),
            F.col(endpoint).alias("target"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("end")
    )
    return candidates.groupBy("node").agg(F.min("end")["target"].alias("target"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, row_id: str
) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, if it has one."""
    renamed = mapping.select(
        F.col("node").alias(column), F.col("target").alias("moved_to")
    )
    joined = lookup(df, renamed, column, row_id=row_id)
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)
