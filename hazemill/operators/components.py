"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every node into the neighbour with the lowest random rank, which shrinks any graph
by a constant factor. Even a path of a million edges converges in about twenty iterations, each smaller
than the last, and rows are never collected per component.

A star of any size contracts in one iteration if its centre has the lowest rank. Edges often point to the
smallest id, so the ids are the initial ranks, and a ranking is reused while it keeps halving the edge count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from hazemill.operators.groups import skew_join
from hazemill.session import checkpoint, written


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a ``component``, the id of one of its members.

    ``input_edges`` has two columns of node ids. Edge direction and duplicates are ignored.
    """
    edges = _deduplicate_edges(input_edges)
    leader_mappings = []
    draw = 0
    edge_count = edges.count()
    while edge_count:
        # A checkpoint would retain the joins' size estimate, whose digit count then triples every iteration.
        leaders = written(_leaders(edges, draw))
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
            )
        edges = _deduplicate_edges(edges.select("a_leader", "b_leader"))
        previous_count = edge_count
        edge_count = edges.count()
        if 2 * edge_count > previous_count:
            draw += 1
    if not leader_mappings:
        return edges.toDF("node", "component")

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        resolved = skew_join(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = resolved.select("node", coalesce("final", "leader"))
    return labels.toDF("node", "component")


def _deduplicate_edges(input_edges: DataFrame) -> DataFrame:
    edges = (
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    return checkpoint(edges.distinct())


def _leaders(edges: DataFrame, draw: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours. ``draw`` seeds the ranking; 0 ranks by id."""

    def node_rank(name: str) -> Column:
        hash_value = xxhash64(lit(draw), name) if draw else lit(0)
        return struct(hash_value.alias("lot"), col(name).alias("holder"))

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.min(least(node_rank("node"), node_rank("neighbour")))["holder"].alias(
                "leader"
            )
        )
    )
