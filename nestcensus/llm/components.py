"""Connected components using only joins and aggregations, for operators that avoid Python UDFs."""

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.llm.corpus import store
from nestcensus.sources.workspace import release_materialized


def find_connected_components(edges: DataFrame, _depth: int = 0) -> DataFrame:
    """Label each ``node`` of the materialized edges ``a``, ``b`` with a ``component`` (a node id).

    Uses randomized contraction: each node merges into the lowest-hashed of itself and its
    neighbours, which removes a constant fraction of the nodes regardless of path length
    (Bögeholz, Brand and Todor, 2020). The contracted graph is solved recursively. The result is
    materialized.
    """
    representatives = store(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(*exprs(f"min_by(neighbour, xxhash64(neighbour, {_depth})) AS component"))
    )
    for endpoint in "ab":
        edges = edges.join(
            representatives.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    contracted_edges = store(
        edges.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
    if contracted_edges.isEmpty():
        release_materialized(contracted_edges)
        return representatives
    components = find_connected_components(contracted_edges, _depth + 1)
    labelled = representatives.join(
        components.toDF("component", "merged"), "component", "left"
    )
    result = store(
        labelled.selectExpr("node", "coalesce(merged, component) AS component")
    )
    release_materialized(representatives, contracted_edges, components)
    return result
