"""Connected components for many graphs at once, including graphs too large for a single task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from nestcensus.functions import exprs
from nestcensus.operators.joins import null_safe_join
from nestcensus.sources.workspace import materialize

MAX_LINKS_PER_TASK = 200_000
"""Maximum number of edges from one graph that a single task processes."""

_BATCH_ROWS = 10_000


def connected_components(
    edges: DataFrame,
    graph_col: str,
    max_edges_per_task: int = MAX_LINKS_PER_TASK,
    _depth: int = 0,
) -> DataFrame:
    """Return each connected ``node`` per graph with its ``component``, the id of a member node.

    ``edges`` holds string node ids in ``a`` and ``b``. Graphs that fit in one task use union-find.
    Larger graphs are first reduced by randomised contraction (Bögeholz, Brand and Todor, 2020),
    which removes a constant fraction of the nodes per iteration, regardless of path length.
    """
    edges = materialize(
        edges.where("a != b")
        .selectExpr(graph_col, "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    large_graphs = (
        edges.groupBy(graph_col).count().where(f"count > {max_edges_per_task}")
    )
    if large_graphs.isEmpty():
        return _compute_local_components(edges, graph_col)

    large_graph_edges = null_safe_join(edges, large_graphs, [graph_col], "semi")
    leaders = materialize(
        large_graph_edges.selectExpr(
            graph_col, "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        .groupBy(graph_col, "node")
        .agg(*exprs(f"min_by(neighbour, xxhash64(neighbour, {_depth})) AS leader"))
    )
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
        large_graph_edges = null_safe_join(
            large_graph_edges, endpoint_leaders, [graph_col, endpoint], "inner"
        ).selectExpr(f"* EXCEPT ({endpoint}, leader)", f"leader AS {endpoint}")
    leader_components = connected_components(
        large_graph_edges, graph_col, max_edges_per_task, _depth + 1
    )
    large_graph_components = null_safe_join(
        leaders,
        leader_components.withColumnRenamed("node", "leader"),
        [graph_col, "leader"],
    ).selectExpr(graph_col, "node", "coalesce(component, leader) AS component")
    small_graph_components = _compute_local_components(
        null_safe_join(edges, large_graphs, [graph_col], "anti"), graph_col
    )
    return materialize(large_graph_components.unionByName(small_graph_components))


def _compute_local_components(edges: DataFrame, graph_col: str) -> DataFrame:
    sorted_edges = (
        edges.select(graph_col, "a", "b")
        .repartition(graph_col)
        .sortWithinPartitions(graph_col)
    )
    schema = sorted_edges.toDF(graph_col, "node", "component").schema
    arrow_schema = to_arrow_schema(schema)
    return sorted_edges.mapInArrow(
        lambda batches: _label_graphs(batches, arrow_schema), schema
    )


def _label_graphs(
    batches: Iterator[pa.RecordBatch], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Label components from edges sorted by graph, keeping one graph's nodes in memory at a time."""
    edges = (
        edge
        for batch in batches
        for edge in zip(*(c.to_pylist() for c in batch.columns))
    )
    labels = (
        (graph_id, *label)
        for graph_id, graph_edges in groupby(edges, itemgetter(0))
        for label in _union_find(edge[1:] for edge in graph_edges)
    )
    while chunk := list(islice(labels, _BATCH_ROWS)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], arrow_schema)


def _union_find(edges: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return [(node, find_root(node)) for node in parent]
