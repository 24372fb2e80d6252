"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.frames import aggregate, explode_cases, select_columns
from hourcast.operators.joins import salted_join
from hourcast.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"

# Number of edges that a task contracts at a time.
EDGES_PER_BLOCK = 1_000_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other node to the component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _contract_edges(edges: DataFrame, block_size: int) -> DataFrame:
    """Contract each block of edges into stars. Blocks vary between task attempts, so the result is materialized."""

    def contract_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch.slice(i, block_size)
            for batch in batches
            for i in range(0, len(batch), block_size)
        ):
            buffer.append(chunk)
            if sum(map(len, buffer)) >= block_size:
                yield contract_block(buffer)
                buffer = []
        if buffer:
            yield contract_block(buffer)

    return materialize(edges.distinct().mapInArrow(contract_partition, EDGE_SCHEMA))


def _has_converged(forest: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as its own root."""
    assignments = explode_cases(
        forest, ["root"], [{"member": "node"}, {"member": "root"}]
    )
    return (
        aggregate(assignments, ["member"], disputed="min(root) != max(root)")
        .filter("disputed")
        .count()
        == 0
    )


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the minimum node of its component.

    ``edges`` has the same two bigint columns and is undirected. Each iteration hooks a node's candidate
    roots to the smallest one, halves every path by pointer jumping (Liu and Tarjan 2019) and contracts blocks
    of edges within tasks. The edge count never grows, and no task receives all edges of a high-degree node.
    """
    forest = _contract_edges(edges.select("node", "root"), block_size)
    while not _has_converged(forest):
        parents = materialize(aggregate(forest, ["node"], parent="min(root)"))
        hook_edges = select_columns(
            forest.join(parents, "node").filter("root != parent"),
            node="root",
            root="parent",
        )
        ancestors = salted_join(
            parents,
            select_columns(parents, parent="node", grandparent="parent"),
            ["parent"],
        )
        shortcut_edges = select_columns(
            ancestors, "node", root="coalesce(grandparent, parent)"
        )
        forest = _contract_edges(hook_edges.unionByName(shortcut_edges), block_size)
    return forest
