"""Compute connected components by iterative randomised contraction.

In each iteration, every node picks as its leader the node with the lowest random priority among
itself and its neighbours, and edges are rewritten to connect the leaders. The graph is expected to
shrink by a constant factor each time, so even a long chain takes a logarithmic number of
iterations, and fully contracted components drop out. See Boegeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import skew_join
from tillworks.sources.scratch import Materializer, materialize, temporary_steps


def connected_components(
    edges: DataFrame, *, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of edges ``(a, b)``, ignoring self-loops.

    A component's ID is its smallest node. The graph is contracted until at most ``edges_per_task``
    edges remain, which are then resolved in a single task.
    """
    with temporary_steps(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.select("a", "b").filter("a <> b"))
        leader_mappings: list[DataFrame] = []
        while edges.count() > edges_per_task:
            compressed_edges = checkpoint(
                _compress_paths_per_batch(edges, len(leader_mappings))
            )
            leader_mappings.append(
                checkpoint(_elect_leaders(compressed_edges, len(leader_mappings)))
            )
            edges = checkpoint(_contract_edges(compressed_edges, leader_mappings[-1]))
        components = _resolve_remaining_components(edges)
        return materialize(
            _expand_components(components, leader_mappings, checkpoint)
            if leader_mappings
            else components
        )


def _expand_components(
    components: DataFrame,
    leader_mappings: Sequence[DataFrame],
    checkpoint: Materializer,
) -> DataFrame:
    """Propagate component IDs from the contracted graph back to the original nodes."""
    components = checkpoint(components)
    for leaders in reversed(leader_mappings):
        joined = skew_join(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        components = checkpoint(
            joined.selectExpr("node", "nvl(component, leader) AS component")
        )
    canonical_ids = components.groupBy("component").agg(F.min("node").alias("name"))
    return skew_join(components, canonical_ids, "component").selectExpr(
        "node", "name AS component"
    )


def _node_priority(node_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_column)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_priority_endpoint = F.least(
        *(
            F.struct(
                _node_priority(endpoint, seed).alias("priority"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        )
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            min_priority_endpoint.alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min("candidate")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in "ab":
        endpoint_leaders = leaders.toDF(endpoint, f"{endpoint}_leader")
        relabelled = skew_join(relabelled, endpoint_leaders, endpoint, left_keys=edges)
    return (
        relabelled.filter("a_leader <> b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )


def _compress_paths_per_batch(edges: DataFrame, seed: int) -> DataFrame:
    """Link each node directly to the lowest-priority node reachable within its Arrow batch.

    This preserves components and never adds edges. It saves iterations because nodes connected
    within a batch are contracted in one step. Each task holds only one batch in memory at a time.
    """
    edges_with_priority = edges.withColumns(
        {f"{endpoint}_priority": _node_priority(endpoint, seed) for endpoint in "ab"}
    )
    return _link_to_roots(edges_with_priority, whole_partition=False).filter("a <> b")


def _resolve_remaining_components(edges: DataFrame) -> DataFrame:
    edges_with_priority = edges.coalesce(1).withColumns(
        {f"{endpoint}_priority": F.col(endpoint) for endpoint in "ab"}
    )
    return _link_to_roots(edges_with_priority, whole_partition=True).toDF(
        "node", "component"
    )


def _link_to_roots(edges: DataFrame, *, whole_partition: bool) -> DataFrame:
    """Return an edge from each node to its lowest-priority reachable node, which may be itself."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if whole_partition:
            buffered = list(batches)
            batches = [pa.concat_batches(buffered)] if buffered else []
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]])
            priorities = pa.concat_arrays([batch["a_priority"], batch["b_priority"]])
            priority_order = pc.sort_indices(priorities).to_numpy()
            encoded = endpoints.take(priority_order).dictionary_encode()
            codes = np.empty(len(endpoints), dtype=np.int64)
            codes[priority_order] = encoded.indices.to_numpy()
            a, b = np.split(codes, 2)

            root = np.arange(len(encoded.dictionary))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"a": encoded.dictionary, "b": encoded.dictionary.take(root)}
            )

    return edges.mapInArrow(find_roots, edges.select("a", "b").schema.toNullable())
