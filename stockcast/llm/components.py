"""Distributed connected components, without loading the whole graph into any one task.

An edge links a ``node`` to a smaller ``parent``. Each iteration redirects edges to grandparents (pointer jumping),
groups them by node, and contracts each task's edges into stars. It converges when every component is a star.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from stockcast.llm.columns import Batches, map_batches
from stockcast.operators.skew import skew_aware_left_join
from stockcast.runtime import materialize_as_parquet

EDGE_SCHEMA = "node long, parent long"
# Number of edges a task buffers before contracting them.
EDGES_AT_ONCE = 1 << 19


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return a two-row edge array linking each non-root node in ``edges`` to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def contract_edges(edges: Iterable[np.ndarray]) -> Batches:
    """Contract a stream of edges into ``EDGE_SCHEMA`` batches with the same connectivity, in bounded memory."""
    empty_edges = np.empty((2, 0), np.int64)
    buffer, size = [empty_edges], 0
    for chunk in edges:
        buffer.append(chunk)
        size += chunk.shape[1]
        if size > EDGES_AT_ONCE:
            merged = to_star_edges(np.concatenate(buffer, axis=1))
            if merged.shape[1] > EDGES_AT_ONCE // 2:
                yield pa.record_batch({"node": merged[0], "parent": merged[1]})
                merged = empty_edges
            buffer, size = [merged], merged.shape[1]
    merged = to_star_edges(np.concatenate(buffer, axis=1))
    yield pa.record_batch({"node": merged[0], "parent": merged[1]})


def _iter_edges(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        parents = batch["parents"]
        nodes = np.repeat(batch["node"].to_numpy(), parents.value_lengths().to_numpy())
        yield np.stack([nodes, parents.flatten().to_numpy()])


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and ``children``. ``above`` is their smallest parent."""
    as_child = edges.select(
        "node", col("parent").alias("above"), lit(0).alias("children")
    )
    as_parent = edges.select("parent", lit(None), lit(1))
    node_stats = (
        as_child.union(as_parent)
        .groupBy("node")
        .agg(
            F.min("above").alias("above"),
            count("above").alias("parents"),
            F.sum("children").alias("children"),
        )
    )
    unconverged = node_stats.filter("parents > 1 OR (parents = 1 AND children > 0)")
    return unconverged.select(col("node").alias("parent"), "above", "children")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    ``edges`` should come from ``contract_edges``, which emits at most one edge per node in each output batch. That
    bounds a node's parent count; its children are unbounded and are never collected. Each iteration is
    materialized in the shared folder.
    """
    edges = materialize_as_parquet(edges)
    while not (
        unconverged := materialize_as_parquet(_find_unconverged_nodes(edges))
    ).isEmpty():
        with_grandparents = skew_aware_left_join(
            edges, unconverged, "parent", "children", col("node")
        )
        parents_by_node = with_grandparents.groupBy("node").agg(
            collect_set(coalesce("above", "parent")).alias("parents")
        )
        edges = materialize_as_parquet(
            map_batches(
                parents_by_node,
                lambda batches: contract_edges(_iter_edges(batches)),
                EDGE_SCHEMA,
            )
        )
    return edges
