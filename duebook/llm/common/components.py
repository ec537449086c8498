"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.llm.common.batches import ship_library

EDGE_SCHEMA = "id bigint, root bigint"


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``num_nodes - 1``, given undirected edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Rewrite the edges as stars, connecting each non-root id directly to the smallest id in its component."""
    ids, endpoints = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    roots = ids[find_local_roots(len(ids), *np.split(endpoints, 2))]
    return pa.table({"id": ids[ids != roots], "root": roots[ids != roots]})


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its connected component.

    ``edges`` holds undirected ``(id, root)`` pairs; duplicates, self-loops and nulls are ignored.
    Each iteration first contracts the edges within every partition, then reconnects each node's edges to its
    smallest neighbour (Kiveris et al., 2014), so the iteration count is logarithmic in the longest path length.
    Each iteration is materialised, and components are never grouped by root.
    """
    ship_library(edges.sparkSession)
    oriented_edges = edges.select(
        F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")
    )
    edges = materialise(oriented_edges.filter("id != root"), "links")
    while True:
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        stars = materialise(
            edges.repartition(num_partitions).mapInArrow(
                _contract_partition, EDGE_SCHEMA
            ),
            "stars",
        )
        if num_partitions == 1 or _are_disjoint_stars(stars):
            return stars
        edges = materialise(
            _shortcut_edges(materialise(_small_star(stars), "links")), "links"
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield from to_star_edges(
            edges["id"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Check that no node has multiple parents or is both a child and a parent."""
    endpoints = stars.selectExpr(
        "stack(2, id, true, root, false) AS (node, leads_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("leads_down").alias("has_root"), F.count("*").alias("links")
    )
    return nodes.filter("has_root AND links > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialise(edges.groupBy("id").agg(F.min("root").alias("lowest")), "lowest")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges)
    rewired_edges = (
        join_lookup(edges, min_neighbours, ["id"])
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_neighbours.union(rewired_edges).toDF("id", "root")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour (pointer jumping)."""
    parents = _min_neighbours(edges).withColumnRenamed("id", "root")
    return (
        join_lookup(edges, parents, ["root"], "left")
        .selectExpr("id", "coalesce(lowest, root) AS root")
        .distinct()
    )
