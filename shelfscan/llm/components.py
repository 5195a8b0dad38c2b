"""Node degrees and connected components for similarity joins, without materializing the matching pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.batches import Columns, map_batches
from shelfscan.operators.lookup import Lookup
from shelfscan.sources.scratch import materialize

EDGE_SUMMARY_SCHEMA = "node long, root long, n_links long"
EDGES_PER_TASK = 500_000


class EdgeAggregator:
    """Aggregates edges over a bounded node set into one row per node. Each node represents ``weight`` duplicates."""

    def __init__(self, nodes: np.ndarray, weights: np.ndarray):
        self.nodes, self.weights = nodes, weights
        self.roots = np.arange(len(nodes))
        self.n_links = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between the nodes at the given indices. Each edge must be added exactly once."""
        np.add.at(self.n_links, left, self.weights[right])
        np.add.at(self.n_links, right, self.weights[left])
        _union_edges(self.roots, left, right)

    def rows(self) -> np.ndarray:
        """Return the ``EDGE_SUMMARY_SCHEMA`` columns: each non-isolated node, its local root and weighted degree."""
        return np.stack([self.nodes, self.nodes[self.roots], self.n_links])[
            :, self.n_links > 0
        ]


def assign_components(
    members: DataFrame, key: str, representatives: DataFrame, edge_summaries: DataFrame
) -> DataFrame:
    """Replace the ``fingerprint`` column of ``members`` with ``n_links`` and ``component_id``.

    Members with the same fingerprint are exact duplicates and match each other. ``representatives`` has one row per
    fingerprint, with the smallest member as ``node`` and the member count as ``weight``. Null fingerprints never match.
    """
    edge_summaries = materialize(edge_summaries)
    degrees = edge_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = representatives.join(degrees, "node", "left").join(
        connected_components(edge_summaries), "node", "left"
    )
    labels = nodes.select(
        "fingerprint",
        "weight",
        (F.zeroifnull("n_links") + F.col("weight") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
    )
    labelled = Lookup(labels, ["fingerprint"], "weight").join_to(
        members.filter("fingerprint IS NOT NULL"), [key]
    )
    isolated = members.filter("fingerprint IS NULL").withColumns(
        {"n_links": F.lit(0), "component_id": F.col(key)}
    )
    return labelled.drop("weight").unionByName(isolated).drop("fingerprint")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be materialized (``node``, ``root``) pairs. Each iteration contracts a bounded partition of the
    edges per task, then uses joins to hook trees together and halve their height. Nothing is grouped by component,
    so skewed component sizes are safe.
    """
    edges = edges.select("node", "root")
    while True:
        partitioned = edges.repartition(edges.count() // edges_per_task + 1)
        forest = materialize(
            map_batches(partitioned, _contract_edges, "node long, root long")
        )
        if _has_converged(forest):
            return forest.groupBy("node").agg(F.min("root").alias("root"))
        edges = materialize(_hook_and_shortcut(forest))


def _union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find array ``roots`` in place, mapping each index to its component's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]:
        nodes, indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
        roots = np.arange(len(nodes))
        _union_edges(roots, *indices.reshape(2, -1))
        is_non_root = nodes[roots] != nodes
        yield nodes[is_non_root], nodes[roots[is_non_root]]


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has a parent."""
    pointers = forest.union(forest.select("root", "root"))
    return (
        pointers.groupBy("node")
        .agg((F.min("root") != F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _hook_and_shortcut(forest: DataFrame) -> DataFrame:
    """Replace each edge with one between its endpoints' parents, and point its node to the smaller parent."""
    min_parents = forest.groupBy("node").agg(F.min("root").alias("own"))
    parent_lookup = Lookup(min_parents.toDF("root", "above"), ["root"])
    with_parents = parent_lookup.join_to(forest, ["node"], "left").join(
        min_parents, "node"
    )
    parents = F.col("own"), F.coalesce("above", "root")
    edges = with_parents.select(
        F.explode(F.array("node", F.greatest(*parents))).alias("node"),
        F.least(*parents).alias("root"),
    )
    return edges.filter("node != root").distinct()
