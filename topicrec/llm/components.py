"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicrec.llm.joins import materialize_lookup_table
from topicrec.operators.joins import skew_join
from topicrec.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the (left, right) edges with its ``component``.

    A component is identified by its root (smallest node), and roots get no row of their own. Each
    edge is directed from its larger to its smaller endpoint. Each iteration contracts the edges of
    every partition into stars and then applies pointer jumping, which at least halves path lengths.
    Edges are partitioned by their larger endpoint to avoid skew on the root of a large component.
    """
    node, parent = F.col("node"), F.col("parent")
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("parent")
    pointers = materialize(edges.select(*endpoints).where(node != parent), "links")
    n_partitions = pointers.count() // links_per_task + 1
    while True:
        merged = pointers.repartition(n_partitions, "node").mapInArrow(
            _find_local_components, pointers.schema
        )
        stars = materialize(merged, "stars")
        unconverged = materialize_lookup_table(
            _find_unconverged_nodes(stars), "unsettled"
        )
        if unconverged.isEmpty():
            return stars.select(node, parent.alias("component")).distinct()
        pointers = skew_join(
            stars, unconverged.toDF("parent", "next"), "parent", "left"
        ).select(node, F.coalesce("next", parent).alias("parent"))


def _find_unconverged_nodes(pointers: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with multiple parents, or a parent and a child."""
    parents = pointers.select(F.col("parent").alias("node"))
    by_node = pointers.unionByName(parents, allowMissingColumns=True).groupBy("node")
    min_parent = F.min("parent")
    has_child = F.bool_or(F.col("parent").isNull())
    is_unconverged = min_parent.isNotNull() & (
        has_child | (min_parent < F.max("parent"))
    )
    summary = by_node.agg(min_parent.alias("parent"), is_unconverged.alias("unsettled"))
    return summary.where("unsettled").drop("unsettled")


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node in its partition-local component."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    nodes, node_indices = np.unique(np.concatenate(table.columns), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[children], "parent": nodes[roots[children]]})
