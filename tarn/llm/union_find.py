"""Local and distributed union-find for connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tarn.operators.joins import broadcast_if_small
from tarn.scratch import checkpoint

FOREST_SCHEMA = "node long, root long"


def find_min_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``src`` and ``dst``."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents


def build_spanning_forest(
    sorted_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Reduce the edges to at most one per id, preserving connectivity. ``src`` and ``dst`` index ``sorted_ids``."""
    roots = sorted_ids[find_min_roots(len(sorted_ids), src, dst)]
    return pa.table(
        {"node": sorted_ids[roots != sorted_ids], "root": roots[roots != sorted_ids]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component. Roots get no row.

    Each task reduces its partition of the edges to stars. A node left with several parents, or with both a parent and
    children, is unresolved: its children are reattached to its parent, and its parents are merged in one task in the
    next pass. Edges are partitioned by child, so the root of a large component never becomes a hot key.
    """
    edges = checkpoint(edges.toDF("node", "root"))
    num_tasks = max(1, math.ceil(edges.count() / links_per_task))
    partitioned = edges.repartition(num_tasks)
    while True:
        stars = checkpoint(partitioned.mapInArrow(_reduce_to_stars, FOREST_SCHEMA))
        if num_tasks == 1:
            return stars
        endpoints = stars.union(stars.select("root", lit(None)))
        nodes = endpoints.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("parent"), count("*").alias("ends")
        )
        unresolved = broadcast_if_small(
            nodes.filter("parent IS NOT NULL AND ends > 1").drop("ends")
        )
        if unresolved.isEmpty():
            return stars
        reparented = stars.join(unresolved, "root", "left").select(
            "node", coalesce("parent", "root").alias("root")
        )
        partitioned = reparented.repartition(num_tasks, "node")


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        ids, endpoints = np.unique(
            np.concatenate([edges["node"], edges["root"]]), return_inverse=True
        )
        yield from build_spanning_forest(
            ids, endpoints[: len(edges)], endpoints[len(edges) :]
        ).to_batches()
