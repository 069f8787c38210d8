"""Connected components for graphs of arbitrary diameter and degree."""

import itertools
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.operators.joins import salted_join
from exposurelink.sources.workspace import materialize

# Pickle ``merge_roots`` by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of edges for each task's in-memory union-find.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the id of its connected ``component``.

    Each iteration contracts connected nodes into groups and continues with the edges between groups.
    Group priorities are randomized on each iteration, so a path shrinks by a constant factor each time.
    """
    edges = materialize(edges.select("a", "b"))
    edge_count = edges.count()
    labels = None
    for iteration in itertools.count():
        groups = materialize(_merge_step(edges, edge_count, iteration))
        labels = (
            groups
            if labels is None
            else materialize(_relabel(labels, "component", "node", groups))
        )
        if edge_count <= EDGES_PER_TASK:
            return labels
        edges = materialize(
            _relabel(
                _relabel(edges, "a", "b", groups), "b", "a", groups, sample_from=edges
            )
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        edge_count = edges.count()


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``(a, b)`` into a task's union-find ``roots``, returning each node's smallest connected node."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_step(edges: DataFrame, size: int, seed: int) -> DataFrame:
    """Run union-find on evenly sized edge partitions, then assign each node its group with the lowest ``priority``."""
    hash_multiplier = np.random.default_rng(seed).integers(
        1 << 64, dtype=np.uint64
    ) | np.uint64(1)

    def find_local_components(batches):
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        endpoints = np.concatenate(edge_arrays, axis=1)
        priority, first_indices, inverse_indices = np.unique(
            (endpoints.view(np.uint64) * hash_multiplier).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        nodes, (a, b) = endpoints.ravel()[first_indices], inverse_indices.reshape(
            endpoints.shape
        )
        roots = merge_roots(np.arange(len(nodes)), a, b)
        yield pa.record_batch(
            {"node": nodes, "group": nodes[roots], "priority": priority[roots]}
        )

    partitioned = edges.repartition(max(1, math.ceil(size / EDGES_PER_TASK)), "a", "b")
    local_components = partitioned.mapInArrow(
        find_local_components, "node bigint, group bigint, priority bigint"
    )
    return local_components.groupBy("node").agg(
        F.min_by("group", "priority").alias("component")
    )


def _relabel(
    rows: DataFrame,
    node_column: str,
    salt_column: str,
    groups: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``node_column`` with its group id, leaving ungrouped nodes unchanged."""
    joined = salted_join(
        rows,
        groups.toDF(node_column, "_group"),
        node_column,
        [salt_column],
        "left",
        sample_from,
    )
    return joined.withColumn(node_column, F.coalesce("_group", node_column)).select(
        *rows.columns
    )
