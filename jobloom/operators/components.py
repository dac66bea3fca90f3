"""Connected components of a graph with 64-bit integer node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from jobloom.operators.bounded import rows_per_task
from jobloom.operators.joins import join_group_stats, look_up
from jobloom.scratch import checkpoint, checkpoint_with_count


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each pair of indices in ``src`` and ``dst`` and return the updated ``roots`` (each set's smallest member)."""
    while True:
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        if not unmerged.any():
            return roots
        src = src[unmerged]
        dst = dst[unmerged]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_batches = [
        np.column_stack([batch["one"], batch["other"]]) for batch in batches
    ]
    if edge_batches:
        nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
        roots = merge_roots(np.arange(len(nodes)), *edges.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each ``node`` and its component ``label``, given edges between ``one`` and ``other``. Self-loops are ignored.

    The label is an arbitrary node of the component. Each node is contracted into whichever of itself and its neighbours
    comes first in a random order, which shrinks both chains and hubs by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). This repeats until the remaining edges fit in one task.
    To avoid skew on high-degree nodes, edges are pre-aggregated before shuffles and salted in joins.
    """
    canonical_edges = edges.filter("one != other").select(
        least("one", "other"), greatest("one", "other")
    )
    edges, edge_count = checkpoint_with_count(
        canonical_edges.toDF("one", "other").distinct()
    )
    if edge_count <= rows_per_task(edges.sparkSession):
        return checkpoint(
            edges.coalesce(1).mapInArrow(
                _label_local_components, "node long, label long"
            )
        )

    sort_keys = (
        struct(
            xxhash64(endpoint, lit(depth)).alias("turn"), col(endpoint).alias("node")
        )
        for endpoint in edges.columns
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("node"), least(*sort_keys).alias("first")
    )
    representatives = checkpoint(
        candidates.groupBy("node").agg(
            F.min("first")["node"].alias("head"), count("*").alias("degree")
        )
    )
    for endpoint, other_endpoint in (("one", "other"), ("other", "one")):
        endpoint_mapping = representatives.withColumnRenamed("node", endpoint)
        edges = join_group_stats(
            edges,
            endpoint_mapping,
            [endpoint],
            group_size="degree",
            spread_by=[other_endpoint],
        )
        edges = edges.select(col("head").alias(endpoint), other_endpoint)
    labelled = look_up(
        representatives,
        connected_components(edges, depth + 1).toDF("head", "label"),
        "head",
        "left",
    )
    return checkpoint(labelled.select("node", coalesce("label", "head").alias("label")))
