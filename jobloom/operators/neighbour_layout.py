"""A neighbour-preserving 2D embedding that scales to any number of points.

The points of each cluster (the ``island`` column) are sorted so that similar points are adjacent, then split into
tiles of bounded size. Each tile is embedded independently with t-SNE (van der Maaten and Hinton, 2008). A cluster's
tiles are placed side by side in serpentine order, and two clusters are separated by at least twice the width of the
larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, desc, floor, lit, pmod, sqrt

from jobloom.operators.feature_space import FeatureSpace
from jobloom.operators.joins import join_group_stats
from jobloom.operators.ranking import with_row_number, with_running_total
from jobloom.scratch import checkpoint_with_metrics

TILE_POINTS = 600
# A point's affinity to a neighbour halves each time the number of closer rows grows by this amount.
HALVING_ROWS = 6
_STEPS = 350
_EARLY_STEPS = 100
_EARLY_EXAGGERATION = 4
_MAX_HALVINGS = 40
_STRIP_POINTS = 128
_TILE_WIDTH = 2.1


def _compute_affinities(
    squared_distances: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    np.fill_diagonal(squared_distances, np.inf)
    order = np.argsort(squared_distances, axis=1)
    distances = np.take_along_axis(squared_distances, order, 1)
    row_counts = weights.astype(int)[order]
    is_farther = np.diff(distances, axis=1, prepend=-1) > 0
    ranks = np.maximum.accumulate(
        (row_counts.cumsum(axis=1) - row_counts) * is_farther, axis=1
    )
    decay_by_rank = 0.5 ** (np.arange(_MAX_HALVINGS * HALVING_ROWS + 1) / HALVING_ROWS)
    affinities = np.empty(order.shape)
    np.put_along_axis(affinities, order, decay_by_rank.take(ranks, mode="clip"), 1)
    np.fill_diagonal(affinities, 0)
    affinities /= affinities.sum(axis=1, keepdims=True)
    return ((affinities + affinities.T) / (2 * len(affinities))).astype(np.float32)


class _TsneGradient:
    """The exact t-SNE gradient over all pairs of points in a tile.

    Forces are symmetric, so only one triangle of the pairwise matrix is computed, in strips that fit the CPU cache.
    The buffers are reused across iterations.
    """

    def __init__(self, affinities: np.ndarray):
        self._strips = []
        buffer = np.empty(_STRIP_POINTS * len(affinities), np.float32)
        for start in range(0, len(affinities), _STRIP_POINTS):
            strip_affinities = affinities[start:, start : start + _STRIP_POINTS].copy()
            forces = buffer[: strip_affinities.size].reshape(strip_affinities.shape)
            self._strips.append(
                (
                    start,
                    strip_affinities.shape[1],
                    strip_affinities,
                    np.empty_like(strip_affinities),
                    forces,
                )
            )

    def gradient(self, coords: np.ndarray, exaggeration: float) -> np.ndarray:
        """Return the gradient of the t-SNE loss for each point in ``coords``."""
        ones = np.ones((len(coords), 1), np.float32)
        squared_norms = coords[:, :1] ** 2 + coords[:, 1:] ** 2
        # left @ right.T equals 1 + the squared distance of each pair.
        left = np.hstack([coords, ones, squared_norms])
        right = np.hstack([-2 * coords, squared_norms + 1, ones])
        normalizer = np.float32(0)
        sums = np.zeros_like(left)
        for start, width, _, kernel, _ in self._strips:
            np.matmul(left[start:], right[start : start + width].T, out=kernel)
            np.divide(1, kernel, out=kernel)
            np.fill_diagonal(kernel, 0)
            row_sums = kernel @ ones[:width, 0]
            normalizer += row_sums.sum() + row_sums[width:].sum()
        for start, width, strip_affinities, kernel, forces in self._strips:
            np.multiply(strip_affinities, exaggeration * normalizer, out=forces)
            forces -= kernel
            forces *= kernel
            sums[start : start + width] += (left[start:].T @ forces).T
            sums[start + width :] += forces[width:] @ left[start : start + width]
        return (sums[:, 2:3] * coords - sums[:, :2]) / normalizer


def compute_tsne_layout(
    squared_distances: np.ndarray, weights: np.ndarray, seed: int
) -> np.ndarray:
    """Return coordinates within the unit circle for distinct points, where ``weights`` holds their row counts."""
    if len(weights) == 1:
        return np.zeros((1, 2))
    tsne = _TsneGradient(_compute_affinities(squared_distances, weights))
    coords = (
        np.random.default_rng(seed)
        .normal(0, 1e-3, (len(weights), 2))
        .astype(np.float32)
    )
    velocity = np.zeros_like(coords)
    for step in range(_STEPS):
        exaggeration = _EARLY_EXAGGERATION if step < _EARLY_STEPS else 1
        velocity = 0.85 * velocity - len(weights) / exaggeration * tsne.gradient(
            coords, exaggeration
        )
        coords += velocity
    centred = coords.astype(float) - coords.mean(axis=0)
    return centred / np.linalg.norm(centred, axis=1).max()


def _allocate_cluster_tiles(points: DataFrame) -> DataFrame:
    """Return each cluster's ``points`` and ``tiles`` counts, tiles per row (``abreast``) and origin (``corner``).

    Clusters are placed in descending order of size, in rows that keep the overall layout roughly square.
    """
    clusters, metrics = checkpoint_with_metrics(
        points.groupBy("island")
        .agg(count("*").alias("points"))
        .withColumn("tiles", ceil(col("points") / TILE_POINTS))
        .withColumn("abreast", ceil(sqrt("tiles"))),
        height=F.max("abreast"),
        width=ceil(sqrt(F.sum("abreast") * F.max("abreast"))),
    )
    offset = col("running") - col("abreast")
    width = lit(metrics["width"])
    grid_coords = offset % width, floor(offset / width) * lit(metrics["height"])
    corner = array(*(3 * _TILE_WIDTH * coord for coord in grid_coords)).alias("corner")
    cumulative_widths = with_running_total(
        clusters, [], [desc("points"), "island"], col("abreast")
    )
    return cumulative_widths.select(*clusters.columns, corner)


def compute_neighbour_layout(
    points: DataFrame, space: FeatureSpace, order_by: Sequence[Column | str], seed: int
) -> DataFrame:
    """Return ``identity``, ``weight``, ``x`` and ``y`` for distinct points, each with a cluster ID in ``island``.

    ``order_by`` should sort similar points next to each other.
    """

    def embed_tile(tile: pa.Table) -> pa.Table:
        (batch,) = tile.sort_by("place").combine_chunks().to_batches()
        (block,), (first,) = space.blocks(batch, len(batch)), batch[:1].to_pylist()
        row, column = divmod(first["tile"], first["abreast"])
        centre = first["corner"] + _TILE_WIDTH * np.array(
            [first["abreast"] - 1 - column if row % 2 else column, row]
        )
        x, y = (
            centre
            + compute_tsne_layout(block.squared_distances(block), block.weights, seed)
        ).T
        return pa.table(
            {
                "identity": batch["identity"],
                "weight": batch["weight"],
                "x": x.copy(),
                "y": y.copy(),
            }
        )

    numbered = with_row_number(points, ["island"], [*order_by, "identity"], "place")
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        join_group_stats(
            numbered,
            _allocate_cluster_tiles(points),
            ["island"],
            group_size="points",
            spread_by=["identity"],
        )
        .withColumn("tile", floor((col("place") - 1) / col("points") * col("tiles")))
        .withColumn(
            "task",
            ((pmod("island", lit(num_partitions)) + col("tile")) % num_partitions).cast(
                "int"
            ),
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "island", "tile")
        .applyInArrow(embed_tile, "identity long, weight long, x double, y double")
    )
