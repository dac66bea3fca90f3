"""Multi-start k-means in which all starts share the same passes over the data.

Fitting sequentially would scan the table once per start and iteration. Instead, a few passes sample candidate
centres from all points, weighted by distance to the existing candidates (Bahmani et al., "Scalable
k-means++", 2012). Each start is initialized from these candidates, then all starts iterate together on all points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    desc,
    get,
    greatest,
    lit,
    log,
    rint,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

from jobloom.operators.feature_space import DenseBlock, FeatureSpace

SEEDING_ROUNDS = 3
SAMPLES_PER_CLUSTER = 64
# A start has converged when another iteration would reassign at most REASSIGNMENT_TOLERANCE of the rows and
# reduce the total squared distance by at most COST_TOLERANCE. Both are fractions.
REASSIGNMENT_TOLERANCE = 0.002
COST_TOLERANCE = 1e-4

# Round distances to this many decimal places before comparing them, so that ties break deterministically.
_DECIMALS = 9


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model. Points are assigned to the nearest of ``anchors``; ``means`` holds the cluster means."""

    space: FeatureSpace
    anchors: np.ndarray
    means: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster``, ``squared_distance`` (to its mean) and ``to_means`` (squared distances to all means)."""
        k = len(self.anchors)
        centres = np.vstack([self.anchors, self.means])
        # A point's squared distance to a centre, minus its own squared norm, is linear in the point.
        scores = self.space.linear_map(-2 * centres.T, (centres**2).sum(axis=1))
        anchor_scores = transform(
            F.slice("_scores", 1, k), lambda score: rint(score * 10**_DECIMALS)
        )
        distances_to_means = transform(
            F.slice("_scores", k + 1, k),
            lambda score: greatest(col("_length") + score, lit(0.0)),
        )
        cluster = (array_position(anchor_scores, array_min(anchor_scores)) - 1).cast(
            "int"
        )
        return (
            points.withColumns({"_scores": scores, "_length": _squared_norm()})
            .withColumns({"cluster": cluster, "to_means": distances_to_means})
            .withColumn("squared_distance", get("to_means", "cluster"))
            .drop("_scores", "_length")
        )


def _squared_norm() -> Column:
    return aggregate(
        "numbers", size("labels").cast("double"), lambda acc, x: acc + x * x
    )


def _nearest(
    values: np.ndarray, centres: np.ndarray, squared_norms: np.ndarray
) -> np.ndarray:
    """Return nearest-centre indices with shape (n, starts), given points (n, d) and centres (starts, k, d)."""
    starts, k, _ = centres.shape
    scores = squared_norms.ravel() - 2 * values @ centres.reshape(starts * k, -1).T
    return np.rint(scores * 10**_DECIMALS).reshape(-1, starts, k).argmin(axis=2)


def _membership_weights(
    assignments: np.ndarray, count: int, weights: np.ndarray
) -> np.ndarray:
    """Return the weight each point contributes to each cluster, with shape (starts, k, n)."""
    return (assignments.T[:, None, :] == np.arange(count)[:, None]) * weights


def _candidates(
    points: DataFrame, space: FeatureSpace, sample_size: int, seed: int
) -> DenseBlock | None:
    """Sample distinct candidate centres, each weighted by the number of rows nearest to it.

    The first round samples by weight. Later rounds sample by weight times squared distance to the nearest
    candidate, so outliers that contribute significantly to the cost are found even when rare.
    """
    samples, candidates, min_distance = [], None, lit(1.0)
    for round_number in range(SEEDING_ROUNDS):
        point_hash = xxhash64("identity", lit(seed), lit(round_number))
        exponential_draw = -log(
            (shiftrightunsigned(point_hash, 12) + 0.5) / float(1 << 52)
        )
        priority_df = points.withColumn(
            "priority", col("weight") * min_distance / exponential_draw
        )
        sample = (
            priority_df.orderBy(desc("priority"), "identity")
            .limit(sample_size)
            .toArrow()
        )
        samples.append(
            sample.filter(sample["priority"].to_numpy() > 0).select(
                ["labels", "numbers", "weight"]
            )
        )
        if len(samples[-1]):
            (candidates,) = space.blocks(
                pa.concat_tables(samples).combine_chunks().to_batches()[0],
                SEEDING_ROUNDS * sample_size,
            )
            min_distance = space.per_point(
                lambda block, centres=candidates: block.squared_distances(centres).min(
                    axis=1
                )
            )
        if len(samples[-1]) < sample_size:
            return candidates

    def accumulate_weights(totals: np.ndarray, block: DenseBlock) -> None:
        totals += np.bincount(
            block.squared_distances(candidates).argmin(axis=1),
            block.weights,
            len(totals),
        )

    return candidates._replace(
        weights=space.sum_over(points, candidates.weights.shape, accumulate_weights)
    )


def _init_centres(
    candidates: DenseBlock, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with greedy k-means++: sample a few points by squared distance and keep the lowest-cost one."""
    values = candidates.values
    weights = candidates.weights
    squared_norms = (values**2).sum(axis=1)
    selected = []
    distances = np.full(len(values), np.inf)
    for _ in range(count):
        scores = weights * np.maximum(distances, 1e-12) if selected else weights.copy()
        scores[selected] = 0
        trials = rng.choice(
            len(values),
            size=2 + int(np.log(count)) if selected else 1,
            p=scores / scores.sum(),
        )
        trial_distances = np.minimum(
            distances,
            squared_norms[trials, None] + squared_norms - 2 * values[trials] @ values.T,
        )
        best = np.rint(
            trial_distances @ weights / weights.sum() * 10**_DECIMALS
        ).argmin()
        selected.append(trials[best])
        distances = trial_distances[best]
    return values[selected]


def _refine_centres(candidates: DenseBlock, centres: np.ndarray) -> np.ndarray:
    seen = set()
    while (
        assignments := _nearest(
            candidates.values, centres[None], (centres**2).sum(axis=1)
        )
    ).tobytes() not in seen:
        seen.add(assignments.tobytes())
        (membership,) = _membership_weights(
            assignments, len(centres), candidates.weights
        )
        centres = _compute_cluster_means(
            membership @ candidates.values, membership.sum(axis=1), centres
        )
    return centres


def _compute_cluster_means(
    sums: np.ndarray, sizes: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """Return the cluster means, using the ``fallback`` centre for empty clusters."""
    return np.divide(
        sums, sizes[..., None], out=fallback.copy(), where=sizes[..., None] > 0
    )


def _step(
    points: DataFrame,
    space: FeatureSpace,
    centres: np.ndarray,
    prev_centres: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Run one iteration of Lloyd's algorithm for every start.

    Return the new means, cluster sizes, mean squared distance, and number of rows reassigned since ``prev_centres``.
    """
    starts, k, n_dims = centres.shape
    all_centres = np.concatenate([centres, prev_centres])
    squared_norms = (all_centres**2).sum(axis=2)

    def accumulate_stats(totals: np.ndarray, block: DenseBlock) -> None:
        assignments, prev_assignments = np.hsplit(
            _nearest(block.values, all_centres[:, :, block.dimensions], squared_norms),
            2,
        )
        membership = _membership_weights(assignments, k, block.weights)
        totals[:, :, block.dimensions] += (
            membership.reshape(starts * k, -1) @ block.values
        ).reshape(starts, k, -1)
        totals[:, :, n_dims] += membership.sum(axis=2)
        totals[:, 0, n_dims + 1] += block.weights @ (assignments != prev_assignments)
        totals[0, 0, n_dims + 2] += block.weights @ (block.values**2).sum(axis=1)

    totals = space.sum_over(points, (starts, k, n_dims + 3), accumulate_stats)
    sizes = totals[:, :, n_dims]
    means = _compute_cluster_means(totals[:, :, :n_dims], sizes, centres)
    costs = (
        totals[0, 0, n_dims + 2] - (sizes * (means**2).sum(axis=2)).sum(axis=1)
    ) / sizes[0].sum()
    return means, sizes, np.maximum(costs, 0).round(_DECIMALS), totals[:, 0, n_dims + 1]


def _converged(
    points: DataFrame, space: FeatureSpace, anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Iterate each start to convergence on all points and return the anchors, means, sizes and costs."""
    anchors, active = anchors.copy(), np.arange(len(anchors))
    means, sizes, costs, _ = _step(points, space, anchors, anchors)
    while len(active):
        next_means, next_sizes, next_costs, reassigned = _step(
            points, space, means[active], anchors[active]
        )
        gains = costs[active] - next_costs
        improving = (reassigned > REASSIGNMENT_TOLERANCE * sizes[0].sum()) & (
            gains > 0
        ) | (gains > COST_TOLERANCE * next_costs)
        active = active[improving]
        anchors[active] = means[active]
        means[active], sizes[active], costs[active] = (
            next_means[improving],
            next_sizes[improving],
            next_costs[improving],
        )
    return anchors, means, sizes, costs


def k_means(
    points: DataFrame, space: FeatureSpace, clusters: int, starts: int, seed: int
) -> Clustering:
    """Fit k-means from ``starts`` initializations and return the best clustering by total squared distance.

    ``points`` has one row per distinct point, with ``labels``, ``numbers``, a ``weight`` (row count) and an
    ``identity`` that seeds the sampling. With fewer points than ``clusters``, each point forms its own cluster.
    """
    cached_df = points.select("identity", "labels", "numbers", "weight").persist()
    packed_df = space.packed(cached_df).persist()
    try:
        candidates = _candidates(cached_df, space, SAMPLES_PER_CLUSTER * clusters, seed)
        if candidates is None:
            return Clustering(
                space, np.zeros((1, len(space))), np.zeros((1, len(space)))
            )
        k = min(clusters, len(candidates.values))
        rng = np.random.default_rng(seed)
        initial_centres = np.zeros((starts, k, len(space)))
        initial_centres[:, :, candidates.dimensions] = [
            _refine_centres(candidates, _init_centres(candidates, k, rng))
            for _ in range(starts)
        ]
        anchors, means, sizes, costs = _converged(packed_df, space, initial_centres)
    finally:
        packed_df.unpersist()
        cached_df.unpersist()

    best = max(
        range(starts), key=lambda start: (np.count_nonzero(sizes[start]), -costs[start])
    )
    return Clustering(space, anchors[best], means[best])
