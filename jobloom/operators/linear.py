"""Principal component analysis (PCA) and ordinary least squares, both computed from the covariance of all points.

In low dimensions the covariance matrix is materialized and decomposed. In high dimensions it is only multiplied by a
few vectors at a time, which ``Covariance`` usually does without rescanning the points.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    element_at,
    isnotnull,
    lit,
    size,
)

from jobloom.operators.covariance import NOISE_TOLERANCE, Covariance
from jobloom.operators.feature_space import FeatureSpace, compute_centroids
from jobloom.scratch import checkpoint

MAX_DENSE_DIMENSIONS = 1024
# In high dimensions, the eigensolver restarts from its best estimate once the basis has this many vectors.
MAX_DIRECTIONS = 64

_CONVERGENCE_TOLERANCE = 1e-10
_SOLVER_TOLERANCE = 1e-12


class LinearMap(NamedTuple):
    """A fitted model, ready for ``FeatureSpace.linear_map``."""

    matrix: np.ndarray
    offset: np.ndarray


def _orthonormalize_against(basis: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return orthonormal vectors that extend the orthonormal ``basis`` to span ``candidates``."""
    return np.linalg.qr(np.hstack([basis, candidates]))[0][:, basis.shape[1] :]


def principal_components(
    points: DataFrame, space: FeatureSpace, count: int
) -> LinearMap:
    """Fit the projection from a point to its centred scores on the first ``count`` principal components.

    Each component is signed so that its largest-magnitude loading is positive, with ties broken by the smallest
    feature name. Zero-variance components are all zeros.
    """
    num_dims = len(space)
    if num_dims <= MAX_DENSE_DIMENSIONS:
        basis = np.eye(num_dims)
    else:
        basis = np.linalg.qr(
            np.random.default_rng(0).normal(size=(num_dims, 4 * count))
        )[0]
    covariance = Covariance(points, space, dense=num_dims <= MAX_DENSE_DIMENSIONS)
    mean = covariance.mean
    variance = covariance.variance
    cov_basis = covariance.times(basis)
    while True:
        eigvals, eigvecs = np.linalg.eigh(basis.T @ cov_basis)
        eigvals = eigvals[::-1][: 4 * count]
        eigvecs = eigvecs[:, ::-1][:, : 4 * count]
        components = basis @ eigvecs
        residuals = cov_basis @ eigvecs - components * eigvals
        if (
            basis.shape[1] == num_dims
            or np.linalg.norm(residuals[:, :count])
            <= _CONVERGENCE_TOLERANCE * variance.sum()
        ):
            break
        if basis.shape[1] >= MAX_DIRECTIONS:
            basis, cov_basis = components, cov_basis @ eigvecs
        new_vectors = _orthonormalize_against(basis, residuals)
        basis = np.hstack([basis, new_vectors])
        cov_basis = np.hstack([cov_basis, covariance.times(new_vectors)])

    names = space.names
    matrix = np.zeros((num_dims, count))
    for i, (eigval, component) in enumerate(zip(eigvals[:count], components.T)):
        if eigval > NOISE_TOLERANCE * variance.sum():
            max_indices = np.flatnonzero(
                np.isclose(
                    np.abs(component), np.abs(component).max(), rtol=1e-9, atol=0
                )
            )
            matrix[:, i] = component * np.sign(
                component[min(max_indices, key=names.__getitem__)]
            )
    return LinearMap(matrix, -mean @ matrix)


class LeastSquares:
    """Unregularized linear regression with an intercept. The target is the last numeric dimension of the points.

    Indicator features that sum to a constant make the problem singular, so the solution may not be unique.
    """

    def __init__(self, points: DataFrame, space: FeatureSpace):
        dims = len(space)
        is_dense = len(space) <= MAX_DENSE_DIMENSIONS
        self._covariance = Covariance(points, space, dense=is_dense)
        self._matrix = self._covariance.times(np.eye(dims)) if is_dense else None
        self._with_target, variance = (
            self._covariance.times(np.eye(1, dims, dims - 1)[0]),
            self._covariance.variance,
        )
        # Scale each feature to unit variance so that rare categories are not lost to floating-point error.
        self._unit = np.divide(
            1, np.sqrt(variance), out=np.zeros(dims), where=variance > 0
        )
        self._unit[-1] = 0

    def _solve(
        self, wanted: np.ndarray, inv_std: np.ndarray, scale: float | None = None
    ) -> np.ndarray:
        """Solve the normal equations for the right-hand side ``wanted``, excluding dimensions where ``inv_std`` is 0.

        High-dimensional problems use conjugate gradients until the residual is negligible relative to ``scale``.
        """
        residual = wanted * inv_std
        if self._matrix is not None:
            return (
                inv_std
                * np.linalg.lstsq(
                    self._matrix * np.outer(inv_std, inv_std),
                    residual,
                    rcond=NOISE_TOLERANCE,
                )[0]
            )
        solution = np.zeros(len(inv_std))
        direction = residual
        tolerance = _SOLVER_TOLERANCE * (scale or np.linalg.norm(residual))
        while (squared_norm := residual @ residual) > tolerance**2:
            cov_direction = inv_std * self._covariance.times(inv_std * direction)
            if direction @ cov_direction <= NOISE_TOLERANCE * (direction @ direction):
                break
            step_size = squared_norm / (direction @ cov_direction)
            solution = solution + step_size * direction
            residual = residual - step_size * cov_direction
            direction = residual + (residual @ residual) / squared_norm * direction
        return inv_std * solution

    def _idle_part(self, coefficients: np.ndarray) -> np.ndarray | None:
        """Return a null-space direction that can reduce the norm of ``coefficients``, or None if there is none."""
        std = np.sqrt(self._covariance.variance)
        delta = coefficients * self._unit**2
        tolerance = _CONVERGENCE_TOLERANCE * np.linalg.norm(delta * std)
        # The remainder may be tiny relative to what was subtracted, so a second pass removes the cancellation error.
        for _ in range(2):
            delta -= self._solve(
                self._covariance.times(delta), self._unit, np.linalg.norm(delta * std)
            )
        norm = np.linalg.norm(delta * std)
        return (
            delta
            if norm > tolerance
            and delta @ self._covariance.times(delta) <= NOISE_TOLERANCE * norm**2
            else None
        )

    def fit(self, *, smallest: bool = True) -> LinearMap:
        """Regress the target on all features. If ``smallest`` is set, return the minimum L2-norm solution."""
        coefficients = self._solve(self._with_target, self._unit)
        mean = self._covariance.mean
        if smallest and self._matrix is not None:
            active = np.flatnonzero(self._unit)
            inv_std = self._unit[active, None]
            eigvals, eigvecs = np.linalg.eigh(
                self._matrix[np.ix_(active, active)] * inv_std * inv_std.T
            )
            null_basis = np.linalg.qr(
                eigvecs[:, eigvals <= NOISE_TOLERANCE * eigvals.max(initial=0)]
                * inv_std
            )[0]
            coefficients[active] -= null_basis @ (null_basis.T @ coefficients[active])
        elif smallest:
            null_basis = np.empty((len(coefficients), 0))
            while (delta := self._idle_part(coefficients)) is not None:
                null_basis = np.hstack(
                    [null_basis, _orthonormalize_against(null_basis, delta[:, None])]
                )
                coefficients -= null_basis @ (null_basis.T @ coefficients)
        return LinearMap(
            coefficients[:-1, None], np.array([mean[-1] - mean @ coefficients])
        )

    def explained_variance(self, feature_mask: Sequence[bool]) -> float:
        """Return the target variance explained by a least-squares fit on the features in ``feature_mask``."""
        return float(
            self._solve(self._with_target, self._unit * np.append(feature_mask, False))
            @ self._with_target
        )


def fit_group_effects(
    points: DataFrame, space: FeatureSpace, key: str, penalty: float
) -> DataFrame:
    """Fit the target with an extra intercept per non-null ``key``, L2-regularized by ``penalty``.

    Returns each key with the total ``weight`` of its points, their ``mean`` target and its ``effect``. Groups are
    never encoded as features, so their cardinality is unbounded: given the other terms, an effect is its group's
    shrunken mean residual. Substituting that into the loss gives an ordinary least-squares problem in which each group
    contributes its centroid with a negative weight.
    """
    weight = col("weight")
    shrinkage = weight / (weight + penalty)
    centroids = checkpoint(
        compute_centroids(points.filter(isnotnull(key)), key, len(space.numbers))
    )
    samples = points.withColumn("shares", array_repeat(lit(1.0), size("labels")))
    model = LeastSquares(
        samples.unionByName(centroids.withColumn("weight", -weight * shrinkage)), space
    ).fit(smallest=False)
    residual_coefs = np.append(-model.matrix[:, 0], 1)

    @arrow_udf("double")
    def compute_residual(
        labels: pa.Array, shares: pa.Array, numbers: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"labels": labels, "shares": shares, "numbers": numbers}
        )
        row_indices, feature_indices, values, matrix = space.unpack(batch)
        categorical_term = np.bincount(
            row_indices, values * residual_coefs[feature_indices], len(batch)
        )
        return pa.array(
            categorical_term
            + matrix @ residual_coefs[len(space.indicators) :]
            - model.offset[0]
        )

    effect = (compute_residual("labels", "shares", "numbers") * shrinkage).alias(
        "effect"
    )
    return centroids.select(
        key, weight, element_at("numbers", -1).alias("mean"), effect
    )
