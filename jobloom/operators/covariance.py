"""Covariance of weighted points, exposed as a linear operator.

A single pass sums the pairwise coordinate products (the Gram matrix). In a high-dimensional space, such as a one-hot
encoded location column with thousands of values, the matrix is sparse, so only non-zero entries are stored. They are
counted before being collected to the driver. If they exceed the limit, each multiplication scans the points instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.bounded import get_max_model_categories
from jobloom.operators.feature_space import DenseBlock, FeatureSpace, sum_over_points
from jobloom.scratch import checkpoint_with_metrics, checkpoint_with_count
from jobloom.session import run_concurrently

# Maximum number of sums collected to the driver per category allowed in a model.
SUMS_PER_CATEGORY = 32
# Points with more labels than this are cheaper to store as-is than to expand into label pairs.
MAX_PAIRED_LABELS = 256

_PAIRS_PER_BATCH = 1 << 20
# A variance at or below this fraction of the mean square is treated as floating-point noise.
NOISE_TOLERANCE = 1e-11

_LinearOperator = Callable[[np.ndarray], np.ndarray]


class _SparsePoints(NamedTuple):
    """Points in sparse coordinate (COO) format, sorted by row, with a trailing constant dimension of 1."""

    owners: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, space: FeatureSpace, batch: pa.RecordBatch) -> _SparsePoints:
        label_rows, label_dims, label_values, numeric_values = space.unpack(batch)
        dense = np.c_[numeric_values, np.ones(len(batch))]
        rows, columns = np.nonzero(dense)
        coo = (
            np.r_[label_rows, rows],
            np.r_[label_dims, len(space.indicators) + columns],
            np.r_[label_values, dense[rows, columns]],
        )
        order = np.argsort(coo[0], kind="stable")
        return cls(
            *(array[order] for array in coo), batch["weight"].to_numpy().astype(float)
        )

    def pair_sums(self, size: int) -> Iterator[pa.RecordBatch]:
        """Yield weighted product sums per upper-triangle ``cell``, batching points by their non-zero count."""
        nnz_per_row = np.bincount(self.owners)
        for nnz in np.unique(nnz_per_row):
            entries = np.flatnonzero(nnz_per_row[self.owners] == nnz).reshape(-1, nnz)
            for chunk in np.array_split(
                entries, entries.size * nnz // _PAIRS_PER_BATCH + 1
            ):
                left, right = (
                    chunk[:, indices].ravel() for indices in np.triu_indices(nnz)
                )
                pair_dims = self.dimensions[left], self.dimensions[right]
                cells, inverse = np.unique(
                    np.minimum(*pair_dims) * size + np.maximum(*pair_dims),
                    return_inverse=True,
                )
                products = (
                    self.weights[self.owners[left]]
                    * self.values[left]
                    * self.values[right]
                )
                yield pa.record_batch(
                    {
                        "cell": cells,
                        "amount": np.bincount(inverse, products).astype(float),
                    }
                )

    def squares(self, size: int) -> np.ndarray:
        return np.bincount(
            self.dimensions, self.weights[self.owners] * self.values**2, size
        )

    def times(self, directions: np.ndarray) -> np.ndarray:
        def matvec(direction: np.ndarray) -> np.ndarray:
            projections = self.weights * np.bincount(
                self.owners, self.values * direction[self.dimensions]
            )
            return np.bincount(
                self.dimensions, self.values * projections[self.owners], len(direction)
            )

        return np.column_stack(list(map(matvec, directions.T)))


def _dense_sums(
    points: DataFrame, space: FeatureSpace
) -> tuple[np.ndarray, _LinearOperator]:
    def accumulate(acc: np.ndarray, block: DenseBlock) -> None:
        dims = np.append(block.dimensions, len(space))
        values = np.c_[block.values, np.ones(len(block.weights))]
        acc[np.ix_(dims, dims)] += (values.T * block.weights) @ values

    gram_matrix = space.sum_over(points, (len(space) + 1,) * 2, accumulate)
    return gram_matrix.diagonal(), gram_matrix.dot


def _multi_pass_sums(
    points: DataFrame, space: FeatureSpace
) -> tuple[np.ndarray, _LinearOperator]:
    def run_pass(
        shape: tuple[int, ...], batch_fn: Callable[[_SparsePoints], np.ndarray]
    ) -> np.ndarray:
        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            acc += batch_fn(_SparsePoints.of(space, batch))

        return sum_over_points(points, shape, accumulate)

    size = len(space) + 1
    sum_squares = run_pass((size,), partial(_SparsePoints.squares, size=size))
    return sum_squares, lambda directions: run_pass(
        directions.shape, partial(_SparsePoints.times, directions=directions)
    )


def _sparse_sums(
    points: DataFrame, space: FeatureSpace
) -> tuple[np.ndarray, _LinearOperator]:
    size = len(space) + 1
    is_paired = F.size("labels") <= MAX_PAIRED_LABELS

    def compute_pair_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _SparsePoints.of(space, batch).pair_sums(size)

    pair_sums_df = (
        points.filter(is_paired)
        .mapInArrow(compute_pair_sums, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    (cells_df, cell_count), (unpaired_df, metrics) = run_concurrently(
        points.sparkSession,
        lambda: checkpoint_with_count(pair_sums_df),
        lambda: checkpoint_with_metrics(
            points.filter(~is_paired), labels=F.sum(F.size("labels"))
        ),
    )
    if cell_count + (
        metrics["labels"] or 0
    ) > SUMS_PER_CATEGORY * get_max_model_categories(points.sparkSession):
        return _multi_pass_sums(points, space)

    unpaired_blocks = [
        _SparsePoints.of(space, batch)
        for batch in unpaired_df.toArrow().combine_chunks().to_batches()
    ]
    cells, sums = (
        column.to_numpy() for column in cells_df.toArrow().sort_by("cell").columns
    )
    rows, columns = np.divmod(cells, size)
    diagonal = np.bincount(rows, sums * (rows == columns), size)

    def matvec(direction: np.ndarray) -> np.ndarray:
        upper = sums * direction[columns]
        lower = sums * direction[rows]
        return (
            np.bincount(rows, upper, size)
            + np.bincount(columns, lower, size)
            - diagonal * direction
        )

    def matmat(directions: np.ndarray) -> np.ndarray:
        return np.column_stack(list(map(matvec, directions.T))) + sum(
            block.times(directions) for block in unpaired_blocks
        )

    return diagonal + sum(block.squares(size) for block in unpaired_blocks), matmat


class Covariance:
    """The weighted ``mean`` and ``variance`` of each dimension, and the covariance matrix as a linear operator."""

    def __init__(self, points: DataFrame, space: FeatureSpace, *, dense: bool):
        sum_squares, self._sums_times = (_dense_sums if dense else _sparse_sums)(
            points, space
        )
        self._weight = max(sum_squares[-1], 1)
        self.mean = (
            self._sums_times(np.eye(1, len(space) + 1, len(space)).T)[:-1, 0]
            / self._weight
        )
        mean_square = sum_squares[:-1] / self._weight
        self.variance = np.where(
            mean_square - self.mean**2 > NOISE_TOLERANCE * abs(mean_square),
            mean_square - self.mean**2,
            0,
        )

    def times(self, directions: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by a vector or a matrix of column vectors."""
        if directions.ndim == 1:
            return self.times(directions[:, None])[:, 0]
        has_variance = (self.variance > 0)[:, None]
        directions = directions * has_variance
        products = (
            self._sums_times(np.vstack([directions, np.zeros(directions.shape[1])]))[
                :-1
            ]
            / self._weight
        )
        return (products - np.outer(self.mean, self.mean @ directions)) * has_variance
