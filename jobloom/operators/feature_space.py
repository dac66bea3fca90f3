"""Executor-side matrix operations on points, for models fitted by summing over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from jobloom.operators.bounded import (
    MODEL_CATEGORIES,
    collect_at_most,
    get_max_model_categories,
)

_BLOCK_ROWS = 1024
_PACKED_COLUMNS = ["dimensions", "flags", "numbers", "weight"]


class DenseBlock(NamedTuple):
    """A block of weighted points, stored as a dense matrix over only the ``dimensions`` they use."""

    dimensions: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    def squared_distances(self, other: DenseBlock) -> np.ndarray:
        """Return pairwise squared distances to ``other``, rounded so that true ties and zeros are exact."""
        _, self_indices, other_indices = np.intersect1d(
            self.dimensions, other.dimensions, return_indices=True
        )
        squared_norms = (self.values**2).sum(axis=1)[:, None] + (
            other.values**2
        ).sum(axis=1)
        squared_dists = (
            squared_norms
            - 2 * self.values[:, self_indices] @ other.values[:, other_indices].T
        )
        return np.where(squared_dists > 1e-12 * squared_norms, squared_dists, 0).round(
            6
        )


def sum_over_points(
    points: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate in one pass: ``accumulate`` updates a per-partition array of ``shape``, and Spark sums the arrays."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for batch in batches:
            accumulate(acc, batch)
        cells = np.flatnonzero(acc)
        yield pa.record_batch({"cell": cells, "amount": acc.ravel()[cells]})

    features_df = points.select(
        *(
            name
            for name in ("labels", "shares", *_PACKED_COLUMNS)
            if name in points.columns
        )
    )
    sums = (
        features_df.mapInArrow(compute_partial_sums, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    result = np.zeros(shape)
    result.ravel()[sums[0].to_numpy()] = sums[1].to_numpy()
    return result


def compute_centroids(
    points: DataFrame, key: str, num_numeric_features: int
) -> DataFrame:
    """Return the total weight and weighted mean per ``key``, with each label's relative frequency in ``shares``."""
    # Append a null label to every point, so the null-label group holds the numeric sums for the whole key.
    weight, label = col("weight"), col("label")
    sums = F.array(
        *(F.sum(weight * get("numbers", i)) for i in range(num_numeric_features))
    ).cast("array<double>")
    per_label_df = (
        points.withColumn(
            "label", explode(array_append("labels", lit(None).cast("string")))
        )
        .groupBy(key, "label")
        .agg(F.sum(weight).alias("weight"), sums.alias("sums"))
    )
    per_key_df = per_label_df.groupBy(key).agg(
        sort_array(collect_list(when(label.isNotNull(), struct(label, weight)))).alias(
            "counts"
        ),
        flatten(collect_list(when(label.isNull(), col("sums")))).alias("sums"),
        F.max(weight).alias("weight"),
    )
    frequencies, means = (
        transform(name, lambda total: total / weight)
        for name in ("counts.weight", "sums")
    )
    labels = col("counts.label").alias("labels")
    return per_key_df.select(
        key, labels, frequencies.alias("shares"), means.alias("numbers"), weight
    )


@dataclass(frozen=True)
class FeatureSpace:
    """The feature vector layout: one-hot indicators followed by numeric features."""

    indicators: Sequence[str]
    numbers: Sequence[str]

    @classmethod
    def of(cls, points: DataFrame, numeric_cols: Sequence[str]) -> FeatureSpace:
        """Build a feature space with one indicator per distinct label in ``points``."""
        labels_df = points.select(explode("labels")).distinct()
        limit = get_max_model_categories(points.sparkSession)
        rows = collect_at_most(
            labels_df, limit, f"list of categories, which {MODEL_CATEGORIES} bounds,"
        )
        return cls(sorted(label for (label,) in rows), numeric_cols)

    @property
    def names(self) -> list[str]:
        """The name of each dimension."""
        return [*self.indicators, *self.numbers]

    def __len__(self) -> int:
        return len(self.indicators) + len(self.numbers)

    def unpack(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, dimension and value of each known label, plus the numeric feature matrix.

        Label values are 1 unless the points are centroids with a ``shares`` column.
        """
        labels = batch["labels"]
        numbers = batch["numbers"]
        label_dims = (
            pc.index_in(labels.flatten(), pa.array(self.indicators, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        label_rows = np.repeat(
            np.arange(len(labels)), pc.list_value_length(labels).to_numpy()
        )
        label_values = (
            batch["shares"].flatten().to_numpy()
            if "shares" in batch.schema.names
            else np.ones(len(label_dims))
        )
        numeric_values = (
            numbers.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(numbers), len(self.numbers))
        )
        return (
            label_rows[label_dims >= 0],
            label_dims[label_dims >= 0],
            label_values[label_dims >= 0],
            numeric_values,
        )

    def blocks(
        self, batch: pa.RecordBatch, size: int = _BLOCK_ROWS
    ) -> Iterator[DenseBlock]:
        """Split a batch with labels, numbers and weight columns into dense blocks of at most ``size`` points."""
        label_rows, label_dims, label_values, numeric_values = self.unpack(batch)
        weights = batch["weight"].to_numpy().astype(float)
        for start in range(0, len(batch), size):
            rows = slice(start, start + size)
            entries = slice(*np.searchsorted(label_rows, [start, start + size]))
            active_dims, columns = np.unique(label_dims[entries], return_inverse=True)
            indicators = np.zeros((len(weights[rows]), len(active_dims)))
            indicators[label_rows[entries] - start, columns] = label_values[entries]
            dimensions = np.concatenate(
                [active_dims, np.arange(len(self.indicators), len(self))]
            )
            yield DenseBlock(
                dimensions, np.hstack([indicators, numeric_values[rows]]), weights[rows]
            )

    def packed(self, points: DataFrame) -> DataFrame:
        """Serialise points without ``shares`` into one binary row per block, for repeated ``sum_over`` calls.

        Labels are indexed only once, and each pass sends Python just a few values per thousand points.
        """

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for dimensions, values, weights in (
                block for batch in batches for block in self.blocks(batch)
            ):
                indicators, numeric_values = np.hsplit(
                    values, [len(dimensions) - len(self.numbers)]
                )
                arrays = (
                    dimensions.astype(np.int64),
                    np.packbits(indicators != 0),
                    numeric_values,
                    weights,
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], _PACKED_COLUMNS
                )

        return points.mapInArrow(
            pack_blocks, ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
        )

    def _unpacked(self, batch: pa.RecordBatch) -> Iterator[DenseBlock]:
        for row in zip(*(batch[name].to_pylist() for name in _PACKED_COLUMNS)):
            dimensions, bits, numeric_values, weights = map(
                np.frombuffer, row, (np.int64, np.uint8, float, float)
            )
            num_rows = len(weights)
            num_indicators = len(dimensions) - len(self.numbers)
            indicators = np.unpackbits(bits, count=num_rows * num_indicators).reshape(
                num_rows, num_indicators
            )
            yield DenseBlock(
                dimensions,
                np.hstack(
                    [indicators, numeric_values.reshape(num_rows, len(self.numbers))]
                ),
                weights,
            )

    def sum_over(
        self,
        points: DataFrame,
        shape: tuple[int, ...],
        accumulate: Callable[[np.ndarray, DenseBlock], None],
    ) -> np.ndarray:
        """Run ``sum_over_points`` one dense block at a time. Also accepts ``packed`` points."""
        iter_blocks = (
            self._unpacked if points.columns == _PACKED_COLUMNS else self.blocks
        )

        def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for block in iter_blocks(batch):
                accumulate(acc, block)

        return sum_over_points(points, shape, accumulate_batch)

    def per_point(self, block_fn: Callable[[DenseBlock], np.ndarray]) -> Column:
        """Return a column with one value per point, computed by applying ``block_fn`` to each block."""

        @arrow_udf("double")
        def evaluate_blocks(
            labels: pa.Array, numbers: pa.Array, weights: pa.Array
        ) -> pa.Array:
            batch = pa.record_batch(
                {"labels": labels, "numbers": numbers, "weight": weights}
            )
            return pa.array(
                np.concatenate([np.empty(0), *map(block_fn, self.blocks(batch))])
            )

        return evaluate_blocks("labels", "numbers", "weight")

    def linear_map(self, matrix: np.ndarray, offset: np.ndarray) -> Column:
        """Return ``point @ matrix + offset`` as an array column. Unknown labels are ignored.

        Terms are added in a fixed order, so equal points produce bitwise-identical results.
        """

        @arrow_udf("array<double>")
        def transform_points(labels: pa.Array, numbers: pa.Array) -> pa.Array:
            label_rows, label_dims, _, values = self.unpack(
                pa.record_batch({"labels": labels, "numbers": numbers})
            )
            result = np.tile(offset.astype(float), (len(values), 1))
            np.add.at(result, label_rows, matrix[label_dims])
            for column, coefficients in zip(values.T, matrix[len(self.indicators) :]):
                result += column[:, None] * coefficients
            return pa.FixedSizeListArray.from_arrays(
                pa.array(result.ravel()), len(offset)
            ).cast(pa.list_(pa.float64()))

        return transform_points("labels", "numbers")
