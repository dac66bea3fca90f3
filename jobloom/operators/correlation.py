"""Least-squares fits and correlation matrices. Constant input yields null, never NaN or an error."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from jobloom.functions.columns import nested_literal
from jobloom.operators.joins import join_group_stats
from jobloom.operators.ranking import with_running_total
from jobloom.scratch import checkpoint

_MOMENTS = (
    "rows",
    "mean",
    "squared deviations",
    "products of deviations",
    "lowest",
    "highest",
)


def _is_non_constant(value: Column) -> Column:
    return F.min(value) < F.max(value)


def _pearson(x: Column, y: Column) -> Column:
    return when(
        _is_non_constant(x) & _is_non_constant(y),
        try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))),
    )


def linear_fit_aggregates(x: Column, y: Column) -> list[Column]:
    """Return slope, intercept and r2 aggregates for the least-squares fit of ``y`` on ``x``. Neither may be null."""
    slope = when(_is_non_constant(x), try_divide(covar_pop(x, y), var_pop(x)))
    intercept = avg(y) - slope * avg(x)
    return [
        slope.alias("slope"),
        intercept.alias("intercept"),
        (_pearson(x, y) ** 2).alias("r2"),
    ]


def _explode_value_pairs(
    rows: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Explode each row into one row per upper-triangle cell (a, b) whose values x and y are both present."""
    cells = [{"a": a, "b": b} for b in range(len(columns)) for a in range(b + 1)]
    return (
        rows.select(
            array(*columns).cast("array<double>").alias("vector"), *passthrough_cols
        )
        .select("*", inline(nested_literal(cells, "array<struct<a int, b int>>")))
        .selectExpr("a", "b", "vector[a] AS x", "vector[b] AS y", *passthrough_cols)
        .dropna(subset=["x", "y"])
    )


def _full_matrix(upper_triangle: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = [
        {"feature_a": feature_a, "feature_b": feature_b, "a": min(i, j), "b": max(i, j)}
        for i, feature_a in enumerate(columns)
        for j, feature_b in enumerate(columns)
    ]
    layout = nested_literal(
        cells, "array<struct<feature_a string, feature_b string, a int, b int>>"
    )
    # The upper triangle has one row per column pair, regardless of the number of input rows.
    stats_by_pair = map_from_entries(
        collect_list(struct(struct("a", "b"), struct("n", "r")))
    )
    cell = col("known")[struct("a", "b")]
    return (
        upper_triangle.agg(stats_by_pair.alias("known"))
        .select("known", inline(layout))
        .select(
            "feature_a",
            "feature_b",
            coalesce(cell["n"], lit(0)).alias("n"),
            cell["r"].alias("r"),
        )
    )


def _compute_pairwise_moments(values: np.ndarray) -> np.ndarray:
    """For each column pair (a, b), compute the ``_MOMENTS`` of a over pairwise-complete rows. NaN represents null."""
    present = ~np.isnan(values)
    moments = np.zeros((len(_MOMENTS), values.shape[1], values.shape[1]))
    for b in range(values.shape[1]):
        subset, pair_mask = values[present[:, b]], present[present[:, b]]
        n = pair_mask.sum(axis=0)
        x, y = (np.where(pair_mask, side, 0) for side in (subset, subset[:, [b]]))
        mean = x.sum(axis=0) / np.maximum(n, 1)
        x = (x - mean) * pair_mask
        y = (y - y.sum(axis=0) / np.maximum(n, 1)) * pair_mask
        min_max = subset.min(axis=0, where=pair_mask, initial=np.inf), subset.max(
            axis=0, where=pair_mask, initial=-np.inf
        )
        moments[:, :, b] = n, mean, (x * x).sum(axis=0), (x * y).sum(axis=0), *min_max
    return moments


def _merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n, delta = one[0] + other[0], other[1] - one[1]
    weight = other[0] / np.maximum(n, 1)
    squares, products = (
        one[2:4] + other[2:4] + one[0] * weight * delta * np.array([delta, delta.T])
    )
    return np.array(
        [
            n,
            one[1] + weight * delta,
            squares,
            products,
            np.fmin(one[4], other[4]),
            np.fmax(one[5], other[5]),
        ]
    )


def pearson_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return feature_a, feature_b, n and Pearson's r for every ordered column pair, using pairwise-complete rows.

    A single pass reduces each partition to a fixed-size block of central moments. The blocks are merged in two stages.
    """
    empty_moments = _compute_pairwise_moments(np.empty((0, len(columns))))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            _compute_pairwise_moments(batch.to_tensor(null_to_nan=True).to_numpy())
            for batch in batches
        )
        yield pa.record_batch(
            {"moments": [reduce(_merge_moments, blocks, empty_moments).tobytes()]}
        )

    def reduce_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (
            np.frombuffer(blob.as_py()).reshape(empty_moments.shape)
            for batch in batches
            for blob in batch["moments"]
        )
        return reduce(_merge_moments, blocks, empty_moments)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"moments": [reduce_moments(batches).tobytes()]})

    def compute_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, _, squares, products, mins, maxs = reduce_moments(batches)
        a, b = np.triu_indices(len(columns))
        denominator = np.where(
            (mins < maxs) & (mins < maxs).T, np.sqrt(squares * squares.T), 0
        )[a, b]
        r = pa.array(
            products[a, b] / np.where(denominator > 0, denominator, 1),
            mask=denominator == 0,
        )
        yield pa.record_batch(
            {
                "a": a.astype(np.int32),
                "b": b.astype(np.int32),
                "n": n[a, b].astype(np.int64),
                "r": r,
            }
        )

    partials = rows.select(*(col(name).cast("double") for name in columns)).mapInArrow(
        aggregate_partition, "moments binary"
    )
    merged = partials.hint("rebalance").mapInArrow(merge_partials, "moments binary")
    return _full_matrix(
        merged.repartition(1).mapInArrow(
            compute_correlations, "a int, b int, n long, r double"
        ),
        columns,
    )


def spearman_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``pearson_matrix``, but correlate exact average ranks, recomputed over each pair's complete rows.

    Input rows are never sorted. They are aggregated into a frequency table of value combinations per column pair,
    and each value's rank is derived from the cumulative count of smaller values.
    """
    vectors = rows.groupBy(*columns).agg(count("*").alias("weight"))
    combinations = _explode_value_pairs(vectors, columns, "weight").groupBy(
        "a", "b", "x", "y"
    )
    pair_values = checkpoint(combinations.agg(F.sum("weight").alias("weight"))).select(
        "*", posexplode(array("x", "y")).alias("side", "value")
    )

    counts = pair_values.groupBy("a", "b", "side", "value").agg(
        F.sum("weight").alias("ties")
    )
    # Centre the ranks on their mean so the correlation reduces to a ratio of sums.
    ranks = with_running_total(
        counts, ["a", "b", "side"], ["value"], col("ties")
    ).selectExpr(
        "a", "b", "side", "value", "ties", "running - (ties + total) / 2 AS rank"
    )
    ranked = (
        join_group_stats(
            pair_values,
            ranks,
            ["a", "b", "side", "value"],
            group_size="ties",
            spread_by=["x", "y"],
        )
        .groupBy("a", "b", "x", "y", "weight")
        .agg(
            min_by("rank", "side").alias("rank_x"),
            max_by("rank", "side").alias("rank_y"),
        )
    )

    def sum_products(one: str, other: str) -> Column:
        return F.sum(col("weight") * col(one) * col(other))

    rho = try_divide(
        sum_products("rank_x", "rank_y"),
        sqrt(sum_products("rank_x", "rank_x") * sum_products("rank_y", "rank_y")),
    )
    return _full_matrix(
        ranked.groupBy("a", "b").agg(F.sum("weight").alias("n"), rho.alias("r")),
        columns,
    )
