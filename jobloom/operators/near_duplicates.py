"""Fuzzy deduplication that drops each row matching an earlier retained row, without pairing up the dropped rows.

In a cluster of near-duplicates almost all pairs match, but only the few retained rows affect the result. Each task
therefore scans a block in order and compares each row with the retained rows only. A block too large for one task
is split into ordered ranges, and retained rows are matched across ranges with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from jobloom.functions.similarity import ratio, compute_sketch, find_sketch_candidates
from jobloom.operators.bounded import rows_per_task
from jobloom.operators.dedup import resolve_duplicate_pairs
from jobloom.operators.joins import join_group_stats
from jobloom.operators.ranking import with_row_number
from jobloom.operators.similarity_join import (
    SimilarityJoin,
    MatchTolerance,
    block_sizes,
)
from jobloom.scratch import checkpoint, checkpoint_with_metrics, checkpoint_with_count

MAX_RANGE_ROWS = 25_000
# If a scan finds more duplicates of one row than this, they count as a cluster whose pairs are not worth generating.
FEW_FOLLOWERS = 3
# Ranges are resolved sequentially as long as each iteration eliminates at least this fraction of the remaining rows.
MIN_REDUCTION_RATIO = 0.25


def _get_rows_per_range(spark: SparkSession) -> int:
    return min(MAX_RANGE_ROWS, rows_per_task(spark))


def find_near_duplicates(df: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return the ``id`` of each duplicate row and ``duplicate_of``, its first retained match.

    The input schema is the same as for ``SimilarityJoin``.
    """
    large_blocks, large_block_count = checkpoint_with_count(
        block_sizes(df, _get_rows_per_range(df.sparkSession))
    )
    df = df.withColumn("range", lit(0))
    if not large_block_count:
        return _find_duplicates_within_ranges(df, tolerance)
    with_sizes = join_group_stats(
        df,
        large_blocks,
        ["block"],
        group_size="block_rows",
        spread_by=["key"],
        how="left",
    )
    small_block_duplicates = _find_duplicates_within_ranges(
        with_sizes.filter(isnull("block_rows")), tolerance
    )
    fingerprinted = SimilarityJoin(tolerance).fingerprinted(
        with_sizes.filter(isnotnull("block_rows"))
    )
    return reduce(
        DataFrame.union,
        _resolve_ranges_sequentially(fingerprinted, tolerance),
        small_block_duplicates,
    )


def _scan_for_duplicates(
    members: pa.StructArray, tolerance: MatchTolerance
) -> Iterator[tuple[int, int]]:
    """Yield the index of each duplicate in the sorted ``members`` and the index of its first retained match."""
    threshold, max_days, max_gap = tolerance
    texts = [key[:-1] for key in members.field("key").to_pylist()]
    days, amounts = (
        members.field(name).to_numpy(zero_copy_only=False) for name in ("day", "amount")
    )
    sketches = np.array([compute_sketch(text) for text in texts]).T.copy()
    retained = np.zeros(len(texts), int)
    retained_count = 0
    for i, text in enumerate(texts):
        candidates = retained[
            find_sketch_candidates(
                threshold, sketches[:, i], sketches[:, :retained_count]
            )
        ]
        if len(candidates):
            gaps = np.abs(amounts[candidates] - amounts[i]) / np.maximum(
                amounts[candidates], amounts[i]
            )
            candidates = candidates[
                ~((np.abs(days[candidates] - days[i]) > max_days) | (gaps > max_gap))
            ]
        match_index = next(
            (j for j in candidates if ratio(text, texts[j]) >= threshold), None
        )
        if match_index is None:
            # Compact the sketches of retained rows at the front of the array.
            sketches[:, retained_count], retained[retained_count] = sketches[:, i], i
            retained_count += 1
        else:
            yield i, match_index


def _find_duplicates_within_ranges(
    ranged: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return ``id`` and ``duplicate_of``, deduplicating each range of a block independently."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index_pairs, offset = [], 0
            for members in batch["members"]:
                index_pairs += [
                    (offset + i, offset + j)
                    for i, j in _scan_for_duplicates(members.values, tolerance)
                ]
                offset += len(members)
            ids = batch["members"].flatten().field("id")
            columns = [
                ids.take(indices.copy())
                for indices in np.array(index_pairs, int).reshape(-1, 2).T
            ]
            yield pa.record_batch(columns, ["id", "duplicate_of"])

    members = sort_array(collect_list(struct("key", "id", "day", "amount"))).alias(
        "members"
    )
    groups = (
        ranged.groupBy("block", "range")
        .agg(members)
        .select("members")
        .filter(size("members") > 1)
    )
    return groups.mapInArrow(
        scan_batches, ranged.selectExpr("id", "id AS duplicate_of").schema
    )


def _exclude_ids(df: DataFrame, *exclusions: DataFrame) -> DataFrame:
    return df.join(
        reduce(DataFrame.union, (excluded.select("id") for excluded in exclusions)),
        "id",
        "left_anti",
    )


def _resolve_ranges_sequentially(
    fingerprinted: DataFrame, tolerance: MatchTolerance
) -> Iterator[DataFrame]:
    """Repeatedly deduplicate each block's first range and remove later rows that match its retained rows.

    Falls back to parallel resolution when an iteration eliminates too few rows.
    """
    previous_count, (remaining, remaining_count) = math.inf, checkpoint_with_count(
        fingerprinted
    )
    while remaining_count:
        numbered = with_row_number(remaining, ["block"], ["key"], "number")
        ranged = numbered.withColumn(
            "range",
            expr(f"(number - 1) DIV {_get_rows_per_range(remaining.sparkSession)}"),
        )
        ranged, metrics = checkpoint_with_metrics(
            ranged.drop("number"), last_range=F.max("range")
        )
        if not metrics["last_range"]:
            yield _find_duplicates_within_ranges(ranged, tolerance)
            return
        if remaining_count > previous_count * (1 - MIN_REDUCTION_RATIO):
            yield _resolve_ranges_in_parallel(ranged, tolerance)
            return
        first_range = ranged.filter(col("range") == 0)
        later_ranges = ranged.filter(col("range") > 0)
        first_range_duplicates = checkpoint(
            _find_duplicates_within_ranges(first_range, tolerance)
        )
        pairs = SimilarityJoin(tolerance).pairs_between(
            _exclude_ids(first_range, first_range_duplicates), later_ranges
        )
        later_duplicates = checkpoint(
            pairs.groupBy(col("later_id").alias("id")).agg(
                min_by("earlier_id", "earlier_key")
            )
        )
        yield first_range_duplicates.union(later_duplicates)
        previous_count, (remaining, remaining_count) = (
            remaining_count,
            checkpoint_with_count(_exclude_ids(later_ranges, later_duplicates)),
        )


def _resolve_ranges_in_parallel(
    ranged: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Scan all ranges in parallel, then probe for later matches of every row not dropped as part of a cluster.

    The result from these pairs is exact once every retained row has been probed. Until then, ranges with unprobed
    retained rows are rescanned, excluding the duplicates of rows in earlier ranges.
    """
    probe_dfs, pair_dfs, to_scan = [], [], ranged
    duplicate_count = count("*").over(Window.partitionBy("duplicate_of"))
    while True:
        local_duplicates = _find_duplicates_within_ranges(
            to_scan, tolerance
        ).withColumn("followers", duplicate_count)
        probe_dfs.append(
            checkpoint(
                _exclude_ids(
                    to_scan,
                    local_duplicates.filter(col("followers") > FEW_FOLLOWERS),
                    *probe_dfs,
                )
            )
        )
        pair_dfs.append(
            checkpoint(SimilarityJoin(tolerance).pairs_between(probe_dfs[-1], ranged))
        )
        duplicates = checkpoint(
            resolve_duplicate_pairs(reduce(DataFrame.union, pair_dfs))
        )
        unprobed = _exclude_ids(ranged, duplicates, *probe_dfs)
        unresolved_ranges, unresolved_count = checkpoint_with_count(
            unprobed.select("block", "range").distinct()
        )
        if not unresolved_count:
            return duplicates
        ranges = ranged.select("id", "range")
        duplicate_ranges = duplicates.join(ranges, "id").join(
            ranges.toDF("duplicate_of", "kept_in"), "duplicate_of"
        )
        unresolved_rows = ranged.join(
            unresolved_ranges, ["block", "range"], "left_semi"
        )
        to_scan = checkpoint(
            _exclude_ids(
                unresolved_rows, duplicate_ranges.filter(col("kept_in") < col("range"))
            )
        )
