"""Exact similarity join that finds near-duplicate texts within blocks of any size.

1. Generate signatures that similar rows are guaranteed to share. Larger blocks get more signatures,
   and more selective ones, so they split into small buckets.
2. Split buckets that are still skewed by date and then into tiles, which caps the number of pairs
   compared per task.
3. Equi-join on the tile. Predicates on bit sketches, dates, amounts and a bounded edit distance
   prune most candidate pairs inside the join, without materializing them.
4. Compute the exact similarity ratio once for each remaining pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    left,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from jobloom.functions.similarity import (
    SignatureGenerator,
    is_within_edit_budget,
    fingerprint,
    signature_matches_budget,
    passes_sketch_filter,
    similarity,
)
from jobloom.operators.bounded import rows_per_task
from jobloom.operators.joins import join_group_stats
from jobloom.scratch import checkpoint, checkpoint_with_metrics

# Signature strength increases by one for each of these size thresholds that a block exceeds.
SIGNATURE_STRENGTH_THRESHOLDS = (32, 2_000, 10_000, 200_000)

_SIDES = ("earlier", "later")
# Sentinel periods outside the date range: a wildcard that matches every row in a bucket, and one for null dates.
_ANY_PERIOD, _UNDATED = -(1 << 40), 1 << 40


def _get_tile_size(spark: SparkSession) -> int:
    """Return the side length of a tile, in rows."""
    return 2 * math.isqrt(rows_per_task(spark))


def order_key(text: Column) -> Column:
    """Build a sort key by appending ``|`` to a slug. The pipe sorts last, so a text sorts before its own prefix."""
    return concat(text, lit("|"))


def _text_from_order_key(key: str) -> Column:
    return left(key, length(key) - 1)


def block_sizes(df: DataFrame, size_threshold: int) -> DataFrame:
    """Return the row count (``block_rows``) of each block with more than ``size_threshold`` rows."""
    return (
        df.groupBy("block")
        .agg(count("*").alias("block_rows"))
        .filter(col("block_rows") > size_threshold)
    )


class MatchTolerance(NamedTuple):
    """Match criteria: a Ratcliff-Obershelp text ratio of at least ``threshold``, dates at most ``max_days`` apart,
    and amounts differing by at most ``max_gap`` relative to the larger. A null date or amount matches any value.
    """

    threshold: float
    max_days: int
    max_gap: float


@dataclass(frozen=True)
class SimilarityJoin:
    """Finds pairs of rows in the same block that match within ``tolerance``.

    Input rows have a unique ``id``, a ``block``, a ``key`` (the ``order_key`` of a non-empty slug, unique within the
    block), a ``day`` number and a positive ``amount``. With ``exact=False``, long texts get fewer signatures, which
    is faster but misses about 1% of their lowest-similarity matches.
    """

    tolerance: MatchTolerance
    exact: bool = True

    def pairs(self, df: DataFrame) -> DataFrame:
        """Return block, earlier_id, earlier_key, later_id, later_key and similarity for each matching pair."""
        sized_df = join_group_stats(
            df,
            block_sizes(df, 1),
            ["block"],
            group_size="block_rows",
            spread_by=["key"],
        )
        fingerprints, metrics = checkpoint_with_metrics(
            self.fingerprinted(sized_df), largest_block=F.max("block_rows")
        )
        return self._matches(
            fingerprints,
            may_crowd=(metrics["largest_block"] or 0) > _get_tile_size(df.sparkSession),
        )

    def fingerprinted(self, df: DataFrame) -> DataFrame:
        """Add signature and sketch columns. ``df`` must have a ``block_rows`` column."""
        strength = sum(
            (col("block_rows") > threshold).cast("int")
            for threshold in SIGNATURE_STRENGTH_THRESHOLDS
        )
        generator = SignatureGenerator(self.tolerance.threshold, self.exact)
        fingerprints = df.withColumn(
            "print", fingerprint(_text_from_order_key("key"), strength, generator)
        )
        return fingerprints.select(*df.columns, "print.*")

    def pairs_between(self, earlier: DataFrame, later: DataFrame) -> DataFrame:
        """Return the matching ``pairs`` across two ``fingerprinted`` DataFrames, one for each side of the join."""
        earlier, later = (
            df.withColumn("side", lit(side))
            for df, side in zip((earlier, later), _SIDES)
        )
        return self._matches(checkpoint(earlier.unionByName(later)), may_crowd=True)

    def _matches(self, fingerprints: DataFrame, *, may_crowd: bool) -> DataFrame:
        bucketed, (threshold, max_days, max_gap) = (
            _assign_buckets(fingerprints),
            self.tolerance,
        )
        if may_crowd and not _find_skewed_buckets(bucketed).isEmpty():
            earlier, later = _tile_skewed_buckets(self._by_period(bucketed))
        else:
            earlier, later = (
                bucketed.filter(_is_on_side(bucketed, side)) for side in _SIDES
            )
        amount_a = col("earlier.amount")
        amount_b = col("later.amount")
        days_apart = F.abs(col("earlier.day") - col("later.day"))
        is_mismatch = (days_apart > max_days) | (
            F.abs(amount_a - amount_b) / greatest(amount_a, amount_b) > max_gap
        )
        # Both sides use the same columns, so a self-join shuffles them only once.
        join_condition = (
            expr(
                " AND ".join(
                    f"earlier.{name} = later.{name}"
                    for name in ("bucket", "signature", "block")
                )
            )
            & passes_sketch_filter(threshold, "earlier", "later")
            & signature_matches_budget(threshold, "earlier", "later")
            & (col("earlier.key") < col("later.key"))
            & ~is_mismatch.eqNullSafe(True)
            & is_within_edit_budget(threshold, "earlier", "later")
        )
        pair_columns = (
            f"{side}.{name} AS {side}_{name}"
            for side in _SIDES
            for name in ("id", "key")
        )
        return (
            earlier.alias("earlier")
            .join(later.hint("merge").alias("later"), join_condition)
            .selectExpr("earlier.block", *pair_columns)
            .distinct()
            .withColumn(
                "similarity",
                similarity(
                    _text_from_order_key("later_key"),
                    _text_from_order_key("earlier_key"),
                ),
            )
            .filter(col("similarity") >= threshold)
        )

    def _by_period(self, bucketed: DataFrame) -> DataFrame:
        """Split skewed buckets by period and union both sides. Their dated rows pair up at most one period apart."""
        with_stats = _with_bucket_stats(bucketed, _find_skewed_buckets(bucketed))
        period = floor(col("day") / max(1, self.tolerance.max_days))
        wildcard = array(lit(_ANY_PERIOD))
        candidate_periods = array(period - 1, period, period + 1, lit(_UNDATED))
        periods_by_side = {
            "earlier": when(period.isNull(), wildcard).otherwise(candidate_periods),
            "later": array_append(wildcard, coalesce(period, lit(_UNDATED))),
        }
        earlier, later = (
            with_stats.filter(_is_on_side(bucketed, side))
            .withColumn(
                "period",
                explode(when(isnull("bucket_rows"), wildcard).otherwise(periods)),
            )
            .withColumns({"bucket": xxhash64("bucket", "period"), "side": lit(side)})
            for side, periods in periods_by_side.items()
        )
        return earlier.union(later).drop("period", "bucket_rows")


def _is_on_side(df: DataFrame, side: str) -> Column:
    return col("side") == side if "side" in df.columns else lit(True)


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    exploded = fingerprints.withColumn("signature", explode("signatures"))
    return exploded.withColumn("bucket", xxhash64("block", "signature")).drop(
        "signatures"
    )


def _find_skewed_buckets(bucketed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the buckets that exceed the tile size. Only blocks above that size can contain one."""
    tile_size = _get_tile_size(bucketed.sparkSession)
    buckets = bucketed.filter(col("block_rows") > tile_size).groupBy("bucket")
    return buckets.agg(count("*").alias("bucket_rows"), *aggregates).filter(
        col("bucket_rows") > tile_size
    )


def _with_bucket_stats(bucketed: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    return join_group_stats(
        bucketed,
        bucket_stats,
        ["bucket"],
        group_size="bucket_rows",
        spread_by=["key"],
        how="left",
    )


def _tile_skewed_buckets(bucketed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the join, with each skewed bucket salted into a grid of tiles.

    A row with salt i on one side is replicated to tile (i, j) for every salt j of the other side,
    and vice versa, so each pair of rows in a bucket is still compared exactly once.
    """
    skewed = _find_skewed_buckets(
        bucketed,
        *(
            count_if(_is_on_side(bucketed, side)).alias(f"{side}_rows")
            for side in _SIDES
        ),
    )
    with_stats = _with_bucket_stats(bucketed, skewed)

    def count_salts(side: str) -> Column:
        return greatest(
            ceil(col(f"{side}_rows") / _get_tile_size(bucketed.sparkSession)), lit(1)
        )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        return (
            with_stats.filter(
                _is_on_side(bucketed, side) & ~col(f"{other_side}_rows").eqNullSafe(0)
            )
            .withColumn(f"{side}_strip", pmod(xxhash64("key"), count_salts(side)))
            .withColumn(
                f"{other_side}_strip",
                explode(sequence(lit(0), count_salts(other_side) - 1)),
            )
            .withColumn("bucket", xxhash64("bucket", "earlier_strip", "later_strip"))
        )

    return assign_tiles("earlier", "later"), assign_tiles("later", "earlier")
