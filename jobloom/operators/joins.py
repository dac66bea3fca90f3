"""Skew-aware joins for cases where neither side is known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from jobloom.functions.columns import named
from jobloom.operators.bloom import possibly_among
from jobloom.operators.bounded import get_max_broadcast_bytes, rows_per_task
from jobloom.scratch import checkpoint_with_metrics, stage_as_parquet

MAX_SKEWED_GROUPS = 100_000


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    variable_width_cols = [
        col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype == "string" or "<" in dtype
    ]
    return octet_length(concat_ws("", *variable_width_cols)) + 16 * len(rows.columns)


def join_group_stats(
    rows: DataFrame,
    stats_df: DataFrame,
    join_keys: Sequence[str],
    *,
    group_size: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``stats_df``, which has one row per group, using null-safe key equality.

    ``stats_df`` is broadcast if its estimated size is within the limit. Otherwise both sides are
    shuffled, and any group whose ``group_size`` is too large for one task is salted across as many
    tasks as it needs by hashing the ``spread_by`` columns of its rows.
    """
    spark = rows.sparkSession
    stats_df, metrics = checkpoint_with_metrics(
        stats_df, size=F.sum(_estimate_row_bytes(stats_df)), rows=F.sum(group_size)
    )
    rows = rows.withColumn("_group", struct(*join_keys))
    stats_df = stats_df.withColumn("_group", struct(*join_keys)).drop(*join_keys)
    if (metrics["size"] or 0) <= get_max_broadcast_bytes(spark):
        return rows.join(broadcast(stats_df), "_group", how).drop("_group")

    # Safe to broadcast: at most MAX_SKEWED_GROUPS groups exceed this threshold, each keyed by a fixed-width hash.
    skew_threshold = max(rows_per_task(spark), metrics["rows"] // MAX_SKEWED_GROUPS)
    skewed_groups_df = (
        stats_df.filter(col(group_size) > skew_threshold)
        .groupBy(xxhash64("_group").alias("_hash"))
        .agg(ceil(F.max(group_size) / skew_threshold).alias("_salts"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("_hash", xxhash64("_group")).join(
            broadcast(skewed_groups_df), "_hash", "left"
        )
        return joined_df.withColumn("_salts", coalesce("_salts", lit(1))).drop("_hash")

    salted_df = with_salt_count(rows).withColumn(
        "_salt", pmod(xxhash64(*spread_by), "_salts")
    )
    replicated_df = with_salt_count(stats_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), ["_group", "_salt"], how).drop(
        "_group", "_salt", "_salts"
    )


def look_up(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup table of any size with few entries per ``key``.

    The table is broadcast if its estimated size is within the limit. Otherwise a Bloom filter drops most unmatched
    rows (inner joins only), and the remaining rows are counted by key. The counts prune the table to the referenced
    entries and tell ``join_group_stats`` which keys to salt. Null keys never match.
    """
    table = table.filter(isnotnull(key))
    table, metrics = checkpoint_with_metrics(
        table, size=F.sum(_estimate_row_bytes(table)), entries=count("*")
    )
    if (metrics["size"] or 0) <= get_max_broadcast_bytes(rows.sparkSession):
        return rows.join(broadcast(table), key, how)
    output_cols = rows.join(table, key, how).columns
    if how == "inner":
        rows = possibly_among(rows, table, key, metrics["entries"])
    rows = stage_as_parquet(rows.withColumn("_place", monotonically_increasing_id()))
    # Count keys missing from the lookup table too, since they can also be skewed.
    key_counts_df = rows.groupBy(key).agg(count("*").alias("_uses"))
    lookup_df = key_counts_df.join(
        table.withColumn("_known", lit(True)).hint("merge"), key, "left"
    )
    lookup_df = lookup_df.filter(
        col("_known") | (col("_uses") > rows_per_task(rows.sparkSession))
    )
    joined_df = join_group_stats(
        rows, lookup_df, [key], group_size="_uses", spread_by=["_place"], how=how
    )
    return (joined_df.filter("_known") if how == "inner" else joined_df).select(
        *map(named, output_cols)
    )
