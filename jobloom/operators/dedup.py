"""Deduplication of exact and near-duplicate rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.operators.bounded import compute_task_count
from jobloom.scratch import checkpoint_with_metrics, checkpoint_with_count

_DECISIONS_PER_BATCH = 10_000


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the lowest ``rank`` for each key, with the key's row count in ``copies``.

    Uses an aggregation, so duplicates are combined map-side before the shuffle. An existing
    ``copies`` column is summed, so results can be unioned and deduplicated again.
    """
    value_cols = [name for name in df.columns if name not in (*keys, "copies")]
    copies = F.sum("copies") if "copies" in df.columns else count("*")
    deduplicated_df = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), rank).alias("best"), copies.alias("copies")
    )
    return deduplicated_df.select(*keys, "best.*", "copies")


def resolve_duplicate_pairs(pairs_df: DataFrame) -> DataFrame:
    """Resolve ``SimilarityJoin.pairs`` into rows to drop: id and duplicate_of, the first retained match.

    A row is dropped only if it matches an earlier retained row, so each decision depends on earlier
    ones. Pairs are split into range partitions of bounded size, and each task resolves the dependency
    chains within its partition in one scan. Rows that depend on another partition are deferred to the
    next pass, so the number of passes depends on the partition boundaries a chain crosses, not its length.
    """
    duplicate_dfs = []
    while True:
        pairs_df, pair_count = checkpoint_with_count(pairs_df)
        num_partitions = compute_task_count(pairs_df.sparkSession, pair_count)
        if num_partitions == 1:
            return reduce(
                DataFrame.union,
                duplicate_dfs,
                _resolve_range_partitions(
                    pairs_df.withColumn("unchallenged", lit(True)), 1
                ),
            )
        resolution_df = _resolve_range_partitions(
            _flag_root_pairs(pairs_df), num_partitions
        )
        decisions_df, metrics = checkpoint_with_metrics(
            resolution_df, waiting=count_if(isnull("duplicate_of"))
        )
        duplicate_dfs.append(decisions_df.dropna())
        if not metrics["waiting"]:
            return reduce(DataFrame.union, duplicate_dfs)
        unresolved_df = decisions_df.where(isnull("duplicate_of")).select(
            col("id").alias("later_id")
        )
        dropped_df = duplicate_dfs[-1].select(col("id").alias("earlier_id"))
        pairs_df = pairs_df.join(unresolved_df, "later_id", "left_semi").join(
            dropped_df, "earlier_id", "left_anti"
        )


def _flag_root_pairs(pairs_df: DataFrame) -> DataFrame:
    """Flag pairs whose earlier row has no earlier match of its own."""
    roots_df = (
        pairs_df.select("earlier_id")
        .distinct()
        .subtract(pairs_df.select("later_id").distinct())
    )
    return pairs_df.join(
        roots_df.withColumn("unchallenged", lit(True)), "earlier_id", "left"
    )


def _resolve_range_partitions(pairs_df: DataFrame, num_partitions: int) -> DataFrame:
    id_type = pairs_df.schema["later_id"].dataType
    schema = StructType().add("id", id_type).add("duplicate_of", id_type)
    arrow_schema = to_arrow_schema(schema)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decisions = _resolve_sorted_pairs(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for chunk in batched(decisions, _DECISIONS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        pairs_df.repartitionByRange(num_partitions, "block", "later_key")
        .sortWithinPartitions("block", "later_key", "earlier_key")
        .select("later_id", "earlier_id", "unchallenged")
        .mapInArrow(resolve_partition, schema)
    )


def _resolve_sorted_pairs(sorted_pairs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield (id, duplicate_of) for duplicates and (id, None) for unresolved rows. Retained rows are omitted."""
    retained_by_id: dict[object, bool | None] = {}
    for row_id, matches in groupby(sorted_pairs, key=lambda pair: pair[0]):
        is_unresolved, survivor_id = False, None
        for _, match_id, is_root in matches:
            is_match_retained = retained_by_id.get(match_id, True if is_root else None)
            is_unresolved |= is_match_retained is None
            if is_match_retained:
                survivor_id = match_id
                break
        retained_by_id[row_id] = (
            False if survivor_id is not None else None if is_unresolved else True
        )
        if not retained_by_id[row_id]:
            yield row_id, None if is_unresolved else survivor_id
