"""Deterministic range partitioning of a corpus by document id, balanced by text size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from jobloom.functions.columns import nested_literal
from jobloom.llm.expressions import count_below, text_or_empty
from jobloom.scratch import checkpoint_with_metrics

# Once this limit is reached, ranges grow in size rather than in number.
MAX_RANGES = 200_000
SAMPLES_PER_RANGE = 16


def compute_range_bounds(documents_df: DataFrame, range_bytes: int) -> list[int]:
    """Return the inclusive upper ``doc_id`` bound of each range in ascending order, ending with the maximum id.

    Documents are sampled by a hash of their id, with probability proportional to size. Unlike the bounds from
    ``repartitionByRange``, the result is reproducible across runs and independent of the physical data layout.
    """
    sizes_df, metrics = checkpoint_with_metrics(
        documents_df.select(
            col("doc_id").cast("long"),
            (octet_length(text_or_empty()) + 1).alias("size"),
        ).dropna(),
        size=F.sum("size"),
        last=F.max("doc_id"),
    )
    if metrics["last"] is None:
        return []
    bytes_per_sample = (
        max(range_bytes, metrics["size"] // MAX_RANGES, SAMPLES_PER_RANGE)
        // SAMPLES_PER_RANGE
    )
    sampled_df = (
        sizes_df.filter(pmod(xxhash64("doc_id"), bytes_per_sample) < col("size"))
        .select("doc_id")
        .distinct()
    )
    ids = sorted(sampled_df.toArrow()["doc_id"].to_pylist())
    return sorted(
        {
            *ids[SAMPLES_PER_RANGE - 1 : -SAMPLES_PER_RANGE // 2 : SAMPLES_PER_RANGE],
            metrics["last"],
        }
    )


def get_range_index(doc_id: Column, upper_bounds: list[int]) -> Column:
    """Return the zero-based index of the range containing ``doc_id``. Null ids map to the first range."""
    return count_below(nested_literal(upper_bounds, "array<long>"), doc_id)
