"""Approximate aggregations using fixed-size sketches, with a single scan and bounded shuffle size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from jobloom.functions.columns import empty_to_null
from jobloom.operators.quantiles import QUARTILES
from jobloom.operators.tallies import with_total_row
from jobloom.plans import normalize

# 2^15 HyperLogLog registers give a standard error of about 0.6 percent.
DISTINCT_SKETCH_BITS = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# With this many counters, the error in a title's count is below 0.0003 of the total row count.
TITLE_COUNTERS = 10_000
# Midpoint between the share at which a title must be reported and the share below which it must be excluded.
MIN_FREQUENT_TITLE_SHARE = 0.0045
# Partial sketches are first merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct companies, titles and descriptions, per source and in total."""
    metric_columns = {
        "companies": "company_key",
        "titles": "title_key",
        "descriptions": "job_description",
    }
    normalized_df = normalize.with_tidied(
        normalize.with_text_keys(raw), "job_description"
    )
    sketches = (
        hll_sketch_agg(
            when(col(column) != "", xxhash64(column)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, column in metric_columns.items()
    )
    return with_total_row(
        normalized_df.groupBy("source", _merge_group()).agg(
            count("*").alias("raw_rows"), *sketches
        ),
        "source",
        coalesce(F.sum("raw_rows"), lit(0)).alias("raw_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in metric_columns
        ),
    )


def estimate_salary_quartiles(postings: DataFrame) -> DataFrame:
    """Count postings with a salary and estimate their quartiles, per role family and level.

    Each quartile is an observed salary, not an interpolated value.
    """
    approx_quartiles = percentile_approx(
        "salary_avg", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        postings.filter(isnotnull("salary_avg"))
        .groupBy("job_title_group", "level")
        .agg(
            count("*").alias("postings"),
            *(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def estimate_frequent_titles(raw: DataFrame) -> DataFrame:
    """Return the title keys found in roughly 0.5 percent of rows or more, with their estimated_rows."""
    keys_df = normalize.with_text_keys(raw).select(
        empty_to_null(col("title_key")).alias("key")
    )
    # Add a null row, as merging needs at least one sketch even for empty input. Null keys are dropped from the result.
    keys_df = keys_df.union(raw.sparkSession.range(0, 1, 1, 1).select(lit(None)))
    sketches_df = keys_df.groupBy(_merge_group()).agg(
        count("key").alias("counted"),
        call_function("approx_top_k_accumulate", col("key"), lit(TITLE_COUNTERS)).alias(
            "sketch"
        ),
    )
    merged_df = sketches_df.repartition(1).agg(
        F.sum("counted").alias("counted"),
        call_function("approx_top_k_combine", col("sketch"), lit(TITLE_COUNTERS)).alias(
            "sketch"
        ),
    )
    top_titles = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / MIN_FREQUENT_TITLE_SHARE))
    )
    return (
        merged_df.select(
            "counted", inline(top_titles).alias("title_key", "estimated_rows")
        )
        .filter(col("estimated_rows") >= col("counted") * MIN_FREQUENT_TITLE_SHARE)
        .drop("counted")
        .dropna()
    )
