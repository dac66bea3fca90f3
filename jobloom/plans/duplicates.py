"""Identify duplicate postings and select the record to keep for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    md5,
    size,
    sort_array,
    struct,
    substring,
    unix_date,
    when,
)

from jobloom.functions.text import is_not_blank, tidy
from jobloom.operators.dedup import deduplicate_by_key
from jobloom.operators.joins import join_group_stats
from jobloom.operators.near_duplicates import find_near_duplicates
from jobloom.operators.similarity_join import SimilarityJoin, MatchTolerance, order_key
from jobloom.plans import normalize
from jobloom.scratch import checkpoint, checkpoint_with_count
from jobloom.session import run_concurrently
from jobloom.sources.rules import RuleBook

# Deduplication key: records that match on these columns are exact duplicates.
POSTING_KEY = ("source", "title_key", "company_key", "primary_city")
# Blocking key: postings in the same block are near duplicates if title, date and salary are also close.
BLOCK_KEY = ("source", "company_key", "primary_city")

NEAR_DUPLICATE_TOLERANCE = MatchTolerance(threshold=0.92, max_days=14, max_gap=0.3)
# Description length adds up to one quality point, reaching the maximum at this many characters.
FULL_DESCRIPTION_LENGTH = 5_000


def with_matching_columns(raw: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the columns used for matching: keys, locations, dates, salary, job_id and quality. Requires source."""
    parsed_df = normalize.with_salary(
        normalize.with_dates(
            normalize.with_locations(normalize.with_text_keys(raw), rules)
        )
    )
    with_length_df = parsed_df.withColumn(
        "_description_length", length(tidy(col("job_description")))
    )
    return with_length_df.withColumns(
        {"job_id": _job_id(), "quality": _quality_score(col("_description_length"))}
    )


def _job_id() -> Column:
    """Hash a posting's identifying fields into an ID that is stable across crawls."""
    date_text = concat(
        coalesce("posted_date", "deadline").cast("string"), lit(" 00:00:00")
    )
    amounts = (
        col(f"salary_{bound}_original").try_cast("decimal(38,1)").cast("string")
        for bound in ("min", "max")
    )
    return substring(
        md5(array_join(array(*POSTING_KEY, date_text, *amounts), "||", "")), 1, 16
    )


def _quality_score(description_length: Column) -> Column:
    """Score a record's completeness."""
    weighted_checks = (
        (4, isnotnull("salary_avg")),
        (2, isnotnull("posted_date")),
        (2, description_length.isNotNull()),
        (1, isnotnull("deadline")),
        (1, is_not_blank(col("company_industry"))),
        (1, is_not_blank(col("tech_stack"))),
    )
    length_score = (
        least(coalesce(description_length, lit(0)), lit(FULL_DESCRIPTION_LENGTH))
        / FULL_DESCRIPTION_LENGTH
    )
    return (
        sum(
            when(is_present, weight).otherwise(0)
            for weight, is_present in weighted_checks
        )
        + length_score
    )


def select_best_records(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the best record per ``POSTING_KEY``, with the group's record count as ``copies``.

    Records are ranked by highest quality, then highest salary, then lowest row_id.
    Keeps the key columns, row_id, quality, salary_avg and ``extra_columns``.
    """
    sort_key = struct(-col("quality"), -coalesce("salary_avg", lit(0.0)), col("row_id"))
    columns = dict.fromkeys(
        (*POSTING_KEY, "row_id", "quality", "salary_avg", *extra_columns)
    )
    return deduplicate_by_key(records_df.select(*columns), POSTING_KEY, sort_key)


def winners(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Checkpoint the result of ``select_best_records`` for reuse across the near-duplicate detection steps."""
    return checkpoint(select_best_records(records_df, "posted_date", *extra_columns))


def _to_blocked_records(best_df: DataFrame) -> DataFrame:
    return best_df.filter(col("title_key") != "").select(
        col("row_id").alias("id"),
        struct(*BLOCK_KEY).alias("block"),
        order_key(col("title_key")).alias("key"),
        unix_date("posted_date").alias("day"),
        col("salary_avg").alias("amount"),
    )


def find_near_duplicate_pairs(best_df: DataFrame, *, exact: bool = True) -> DataFrame:
    """Find pairs of ``winners`` rows in the same block with similar titles and compatible dates and salaries."""
    return SimilarityJoin(NEAR_DUPLICATE_TOLERANCE, exact).pairs(
        _to_blocked_records(best_df)
    )


def _find_near_duplicates(best_df: DataFrame) -> DataFrame:
    return find_near_duplicates(
        _to_blocked_records(best_df), NEAR_DUPLICATE_TOLERANCE
    ).withColumnRenamed("id", "row_id")


def with_duplicate_status(best_df: DataFrame) -> DataFrame:
    """Add a ``kept`` flag to ``winners`` rows and, for near duplicates, the retained row_id as ``duplicate_of``."""
    return best_df.join(_find_near_duplicates(best_df), "row_id", "left").withColumn(
        "kept", isnull("duplicate_of")
    )


def find_redundant_rows(best_df: DataFrame) -> DataFrame:
    """Return the row_ids to drop from ``winners``: near duplicates, then all but the first remaining row per job_id.

    Job IDs are 64-bit hashes, so a few collisions are expected among billions of postings.
    """
    collision_counts_df = best_df.groupBy("job_id").count().filter(col("count") > 1)
    near_duplicates_df, (colliding_ids_df, num_colliding_ids) = run_concurrently(
        best_df.sparkSession,
        lambda: _find_near_duplicates(best_df).select("row_id"),
        lambda: checkpoint_with_count(collision_counts_df),
    )
    if not num_colliding_ids:
        return near_duplicates_df
    colliding_rows_df = checkpoint(
        best_df.join(colliding_ids_df, "job_id", "left_semi").join(
            near_duplicates_df, "row_id", "left_anti"
        )
    )
    first_rows_df = colliding_rows_df.groupBy("job_id").agg(
        F.min("row_id").alias("row_id")
    )
    return near_duplicates_df.union(
        colliding_rows_df.join(first_rows_df, "row_id", "left_anti").select("row_id")
    )


def build_lineage(records_df: DataFrame) -> DataFrame:
    """Return each record's ``outcome``, with the kept_row_id, job_id and ``records`` count of its final posting.

    The outcome is 'kept', or the first reason for dropping it: 'exact_duplicate', 'near_duplicate' or 'same_id'.
    """
    columns = (
        "row_id",
        "file_name",
        *POSTING_KEY,
        "quality",
        "salary_avg",
        "posted_date",
        "job_id",
    )
    projected_df = checkpoint(records_df.select(*columns))
    best_df = winners(projected_df, "job_id")
    survivor_map_df = with_duplicate_status(best_df).select(
        *POSTING_KEY,
        "copies",
        col("row_id").alias("winner"),
        coalesce("duplicate_of", "row_id").alias("survivor"),
    )
    survivor_map_df = checkpoint(survivor_map_df)
    survivors_df = survivor_map_df.groupBy("survivor").agg(
        F.sum("copies").alias("records"), count("*").alias("winners")
    )
    # Window partitions stay small because only a few surviving records ever share a job_id.
    job_id_window = Window.partitionBy("job_id")
    postings_df = survivors_df.join(
        best_df.selectExpr("row_id AS survivor", "job_id"), "survivor"
    ).withColumns(
        {
            "kept_row_id": F.min("survivor").over(job_id_window),
            "records": F.sum("records").over(job_id_window),
        }
    )
    key_lineage_df = join_group_stats(
        survivor_map_df,
        postings_df,
        ["survivor"],
        group_size="winners",
        spread_by=["winner"],
    )
    row_id = col("row_id")
    outcome = (
        when(row_id == col("kept_row_id"), "kept")
        .when(row_id != col("winner"), "exact_duplicate")
        .when(row_id != col("survivor"), "near_duplicate")
        .otherwise("same_id")
    )
    record_keys_df = projected_df.select("row_id", "file_name", *POSTING_KEY)
    record_lineage_df = join_group_stats(
        record_keys_df,
        key_lineage_df,
        POSTING_KEY,
        group_size="copies",
        spread_by=["row_id"],
    )
    return record_lineage_df.select(
        "row_id",
        "file_name",
        outcome.alias("outcome"),
        "kept_row_id",
        "job_id",
        "records",
    )


def find_cross_board_duplicates(postings: DataFrame) -> DataFrame:
    """Find jobs advertised on multiple boards, with their date and salary ranges. Requires the text keys."""
    valid_df = postings.filter(
        isnotnull("source") & (col("title_key") != "") & (col("company_key") != "")
    )
    return (
        valid_df.groupBy("title_key", "company_key", "primary_city")
        .agg(
            sort_array(collect_set("source")).alias("sources"),
            F.min("posted_date").alias("first_posted"),
            F.max("posted_date").alias("last_posted"),
            F.min("salary_avg").alias("lowest_salary"),
            F.max("salary_avg").alias("highest_salary"),
        )
        .filter(size("sources") > 1)
    )
