"""Build an employer directory from the archive and link new records to it by company name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    isnull,
    length,
    lit,
    min_by,
    struct,
    transform,
)

from jobloom.functions.text import slug
from jobloom.operators.joins import look_up
from jobloom.operators.phrase_search import CHARACTERS, with_phrase_matches
from jobloom.scratch import checkpoint


def build_employer_directory(postings: DataFrame) -> DataFrame:
    """Return one row per employer_key with its archive_postings count and known_type.

    known_type is the most frequent non-null company type, with ties broken lexicographically.
    """
    keyed_df = postings.select(
        slug(col("company_name")).alias("employer_key"), "company_type"
    )
    type_counts_df = (
        keyed_df.filter(col("employer_key") != "")
        .groupBy("employer_key", "company_type")
        .count()
    )
    sort_key = struct(isnull("company_type"), -col("count"), "company_type")
    return type_counts_df.groupBy("employer_key").agg(
        F.sum("count").alias("archive_postings"),
        min_by("company_type", sort_key).alias("known_type"),
    )


def link(records: DataFrame, employers: DataFrame) -> DataFrame:
    """Return each raw record's row_id and company_key, with the longest directory entry contained in that key.

    ``employers`` is the output of ``build_employer_directory``. Ties in length are broken lexicographically.
    Each distinct key is searched once.
    """
    keyed_df = checkpoint(
        records.select("row_id", slug(col("company_name")).alias("company_key"))
    )
    phrases_df = employers.select(
        col("employer_key").alias("phrase"), "archive_postings", "known_type"
    )
    matches_df = with_phrase_matches(
        keyed_df.select("company_key").distinct(),
        col("company_key"),
        phrases_df,
        CHARACTERS,
        "found",
    )
    ranked_matches = transform(
        "found", lambda entry: struct(-length(entry["phrase"]), entry.alias("entry"))
    )
    longest_match_df = matches_df.select(
        "company_key", array_min(ranked_matches)["entry"].alias("entry")
    ).dropna()
    return look_up(keyed_df, longest_match_df, "company_key", "left").select(
        "row_id",
        "company_key",
        col("entry.phrase").alias("employer_key"),
        coalesce("entry.archive_postings", lit(0)).alias("archive_postings"),
        "entry.known_type",
    )
