"""Match newly cleaned postings to their earlier versions in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, md5, to_json, unhex

from jobloom.plans import normalize


def match_keys(postings: DataFrame) -> DataFrame:
    """Return each posting's job_id and ``match_key``, a hash of its source, location, title_key and company_key."""
    keys_json = to_json(array("source", "location", "title_key", "company_key"))
    return normalize.with_text_keys(postings).select(
        "job_id", unhex(md5(keys_json)).alias("match_key")
    )


def filter_matching_keys(keys: DataFrame, other_keys: DataFrame) -> DataFrame:
    """Filter the output of ``match_keys`` to rows whose job_id or match_key appears in ``other_keys``.

    Semi joins avoid row fan-out when many rows share a key, and Spark can split the join on a skewed key.
    """
    by_id, by_key = (
        keys.join(other_keys.select(name).distinct(), name, "left_semi")
        for name in keys.columns
    )
    return by_id.unionByName(by_key).distinct()


def with_upsert_outcomes(
    archive: DataFrame, new_keys: DataFrame, replaced_keys: DataFrame
) -> DataFrame:
    """Add each row's upsert ``outcome`` (kept, updated or inserted) to the merged archive."""
    updated = filter_matching_keys(new_keys, replaced_keys).select(
        "job_id", lit("updated").alias("outcome")
    )
    outcomes = (
        new_keys.select("job_id")
        .join(updated, "job_id", "left")
        .fillna({"outcome": "inserted"})
    )
    return archive.join(outcomes, "job_id", "left").fillna({"outcome": "kept"})
