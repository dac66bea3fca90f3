"""Upsert cleaned postings into the stored archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobloom.jobs.result import JobResult
from jobloom.plans import archive
from jobloom.schemas import ARCHIVE_COLUMNS
from jobloom.scratch import checkpoint, stage_as_parquet
from jobloom.sources.versioned import VersionedTable

# Once the archive has this many parts, it is compacted into one before the next merge.
MAX_PARTS = 64


def run(
    cleaned: DataFrame, archive_table: VersionedTable, initial: DataFrame | None = None
) -> JobResult:
    """Write the next archive version and return it with each row's upsert outcome.

    A merge writes only the new postings and the ids they replace, and reads only the stored match keys of
    existing postings. An uninitialised archive is seeded from ``initial``, which is not modified. Readers see
    the previous version until the new one is committed, and rerunning after an interruption completes
    the merge.
    """
    new_postings = stage_as_parquet(cleaned.select(*ARCHIVE_COLUMNS))
    new_keys = checkpoint(archive.match_keys(new_postings))
    if initial is not None and not archive_table.parts():
        archive_table.append(
            initial.select(*ARCHIVE_COLUMNS), keys=archive.match_keys(initial)
        )
    if len(archive_table.parts()) >= MAX_PARTS:
        archive_table.replace(
            archive_table.read(), keys=_load_match_keys(archive_table)
        )
    existing_keys = (
        _load_match_keys(archive_table) if archive_table.parts() else new_keys.limit(0)
    )
    replaced_keys = checkpoint(archive.filter_matching_keys(existing_keys, new_keys))
    archive_table.append(
        new_postings, keys=new_keys, removed=replaced_keys.select("job_id")
    )
    return JobResult(
        archive.with_upsert_outcomes(archive_table.read(), new_keys, replaced_keys),
        {"version": archive_table.latest_version()},
    )


def _load_match_keys(table: VersionedTable) -> DataFrame:
    return (
        table.read_beside("keys")
        if table.has_beside("keys")
        else archive.match_keys(table.read())
    )
