"""Derive source and crawl time metadata from crawl file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

from jobloom.functions.columns import empty_to_null
from jobloom.functions.dates import parse_timestamp
from jobloom.functions.text import slug

# Known job boards, in matching order, and their default currencies.
BOARD_CURRENCIES = {"boarda": "USD", "boardb": "VND", "boardc": "VND"}

_TIMESTAMP_PATTERN = r"([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})"


def file_stem(file_path: Column) -> Column:
    """Return the base name without its last extension, or the partition value for a file in ``crawl=<name>``."""
    crawl_name = empty_to_null(
        regexp_extract(file_path, r"(?:^|/)crawl=([^/]*)/[^/]*\z", 1)
    )
    stem = regexp_replace(substring_index(file_path, "/", -1), r"\.[^.]*\z", "")
    return coalesce(when(file_path.contains("crawl="), crawl_name), stem)


def parse_source_name(label: Column) -> Column:
    """Return the known job board found in ``label``, falling back to the label's slug, or null if that is empty."""
    lowercase_label = lower(label)
    board_matches = (
        when(lowercase_label.contains(board), board) for board in BOARD_CURRENCIES
    )
    return coalesce(*board_matches, empty_to_null(slug(label)))


def parse_crawl_time(stem: Column) -> Column:
    """Parse the first YYYYMMDD_HHMMSS timestamp in a file stem; return null if it is missing or invalid."""
    return parse_timestamp(
        regexp_replace(
            regexp_extract(stem, _TIMESTAMP_PATTERN, 0),
            _TIMESTAMP_PATTERN,
            "$1-$2-$3 $4:$5:$6",
        )
    )


def build_crawl_name(board: Column, start_time: Column) -> Column:
    """Build a crawl output name in the format that ``parse_source_name`` and ``parse_crawl_time`` expect."""
    timestamp = translate(substring(start_time.cast("string"), 1, 19), " -:", "_")
    return concat(board, lit("_jobs_"), timestamp)
