"""Parse dates and timestamps from dirty text without raising or depending on the time zone or current date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    weekday,
    when,
)

from jobloom.functions.columns import let, string_array_literal
from jobloom.functions.text import tidy

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A failed cast throws an expensive exception internally, so reject months above 12 before casting.
_YEAR_FIRST_DATE = r"\A(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])-[0-9]{1,2}(?=[ T]|\z)"
_YEAR_LAST_DATE = r"\A([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_date(text: Column, *, day_first: bool) -> Column:
    """Parse dates like '2026-04-09' (with an optional time) or '9/4/2026'; return null for anything else.

    ``day_first`` sets the preferred day/month order for the second format. If that date is invalid, try the other order.
    """
    replacements = ("$3-$2-$1", "$3-$1-$2") if day_first else ("$3-$1-$2", "$3-$2-$1")

    def parse_first_valid_date(cleaned_text: Column) -> Column:
        year_first = (
            regexp_replace(cleaned_text, _YEAR_LAST_DATE, replacement)
            for replacement in replacements
        )
        candidates = (
            get(regexp_extract_all(date, lit(_YEAR_FIRST_DATE), 0), 0)
            for date in year_first
        )
        return coalesce(*(date.try_cast("date") for date in candidates))

    fallback_date = let(tidy(text), parse_first_valid_date)
    return when(text.rlike(_ISO_DATE), text.try_cast("date")).when(
        text.isNotNull(), fallback_date
    )


def parse_timestamp(text: Column) -> Column:
    """Parse exactly 'YYYY-MM-DD HH:MM:SS' as ``timestamp_ntz``; return null for anything else."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def month_label(date: Column) -> Column:
    """Format a date as a year-month string such as '2026-02'."""
    return substring(date.cast("string"), 1, 7)


def day_name(date: Column) -> Column:
    """Return the weekday abbreviation (Mon to Sun), regardless of locale."""
    return string_array_literal(DAY_NAMES)[weekday(date)]
