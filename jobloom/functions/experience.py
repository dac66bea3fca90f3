"""Parse years of experience and bucket them into career stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    bround,
    get,
    lit,
    regexp_extract_all,
    size,
    when,
)

from jobloom.functions.columns import let
from jobloom.functions.text import NUMBER_PATTERN

# Labels for the five experience buckets, as year ranges and as seniority levels.
EXPERIENCE_BANDS = ("<1 year", "1-2 years", "3-4 years", "5-8 years", ">8 years")
SENIORITY_LEVELS = ("Intern/Fresher", "Junior", "Middle", "Senior", "Lead")


def parse_years(text: Column) -> Column:
    """Extract the number in ``text`` or, if there are several, the midpoint of their range rounded to one decimal."""

    def compute_midpoint(numbers: Column) -> Column:
        midpoint = bround((array_min(numbers) + array_max(numbers)) / 2, 1)
        return when(size(numbers) > 1, midpoint).otherwise(get(numbers, 0))

    return let(
        regexp_extract_all(text, lit(NUMBER_PATTERN), 0).cast("array<double>"),
        compute_midpoint,
    )


def bucket_experience(years: Column, labels: tuple[str, ...]) -> Column:
    """Map ``years`` to one of five ``labels``, using the thresholds < 1, < 3, < 5, <= 8 and > 8."""
    return (
        when(years < 1, labels[0])
        .when(years < 3, labels[1])
        .when(years < 5, labels[2])
        .when(years <= 8, labels[3])
        .when(years > 8, labels[4])
    )
