"""Normalise free-text locations to canonical city names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    get,
    initcap,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)

from jobloom.functions.columns import string_array_literal, string_map_literal
from jobloom.functions.text import slug, tidy, remove_words

# Cities listed individually in reports.
HUB_CITIES = ("Ha Noi", "Ho Chi Minh", "Da Nang", "Can Tho", "Hai Phong")
OTHER_CITIES = "Others"

# English and Vietnamese stop words meaning "new" or "city", which do not help identify a location.
_FILLER_WORDS = ("moi", "new", "tp", "thanh pho")
# Matches slugs that describe a work mode or "N other places" rather than a location.
_NON_LOCATION_PATTERN = r"remote|hybrid|work depending on project|^[0-9]+ noi khac$"


def extract_location_slugs(location: Column) -> Column:
    """Split location text into an array of slugs, preserving order. Return an empty array if there are none."""
    parts = split(coalesce(tidy(location), lit("")), r"[,&/|]| -(?= )")
    cleaned_parts = transform(
        parts, lambda part: regexp_replace(part, r"\([^)]*\)", " ")
    )
    return array_remove(
        transform(cleaned_parts, lambda part: remove_words(slug(part), _FILLER_WORDS)),
        "",
    )


def resolve_cities(location_slugs: Column, aliases: Column) -> Column:
    """Map the output of ``extract_location_slugs`` to distinct city names using ``aliases``, preserving order."""

    def resolve_city(location_slug: Column) -> Column:
        non_location_label = when(
            location_slug.rlike(_NON_LOCATION_PATTERN), OTHER_CITIES
        )
        return coalesce(
            non_location_label, aliases[location_slug], initcap(location_slug)
        )

    return array_distinct(transform(location_slugs, resolve_city))


def city_list(location: Column, aliases: Mapping[str, str]) -> Column:
    """Return the distinct cities in ``location`` in order of appearance, or an empty array if there are none."""
    return resolve_cities(extract_location_slugs(location), string_map_literal(aliases))


def primary_city(cities: Column) -> Column:
    """Return the first hub city in the array, falling back to its first element."""
    return coalesce(
        get(array_intersect(cities, string_array_literal(HUB_CITIES)), 0),
        get(cities, 0),
    )


def bucket_city(city: Column) -> Column:
    """Map non-hub cities to Others, leaving hub cities and nulls unchanged."""
    return when(~city.isin(*HUB_CITIES), OTHER_CITIES).otherwise(city)
