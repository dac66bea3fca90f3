"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, nullif, transform, when


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal of any size, sent to Spark in one call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value)), schema)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return nested_literal(list(values), "array<string>")


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a ``map<string,string>`` literal. Looking up a missing key returns null."""
    return nested_literal(dict(entries), "map<string,string>")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates a subexpression in every CASE branch and for every element passed to a lambda.
    """
    return transform(array(value), lambda x: func(x))[0]


def contains_any(text: Column, *substrings: str) -> Column:
    """Check whether ``text`` contains any of the literal ``substrings``."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
