"""Keyword classifiers for work mode, seniority, role family and company type.

Each rule table is embedded as a single array literal and scanned for the first match. The query
plan therefore does not grow with the number of rules, and no join is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    regexp_replace,
    size,
    when,
)

from jobloom.functions import experience
from jobloom.functions.columns import (
    nested_literal,
    contains_any,
    let,
    string_array_literal,
    string_map_literal,
)
from jobloom.functions.text import slug

UNKNOWN_LEVEL = "Unknown"
OTHER_ROLES = "Other IT Roles"

# Programming languages to look for in job titles, in priority order.
LANGUAGE_HINTS = ("python", "java", "typescript", "php", "go", "kotlin", "swift", "sql")

_ROLE_RULE_FIELDS = "any_of array<string>, none_of array<string>"


def _first_matching_label(
    rules: Sequence[dict], fields_ddl: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first matching rule's label, or null. ``fields_ddl`` declares the fields that ``predicate`` reads."""
    return aggregate(
        nested_literal(list(rules), f"array<struct<label string, {fields_ddl}>>"),
        lit(None).cast("string"),
        lambda acc, rule: coalesce(acc, when(predicate(rule), rule["label"])),
    )


def _contains_any_phrase(text: Column, phrases: Column) -> Column:
    return exists(phrases, lambda phrase: text.contains(phrase))


def classify_work_mode(stated_mode: Column, text: Column | None = None) -> Column:
    """Classify as onsite, hybrid, remote or unknown from the stated mode, falling back to the posting text."""

    def classify_stated_mode(mode_slug: Column) -> Column:
        return (
            when(mode_slug.contains("hybrid"), "hybrid")
            .when(
                contains_any(mode_slug, "remote", "wfh")
                | (mode_slug == "work from home"),
                "remote",
            )
            .when(contains_any(mode_slug, "office", "onsite", "on site"), "onsite")
        )

    def classify_text(text_slug: Column) -> Column:
        is_remote = contains_any(text_slug, "remote", "wfh", "work from home")
        return when(text_slug.contains("hybrid"), "hybrid").when(is_remote, "remote")

    fallbacks = [] if text is None else [let(slug(text), classify_text)]
    return coalesce(
        let(slug(stated_mode), classify_stated_mode), *fallbacks, lit("unknown")
    )


def build_level_search_text(title_slug: Column) -> Column:
    """Expand the abbreviations sr and jr in a title slug for matching against level rules."""
    expanded = regexp_replace(
        regexp_replace(title_slug, r"\bsr ", "senior "), r"\bjr ", "junior "
    )
    return when(contains_any(title_slug, "sr ", "jr "), expanded).otherwise(title_slug)


def match_level_keyword(search_text: Column, rules: Sequence[dict]) -> Column:
    """Return the label of the first level rule whose keyword appears in ``search_text``, or null."""
    label_by_keyword = {}
    for rule in rules:
        if rule["keyword"] is not None and rule["label"] is not None:
            label_by_keyword.setdefault(rule["keyword"], rule["label"])
    matches = let(
        search_text,
        lambda text: F.filter(
            string_array_literal(label_by_keyword),
            lambda keyword: text.contains(keyword),
        ),
    )
    return string_map_literal(label_by_keyword)[get(matches, 0)]


def classify_seniority(
    stated_level: Column, title_level: Column, title_slug: Column, years: Column
) -> Column:
    """Derive seniority from the stated level, then the title, then years of experience, defaulting to Unknown.

    ``stated_level`` and ``title_level`` come from the level rules. A few title keywords override ``title_level``.
    """

    def get_title_override(title: Column) -> Column:
        is_expert = contains_any(title, "chuyen gia", "expert") | (
            title.contains("specialist") & years.isNull()
        )
        return when(contains_any(title, "truong phong", "head of"), "Manager").when(
            is_expert, "Senior"
        )

    experience_level = experience.bucket_experience(years, experience.SENIORITY_LEVELS)
    return coalesce(
        stated_level,
        let(title_slug, get_title_override),
        title_level,
        experience_level,
        lit(UNKNOWN_LEVEL),
    )


def build_role_search_text(
    title_slug: Column, stack_slug: Column, description_slug: Column
) -> Column:
    """Concatenate the title, stack and description slugs for matching against role rules."""
    # Padding lets a phrase like ' qa ' match at either end; the double space stops matches crossing the title boundary.
    space = lit(" ")
    return concat(
        space, title_slug, space, space, stack_slug, space, description_slug, space
    )


def _role_rule_matches(text: Column, rule: Column) -> Column:
    return _contains_any_phrase(text, rule["any_of"]) & ~_contains_any_phrase(
        text, rule["none_of"]
    )


def classify_role_family(search_text: Column, rules: Sequence[dict]) -> Column:
    """Return the label of the first rule matching the output of ``build_role_search_text``, or ``OTHER_ROLES``.

    A rule matches if the text contains at least one ``any_of`` phrase and no ``none_of`` phrase.
    """
    label = let(
        search_text,
        lambda text: _first_matching_label(
            rules, _ROLE_RULE_FIELDS, partial(_role_rule_matches, text)
        ),
    )
    return coalesce(label, lit(OTHER_ROLES))


def get_matching_role_priorities(search_text: Column, rules: Sequence[dict]) -> Column:
    """Return the priorities of all rules matching the output of ``build_role_search_text``, the applied rule first."""
    rules_array = nested_literal(
        list(rules), f"array<struct<priority bigint, {_ROLE_RULE_FIELDS}>>"
    )
    return let(
        search_text,
        lambda text: F.filter(rules_array, partial(_role_rule_matches, text))[
            "priority"
        ],
    )


def extract_language_hint(title_slug: Column) -> Column:
    """Return the first ``LANGUAGE_HINTS`` entry found in the title, ignoring word boundaries."""
    hints = string_array_literal(LANGUAGE_HINTS)
    return let(
        title_slug,
        lambda title: get(F.filter(hints, lambda hint: title.contains(hint)), 0),
    )


def company_type(get_slug: Callable[[str], Column], rules: Sequence[dict]) -> Column:
    """Return the label of the first rule with at least ``min_hits`` matching phrases in its search columns.

    ``get_slug`` returns the slug of a raw column by name. Rules with the same search columns share one search text.
    """
    column_groups = list(dict.fromkeys(tuple(rule["searched"]) for rule in rules))
    indexed_rules = [
        {**rule, "search_no": column_groups.index(tuple(rule["searched"]))}
        for rule in rules
    ]

    def match_rules(texts: Column) -> Column:
        def has_min_hits(rule: Column) -> Column:
            hits = F.filter(
                rule["any_of"], lambda phrase: texts[rule["search_no"]].contains(phrase)
            )
            return size(hits) >= rule["min_hits"]

        return _first_matching_label(
            indexed_rules,
            "search_no int, any_of array<string>, min_hits int",
            has_min_hits,
        )

    search_texts = array(
        *(concat_ws(" ", *map(get_slug, columns)) for columns in column_groups)
    )
    return let(search_texts.cast("array<string>"), match_rules)
