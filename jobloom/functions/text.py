"""Unicode-aware text normalisation and accent-insensitive match keys."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    trim,
    when,
)

from jobloom.functions.columns import empty_to_null

# Title words that indicate seniority rather than role.
SENIORITY_WORDS = (
    "junior",
    "middle",
    "mid",
    "senior",
    "lead",
    "principal",
    "staff",
    "intern",
    "fresher",
    "manager",
)

# Enumerated because Java regexes test a list of characters in one step, but test ranges sequentially.
SLUG_CHARACTERS = string.ascii_lowercase + string.digits
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Spark SQL has no Unicode normalisation, but it bundles ICU. Calling ICU keeps text processing in the JVM.
# The optimizer cannot push filters past these calls, so filter rows before normalising them.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _nfc(text: Column) -> Column:
    return java_method(lit(_NORMALIZER), lit("compose"), text, lit(False))


def _nfkd(text: Column) -> Column:
    return java_method(lit(_NORMALIZER), lit("decompose"), text, lit(True))


def _has_non_ascii(text: Column) -> Column:
    return octet_length(text) > length(text)


def _collapse_separators(text: Column, word_class: str, separator_class: str) -> Column:
    """Collapse each run of separators into a single space and trim the result.

    Each match spans consecutive single-spaced words, which is several times faster than matching every separator.
    """
    words_pattern = f"{word_class}*(?: {word_class}+)*+"
    return trim(regexp_replace(text, f"({words_pattern}){separator_class}*", "$1 "))


def tidy(text: Column) -> Column:
    """Normalise to NFC, collapse Unicode whitespace and trim. Blank strings become null."""
    composed = when(_has_non_ascii(text), _nfc(text)).otherwise(text)
    return empty_to_null(
        _collapse_separators(composed, r"\P{IsWhite_Space}", r"\p{IsWhite_Space}")
    )


def is_not_blank(text: Column) -> Column:
    """Check whether ``text`` has a non-whitespace character, stopping at the first one. Never returns null."""
    return coalesce(text.rlike(r"(?U)\S"), lit(False))


def normalize_letters(text: Column) -> Column:
    """Lowercase ``text``, strip accents, and convert full-width letters and ligatures to plain letters."""
    lowered = lower(text)
    unaccented = replace(
        regexp_replace(_nfkd(lowered), r"\p{M}", ""), lit("đ"), lit("d")
    )
    return when(_has_non_ascii(text), unaccented).otherwise(lowered)


def slug(text: Column, also_keep: str = "") -> Column:
    """Convert ``text`` to single-spaced words of lowercase ASCII letters and digits. Null becomes an empty string.

    ``also_keep`` lists additional characters to preserve, in regex character class syntax.
    """
    allowed = SLUG_CHARACTERS + also_keep
    return coalesce(
        _collapse_separators(normalize_letters(text), f"[{allowed}]", f"[^{allowed}]"),
        lit(""),
    )


def remove_words(slug_col: Column, words: tuple[str, ...]) -> Column:
    """Remove whole words or phrases from a slug."""
    return rtrim(regexp_replace(slug_col, rf"\b(?:{'|'.join(words)})\b ?", ""))


def title_key(title: Column) -> Column:
    """Return the slug of a job title with seniority words removed."""
    return remove_words(slug(title), SENIORITY_WORDS)
