"""Extract vocabulary skills from free text and delimited tag lists."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    when,
)

from jobloom.functions.columns import (
    nested_literal,
    string_array_literal,
    string_map_literal,
)
from jobloom.functions.text import slug

# Keywords that indicate an English requirement: the language itself and its common certificates.
ENGLISH_SKILL_KEYWORDS = ("english", "ielts", "toeic", "toefl", "cefr")

_SKILL_PUNCTUATION = "+#./-"
_WORD_BOUNDARY = f"[ {_SKILL_PUNCTUATION}]"
_TAG_SEPARATORS = "[,;/|]"
_BRANCHES_PER_GROUP = 6


@dataclass(frozen=True)
class Vocabulary:
    """The rows of ``skill_terms`` and a mapping from aliases to canonical skill names."""

    terms: Sequence[dict]
    aliases: Mapping[str, str]

    @cached_property
    def skills(self) -> list[str]:
        """All skill names in ascending order."""
        return sorted(term["skill"] for term in self.terms)

    def family_bits(self, families: Sequence[str]) -> dict[str, int]:
        """Map each skill to a bitmask in which bit i is set if the skill belongs to the i-th family."""
        masks = {family: 1 << bit for bit, family in enumerate(families)}
        return {
            term["skill"]: sum(
                map(masks.get, masks.keys() & (term.get("families") or ()))
            )
            for term in self.terms
        }

    def preferred(self, rank_col: str) -> list[str]:
        """Return the skills with a non-null ``rank_col``, in ascending rank order."""
        ranked = sorted(
            (term[rank_col], term["skill"])
            for term in self.terms
            if term.get(rank_col) is not None
        )
        return [skill for _, skill in ranked]


@dataclass(frozen=True)
class VocabularyTables:
    """``skill_terms`` and ``skill_aliases`` as DataFrames, supporting vocabularies of any size."""

    terms: DataFrame
    aliases: DataFrame


def fold(text: Column) -> Column:
    """Slugify ``text``, preserving the punctuation in skill names such as c++, c#, .net and ci/cd."""
    return slug(text, also_keep=_SKILL_PUNCTUATION)


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a regex for sorted ``terms`` that matches shared prefixes once and tries longer terms first."""
    suffix_patterns = {
        re.escape(prefix): _build_trie_pattern([term[1:] for term in prefix_terms])
        for prefix, prefix_terms in groupby(
            filter(None, terms), key=lambda term: term[0]
        )
    }
    branches = [prefix + suffix for prefix, suffix in suffix_patterns.items()]
    if len(branches) > 2 * _BRANCHES_PER_GROUP:
        # Alternatives are tried sequentially, so use a one-character lookahead to skip whole groups.
        groups = zip(
            batched(suffix_patterns, _BRANCHES_PER_GROUP),
            batched(branches, _BRANCHES_PER_GROUP),
        )
        branches = [
            f"(?=[{''.join(prefixes)}])(?:{'|'.join(group)})"
            for prefixes, group in groups
        ]
    if "" in terms:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def find_terms(normalized_text: Column, terms: Iterable[str]) -> Column:
    """Find all whole-word occurrences of ``terms`` in text normalised by ``fold``. Matches may overlap.

    A single scan finds the longest term at each word start, regardless of vocabulary size. Shorter terms
    at the same position ('spring' in 'spring boot') come from a prefix lookup, avoiding a second scan.
    """
    term_set = set(terms)
    if not term_set:
        return string_array_literal([])
    pattern = (
        f"{_WORD_BOUNDARY}(?=({_build_trie_pattern(sorted(term_set))}){_WORD_BOUNDARY})"
    )
    longest_matches = regexp_extract_all(
        concat(lit(" "), normalized_text, lit(" ")), lit(pattern), 1
    )

    expansions = {}
    for term in sorted(term_set):
        prefix_terms = term_set.intersection(
            term[: boundary.start()] for boundary in re.finditer(_WORD_BOUNDARY, term)
        )
        if prefix_terms:
            expansions[term] = [term, *sorted(prefix_terms)]
    expansion_map = nested_literal(expansions, "map<string,array<string>>")
    return flatten(
        transform(
            longest_matches, lambda term: coalesce(expansion_map[term], array(term))
        )
    )


def _normalize_tag(piece: Column) -> Column:
    return btrim(fold(piece), lit(" .-"))


def split_tags(tag_list: Column) -> Column:
    """Split a delimited list into normalised tags."""
    return transform(split(tag_list, _TAG_SEPARATORS), _normalize_tag)


def is_token(spelling: Column) -> Column:
    """Check whether a tag is a valid token: either longer than one character or the language 'r'."""
    return (length(spelling) > 1) | (spelling == "r")


def tokens(tags: Column, aliases: Column) -> Column:
    """Resolve the output of ``split_tags`` through the ``aliases`` map and keep the valid tokens."""
    return F.filter(
        transform(tags, lambda spelling: coalesce(aliases[spelling], spelling)),
        is_token,
    )


def extract_listed_skills(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the ``tokens`` of ``text`` that are vocabulary skills, preserving their order."""
    valid_skills = {
        skill: skill for skill in vocabulary.skills if len(skill) > 1 or skill == "r"
    }
    skill_by_tag = {
        tag: skill
        for tag, skill in {**valid_skills, **vocabulary.aliases}.items()
        if skill in valid_skills
    }
    # Normalisation preserves ASCII letters, so skip tags whose letter count exceeds the longest known tag's length.
    max_length = max(map(len, skill_by_tag), default=0)
    too_long_pattern = rf"\A(?:\P{{Lower}}*+\p{{Lower}}){{{max_length + 1}}}"

    def lookup_skill(piece: Column) -> Column:
        is_candidate = (octet_length(piece) <= max_length) | ~piece.rlike(
            too_long_pattern
        )
        return when(
            is_candidate, string_map_literal(skill_by_tag)[_normalize_tag(piece)]
        )

    return array_compact(transform(split(text, _TAG_SEPARATORS), lookup_skill))
