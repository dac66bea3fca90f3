"""Licence detection by the Dice coefficient of word bigrams, using only Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    col,
    concat,
    element_at,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from jobloom.functions.columns import nested_literal, let
from jobloom.llm.expressions import (
    build_struct,
    shingle_hashes,
    text_or_empty,
    with_struct_fields,
)
from jobloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    default_templates,
)
from jobloom.operators.tallies import create_literal_df

# Templates are embedded in the query plan as literals, so their total length is capped.
MAX_TEMPLATE_CHARACTERS = 8 << 20

# Delimiters for paragraphs (including inside code comments), lines, and sentences or clauses.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"(?<=[.!?;])\s++| [-–—] |\n")
_NEGATION_PATTERN = r"(?:not|n['’]t|never|no longer) (?:licensed|released|distributed|available) under(?:(?![.!?;]\s| [-–—] ).)*+"
_SPDX_TAG = "SPDX-License-Identifier:"
_TEMPLATES_SCHEMA = "array<struct<license:string,family:string,bigrams:array<long>>>"


def bigrams(text: Column) -> Column:
    """Return the hashes of a text's distinct word bigrams.

    Case, punctuation, comment markers, line breaks and URLs are ignored, and 'licence' is normalised to 'license'.
    Negated clauses such as 'not licensed under ...' are removed.
    """
    lowered = replace(lower(text), lit("licenc"), lit("licens"))
    cleaned = regexp_replace(
        lowered, rf"(?=[hn])(?:https?://\S++|{_NEGATION_PATTERN})", " "
    )
    return array_distinct(
        shingle_hashes(regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}]++"), 0), 2)
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Compute each template's bigrams with the same expression that is applied to the documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The licence templates have more than {MAX_TEMPLATE_CHARACTERS:,} characters."
        )
    df = create_literal_df(
        spark,
        map(Template._asdict, templates),
        "license string, family string, text string",
    )
    return [
        row.asDict()
        for row in df.select(
            "license", "family", bigrams(col("text")).alias("bigrams")
        ).collect()
    ]


def _find_candidate_passages(text: Column, known_bigrams: Column) -> Column:
    """Return runs of consecutive lines that each have roughly half or more of their bigrams in ``known_bigrams``.

    This captures a multi-paragraph licence as one passage, regardless of how much other text surrounds it.
    """

    def mask_unrelated_line(line: Column) -> Column:
        is_unrelated = let(
            bigrams(line),
            lambda hashes: 2 * size(array_intersect(known_bigrams, hashes)) + 1
            < size(hashes),
        )
        return when(is_unrelated, lit("\n")).otherwise(line)

    return split(
        array_join(transform(split(text, r"\n"), mask_unrelated_line), " "), r"\n"
    )


def _split_spdx_expressions(text: Column) -> Column:
    """Split SPDX expressions such as 'MIT OR Apache-2.0' into one tag per identifier."""
    expressions = array_join(regexp_extract_all(text, lit(f"{_SPDX_TAG}(.*+)"), 1), " ")
    identifiers = regexp_extract_all(expressions, lit(r"[\w.-]++"), 0)
    return transform(identifiers, lambda identifier: concat(lit(_SPDX_TAG), identifier))


def _find_best_match(
    passage: Column, templates: Column, threshold: float, min_ratio: float
) -> Column:
    """Return the best template match for a passage's bigrams, or null if none reaches the threshold."""

    def has_similar_size(template: Column) -> Column:
        return size(passage).between(
            min_ratio * size(template["bigrams"]), size(template["bigrams"]) / min_ratio
        )

    def score_template(template: Column) -> Column:
        overlap = size(array_intersect(template["bigrams"], passage))
        dice = 2 * overlap / (size(template["bigrams"]) + size(passage))
        return build_struct(
            unlikeness=-dice,
            shortness=-overlap,
            license=template["license"],
            family=template["family"],
        )

    matches = transform(F.filter(templates, has_similar_size), score_template)
    return array_min(F.filter(matches, lambda match: -match["unlikeness"] >= threshold))


def match_licenses(
    spark: SparkSession, text: Column, templates: Sequence[Template], threshold: float
) -> Column:
    """Return a text's licence matches, best first, as structs of ``license``, ``family`` and ``dice``.

    A Dice coefficient of t requires at least t / (2 - t) of each side's bigrams to overlap. This bound allows two
    lossless pruning steps: a template is skipped for the whole text if the text has too few of its bigrams, and
    for a passage if their sizes differ too much.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1.")
    prepared = _prepare_templates(spark, templates)
    min_ratio = threshold / (2 - threshold) * (1 - 1e-12)
    vocabulary = nested_literal(
        sorted({bigram for template in prepared for bigram in template["bigrams"]}),
        "array<long>",
    )

    def prune_templates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = min_ratio * size(template["bigrams"])
            return (size(known_bigrams) >= min_overlap) & (
                size(array_intersect(template["bigrams"], known_bigrams)) >= min_overlap
            )

        return F.filter(nested_literal(prepared, _TEMPLATES_SCHEMA), has_min_overlap)

    def match_passages(known_bigrams: Column, candidates: Column) -> Column:
        segments = (split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
        passages = array_distinct(
            concat(
                array(text),
                _find_candidate_passages(text, known_bigrams),
                _split_spdx_expressions(text),
                *segments,
            )
        )
        passage_bigrams = transform(
            when(size(candidates) > 0, passages).otherwise(array()), bigrams
        )
        matches = transform(
            passage_bigrams,
            lambda passage: _find_best_match(passage, candidates, threshold, min_ratio),
        )
        return sort_array(array_compact(matches))

    def deduplicate_matches(matches: Column) -> Column:
        def build_ranked_entry(license_id: Column) -> Column:
            match = element_at(
                matches, array_position(matches["license"], license_id).cast("int")
            )
            neg_overlap = array_min(
                F.filter(matches, lambda other: other["license"] == license_id)[
                    "shortness"
                ]
            )
            entry = build_struct(
                license=license_id, family=match["family"], dice=-match["unlikeness"]
            )
            return build_struct(
                void=license_id == ALL_RIGHTS_RESERVED,
                shortness=neg_overlap,
                doubt=match["unlikeness"],
                entry=entry,
            )

        return sort_array(
            transform(array_distinct(matches["license"]), build_ranked_entry)
        )["entry"]

    def find_matches(known_bigrams: Column) -> Column:
        return let(
            prune_templates(known_bigrams),
            lambda candidates: match_passages(known_bigrams, candidates),
        )

    all_bigrams = flatten(
        transform(array_append(_split_spdx_expressions(text), text), bigrams)
    )
    return let(
        let(array_intersect(vocabulary, all_bigrams), find_matches), deduplicate_matches
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add all detected ``licenses``, plus the ``license``, ``family`` and ``dice`` of the best match.

    The full text, each run of licence-like lines, and each paragraph, line and sentence is matched to its most
    similar template. Ties are broken by most shared bigrams, then by the identifier that sorts first. A licence's
    ``dice`` is that of its most similar passage. The best licence is the one with the most shared bigrams in a
    passage; 'All rights reserved' ranks first only when no other licence matches.

    If nothing matches, as with null and empty texts, the list is empty and the other three columns are null. Duplicate
    rows get the same result, empty input gives empty output, and columns with these four names are overwritten.
    """
    templates = default_templates() if templates is None else templates

    def build_summary(matches: Column) -> Column:
        best = get(matches, 0)
        return build_struct(
            license=best["license"],
            family=best["family"],
            dice=best["dice"],
            licenses=matches,
        )

    matches = match_licenses(
        documents.sparkSession, text_or_empty(), templates, threshold
    )
    return with_struct_fields(documents, let(matches, build_summary))
