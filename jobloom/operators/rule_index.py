"""Apply any number of prioritized keyword rules using an inverted phrase index instead of evaluating each rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    get,
    least,
    lit,
    sort_array,
    struct,
    transform,
)

from jobloom.functions.columns import let
from jobloom.operators.phrase_search import CHARACTERS, with_phrase_matches


def _index_rules_by_phrase(rules: DataFrame) -> DataFrame:
    """Map each ``phrase`` to its rule references (``uses``). ``counts`` is true for a hit, false for an exclusion."""

    def explode_phrases(column: str, counts_as_hit: bool) -> DataFrame:
        rule_ref = struct(
            "priority", lit(counts_as_hit).alias("counts"), "min_hits", "label"
        ).alias("use")
        return rules.select(explode(array_distinct(column)).alias("phrase"), rule_ref)

    return (
        explode_phrases("any_of", True)
        .union(explode_phrases("none_of", False))
        .groupBy("phrase")
        .agg(collect_list("use").alias("uses"))
    )


def _filter_matching_rules(uses: Column) -> Column:
    """Return the matching rules from the sorted rule references in ``uses``.

    Sorting groups the references by rule with exclusions first, so each rule is evaluated at its first reference.
    """

    def is_match(rule_ref: Column, index: Column) -> Column:
        def is_same_rule(other_index: Column) -> Column:
            return get(uses, other_index)["priority"].eqNullSafe(rule_ref["priority"])

        return (
            rule_ref["counts"]
            & ~is_same_rule(index - 1)
            & is_same_rule(index + rule_ref["min_hits"] - 1)
        )

    return transform(
        F.filter(uses, is_match),
        lambda rule_ref: rule_ref.dropFields("counts", "min_hits"),
    )


def with_matching_rules(
    df: DataFrame, text: Column, rules: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the ``priority`` and ``label`` of each rule matched by phrases in ``text``, by priority."""
    matched = with_phrase_matches(
        df, text, _index_rules_by_phrase(rules), CHARACTERS, output_col
    )
    return matched.withColumn(
        output_col,
        let(sort_array(flatten(col(output_col)["uses"])), _filter_matching_rules),
    )


def with_first_label(
    df: DataFrame, searches: Sequence[tuple[Column, DataFrame]], output_col: str
) -> DataFrame:
    """Add ``output_col``, the label of the matching rule with the smallest priority value, or null if none matches.

    Each search is a (text, rules) pair. Rules have a unique ``priority`` and a ``label``. A rule matches if the text
    contains at least ``min_hits`` of its ``any_of`` phrases and none of its ``none_of`` phrases. A rule with
    ``min_hits <= 0`` always matches.
    """
    candidates = []
    match_cols = [f"_firing_{i}" for i in range(len(searches))]
    for (text, rules), column in zip(searches, match_cols):
        df = with_matching_rules(df, text, rules, column)
        candidates.append(get(column, 0))
        candidates.append(
            rules.filter(col("min_hits") <= 0)
            .agg(F.min(struct("priority", "label")))
            .scalar()
        )
    return df.withColumn(output_col, least(*candidates)["label"]).drop(*match_cols)
