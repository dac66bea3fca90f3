"""Test spelling variants against exhaustive edit enumeration, and the position index against pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobloom.llm.position_index import PositionIndex
from jobloom.llm.spelling_variants import group_variants, find_spelling_variants
from tests.llm import plain
from tests.llm.corpus import create_documents_df, prose, with_clashing_columns
from tests.support import assert_same_rows, records, read_sample_table


def words(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n long").coalesce(
        3
    )


def expected_spelling_groups(texts):
    word_counts = Counter(word for text in texts for word in plain.extract_words(text))
    return plain.group_spelling_variants(
        {word: n for word, n in word_counts.items() if len(word) >= 7 and n >= 2}
    )


def test_position_index_matches_brute_force():
    rng = np.random.default_rng(1)
    strings = rng.integers(0, 3, (300, 5))
    queries = rng.integers(0, 3, (200, 5))
    is_shorter, (starts, ends) = rng.random(200) < 0.5, np.sort(
        rng.integers(0, 301, (2, 200)), axis=0
    )

    def is_one_edit_away(query, string, query_is_shorter):
        mismatches = np.flatnonzero(query != string)
        if query_is_shorter and len(mismatches):
            return np.array_equal(
                query[mismatches[0] : -1], string[mismatches[0] + 1 :]
            )
        return len(mismatches) == 1

    pairs = [
        (q, s)
        for q in range(200)
        for s in range(starts[q], ends[q])
        if is_one_edit_away(queries[q], strings[s], is_shorter[q])
    ]
    assert (
        list(
            zip(
                *PositionIndex(strings, 3).one_edit_away(
                    queries, is_shorter, starts, ends
                )
            )
        )
        == pairs
    )


def test_sample_documents_match_reference(spark, samples):
    texts = [row["text"] for row in read_sample_table(samples, "documents")]
    assert_same_rows(
        find_spelling_variants(spark.read.parquet(f"{samples}/documents.parquet")),
        expected_spelling_groups(texts),
    )


def test_groups_dense_vocabulary_with_repeated_letters_ties_and_prefix_skew(
    spark, limits, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(0)
    short_words = [
        "".join(letters)
        for size in range(6)
        for letters in itertools.product("aé🍜", repeat=size)
    ]
    counts = {
        word: rng.choice([2, 2, 20, 25, 200, 2000])
        for word in (*short_words, *(f"prefixed{suffix}" for suffix in short_words))
    }
    assert_same_rows(
        group_variants(words(spark, counts), block_words=40),
        plain.group_spelling_variants(counts),
    )


def test_resolves_canonical_forms_ties_and_long_chains(spark):
    chain = {"x" * (7 + step): 2 * 10**step for step in range(7)}
    counts = {
        **chain,
        "colourr": 3,
        "colours": 30,
        "colourd": 30,
        "coloure": 4,
        None: 99,
    }
    rows = {row["word"]: row for row in records(group_variants(words(spark, counts)))}
    assert {rows[word]["root"] for word in chain} == {"x" * 13}
    assert rows["colourr"] == dict(
        word="colourr", form="colourd", root="colourd", n=3, n_near=3, form_n=30
    )
    assert rows["coloure"] == dict(
        word="coloure", form=None, root="coloure", n=4, n_near=3, form_n=None
    )
    assert None not in rows


def test_handles_null_empty_duplicate_and_long_texts_with_clashing_columns(spark):
    long_word = re.sub("[^a-z]", "", prose(1, 1000))
    duplicate_row = (None, "ÉCOLIERS Écoliers écoliers straße×straßen")
    texts = [
        None,
        "",
        "?",
        prose(2, 50_000),
        f"{long_word} " * 20,
        f"{long_word[:99]}{long_word[100:]} " * 2,
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*texts, duplicate_row, duplicate_row])
    ).selectExpr("*", "1 AS word", "1 AS run")
    assert_same_rows(
        find_spelling_variants(docs_df),
        expected_spelling_groups([*texts, duplicate_row[1], duplicate_row[1]]),
    )


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert find_spelling_variants(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(words(spark, {"a": 1}), form_ratio=1)
