"""Test exact top-k vector search against a brute-force comparison of every query with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from jobloom.llm import queries
from jobloom.llm.kd_tree import NO_SCORE, TopKSearch, build_tree
from jobloom.llm.vector_search import quantise, search_top_k
from tests.llm import plain
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, records, read_sample_table


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    )


def test_sample_embeddings_match_reference(spark, samples):
    vectors = [
        (row["vec_id"], [math.floor(1024 * value) for value in row["embedding"]])
        for row in read_sample_table(samples, "embeddings")
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    expected = plain.top_k(vectors, [row for row in vectors if row[0] % 100 == 0], 10)
    assert_same_rows(queries.nearest_vectors(spark, samples), expected)


@pytest.mark.parametrize("largest", [2, 10**9])
def test_handles_ties_duplicates_and_large_values_across_tiles(spark, largest):
    rng = random.Random(largest)
    vectors = [
        (n, rng.choices(range(-largest, largest + 1), k=3) if n % 3 else [2, 1, 1])
        for n in range(-300, 300)
    ]
    actual_df = search_top_k(
        table(spark, vectors),
        table(spark, vectors[::7]),
        5,
        leaf_size=4,
        tile_values=120,
    )
    assert_same_rows(actual_df, plain.top_k(vectors, vectors[::7], 5))


def test_handles_nulls_duplicates_ragged_vectors_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    vectors_df = table(spark, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])])
    assert_same_rows(
        search_top_k(vectors_df, vectors_df),
        plain.top_k(valid_rows, dict(valid_rows).items(), 10),
    )
    assert (
        search_top_k(table(spark, []), vectors_df).isEmpty()
        and search_top_k(vectors_df, table(spark, [])).isEmpty()
    )


def test_quantise_scales_values_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    embeddings_df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    ).orderBy("vec_id")
    actual = [
        row["vector"]
        for row in records(
            embeddings_df.select(quantise(col("embedding")).alias("vector"))
        )
    ]
    assert actual == [[512, -1], [], None, None, None, None]


def test_bounding_boxes_prune_search_and_score_lower_bound_prunes_further():
    rng = np.random.default_rng(0)
    points, query_vectors = (
        rng.integers(-1000, 1000, (count, 4)).astype(float) for count in (20_000, 50)
    )
    tree = build_tree(np.arange(len(points)), points, 16)

    def run_search(min_scores):
        search = TopKSearch(
            np.full(50, -1), query_vectors, 10, (min_scores, np.full(50, 10**9))
        )
        search.visit(tree)
        return search

    baseline = run_search(np.full(50, NO_SCORE))
    np.testing.assert_array_equal(
        baseline.scores, -np.sort(-query_vectors @ points.T)[:, :10]
    )
    assert (
        run_search(baseline.scores[:, 1]).products
        < 0.8 * baseline.products
        < 0.1 * 50 * len(points)
    )


def test_raises_only_when_returned_score_overflows_int64(spark):
    rows = [(0, [2**40, 1]), (1, [3, 2**40]), (2, [2**22, 5]), (3, [-(2**40), 0])]
    assert_same_rows(
        search_top_k(table(spark, rows), table(spark, rows[:1]), 2),
        plain.top_k(rows[:3], rows[:1], 2),
    )
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        search_top_k(table(spark, rows), table(spark, rows[:1]), 3).collect()
