"""Test the nearest-neighbour graph, the t-SNE gradient and cluster separation in the embedding."""

import itertools
import random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from jobloom.operators import neighbour_layout
from jobloom.operators.joins import look_up
from jobloom.plans.segments import Segmentation
from jobloom.plans.skills import with_skill_features
from jobloom.queries import sql
from tests.support import create_cleaned_postings_df, by_job, records, squared_distances


def build_segmentation(spark, rules, *postings):
    return Segmentation(
        with_skill_features(
            create_cleaned_postings_df(spark, *postings), rules.vocabulary
        )
    )


def test_duplicates_are_neighbours_and_small_inputs_return_all_pairs(spark, rules):
    neighbours = records(
        build_segmentation(
            spark, rules, *[{}] * 30, {"level": "Lead"}
        ).similar_postings()
    )
    assert len(neighbours) == 310 and all(
        row["job_id"] != row["neighbour_id"] for row in neighbours
    )
    assert sorted(row["distance"] for row in neighbours) == pytest.approx(
        [0] * 300 + [2**0.5] * 10
    )
    assert (
        build_segmentation(spark, rules, {}, {"level": "Lead"})
        .similar_postings()
        .count()
        == 2
    )


def test_empty_input_returns_empty_neighbours_and_map(spark, rules):
    segments = build_segmentation(spark, rules)
    assert segments.similar_postings().isEmpty() and segments.neighbour_map().isEmpty()


def test_neighbour_map_separates_three_synthetic_clusters(spark, rules):
    rng = random.Random(1)
    group_sizes = {"Java, Spring, SQL": 1500, "React, TypeScript": 400, "Flutter": 60}
    postings = [
        {
            "job_title_group": stack,
            "tech_stack": stack,
            "level": rng.choice(["Junior", "Middle", "Senior"]),
            "location": rng.choice(["Ha Noi", "Da Nang"]),
            "experience_years": rng.randrange(1000) / 100,
        }
        for stack, size in group_sizes.items()
        for _ in range(size)
    ]
    embedding = by_job(build_segmentation(spark, rules, *postings).neighbour_map())
    clusters = [
        members[["x", "y"]].to_numpy()
        for _, members in embedding.groupby("job_title_group")
    ]
    for cluster_a, cluster_b in itertools.permutations(clusters, 2):
        assert (
            squared_distances(cluster_a, cluster_b).min()
            > squared_distances(cluster_a, cluster_a).max()
        )


@pytest.mark.parametrize("size", [2, 128, 129, 600])
def test_tsne_gradient_using_symmetry_matches_all_pairs_reference(size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 5))
    embedding = rng.normal(0, 3, (size, 2)).astype(np.float32)
    affinities = neighbour_layout._compute_affinities(
        squared_distances(points, points), np.ones(size)
    )
    pairwise_diffs = embedding[:, None].astype(float) - embedding
    kernel = 1 / (1 + (pairwise_diffs**2).sum(axis=2)) - np.eye(size)
    expected = (
        ((4 * affinities - kernel / kernel.sum()) * kernel)[:, :, None] * pairwise_diffs
    ).sum(axis=1)
    actual = neighbour_layout._TsneGradient(affinities).gradient(embedding, 4)
    np.testing.assert_allclose(actual, expected, atol=1e-4 * np.abs(expected).max())


def test_neighbour_edges_are_pruned_for_postings_with_enough_duplicates(
    spark, rules, monkeypatch
):
    lookup_spy = Mock(wraps=look_up)
    monkeypatch.setattr("jobloom.plans.segments.look_up", lookup_spy)
    postings = [{"experience_years": float(years)} for years in range(12)] * 11 + [
        {"experience_years": 0.5}
    ]
    neighbours = records(build_segmentation(spark, rules, *postings).similar_postings())
    assert len(neighbours) == 1330
    # Expect 13 self-edges, plus edges from the only non-duplicate posting to its two equidistant neighbours.
    assert lookup_spy.call_args.args[0].count() == 15
    assert {
        int(row["neighbour_id"], 16) % 12 for row in neighbours if row["distance"]
    } == {0, 1}
