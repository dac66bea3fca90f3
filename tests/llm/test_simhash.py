"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest

from jobloom.llm import queries
from jobloom.llm.pivot_tables import find_spanning_edges
from jobloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from jobloom.operators.bounded import ROWS_PER_TASK
from jobloom.operators.components import connected_components
from tests.llm import plain
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, read_sample_table


def test_sample_documents_match_reference(spark, samples):
    rows = read_sample_table(samples, "documents")
    doc_ids = [row["doc_id"] for row in rows]
    fingerprints = [plain.simhash(row["text"]) for row in rows]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in zip(
            doc_ids,
            fingerprints,
            plain.find_component_min_ids(doc_ids, fingerprints, 2),
        )
    ]
    assert_same_rows(queries.simhash_groups(spark, samples), expected)


def partition(labels):
    """Group a member-to-label mapping by label and return the set of member groups."""
    groups = {}
    for member, label in labels.items():
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize(
    ("radius", "cell_size"), [(0, 2048), (1, 2048), (2, 2048), (2, 40), (4, 200)]
)
def test_groups_dense_clusters_chains_and_isolated_pairs(spark, radius, cell_size):
    rng = random.Random(radius)

    def flip_bits(value, count, bit_positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, count))

    values = [rng.getrandbits(64) for _ in range(500)]
    values += [flip_bits(value, rng.randint(1, radius + 2)) for value in values]
    values += [
        flip_bits(values[0], rng.randrange(9), range(40, 64)) for _ in range(1500)
    ]
    for _ in range(200):
        values.append(flip_bits(values[-1], radius))
    unsigned = sorted(set(values))
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()

    edges_df = find_spanning_edges(
        spark.createDataFrame([(value,) for value in signed], "fingerprint long"),
        radius,
        cell_size,
    )
    labels = dict(connected_components(edges_df).collect())
    expected = plain.find_component_min_ids(range(len(signed)), unsigned, radius)
    assert partition(
        {value: labels.get(value, value) for value in signed}
    ) == partition(dict(zip(signed, expected)))


def test_dense_cluster_edge_count_is_linear(spark):
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(24), size)
    ]
    edges_df = find_spanning_edges(
        spark.createDataFrame([(value,) for value in hamming_ball], "fingerprint long"),
        2,
    )
    assert len(hamming_ball) - 1 <= edges_df.count() <= 3 * len(hamming_ball)


def test_finds_connected_components_by_contraction(spark, configure):
    configure({ROWS_PER_TASK: 30})
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, n) for n in range(1001, 1400)),
        (-1, -2),
        (-2, -1),
        (7, 7),
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert partition(labels) == {
        frozenset(range(301)),
        frozenset(range(1000, 1400)),
        frozenset({-1, -2}),
    }


def test_handles_large_duplicate_groups(spark, limits):
    texts = [
        *[prose(1)] * 150,
        *(f"{prose(2, 600)} {n}" for n in range(150)),
        *(prose(n, 40) for n in range(3, 60)),
    ]
    expected = plain.find_component_min_ids(
        range(len(texts)), [plain.simhash(text) for text in texts], 2
    )
    assert collect_by_doc_id(
        find_near_duplicate_groups(create_documents_df(spark, texts)), "component_id"
    ) == dict(enumerate(expected))


EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \t\n")],
    *[
        (4, "Two\x0bWORDS"),
        (5, "two words"),
        (None, "two words"),
        (6, "two\xa0words"),
        (7, "É"),
        (8, "é"),
    ],
    *[(9, prose(1, 200_000))] * 2,
    *[(None, "only without an id")] * 2,
]


def test_groups_edge_case_rows(spark):
    rows = records(
        find_near_duplicate_groups(
            with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
        )
    )
    actual = [{**row, "fingerprint": row["fingerprint"] % 2**64} for row in rows]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": plain.simhash(text),
            "component_id": component_id,
        }
        for (doc_id, text), component_id in zip(
            EDGE_CASE_ROWS, [1, 1, 1, 4, 4, 4, 6, 7, 8, 9, 9, None, None]
        )
    ]
    assert_same_rows(actual, expected)


def test_deduplication_keeps_one_row_per_group(spark):
    expected_rows = [EDGE_CASE_ROWS[index] for index in (0, 3, 6, 7, 8, 9, 11)]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        deduplicated_df,
        with_clashing_columns(create_documents_df(spark, expected_rows)),
    )
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
