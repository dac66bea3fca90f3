"""Test exact and near-duplicate detection against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from jobloom.functions.similarity import (
    SignatureGenerator,
    compute_letter_sketch,
    count_matching_characters,
    compute_sketch,
    find_sketch_candidates,
)
from jobloom.operators.dedup import resolve_duplicate_pairs
from jobloom.operators.similarity_join import SimilarityJoin
from jobloom.plans import cleaning, duplicates, normalize
from jobloom.queries import cleaning as queries
from tests import plain
from tests.support import assert_same_rows, collect_column, raw_postings, records

SIGNER = SignatureGenerator(0.92)
TITLE_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789 "


@st.composite
def edited_pairs(draw):
    """Generate two strings by inserting a few random characters into copies of one base string."""
    base_text = draw(st.text(TITLE_ALPHABET, min_size=6, max_size=300))
    variants = [list(base_text), list(base_text)]
    for _ in range(draw(st.integers(0, len(base_text) * 4 // 23))):
        variants[draw(st.integers(0, 1))].insert(
            draw(st.integers(0, len(base_text))), draw(st.sampled_from(TITLE_ALPHABET))
        )
    return "".join(variants[0]), "".join(variants[1])


@given(st.text("ab c", max_size=30), st.text("ab c", max_size=30))
def test_matching_character_count_agrees_with_difflib(later, earlier):
    assert 2 * count_matching_characters(later, earlier) == pytest.approx(
        plain.ratio(later, earlier) * len(later + earlier)
    )


@settings(max_examples=300, deadline=None)
@given(edited_pairs(), st.integers(0, 4))
def test_similar_texts_share_a_signature_and_have_bounded_sketch_distance(
    pair, strength
):
    left, right = pair
    assert set(SIGNER.signatures(left, strength)) & set(
        SIGNER.signatures(right, strength)
    )
    assert (
        compute_letter_sketch(left) ^ compute_letter_sketch(right)
    ).bit_count() * 25 <= len(left + right) * 2


@pytest.mark.parametrize("strength", [1, 2, 3, 4])
def test_signatures_overlap_at_maximum_edit_distance(strength):
    base_text = "full stack developer"
    base_signatures = set(SIGNER.signatures(base_text, strength))
    assert all(
        base_signatures.intersection(
            SIGNER.signatures(base_text + "".join(suffix), strength)
        )
        for suffix in combinations(TITLE_ALPHABET, 3)
    )


def generate_near_duplicate_titles(count, seed):
    """Generate distinct titles from a small vocabulary, many differing by a single typo."""
    draw, titles = random.Random(seed), set()
    words = "data cloud backend mobile engineer developer analyst java python payroll rental ii".split()
    while len(titles) < count:
        title = " ".join(draw.sample(words, draw.choice([2, 3, 4, 9])))
        for _ in range(draw.randrange(4)):
            titles.add(title)
            position = draw.randrange(len(title))
            title = plain.slug(
                title[:position] + draw.choice(["", "x", "ee"]) + title[position + 1 :]
            )
    return sorted(titles)


def test_signatures_prune_most_comparisons():
    titles = generate_near_duplicate_titles(3000, seed=3)
    bucket_sizes = Counter(
        signature for title in titles for signature in SIGNER.signatures(title, 2)
    )
    assert (
        sum(size * (size - 1) for size in bucket_sizes.values())
        < 0.1 * len(titles) ** 2
    )


def deduplicate_postings(spark, rules, *rows):
    return duplicates.winners(
        duplicates.with_matching_columns(
            normalize.with_origin(raw_postings(spark, *rows)), rules
        )
    )


def test_pairs_in_large_block_match_brute_force(spark, rules, limits):
    titles = generate_near_duplicate_titles(300, seed=1)
    deduped_df = deduplicate_postings(
        spark, rules, *({"job_title": title, "file_name": "."} for title in titles)
    )
    pairs = records(duplicates.find_near_duplicate_pairs(deduped_df))
    expected = [
        (earlier, later, plain.ratio(later, earlier))
        for earlier, later in plain.find_similar_pairs(titles)
    ]
    assert len(expected) > 100
    actual = [
        (titles[row["earlier_id"]], titles[row["later_id"]], row["similarity"])
        for row in pairs
    ]
    assert sorted(actual) == sorted(expected)


def generate_numbered_titles(count, seed):
    return [
        f"java developer remote {code:05d}"
        for code in random.Random(seed).sample(range(100_000), count)
    ]


@given(
    st.text("0123 a", min_size=1, max_size=9), st.text("0123 a", min_size=1, max_size=9)
)
def test_sketch_filter_has_no_false_negatives(left, right):
    assert len(
        find_sketch_candidates(
            plain.ratio(left, right),
            np.array(compute_sketch(left)),
            np.array([compute_sketch(right)]).T,
        )
    )


def test_digit_order_sketch_halves_candidates_for_numbered_titles():
    def count_candidates(sketches):
        return sum(
            len(find_sketch_candidates(0.92, sketch, sketches[:i].T))
            for i, sketch in enumerate(sketches)
        )

    sketches = np.array(
        [compute_sketch(title) for title in generate_numbered_titles(300, seed=1)]
    )
    assert count_candidates(sketches) < count_candidates(sketches * [1, 1, 1, 0, 0]) / 2


@pytest.mark.parametrize("rows_per_task", [1_000_000, 250, 40])
def test_near_duplicate_clusters_resolve_exactly_without_materializing_all_pairs(
    spark, rules, configure, monkeypatch, rows_per_task
):
    configure({"spark.jobloom.rowsPerTask": rows_per_task})
    pair_counts = []

    def spy_on_matches(join, *args, original_matches=SimilarityJoin._matches, **kwargs):
        pairs_df = original_matches(join, *args, **kwargs).checkpoint()
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(SimilarityJoin, "_matches", spy_on_matches)
    cluster = [
        f"backend developer java spring boot job code {code}"
        for code in range(1000, 1300)
    ]
    titles = (
        cluster
        + generate_near_duplicate_titles(40, seed=6)
        + generate_numbered_titles(160, seed=6)
    )
    days = dict(
        zip(titles, random.Random(6).choices([None, *range(1, 31)], k=len(titles)))
    )
    deduped_df = deduplicate_postings(
        spark,
        rules,
        *(
            {"job_title": title, "posted_date": f"2026-04-{days[title]}"}
            for title in titles
        ),
    )
    status_rows = records(duplicates.with_duplicate_status(deduped_df))

    pairs = [
        pair
        for pair in plain.find_similar_pairs(titles)
        if None in map(days.get, pair) or abs(days[pair[0]] - days[pair[1]]) <= 14
    ]
    duplicate_of = {
        titles[row["row_id"]]: titles[row["duplicate_of"]]
        for row in status_rows
        if not row["kept"]
    }
    assert len(status_rows) == len(titles)
    assert duplicate_of == plain.map_duplicates_to_survivors(
        pairs, order=lambda title: title + "|"
    )
    assert sum(pair_counts) < len(pairs) / 10


def test_splitting_oversized_buckets_by_date_preserves_all_pairs(
    spark, rules, configure
):
    configure({"spark.jobloom.rowsPerTask": 16})
    titles = generate_numbered_titles(150, seed=2)
    days = random.Random(2).choices(
        [*[None] * 10, *(date(2026, 4, 1) + timedelta(n) for n in range(70))], k=150
    )
    deduped_df = deduplicate_postings(
        spark,
        rules,
        *(
            {"job_title": title, "posted_date": str(day)}
            for title, day in zip(titles, days)
        ),
    )
    id_pairs = [
        (titles.index(earlier), titles.index(later))
        for earlier, later in plain.find_similar_pairs(titles)
    ]
    expected = [
        (a, b)
        for a, b in id_pairs
        if None in (days[a], days[b]) or abs(days[a] - days[b]).days <= 14
    ]
    actual = (
        duplicates.find_near_duplicate_pairs(deduped_df)
        .select("earlier_id", "later_id")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_lineage_records_first_drop_reason(spark, rules, monkeypatch, limits):
    monkeypatch.setattr(duplicates, "_job_id", lambda: F.left("title_key", lit(4)))
    titles = [
        "Full Time Tester",
        "Full Stack Developer",
        "Senior Full Stack Developer",
        "Full Stack Developer II",
    ]
    raw_df = raw_postings(spark, *({"job_title": title} for title in titles), {}, {})
    lineage_df = duplicates.build_lineage(
        duplicates.with_matching_columns(normalize.with_origin(raw_df), rules)
    )
    assert sorted(lineage_df.drop("file_name").collect()) == [
        (0, "kept", 0, "full", 4),
        (1, "near_duplicate", 0, "full", 4),
        (2, "exact_duplicate", 0, "full", 4),
        (3, "same_id", 0, "full", 4),
        (4, "kept", 4, "", 2),
        (5, "exact_duplicate", 4, "", 2),
    ]


def test_near_duplicates_respect_date_salary_and_blocking_constraints(spark, rules):
    cases = {
        "14 days": ({"posted_date": "2026-04-15"}, True),
        "15 days": ({"posted_date": "2026-04-16"}, False),
        "no date": ({"posted_date": None}, True),
        "gap of 0.3": ({"salary_min": "7M"}, True),
        "wider gap": ({"salary_min": "6.9M"}, False),
        "no pay": ({"salary_min": None}, True),
        "other city": ({"location": "Hue"}, False),
        "other board": ({"file_name": "boardb.csv"}, False),
    }
    rows = []
    for company, (overrides, _) in cases.items():
        base_row = {
            "company_name": company,
            "posted_date": "2026-04-01",
            "salary_min": "10M",
        }
        rows += [
            {**base_row, "job_title": "Full Stack Developer II"},
            {**base_row, "job_title": "Full Stack Developer", **overrides},
        ]
    status_rows = records(
        duplicates.with_duplicate_status(deduplicate_postings(spark, rules, *rows))
    )
    duplicate_of = {
        row["row_id"]: row["duplicate_of"] for row in status_rows if not row["kept"]
    }
    assert duplicate_of == {
        2 * index + 1: 2 * index
        for index, (_, is_duplicate) in enumerate(cases.values())
        if is_duplicate
    }


def test_drops_only_duplicates_of_surviving_rows(spark, limits):
    rng = random.Random(2)
    chain_edges = [(node, node + 1) for node in range(41)]
    star_edges = [(100, later) for later in range(101, 125)]
    random_edges = rng.sample(list(combinations(range(200, 230), 2)), 50)
    rows = [
        (earlier // 100, earlier, earlier, later, later)
        for earlier, later in chain_edges + star_edges + random_edges
    ]
    pairs_df = spark.createDataFrame(
        rows, "block int, earlier_id int, earlier_key int, later_id int, later_key int"
    )
    actual = sorted(
        (row["id"], row["duplicate_of"])
        for row in records(resolve_duplicate_pairs(pairs_df))
    )
    assert actual == sorted(
        plain.map_duplicates_to_survivors(
            chain_edges + star_edges + random_edges, order=int
        ).items()
    )


def test_survivor_is_chosen_by_completeness_then_salary_then_row_order(spark, rules):
    deduped_df = deduplicate_postings(
        spark,
        rules,
        {"job_title": "Senior Tester", "salary_min": "90M"},
        {"job_title": "Junior Tester", "salary_min": "10M", "tech_stack": "QA"},
        {"job_title": "TESTER", "salary_min": "20M", "deadline": "1/5/2026"},
        {"job_title": "Tester", "salary_min": "20M", "company_industry": "Retail"},
        {},
        {"job_description": "🍜" * 50},
    )
    assert sorted(
        (row["row_id"], row["quality"], row["copies"]) for row in records(deduped_df)
    ) == [(2, 5, 4), (5, 2.01, 2)]


def test_cleaning_ignores_partitioning_and_later_duplicates(
    spark, rules, small_samples
):
    raw_df = spark.read.parquet(f"{small_samples}/raw_postings.parquet")
    duplicated_df = raw_df.union(
        raw_df.withColumn("row_id", raw_df["row_id"] + 10**6)
    ).repartition(5, "job_description")
    assert_same_rows(
        *(
            cleaning.clean(cleaning.prepare_raw(df), rules)
            for df in (raw_df, duplicated_df)
        )
    )


def test_job_id_collision_keeps_first_survivor(spark, rules, monkeypatch):
    monkeypatch.setattr(duplicates, "_job_id", lambda: F.left("title_key", lit(4)))
    titles = [
        "Full Stack Developer",
        "Full Stack Developer II",
        "Full Time Tester",
        "Data Analyst",
    ]
    raw_df = normalize.with_origin(
        raw_postings(spark, *({"job_title": title} for title in titles))
    )
    assert collect_column(cleaning.clean(raw_df, rules), "job_title", "job_id") == [
        "Data Analyst",
        "Full Stack Developer II",
    ]


def test_approximate_search_has_high_recall_and_no_false_positives(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    exact, approximate = (
        [tuple(row.values()) for row in records(query(spark, data_dir))]
        for query in (queries.near_duplicate_pairs, queries.approx_near_duplicate_pairs)
    )
    assert set(approximate) <= set(exact)
    assert len(set(approximate)) == len(approximate) >= 0.95 * len(exact)


def test_approximate_signatures_have_high_recall_for_long_titles_near_threshold():
    rng = random.Random(4)
    approx_generator = SignatureGenerator(0.92, exact=False)
    titles = [
        title
        for title in generate_near_duplicate_titles(2000, seed=5)
        if len(title) > 50
    ]
    padded_titles = [
        title + "".join(rng.choices(title, k=len(title) * 4 // 23)) for title in titles
    ]
    false_negatives = sum(
        set(approx_generator.signatures(left, 1)).isdisjoint(
            approx_generator.signatures(right, 1)
        )
        for left, right in zip(titles, padded_titles)
    )
    assert false_negatives <= 0.02 * len(titles)
    assert sum(len(approx_generator.signatures(title, 1)) for title in titles) < sum(
        len(SIGNER.signatures(title, 1)) for title in titles
    )
