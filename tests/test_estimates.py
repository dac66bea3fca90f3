"""Test that sketch estimates and random samples stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from jobloom.operators.quantiles import QUARTILES
from jobloom.plans import estimates
from jobloom.plans.market import sample_for_plotting
from jobloom.queries import inputs, market, quality, sql
from tests.support import (
    create_cleaned_postings_df,
    assert_same_rows,
    raw_postings,
    records,
    read_sample_table,
)


def test_distinct_counts_are_zero_without_values(spark):
    counts_df = estimates.estimate_distinct_counts(
        raw_postings(spark, {"job_title": "Senior", "job_description": " "}).withColumn(
            "source", lit("x")
        )
    )
    assert {tuple(row)[2:] for row in counts_df.collect()} == {(1, 0, 0, 0)}


def test_salary_quartiles_are_within_rank_error_bounds(spark, samples):
    salaries = defaultdict(list)
    for row in read_sample_table(samples, "posting_archive"):
        if row["salary_avg"] is not None:
            salaries[row["job_title_group"], row["level"]].append(row["salary_avg"])
    for row in records(market.approx_salary_quantiles(spark, samples)):
        values = salaries.pop((row["job_title_group"], row["level"]))
        assert row["postings"] == len(values)
        for name, quantile in QUARTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.01
            ) * len(values)
    assert not salaries


def assert_heavy_hitters(estimated, exact_counts):
    estimated, total = dict(estimated.collect()), exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated.keys()
    assert all(
        exact_counts[key] >= 0.004 * total
        and abs(count - exact_counts[key]) <= 0.001 * total
        for key, count in estimated.items()
    )


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END"
    raw_df = spark.range(200_000).selectExpr(
        f"{title_expr} AS job_title", "'' AS company_name"
    )
    assert_heavy_hitters(
        estimates.estimate_frequent_titles(raw_df),
        Counter(raw_df.toArrow()["job_title"].to_pylist()),
    )


def test_sample_is_deterministic_and_representative(spark, samples):
    sample = records(market.sample_postings(spark, samples))
    postings = {
        row["job_id"]: row for row in read_sample_table(samples, "posting_archive")
    }
    assert len({row["job_id"] for row in sample}) == len(sample) == 400
    assert_same_rows(
        sample_for_plotting(inputs.read_archive(spark, samples).repartition(7)), sample
    )

    for key_fn in (
        lambda row: row["level"],
        lambda row: row["source"],
        lambda row: str(row["posted_date"])[:7],
    ):
        sample_counts, population_counts = Counter(
            key_fn(postings[row["job_id"]]) for row in sample
        ), Counter(map(key_fn, postings.values()))
        assert all(
            abs(sample_counts[key] / 400 - population_counts[key] / len(postings))
            <= 0.12
            for key in population_counts
        )

    role_counts = Counter(
        row["job_title_group"] for row in sample if row["job_title_group"] is not None
    )
    top_roles = sorted(role_counts, key=lambda role: (-role_counts[role], role))[:8]
    assert all(
        row["role_view"]
        == (row["job_title_group"] if row["job_title_group"] in top_roles else "Other")
        for row in sample
    )


def test_sampling_small_table_returns_all_rows(spark):
    assert [
        row.role_view
        for row in sample_for_plotting(
            create_cleaned_postings_df(spark, {}, {})
        ).collect()
    ] == ["Other", "Other"]
