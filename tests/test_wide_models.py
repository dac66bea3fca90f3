"""Test regressions on high-cardinality location and employer features against dense reference solutions."""

import numpy as np
import pandas as pd
import pytest

from jobloom.operators import covariance, linear
from jobloom.plans import salary_model
from jobloom.queries import models
from tests import plain
from tests.support import (
    create_cleaned_postings_df,
    collect_column,
    records,
    read_sample_table,
)


def generate_salaried_postings(num_rows, num_locations, num_employers=1):
    """Generate synthetic postings with salaries. The first location and employer each have a third of the rows."""
    rng = np.random.default_rng(num_rows)

    def generate_skewed_ids(cardinality):
        return np.where(
            np.arange(num_rows) < num_rows // 3, 0, np.arange(num_rows) % cardinality
        )[rng.permutation(num_rows)]

    location_ids = generate_skewed_ids(num_locations)
    employer_ids = generate_skewed_ids(num_employers)
    levels = rng.integers(0, 5, num_rows)
    years = rng.integers(0, 20, num_rows) / 2
    return pd.DataFrame(
        {
            "job_id": np.arange(num_rows),
            "location": [f"Town {location_id}" for location_id in location_ids],
            "company_name": [f"Firm {employer_id}" for employer_id in employer_ids],
            "company_type": rng.choice(["Product", "Service", "Outsource"], num_rows),
            "level": [f"Level {level}" for level in levels],
            "job_title_group": rng.choice(["Tester", "Developer"], num_rows),
            "experience_years": years,
            "salary_avg": 1e6
            * (
                20
                + location_ids % 7
                + employer_ids % 5
                + 3 * levels
                + years
                + rng.normal(0, 2, num_rows)
            ),
        }
    )


@pytest.fixture
def passes(spark, monkeypatch):
    """Record each mapInArrow call to count the passes over the training data."""
    calls, dataframe_cls = [], type(spark.range(0))

    def spy_map_in_arrow(df, *args, map_in_arrow=dataframe_cls.mapInArrow):
        calls.append(args)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return calls


def assert_min_norm_least_squares_fit(spark, postings):
    model = salary_model.SalaryModel.fit_all(
        spark.createDataFrame(postings), salary_model.BASELINE_FEATURES
    )
    design = pd.get_dummies(
        postings[list(salary_model.BASELINE_FEATURES.columns)], prefix_sep="="
    )[model.space.names]
    centred = design.to_numpy(float) - design.mean().to_numpy()
    expected = np.linalg.pinv(centred.T @ centred, 1e-11, hermitian=True) @ (
        centred.T @ postings["salary_avg"]
    )
    np.testing.assert_allclose(model.weights.matrix[:, 0], expected, atol=1)
    assert model.weights.offset[0] == pytest.approx(
        postings["salary_avg"].mean() - design.mean() @ expected, abs=1
    )


def test_fits_high_cardinality_locations_in_one_pass(spark, passes):
    postings = generate_salaried_postings(12_000, 2500)
    # Categories that only occur together are perfectly collinear, which adds more equally good solutions.
    postings.loc[:3, ["location", "level"]] = [
        [f"Island {i}", f"Rank {i}"] for i in range(4)
    ]
    assert_min_norm_least_squares_fit(spark, postings)
    assert len(passes) == 1


def assert_ridge_premiums(actual, postings):
    salaried = postings.dropna(subset="salary_avg")
    categoricals = salaried[list(salary_model.FEATURES_WITH_ROLE.texts)]
    years = salaried["experience_years"].fillna(salaried["experience_years"].median())
    company_keys = salaried["company_name"].map(plain.slug).replace("", None)
    company_dummies = pd.get_dummies(company_keys)
    design = np.column_stack(
        [
            company_dummies,
            pd.get_dummies(categoricals.fillna(categoricals.mode().iloc[0])),
            years,
            np.ones(len(salaried)),
        ]
    )
    ridge_design = np.vstack(
        [design, 5**0.5 * np.eye(company_dummies.shape[1], design.shape[1])]
    )
    coefficients = np.linalg.lstsq(
        ridge_design,
        np.append(salaried["salary_avg"], np.zeros(company_dummies.shape[1])),
        rcond=1e-10,
    )[0]

    actual = pd.DataFrame(records(actual)).set_index("company_key").sort_index()
    assert list(actual.index) == list(company_dummies.columns) and list(
        actual["postings"]
    ) == list(company_dummies.sum())
    np.testing.assert_allclose(
        actual["mean_salary"], salaried.groupby(company_keys)["salary_avg"].mean()
    )
    np.testing.assert_allclose(
        actual["premium"], coefficients[: company_dummies.shape[1]], atol=1
    )


def test_premiums_match_ridge_on_sample_data(spark, samples):
    postings = pd.DataFrame(read_sample_table(samples, "posting_archive"))
    assert_ridge_premiums(models.employer_pay_premiums(spark, samples), postings)


def test_premiums_match_ridge_with_employer_in_hundreds_of_locations(spark, passes):
    postings = generate_salaried_postings(3000, 1100, 300)
    assert_ridge_premiums(
        salary_model.employer_premiums(spark.createDataFrame(postings)), postings
    )
    assert len(passes) == 1


def test_uses_iterative_solver_when_covariance_is_too_large_to_collect(
    spark, passes, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_DENSE_DIMENSIONS", 4)
    monkeypatch.setattr(covariance, "SUMS_PER_CATEGORY", 0)
    postings = generate_salaried_postings(1500, 40, 20)
    assert_ridge_premiums(
        salary_model.employer_premiums(spark.createDataFrame(postings).coalesce(1)),
        postings,
    )
    assert 3 < len(passes) <= 25


def test_premiums_require_ten_salaries_and_are_zero_for_equal_pay(spark):
    salaried = [{"company_name": "AB"[i % 2], "salary_avg": 2e7} for i in range(10)]
    assert salary_model.employer_premiums(
        create_cleaned_postings_df(spark, *salaried[:9])
    ).isEmpty()
    assert salary_model.employer_premiums(create_cleaned_postings_df(spark)).isEmpty()
    premiums = collect_column(
        salary_model.employer_premiums(create_cleaned_postings_df(spark, *salaried)),
        "premium",
        "company_key",
    )
    assert premiums == pytest.approx([0, 0], abs=1e-3)
