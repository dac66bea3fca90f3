"""Test clustering, projection and salary models against dense NumPy reference implementations."""

import math
import random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from jobloom.jobs import train
from jobloom.operators import kmeans, linear
from jobloom.operators.feature_space import FeatureSpace
from jobloom.plans import salary_model
from jobloom.plans.segments import PROFILE_FEATURES, Segmentation
from jobloom.plans.skills import with_skill_features
from jobloom.queries import inputs, models, sql
from jobloom.sources.tables import OutputFolder
from tests.support import (
    create_cleaned_postings_df,
    assert_same_rows,
    by_job,
    pivot_to_dense,
    records,
    run_sql,
    squared_distances,
    read_sample_table,
)


@pytest.fixture(scope="module")
def segments(spark, samples):
    return Segmentation(inputs.read_archive_with_features(spark, samples))


@pytest.fixture(scope="module")
def points(samples):
    return pivot_to_dense(run_sql(samples, sql.build_statement("encode_features")))


def lloyd_cost(points, rng):
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 4:
        weights = squared_distances(points, centroids).min(axis=1).clip(0)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(60):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def assert_converged_and_matches_lloyd_baseline(segments, points):
    assignments = by_job(segments.assignments())
    distances = squared_distances(
        points.to_numpy(), points.groupby(assignments["cluster_id"]).mean().to_numpy()
    )
    assigned_distances = distances[np.arange(len(points)), assignments["cluster_id"]]
    sizes = assignments["cluster_id"].value_counts().sort_index()

    assert list(sizes.index) == [0, 1, 2, 3] and sizes.is_monotonic_decreasing
    np.testing.assert_allclose(
        assignments["squared_distance"], assigned_distances, atol=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    rng = np.random.default_rng(0)
    assert assigned_distances.sum() <= 1.03 * min(
        lloyd_cost(points.to_numpy(), rng) for _ in range(20)
    )


def test_sample_clusters_converge_and_match_lloyd_baseline(segments, points):
    assert_converged_and_matches_lloyd_baseline(segments, points)


def test_outlier_posting_forms_singleton_cluster(spark, rules):
    rng = random.Random(7)
    rows = [
        {
            "location": f"Town {rng.randrange(12)}",
            "level": rng.choice(["Junior", "Middle", "Senior", "Lead"]),
            "experience_years": rng.randrange(20) / 2,
            "tech_stack": ", ".join(
                rng.sample(["java", "python", "sql", "react", "aws"], rng.randrange(4))
            ),
        }
        for _ in range(20_000)
    ]
    rows[77]["tech_stack"] = "flutter, selenium, ai, docker"
    segments = Segmentation(
        with_skill_features(create_cleaned_postings_df(spark, *rows), rules.vocabulary)
    )
    assert_converged_and_matches_lloyd_baseline(
        segments, pivot_to_dense(segments.encoded())
    )
    singleton_df = segments.silhouettes().where("cluster_id = 3")
    assert singleton_df.select("job_id", "silhouette").collect() == [(f"{77:016x}", 0)]


def test_k_means_iterates_over_blocks_and_matches_pointwise_result(spark, monkeypatch):
    columns = (
        "array(concat('town ', id % 7)) AS labels",
        "array(sin(id), 5D * (id % 2)) AS numbers",
    )
    points = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS identity", *columns, "1 + id % 3 AS weight"
    )
    space = FeatureSpace.of(points, ["wave", "side"])
    converged = kmeans._converged
    monkeypatch.setattr(kmeans, "_converged", converged_spy := Mock(wraps=converged))
    model = kmeans.k_means(points, space, clusters=2, starts=1, seed=1)
    blocks_df, _, initial_centroids = converged_spy.call_args.args
    assert blocks_df.count() == 4
    np.testing.assert_allclose(
        model.means, converged(points, space, initial_centroids)[1][0], atol=1e-12
    )


def test_silhouettes_match_pairwise_reference(segments, points):
    actual = by_job(segments.silhouettes())
    distances = squared_distances(points.to_numpy(), points.to_numpy())
    membership = actual["cluster_id"].to_numpy()[:, None] == np.arange(4)
    means = distances @ membership / (membership.sum(axis=0) - membership)
    intra_cluster = means[membership]
    inter_cluster = np.where(membership, np.inf, means)
    expected = (inter_cluster.min(axis=1) - intra_cluster) / np.maximum(
        inter_cluster.min(axis=1), intra_cluster
    )
    assert actual["cluster_id"].equals(by_job(segments.assignments())["cluster_id"])
    np.testing.assert_array_equal(
        actual["neighbour_cluster"], inter_cluster.argmin(axis=1)
    )
    np.testing.assert_allclose(actual["silhouette"], expected, atol=1e-9)
    np.testing.assert_allclose(
        actual["cluster_silhouette"],
        actual.groupby("cluster_id")["silhouette"].transform("mean"),
    )


def test_neighbour_map_preserves_most_nearest_neighbours(segments, points):
    embedding = by_job(segments.neighbour_map())
    feature_distances, map_distances = (
        squared_distances(pdf.to_numpy(), pdf.to_numpy())
        for pdf in (points, embedding[["x", "y"]])
    )
    for distances in (feature_distances, map_distances):
        np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(map_distances, axis=1, kind="stable")[:, :10]
    embedding["share"] = (
        np.take_along_axis(feature_distances, nearest, 1)
        <= np.sort(feature_distances)[:, [29]] + 1e-9
    ).mean(axis=1)
    domain_stats = embedding.groupby("skill_domain")["share"].agg(["mean", "size"])
    assert (
        embedding["share"].mean() >= 0.7
        and domain_stats["mean"][domain_stats["size"] >= 100].min() >= 0.6
    )


def compute_reference_pca_scores(points):
    centred = (points - points.mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False)[2][:2]
    return (
        centred
        @ np.array(
            [
                component * np.sign(component[np.abs(component).argmax()])
                for component in components
            ]
        ).T
    )


def test_projection_matches_reference_pca(segments, points):
    np.testing.assert_allclose(
        by_job(segments.projection()), compute_reference_pca_scores(points), atol=1e-8
    )


def test_profiles_and_cluster_map_match_assignments(spark, samples, segments):
    dfs = (
        inputs.read_archive_with_features(spark, samples),
        segments.assignments(),
        segments.projection(),
    )
    clusters = pd.concat(map(by_job, dfs), axis=1).groupby("cluster_id")
    means = clusters[list(PROFILE_FEATURES)].mean()
    scaled = (means - means.min()) / (means.max() - means.min() + 1e-9)
    expected_profiles, expected_map = [], []
    for cluster_id, members in clusters:
        cluster = {
            "cluster_id": cluster_id,
            "cluster_name": members["skill_domain"].mode().min(),
            "postings": len(members),
        }
        expected_profiles += [
            cluster
            | {
                "trait": feature,
                "mean": means[feature][cluster_id],
                "scaled": scaled[feature][cluster_id],
            }
            for feature in means
        ]
        spread = math.sqrt(members[["x", "y"]].var(ddof=0).sum())
        expected_map.append(
            cluster
            | {
                "centre_x": members["x"].mean(),
                "centre_y": members["y"].mean(),
                "spread": spread,
            }
        )
    assert_same_rows(segments.profiles(), expected_profiles)
    assert_same_rows(segments.cluster_map(), expected_map)


def test_clusters_are_independent_of_partitioning(spark, small_samples):
    repartitioned_df = inputs.read_archive_with_features(
        spark, small_samples
    ).repartition(3, "company_name")
    assert_same_rows(
        Segmentation(repartitioned_df).assignments(),
        models.cluster_postings(spark, small_samples),
    )
    assert_same_rows(
        Segmentation(repartitioned_df).neighbour_map(),
        models.neighbour_map(spark, small_samples),
    )


def test_identical_postings_share_cluster_and_coordinates(spark, rules):
    segments = Segmentation(
        with_skill_features(create_cleaned_postings_df(spark, {}, {}), rules.vocabulary)
    )
    assert (
        segments.silhouettes().drop("job_id").collect() == [(0, None, None, None)] * 2
    )
    assert (
        segments.neighbour_map().drop("job_id").collect()
        == [(None, "General", 0, 0)] * 2
    )


def test_handles_fewer_distinct_points_than_clusters(spark, rules):
    postings = create_cleaned_postings_df(
        spark, *({"level": level} for level in ["Lead", "Junior", "Junior", "Lead"])
    )
    segments = Segmentation(with_skill_features(postings, rules.vocabulary))
    assignments = by_job(segments.assignments())
    projection = by_job(segments.projection())
    assert assignments["cluster_id"].tolist() == [0, 1, 1, 0]
    assert assignments["squared_distance"].tolist() == pytest.approx([0] * 4)
    assert projection["x"].tolist() == pytest.approx(
        [-(0.5**0.5), 0.5**0.5, 0.5**0.5, -(0.5**0.5)]
    )
    assert projection["y"].tolist() == [0] * 4
    assert not {"experience_years", "location"} & {
        name.split("=")[0] for name in pivot_to_dense(segments.encoded())
    }


def compute_reference_predictions(
    postings, train_mask, categorical_cols, extra_features=None
):
    """Return dense least-squares predictions and a mask of those uniquely determined by the training rows."""
    imputed = postings[categorical_cols].fillna(
        {name: postings.loc[train_mask, name].mode().min() for name in categorical_cols}
    )
    years = postings["experience_years"].fillna(
        postings.loc[train_mask, "experience_years"].median()
    )
    design = (
        pd.concat([pd.get_dummies(imputed), years, extra_features], axis=1)
        .assign(intercept=1)
        .to_numpy(float)
    )
    pseudoinverse = np.linalg.pinv(design[train_mask], rcond=1e-10)
    estimable = (
        np.abs(design @ pseudoinverse @ design[train_mask] - design).max(axis=1) < 1e-8
    )
    return (
        pd.Series(
            design @ pseudoinverse @ postings.loc[train_mask, "salary_avg"],
            postings.index,
        ),
        estimable,
    )


def test_salary_model_matches_exact_least_squares(spark, samples):
    postings = by_job(read_sample_table(samples, "posting_archive"))
    predictions = by_job(models.salary_predictions(spark, samples))
    train_mask = predictions["split"] == "train"
    test_mask = predictions["split"] == "test"
    expected, estimable = compute_reference_predictions(
        postings, train_mask, list(salary_model.BASELINE_FEATURES.texts)
    )

    assert (train_mask | test_mask).equals(postings["salary_avg"].notna())
    assert test_mask.sum() == math.ceil(postings["salary_avg"].count() / 5)
    assert np.isfinite(predictions["predicted_salary"]).all()
    np.testing.assert_allclose(
        predictions["predicted_salary"][estimable], expected[estimable], atol=1
    )

    errors = (predictions["predicted_salary"] - predictions["salary_avg"])[test_mask]
    metrics = {"mae": errors.abs().mean(), "rmse": (errors**2).mean() ** 0.5}
    metrics["r2"] = 1 - (errors**2).mean() / predictions["salary_avg"][test_mask].var(
        ddof=0
    )
    split_sizes = {"n_train": int(train_mask.sum()), "n_test": int(test_mask.sum())}
    assert_same_rows(models.train_salary_model(spark, samples), [split_sizes | metrics])

    metrics_by_feature_set = {
        row.pop("feature_set"): row
        for row in records(models.salary_model_with_skills(spark, samples))
    }
    skills = (
        pd.get_dummies(
            by_job(run_sql(samples, sql.build_statement("skill_matches")))["skill"]
        )
        .groupby("job_id")
        .sum()
    )
    expected_with_skills, _ = compute_reference_predictions(
        postings,
        train_mask,
        list(salary_model.FEATURES_WITH_SKILLS.texts),
        skills.reindex(postings.index, fill_value=0),
    )
    for name, predicted in (
        ("baseline", expected),
        ("with_skills", expected_with_skills),
    ):
        assert metrics_by_feature_set[name].pop("train_rmse") == pytest.approx(
            ((predicted - postings["salary_avg"])[train_mask] ** 2).mean() ** 0.5
        )
    assert_same_rows([metrics_by_feature_set["baseline"]], [split_sizes | metrics])


def create_multi_location_postings_df(spark, num_rows=600):
    rng = random.Random(3)
    rows = [
        {
            "location": f"Town {int(rng.paretovariate(0.5))}",
            "level": rng.choice(["Junior", "Senior", "Lead"]),
            "experience_years": rng.choice([None, 1.0, 2.5, 8.0]),
            "tech_stack": rng.choice(["Java, SQL", "React", "Python, AWS", None]),
            "salary_avg": rng.uniform(5e6, 9e7),
        }
        for _ in range(num_rows)
    ]
    return create_cleaned_postings_df(spark, *rows).checkpoint()


def test_high_dimensional_solvers_match_dense_reference(spark, rules, monkeypatch):
    monkeypatch.setattr(linear, "MAX_DENSE_DIMENSIONS", 4)
    monkeypatch.setattr(linear, "MAX_DIRECTIONS", 24)
    postings = create_multi_location_postings_df(spark)
    predictions = by_job(salary_model.predict_salaries(postings))
    expected, estimable = compute_reference_predictions(
        by_job(postings), predictions["split"] == "train", ["location", "level"]
    )
    np.testing.assert_allclose(
        predictions["predicted_salary"][estimable], expected[estimable], atol=100
    )
    assert (
        not estimable.all() and predictions["predicted_salary"].between(0, 1.5e8).all()
    )

    segments = Segmentation(with_skill_features(postings, rules.vocabulary))
    np.testing.assert_allclose(
        by_job(segments.projection()).abs(),
        np.abs(compute_reference_pca_scores(pivot_to_dense(segments.encoded()))),
        atol=1e-6,
    )


def test_model_is_independent_of_holdout_salaries_and_partitioning(spark):
    postings = create_multi_location_postings_df(spark, 60)
    predictions = salary_model.predict_salaries(postings)
    is_holdout = col("job_id").isin(
        [row.job_id for row in predictions.where("split = 'test'").collect()]
    )
    perturbed_df = postings.withColumn(
        "salary_avg", when(is_holdout, 4e8).otherwise(col("salary_avg"))
    ).repartition(3)
    assert_same_rows(
        salary_model.predict_salaries(perturbed_df).drop("salary_avg"),
        predictions.drop("salary_avg"),
    )


def test_effects_recover_known_category_premiums(spark):
    premiums = {"Junior": 0, "Senior": 2e7, "Hue": 0, "a=b": 5e6}
    rng = random.Random(5)
    sampled_pairs = [
        (rng.choice(["Junior", "Junior", "Senior"]), rng.choice(["Hue", "Hue", "a=b"]))
        for _ in range(100)
    ]
    rows = [
        {
            "level": level,
            "location": location,
            "salary_avg": 1e7 + premiums[level] + premiums[location],
        }
        for level, location in sampled_pairs
    ]
    split = salary_model.split_postings(
        create_cleaned_postings_df(spark, *rows), salary_model.BASELINE_FEATURES
    )
    effects = records(
        salary_model.SalaryModel.fit(split, salary_model.BASELINE_FEATURES).effects(
            split
        )
    )
    assert {row["value"]: row["effect"] for row in effects} == pytest.approx(
        premiums, abs=1e-3
    )
    assert (
        sum(row["training_rows"] for row in effects if row["feature"] == "level") == 80
    )


def test_model_uses_available_features_and_requires_ten_salaries(spark):
    rows = [
        {"level": "Lead" if i % 2 else "Junior", "salary_avg": 5e7 if i % 2 else 1e7}
        for i in range(10)
    ]
    predictions = salary_model.predict_salaries(
        create_cleaned_postings_df(spark, *rows).select("level", "salary_avg")
    )
    (metrics,) = salary_model.evaluate_predictions(predictions).collect()
    assert (metrics.n_train, metrics.n_test, metrics.mae) == (
        8,
        2,
        pytest.approx(0, abs=1e-3),
    )
    small_sample_predictions = salary_model.predict_salaries(
        create_cleaned_postings_df(spark, *rows[:9], {})
    )
    assert (
        small_sample_predictions.isEmpty()
        and salary_model.evaluate_predictions(small_sample_predictions).isEmpty()
    )


def test_metrics_without_job_ids_are_independent_of_partitioning(spark):
    postings = create_multi_location_postings_df(spark, 80).drop("job_id")
    duplicated_df = postings.union(postings)
    partitioned_dfs = (
        duplicated_df.coalesce(1),
        duplicated_df.repartition(5, "salary_avg"),
    )
    assert_same_rows(
        *(
            salary_model.evaluate_predictions(salary_model.predict_salaries(df))
            for df in partitioned_dfs
        )
    )


@pytest.mark.parametrize("dense_dimensions", [1024, 4])
def test_saved_model_matches_minimum_norm_solution(
    spark, tmp_path, monkeypatch, dense_dimensions
):
    monkeypatch.setattr(linear, "MAX_DENSE_DIMENSIONS", dense_dimensions)
    train_df = create_multi_location_postings_df(spark, 40)
    output = OutputFolder(spark, str(tmp_path))
    scoring_df = create_cleaned_postings_df(
        spark,
        {"location": "Nowhere", "level": "Lead", "experience_years": 3.0},
        {"level": "Junior"},
    )
    train.store_model(train_df, output)
    predictions = by_job(
        train.score(
            scoring_df.drop("company_type"), output.table_path(train.MODEL), output
        ).table
    )

    train_pdf = by_job(train_df)
    years = train_pdf["experience_years"].fillna(train_pdf["experience_years"].median())
    design = (
        pd.get_dummies(train_pdf[["location", "level"]])
        .assign(years=years)
        .astype(float)
    )
    weights = pd.Series(
        np.linalg.pinv(design - design.mean(), rcond=1e-10) @ train_pdf["salary_avg"],
        design.columns,
    )
    intercept = train_pdf["salary_avg"].mean() - design.mean() @ weights
    mode_location_col = f"location_{train_pdf['location'].mode().min()}"
    expected = [
        intercept + weights["level_Lead"] + 3 * weights["years"],
        intercept
        + weights["level_Junior"]
        + weights[mode_location_col]
        + train_pdf["experience_years"].median() * weights["years"],
    ]
    assert predictions["predicted_salary"].tolist() == pytest.approx(expected, rel=1e-6)
    assert predictions["has_unseen_value"].tolist() == [True, False]


def test_insufficient_salaries_produce_empty_model_and_predictions(spark, tmp_path):
    postings = create_multi_location_postings_df(spark, 9)
    output = OutputFolder(spark, str(tmp_path))
    assert train.store_model(postings, output).table.isEmpty()
    assert train.score(postings, output.table_path(train.MODEL), output).table.isEmpty()


def test_feature_importance_matches_dense_reference(spark, samples):
    labelled = by_job(read_sample_table(samples, "posting_archive")).dropna(
        subset="salary_avg"
    )
    skills = (
        pd.get_dummies(
            by_job(run_sql(samples, sql.build_statement("skill_matches")))["skill"]
        )
        .groupby("job_id")
        .sum()
    )
    categorical_cols = (
        "level",
        "location",
        "company_type",
        "remote_option",
        "job_title_group",
    )
    feature_groups = {
        name: pd.get_dummies(labelled[name].fillna(labelled[name].mode().min()))
        for name in categorical_cols
    }
    feature_groups["experience_years"] = labelled["experience_years"].fillna(
        labelled["experience_years"].median()
    )
    feature_groups["skills"] = skills.reindex(labelled.index, fill_value=0)

    def compute_r2(group_names):
        design = np.column_stack(
            [np.ones(len(labelled)), *map(feature_groups.get, group_names)]
        )
        target = labelled["salary_avg"].to_numpy()
        return (
            1
            - np.mean(
                (design @ np.linalg.lstsq(design, target, rcond=1e-10)[0] - target) ** 2
            )
            / target.var()
        )

    actual = {
        row.pop("feature_group"): row
        for row in records(models.salary_feature_importance(spark, samples))
    }
    assert actual.keys() == feature_groups.keys()
    for name, row in actual.items():
        expected = [
            len(labelled),
            compute_r2([name]),
            compute_r2(feature_groups),
            compute_r2(feature_groups) - compute_r2(feature_groups.keys() - {name}),
        ]
        assert list(row.values()) == pytest.approx(expected, abs=1e-8)


def test_feature_importance_is_null_for_constant_salaries(spark, rules):
    postings = with_skill_features(
        create_cleaned_postings_df(spark, *[{"salary_avg": 1e7}] * 3, {}),
        rules.vocabulary,
    )
    assert (
        salary_model.compute_feature_importance(postings)
        .drop("feature_group")
        .collect()
        == [(3, None, None, None)] * 7
    )
