"""Queries for models fitted on the archive: market segments, salaries, role families and employers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs import curate, segment, train
from jobloom.plans import salary_model
from jobloom.plans.cleaning import salaried
from jobloom.plans.segments import Segmentation
from jobloom.queries.inputs import (
    read_archive,
    read_archive_with_features,
    read_archive_with_skills,
    cleaned,
    raw_records,
    create_scratch_output,
)
from jobloom.session import run_concurrently
from jobloom.sources.rules import RuleBook


def _build_segmentation(spark: SparkSession, folder: str) -> Segmentation:
    return Segmentation(read_archive_with_features(spark, folder))


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 23 clustering features, imputing missing values with the mode or median."""
    return _build_segmentation(spark, folder).imputed()


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-hot encoded categorical features and standardised numeric features in long format."""
    return _build_segmentation(spark, folder).encoded()


def cluster_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each posting to one of four clusters based on role, level, location and skills."""
    return _build_segmentation(spark, folder).assignments()


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's name and the means of seven features."""
    return _build_segmentation(spark, folder).profiles()


def cluster_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posting's silhouette score and nearest neighbouring cluster."""
    return _build_segmentation(spark, folder).silhouettes()


def neighbour_map(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 2D embedding of the postings that preserves local neighbourhoods and separates clusters."""
    return _build_segmentation(spark, folder).neighbour_map()


def similar_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each posting's ten nearest neighbours by role, level, location and skills."""
    return _build_segmentation(spark, folder).similar_postings()


def segment_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a clustering model on the archive, then clean the raw records and assign each posting a cluster."""
    rules = RuleBook.from_folder(spark, folder)
    output = create_scratch_output(spark, "segments")
    segment.fit_and_save_model(read_archive(spark, folder, spread=True), rules, output)
    return segment.assign(
        raw_records(spark, folder),
        rules,
        output.table_path(segment.MODEL_TABLE),
        output,
    ).table


def project_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each posting onto the first two principal components."""
    return _build_segmentation(spark, folder).projection()


def cluster_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's label, centroid and spread in the 2D PCA projection."""
    return _build_segmentation(spark, folder).cluster_map()


def train_salary_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the baseline salary model and return its error on held-out postings."""
    return salary_model.evaluate_predictions(
        salary_model.predict_salaries(salaried(read_archive(spark, folder)))
    ).drop("train_rmse")


def salary_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline model's prediction for every posting, including those with no stated salary."""
    return salary_model.predict_salaries(read_archive(spark, folder))


def salary_model_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the marginal effect of each location, company type and level in the baseline salary model."""
    train_test_split = salary_model.split_postings(
        salaried(read_archive(spark, folder)), salary_model.BASELINE_FEATURES
    )
    return salary_model.SalaryModel.fit(
        train_test_split, salary_model.BASELINE_FEATURES
    ).effects(train_test_split)


def salary_model_with_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether work mode and skill features improve the salary model over the baseline."""
    return salary_model.compare_feature_sets(
        read_archive_with_skills(spark, folder, salaried)
    )


def salary_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature group's importance to the salary model, both on its own and by ablation."""
    return salary_model.compute_feature_importance(
        read_archive_with_skills(spark, folder, salaried)
    )


def score_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a salary model on the archive, then score the newly cleaned postings with the saved model."""
    output = create_scratch_output(spark, "scoring")
    _, postings = run_concurrently(
        spark,
        lambda: train.store_model(read_archive(spark, folder), output),
        lambda: cleaned(spark, folder),
    )
    return train.score(postings, output.table_path(train.MODEL), output).table


def employer_pay_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each employer's salary premium, controlling for role, level, location, company type and experience."""
    return salary_model.employer_premiums(read_archive(spark, folder))


def link_known_employers(spark: SparkSession, folder: str) -> DataFrame:
    """Build an employer directory from the archive and match the raw records' company names against it."""
    output = create_scratch_output(spark, "employers")
    return curate.link_employers(
        raw_records(spark, folder), read_archive(spark, folder), output
    ).table


def role_label_review(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each posting's role family from the other postings and flag labels that need review."""
    return curate.review_roles(
        read_archive(spark, folder, spread=True), create_scratch_output(spark, "roles")
    ).table
