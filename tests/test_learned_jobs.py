"""Test saved segmentation models and role suggestions against Python reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from jobloom.jobs import curate, segment
from jobloom.plans import role_review
from jobloom.plans.market import NUMERIC_FEATURES
from jobloom.plans.segments import TEXT_FEATURES, Segmentation
from jobloom.plans.skills import with_skill_features
from jobloom.queries import inputs, models
from jobloom.sources.tables import OutputFolder
from tests import plain
from tests.support import (
    create_cleaned_postings_df,
    by_job,
    collect_column,
    raw_postings,
    records,
    squared_distances,
    read_sample_table,
)


def test_assigns_new_postings_to_nearest_saved_centroid(spark, rules, small_samples):
    segmentation = Segmentation(inputs.read_archive_with_features(spark, small_samples))
    train_pdf = by_job(segmentation.imputed())
    clusters = by_job(segmentation.assignments())["cluster_id"]
    new_pdf = by_job(
        with_skill_features(inputs.cleaned(spark, small_samples), rules.vocabulary)
    )
    cat_cols = list(TEXT_FEATURES)
    num_cols = list(NUMERIC_FEATURES)

    def encode_features(pdf):
        one_hot = pd.get_dummies(
            pdf[cat_cols].fillna(train_pdf[cat_cols].mode().iloc[0]), dtype=float
        )
        scaled = (
            pdf[num_cols].fillna(train_pdf[num_cols].median())
            - train_pdf[num_cols].mean()
        ) / train_pdf[num_cols].std(ddof=0)
        return one_hot.reindex(
            columns=pd.get_dummies(train_pdf[cat_cols]).columns, fill_value=0
        ).join(scaled)

    distances = squared_distances(
        encode_features(new_pdf).to_numpy(),
        encode_features(train_pdf).groupby(clusters).mean().to_numpy(),
    )
    actual = by_job(models.segment_new_postings(spark, small_samples))
    assert actual[["job_title_group", "skill_domain"]].equals(
        new_pdf[["job_title_group", "skill_domain"]]
    )
    assert set(new_pdf["location"].dropna()) - set(train_pdf["location"])
    np.testing.assert_array_equal(actual["cluster_id"], distances.argmin(axis=1))
    np.testing.assert_allclose(actual["squared_distance"], distances.min(axis=1))
    cluster_names = train_pdf.groupby(clusters)["skill_domain"].agg(
        lambda domains: domains.mode().min()
    )
    assert list(actual["cluster_name"]) == list(cluster_names[actual["cluster_id"]])


def test_empty_archive_produces_no_segments(spark, rules, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    assert segment.fit_and_save_model(
        create_cleaned_postings_df(spark), rules, output
    ).figures == {"cluster_names": []}
    raw_df = raw_postings(spark, {"job_title": "Tester"})
    assert segment.assign(
        raw_df, rules, output.table_path(segment.MODEL_TABLE), output
    ).table.isEmpty()


def train_naive_bayes(examples):
    priors = Counter(label for label, _ in examples)
    word_counts = defaultdict(Counter)
    for label, words in examples:
        word_counts[label].update(words)
    vocabulary = set().union(*word_counts.values())
    totals = {label: word_counts[label].total() + len(vocabulary) for label in priors}

    def score(label, words):
        likelihoods = (
            (word_counts[label][word] + 1) / totals[label]
            for word in words
            if word in vocabulary
        )
        return round(math.log(priors[label]) + sum(map(math.log, likelihoods)), 7)

    return lambda words: max(sorted(priors), key=lambda label: score(label, words))


def test_role_suggestions_match_out_of_fold_naive_bayes(spark, samples):
    tokens_by_job = {
        row["job_id"]: plain.slug(row["job_title"]).split()
        + plain.slug(row["tech_stack"]).split()
        for row in read_sample_table(samples, "posting_archive")
    }
    actual = records(models.role_label_review(spark, samples))
    assert sorted(row["job_id"] for row in actual) == sorted(tokens_by_job)
    for fold in range(5):
        holdout, train = (
            [row for row in actual if (row["fold"] == fold) == in_fold]
            for in_fold in (True, False)
        )
        labelled = (row for row in train if row["job_title_group"] is not None)
        predict = train_naive_bayes(
            [(row["job_title_group"], tokens_by_job[row["job_id"]]) for row in labelled]
        )
        assert 0.15 < len(holdout) / len(actual) < 0.25
        assert [row["suggested_group"] for row in holdout] == [
            predict(tokens_by_job[row["job_id"]]) for row in holdout
        ]
    assert all(
        row["needs_review"] == (row["suggested_group"] != row["job_title_group"])
        for row in actual
    )


def test_labels_do_not_leak_into_their_own_fold(spark, tmp_path, limits):
    postings_df = create_cleaned_postings_df(
        spark,
        {"job_title": "Tester", "job_title_group": "QA"},
        *[{"job_title": "Tester"}, {}] * 10
    )
    suggestions_df, metrics = curate.review_roles(
        postings_df, OutputFolder(spark, str(tmp_path))
    )
    folds = collect_column(suggestions_df, "fold", "job_id")
    assert collect_column(suggestions_df, "suggested_group", "job_id") == [
        None if fold == folds[0] else "QA" for fold in folds
    ]
    assert (
        metrics == {"postings_to_review": 21}
        and role_review.suggest_role_labels(create_cleaned_postings_df(spark)).isEmpty()
    )
