"""Tests for language identification: held-out accuracy and parity with exact kernel ridge regression."""

import numpy as np
import pytest

from jobloom.llm import queries
from jobloom.llm.language import SpectrumKernel, fit_language_model, windows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, read_sample_table

EXAMPLES = [
    (seed, prose(seed, 5 + 3 * seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (1, "123", "dd"), (2, "no label", None)]
    return fit_language_model(
        with_clashing_columns(create_documents_df(spark, EXAMPLES * 2 + invalid_rows)),
        ridge=1e-3,
    )


def test_accuracy_on_held_out_sample_documents(spark, samples):
    docs_by_id = {row["doc_id"]: row for row in read_sample_table(samples, "documents")}
    rows = [
        row | docs_by_id[row["doc_id"]]
        for row in records(queries.language_predictions(spark, samples))
    ]
    is_correct = [
        row["lang_pred"] == row["lang"]
        for row in rows
        if row["held_out"] and row["lang"] and row["text"]
    ]
    assert (
        len(rows) == len(docs_by_id)
        and len(is_correct) > 100
        and np.mean(is_correct) >= 0.99
    )
    assert all(
        0 <= row["score"] <= 1 and (row["text"] is None) <= (row["lang_pred"] == "und")
        for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_samples, tmp_path):
    predictions_df = queries.language_predictions(spark, small_samples)
    joined_df = queries.read_documents(spark, small_samples).join(
        predictions_df, "doc_id"
    )
    relabelled_df = joined_df.selectExpr(
        "doc_id", "text", "IF(held_out, 'xx', lang) AS lang"
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.language_predictions(spark, str(tmp_path)), predictions_df)


def test_kernel_counts_shared_ngrams():
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(text) + 3 - size)
        }

    kernel = SpectrumKernel(bits=22)
    left = "banana über alles"
    right = "ananas in übersee"
    vectors = kernel.unit_rows(kernel.presence([left.upper(), right]))
    num_shared = len(extract_ngrams(left) & extract_ngrams(right))
    assert vectors[0] @ vectors[1] == pytest.approx(
        num_shared / (len(extract_ngrams(left)) * len(extract_ngrams(right))) ** 0.5
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    kernel = model.kernel
    test_texts = [prose(99, 30, lang) for lang in SYLLABLES]
    train_features = kernel.unit_rows(
        kernel.presence([text for _, text, _ in EXAMPLES])
    )
    targets = np.array(
        [
            [lang == model_lang for model_lang in model.languages]
            for *_, lang in EXAMPLES
        ],
        float,
    )
    coefficients = np.linalg.solve(
        train_features @ train_features.T
        + 1e-3 * len(train_features) * np.eye(len(train_features)),
        targets,
    )
    expected = kernel.products(test_texts, train_features.T) @ coefficients
    np.testing.assert_allclose(
        kernel.products(test_texts, model.weights), expected, atol=1e-3
    )


def test_handles_edge_case_rows_and_scores_end_of_long_text(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 🍜",
        "0 " * 300_000 + prose(7, 30, "cc"),
        *[(None, prose(8, 30, "bb"))] * 2,
    ]
    df = with_clashing_columns(create_documents_df(spark, texts))
    predictions_df = model.identify(df)
    assert collect_by_doc_id(predictions_df, "lang_pred") == {
        0: "und",
        1: "und",
        2: "und",
        3: "cc",
        None: "bb",
    }
    assert collect_by_doc_id(predictions_df, "score")[0] == 0
    assert_same_rows(
        model.keep_identified(df), df.filter("doc_id = 3 OR doc_id IS NULL")
    )
    assert_same_rows(model.keep_identified(df, wanted=["cc"]), df.filter("doc_id = 3"))
    assert model.identify(create_documents_df(spark, [])).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(create_documents_df(spark, []))
    assert collect_by_doc_id(
        untrained_model.identify(create_documents_df(spark, ["words"])), "lang_pred"
    ) == {0: "und"}
    assert collect_by_doc_id(
        untrained_model.keep_identified(
            create_documents_df(spark, ["words", "12", None])
        ),
        "text",
    ) == {0: "words"}


def test_filter_tolerates_minor_language_mixing_and_drops_unknown_languages(
    spark, model
):
    texts = [
        f"{prose(70)} {prose(71, 3, 'bb')}",
        "совсем другой язык и другие буквы",
        "完全不同的文字",
    ]
    assert list(
        collect_by_doc_id(
            model.keep_identified(create_documents_df(spark, texts)), "text"
        )
    ) == [0]


def test_predicts_dominant_language_for_mixed_text(spark, model):
    mixed_texts = [
        " ".join([prose(80, 300, "bb"), prose(81, num_words), prose(82, 300, "cc")])
        for num_words in (3500, 40_000)
    ]
    rows = records(
        model.identify(create_documents_df(spark, mixed_texts)).orderBy("doc_id")
    )
    assert [row["lang_pred"] for row in rows] == ["aa", "aa"] and 0.65 < rows[0][
        "score"
    ] < 0.9 < rows[1]["score"]


def test_filter_keeps_text_in_multiple_known_languages(spark, model):
    df = create_documents_df(
        spark, [" ".join(prose(83, 400, lang) for lang in SYLLABLES)]
    )
    assert (
        model.keep_identified(df).count() == 1
        and model.keep_identified(df, wanted=["aa"]).isEmpty()
    )


def test_query_matches_per_window_scoring(spark, small_samples):
    model = queries.train_language_model(queries.read_documents(spark, small_samples))
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(small_samples, "documents")
    }
    for row in records(
        queries.language_predictions(spark, small_samples).filter("lang_pred != 'und'")
    ):
        text_windows = windows(texts[row["doc_id"]])
        assert "".join(text_windows) == texts[row["doc_id"]]
        window_scores = [
            model.weights[mask].sum(axis=0) / mask.sum() ** 0.5
            for mask in model.kernel.presence(text_windows)
        ]
        scores = np.average(
            window_scores,
            0,
            [
                sum(c.isalpha() or not c.isascii() for c in window)
                for window in text_windows
            ],
        )
        assert row["lang_pred"] == model.languages[scores.argmax()]
        assert row["score"] == pytest.approx(
            max(*scores, 0) / max(scores.clip(0).sum(), 1), abs=1e-3
        )
