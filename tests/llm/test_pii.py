"""Test PII detection: validated spans against Python regular expressions, and the label model on simulated votes.

All names, addresses, numbers and keys in this module are synthetic.
"""

import random

import numpy as np
import pytest

from jobloom.llm import queries
from jobloom.llm.pii import estimate_reliabilities, fit_span_classifier
from tests.llm import plain
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import records, read_sample_table

MASKING_CASES = {
    "Mr. Tobias Lindqvist signed": "Mr. [NAME] signed",
    "My name is Kofi Mensah.": "My name is [NAME].",
    "Prof. Dr. Okafor will see you": "Prof. Dr. [NAME] will see you",
    "client 2001:db8:85a3::8a2e:370:7334 logged in": "client [IP] logged in",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [BANK_ACCOUNT] please",
    "Tel: 030 12345678, fax 01 99 00 53 00": "Tel: [PHONE], fax [PHONE]",
    "Write to ann@example.org or +1 (212) 555-0100.": "Write to [EMAIL] or [PHONE].",
    "🍜é \ufeff10.0.0.7\ufeff, 4111 1111 1111 1111": "🍜é \ufeff[IP]\ufeff, [CARD]",
    "a mistyped card 4111 1111 1111 1112": "a mistyped card [CARD]",
    "4111111111111111 5500005555555559": "[CARD] [CARD]",
    "+1 (212) 555-0100 190.137.223.204": "[PHONE] [IP]",
    "call (212) 555-0100, ssn 123-45-6780": "call [PHONE], ssn [NATIONAL_ID]",
    "ann [at] example [dot] org": "[EMAIL]",
    'token = "9b0b3c6a43eb78aa99cbd7049c572391"': 'token = "[SECRET]"',
    "log in with password=hunter2x, then wait": "log in with password=[SECRET], then wait",
    "Please contact Priya Raman today": "Please contact [NAME] today",
    "Dear John Smith, hello": "Dear [NAME], hello",
    "root@10.0.0.7 is one span in another": "[EMAIL] is one span in another",
}
NON_PII_TEXTS = [
    "the years 1990 1991 1992 1993 were dry",
    "steps of 4000 5000 6000 8000 in the table",
    "The key: 2024-03-01 was the deadline for the call 01.02.2024",
    "at 12:30:45 std::vector held aa:bb:cc:dd:ee:ff:00:11",
    "commit 9b0b3c6a43eb78aa99cbd7049c572391",
    "order 1234567890123456 has shipped",
    "version 10.0.19041.1237, build 2026.1.300.5",
    "serial 000-12-3456, tracking 12345678901234567890",
    "colour=ff00a1, opens: 08.30-17.00",
    "it came to 4111111111111112 in all",
    "The Charles River froze",
    "999.1.2.300 and 3.14159265358979323",
    "The Apache License and the General Public License, 2026-01-05",
    prose(1),
    "",
    None,
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        with_clashing_columns(
            create_documents_df(spark, [*MASKING_CASES, *NON_PII_TEXTS] * 30)
        )
    )


def serialize_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def test_sample_documents_match_reference(spark, samples):
    expected = {
        row["doc_id"]: plain.find_validated_pii_spans(row["text"])
        for row in read_sample_table(samples, "documents")
    }
    rows = records(queries.personal_data(spark, samples))
    assert sorted(row["doc_id"] for row in rows) == sorted(expected)
    for row in rows:
        spans = expected[row["doc_id"]]
        assert row["base_sha256"] == plain.sha256(serialize_spans(spans))
        assert all(serialize_spans([span]) in row["spans"].split(",") for span in spans)
        kinds = [kind for kind, *_ in spans]
        assert all(
            row[f"n_{kind}"] == kinds.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )


def test_validated_spans_match_reference_on_random_text(spark, classifier):
    fragments = [
        *"@@..+-_ ()\né🍜٣",
        " ",
        "a",
        "x.y",
        "1",
        "25",
        "0255",
        "256",
        "1.2.3.4",
    ]
    fragments += ["4111", "1111", "+49 30", "a@b.c"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    texts += [
        "".join(rng.choices("0123456789 -", k=rng.randrange(15, 26)))
        for _ in range(1500)
    ]
    kinds = set()
    for row in records(classifier.find(create_documents_df(spark, texts))):
        validated_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["proven"]
        ]
        assert sorted(validated_spans) == sorted(
            plain.find_validated_pii_spans(row["text"])
        ), row["text"]
        kinds |= {kind for kind, *_ in validated_spans}
    assert len(kinds) == 4


@pytest.mark.parametrize("fitted", [True, False])
def test_redacts_pii_and_preserves_similar_non_pii(spark, classifier, fitted):
    model = (
        classifier if fitted else fit_span_classifier(create_documents_df(spark, []))
    )
    redacted = collect_by_doc_id(
        model.redact(create_documents_df(spark, [*MASKING_CASES, *NON_PII_TEXTS])),
        "text",
    )
    assert [redacted[doc_id] for doc_id in sorted(redacted)] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_handles_long_character_runs_and_many_spans(spark, classifier):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "1." * 150_000 + "x",
        "+1" + "." * 300_000,
    ]
    texts = [*runs, "a@b" + ".c" * 150_000, "é ann@example.org " * 20_000]
    redacted = collect_by_doc_id(
        classifier.redact(create_documents_df(spark, texts)), "text"
    )
    assert [redacted[doc_id] for doc_id in (0, 1, 2, 4)] == [
        runs[doc_id] for doc_id in (0, 1, 2, 4)
    ]
    assert (redacted[3], redacted[5], redacted[6]) == (
        "[IP]." * 37_500 + "x",
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    )


def test_handles_nulls_duplicates_and_empty_input(spark, classifier):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(None, "a@b.org"), (None, "a@b.org"), (1, None)])
    )
    rows = records(classifier.find(docs_df))
    assert sorted((len(row["spans"]), row["kind"]) for row in rows) == [
        (0, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert classifier.redact(docs_df).dtypes == docs_df.dtypes
    assert classifier.find(create_documents_df(spark, [])).isEmpty()


def test_labeler_without_overlap_keeps_prior_reliability():
    votes = np.array([[1, 0, 0], [0, 1, 1]])
    counts = np.array([1_000_000, 10])
    reliabilities, posteriors = estimate_reliabilities(
        votes, np.zeros(2, bool), counts, np.full(3, 0.9)
    )
    assert reliabilities[0] == pytest.approx(0.9) and posteriors[0] > 0.8


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(50_000) < 0.4, 1, -1)
    accuracies = np.array([0.97, 0.9, 0.8, 0.55, 0.85])
    votes = (
        true_labels[:, None]
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    patterns, pattern_ids, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, posteriors = estimate_reliabilities(
        patterns, np.zeros(len(patterns), bool), counts, np.full(5, 0.9)
    )
    assert list(np.argsort(reliabilities)) == list(np.argsort(accuracies))
    assert np.abs(reliabilities - accuracies).max() < 0.1
    assert ((posteriors[pattern_ids] > 0.5) == (true_labels > 0)).mean() > (
        (votes.sum(axis=1) > 0) == (true_labels > 0)
    ).mean() + 0.02
