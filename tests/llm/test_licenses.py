"""Tests for license scanning, checked against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap

import pytest

from jobloom.llm import queries
from jobloom.llm.license_templates import (
    TEXTS,
    Template,
    default_templates,
    load_license_texts,
)
from jobloom.llm.licenses import scan_licenses
from tests.llm import plain
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import records, read_sample_table

TEMPLATE_BIGRAMS = [
    (template.license, plain.word_pairs(template.text))
    for template in default_templates()
]


def test_sample_documents_match_reference(spark, small_samples):
    actual = collect_by_doc_id(
        queries.document_licenses(spark, small_samples), "licenses"
    )
    rows = read_sample_table(small_samples, "documents")
    expected = {
        row["doc_id"]: set(plain.score_licenses(row["text"], TEMPLATE_BIGRAMS, 0.8))
        for row in rows
    }
    assert {
        doc_id: set(filter(None, names.split(","))) for doc_id, names in actual.items()
    } == expected
    assert any(expected.values())


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_matches_for_corrupted_licenses(spark, threshold):
    # Deliberately corrupt the license texts by dropping random words and sometimes truncating the end.
    rng, texts = random.Random(4), []
    for i, template in enumerate(default_templates()):
        drop_rate, words = rng.choice([0, 0.05, 0.2]), template.text.split(" ")
        retained_words = [
            word
            for word in words[: round(len(words) * rng.choice([0.68, 1, 1]))]
            if rng.random() >= drop_rate
        ]
        texts.append(
            rng.choice(["\n", "\n\n", ". "]).join(
                [prose(i, 12), " ".join(retained_words), prose(-i, 5)]
            )
        )
    for row in records(
        scan_licenses(create_documents_df(spark, texts), threshold=threshold)
    ):
        actual = {match["license"]: match["dice"] for match in row["licenses"]}
        assert actual == pytest.approx(
            plain.score_licenses(row["text"], TEMPLATE_BIGRAMS, threshold)
        )
        assert (
            row["dice"]
            == actual.get(row["license"])
            == next(iter(actual.values()), None)
        )


def test_distinguishes_similar_licenses_and_notices(spark):
    comment = textwrap.indent(
        f"Copyright 2026 Nobody\n\n{TEXTS['MIT']}", " * ", lambda _: True
    )
    expected = {
        f"{comment}\n\n{prose(1, 900)}": "MIT",
        TEXTS["BSD-2-Clause"]: "BSD-2-Clause",
        TEXTS["BSD-3-Clause"]: "BSD-3-Clause",
        TEXTS["LGPL-3.0"].upper(): "LGPL-3.0",
        "Licenced under the GNU General Public Licence version 2": "GPL-2.0",
        f"{prose(2, 100_000)}. Licensed under CC BY-NC 4.0. Thanks.": "CC-BY-NC-4.0",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "This project is licensed under the Zlib License - see the LICENSE file for details.": None,
        "Text is available under CC BY-SA 3.0; additional terms may apply.": "CC-BY-SA-3.0",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "The patient was released under the supervision of a nurse, and lost the license.": None,
    }
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, list(expected))), "license"
    )
    assert [actual[doc_id] for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_detects_multi_paragraph_license_in_long_text(spark):
    def build_header(name):
        paragraphs = re.sub(r"\n(?=\d\.|THIS)", "\n\n", TEXTS[name]).replace(
            "the copyright holder", "Nobody Ltd"
        )
        return textwrap.indent(
            f"Copyright 2026 Nobody Ltd\n\n{paragraphs}", "# ", lambda _: True
        )

    names = ["BSD-2-Clause", "BSD-3-Clause"]
    texts = [
        f"{prose(1, 500)}\n{build_header(name)}\n{prose(2, 900)}" for name in names
    ]
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, [*texts, "\n".join(texts)])),
        "licenses",
    )
    assert [
        sorted(match["license"] for match in actual[doc_id]) for doc_id in range(3)
    ] == [names[:1], names[1:], names]


def test_handles_real_world_license_notices(spark):
    bsd_text = (
        TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "the University")
        .replace("COPYRIGHT HOLDER", "REGENT")
    )
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = {
        f"Copyright (c) The Regents.\nAll rights reserved.\n\n{bsd_text}": [
            "BSD-3-Clause",
            all_rights_reserved,
        ],
        "Copyright 2026 Nobody. All rights reserved.": [all_rights_reserved],
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.": [
            "CC-BY-ND-3.0"
        ],
        "This software is licensed under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (GPL-2.0-or-later OR ISC)": ["GPL-2.0", "ISC"],
        "This project is not licensed under the MIT License.": [],
        "It isn't released under the MIT License. Licensed under the GPLv3.": [
            "GPL-3.0"
        ],
    }
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, list(expected))), "licenses"
    )
    assert [
        [match["license"] for match in actual[doc_id]]
        for doc_id in range(len(expected))
    ] == list(expected.values())


def test_detects_full_and_truncated_long_licenses(spark):
    cases = [
        (name, text[: round(len(text) * fraction)])
        for name, text in load_license_texts().items()
        for fraction in (1, 0.85)
    ]
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, [text for _, text in cases])),
        "license",
    )
    assert [actual[doc_id] for doc_id in range(14)] == [name for name, _ in cases]


def test_handles_custom_templates_ties_and_edge_case_rows(spark):
    templates = [
        Template(name, "house", "for internal use only") for name in ("B", "A")
    ]
    df = with_clashing_columns(
        create_documents_df(spark, [None, "", *[(None, "For internal use only!")] * 2])
    )
    actual = (
        scan_licenses(df, templates)
        .select("license", "family", "dice", "`a.b`")
        .collect()
    )
    assert actual == [(None, None, None, "mine")] * 2 + [("A", "house", 1, "mine")] * 2
    assert scan_licenses(df, []).filter("license IS NOT NULL").isEmpty()
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
