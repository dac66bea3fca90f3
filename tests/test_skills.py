"""Tests for skill matching on spelling edge cases, checked against a brute-force search for each skill."""

import random

from jobloom.functions.skills import Vocabulary
from jobloom.plans import skills
from jobloom.schemas import FEATURE_COLUMNS
from tests import plain
from tests.support import create_cleaned_postings_df, collect_column, records


def extracted(spark, vocabulary, *postings):
    return collect_column(
        skills.with_skills(create_cleaned_postings_df(spark, *postings), vocabulary),
        "skills_extracted",
        "job_id",
    )


def test_extraction_handles_overlaps_aliases_and_partial_matches(spark, rules):
    expected = {
        "node.js": ["node.js", "js"],
        "Spring   Boot": ["spring boot", "spring"],
        "Spring, Boot": ["spring boot", "spring"],
        "spring booting": ["spring"],
        "R&D": ["r"],
        "we use asp.net daily": [],
        "ASP.NET": [".net"],
        "JavaScript; K8s. | Go": ["go", "js", "kubernetes"],
        "C/C++, c#8": ["c++"],
        "Trí tuệ nhân tạo" + " 🔥" * 200: ["ai"],
        "golang\N{FULLWIDTH COMMA}k8s": [],
        "Tiếng Nhật": [],
        None: [],
    }
    assert extracted(
        spark, rules.vocabulary, *({"tech_stack": text} for text in expected)
    ) == list(expected.values())


def test_extraction_matches_brute_force_on_random_text(spark, rules):
    vocabulary = rules.vocabulary
    rng = random.Random(7)
    words = [
        *vocabulary.skills,
        *vocabulary.aliases,
        "Ｊａｖａ",
        "SQL",
        "và",
        "x",
        "17",
    ]
    separators = [
        " ",
        " ",
        ", ",
        "/",
        ";",
        "|",
        ".",
        "-",
        "",
        "\n",
        " (",
        "+",
        "\N{FULLWIDTH SOLIDUS}",
    ]

    def generate_text():
        return (
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(6))
            )
            or None
        )

    rows = [(generate_text(), generate_text(), generate_text()) for _ in range(1500)]
    actual = extracted(
        spark, vocabulary, *(dict(zip(skills.SEARCHED_COLUMNS, row)) for row in rows)
    )
    assert actual == [
        plain.extract_skills(row, vocabulary.skills, vocabulary.aliases) for row in rows
    ]


def test_extracts_skills_at_end_of_long_description(spark, rules):
    posting = {"job_description": "lorem ipsum " * 20_000 + "Rust, K8s"}
    assert extracted(spark, rules.vocabulary, posting) == [["rust", "kubernetes"]]


def test_skill_features_schema_and_values(spark, rules):
    postings_df = create_cleaned_postings_df(
        spark,
        {
            "tech_stack": "Vue, React, Java, Python, Docker",
            "job_description": "TOEIC 650",
        },
        {"job_title": "Englishman"},
    )
    features_df = skills.with_skill_features(postings_df, rules.vocabulary)
    assert features_df.dtypes == [*postings_df.dtypes, *FEATURE_COLUMNS.items()]
    assert (
        skills.with_skill_features(features_df, rules.vocabulary).dtypes
        == features_df.dtypes
    )
    columns = (
        "skills_count",
        "main_language",
        "main_framework",
        "requires_english",
        "has_frontend",
        "skill_domain",
    )
    assert [
        tuple(row[name] for name in columns)
        for row in records(features_df.orderBy("job_id"))
    ] == [
        (5, "python", "react", 1, 1, "Cloud/DevOps"),
        (0, None, None, 0, 0, "General"),
    ]


def test_extraction_supports_empty_and_large_vocabularies(spark):
    assert extracted(spark, Vocabulary([], {}), {"tech_stack": "Java"}) == [[]]
    large_vocabulary = Vocabulary([{"skill": f"tool{i}"} for i in range(5000)], {})
    assert extracted(
        spark, large_vocabulary, {"tech_stack": "tool49, tool4999 tool50000"}
    ) == [["tool4999", "tool49"]]


def test_unknown_tokens_are_counted_once_per_posting(spark, rules):
    postings_df = create_cleaned_postings_df(
        spark,
        {"tech_stack": ".NET, Java 17, java 17, C, Golang", "company_name": "A"},
        {"tech_stack": "Java 17"},
        {},
    )
    assert sorted(
        map(tuple, skills.find_unknown_tokens(postings_df, rules.vocabulary).collect())
    ) == [
        ("java 17", 2, 1, True),
        ("net", 1, 1, False),
    ]
