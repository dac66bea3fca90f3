"""Test lookups, phrase search and indexed rules against brute-force results across dictionary sizes."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from jobloom.functions.skills import VocabularyTables
from jobloom.operators.bloom import possibly_among
from jobloom.operators.bounded import BROADCAST_BYTES, INLINE_RULES, ROWS_PER_TASK
from jobloom.operators.joins import look_up
from jobloom.operators.phrase_search import (
    CHARACTERS,
    ITEMS,
    WORDS,
    with_phrase_matches,
)
from jobloom.operators.rule_index import with_first_label
from jobloom.plans import employers, normalize, skills
from jobloom.queries import models, quality, sql
from jobloom.queries import skills as skill_queries
from jobloom.sources.rules import RuleBook
from tests.support import (
    create_cleaned_postings_df,
    assert_same_rows,
    collect_column,
    raw_postings,
    records,
    run_sql,
)

PHRASE_MATCHERS = {
    CHARACTERS: lambda phrase, text: phrase in text,
    WORDS: lambda phrase, text: phrase in text
    and re.search(rf"(?<![a-z0-9]){re.escape(phrase)}(?![a-z0-9])", text),
    ITEMS: lambda phrase, text: phrase in text.split(","),
}


def create_texts_df(spark, texts):
    return spark.createDataFrame(
        pa.table({"row_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )


def extend_rules(rules, **extra):
    return RuleBook(
        lambda name: (
            rules.table(name).unionByName(extra[name], True)
            if name in extra
            else rules.table(name)
        )
    )


@pytest.mark.parametrize(
    ("limit", "most_passing"), [(1 << 20, 0.05), (8000, 0.4), (100, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, configure, limit, most_passing
):
    configure({BROADCAST_BYTES: limit})
    candidates = set(
        possibly_among(spark.range(50_000), spark.range(10_000), "id", 10_000)
        .toArrow()["id"]
        .to_pylist()
    )
    assert (
        candidates >= set(range(10_000))
        and len(candidates) - 10_000 <= most_passing * 40_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [1 << 20, 640, 0])
def test_lookup_matches_join_with_skewed_unmatched_and_null_keys(
    spark, configure, how, limit
):
    configure({BROADCAST_BYTES: limit, ROWS_PER_TASK: 16})
    df = spark.range(600).selectExpr(
        "id", "elt(int(id % 4) + 1, '2', 'unknown', null, string(id % 99)) AS key"
    )
    lookup_df = spark.range(200).selectExpr(
        "nullif(string(id % 100 * 2), '0') AS key", "id AS value"
    )
    assert_same_rows(look_up(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("unit", "parts"),
    [
        (CHARACTERS, "aab <é🍜\n"),
        (WORDS, ["a", "b", "c1", *"  +.-#"]),
        (ITEMS, "ab .,,"),
    ],
    ids=["characters", "words", "items"],
)
def test_phrase_search_matches_brute_force(spark, limits, unit, parts):
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randrange(70))) for _ in range(300)]
    phrases = {
        text[(start := rng.randrange(9)) : start + rng.choice([1, 2, 3, 5, 8, 13, 40])]
        for text in texts
    }
    phrases = sorted(
        phrase
        for phrase in phrases | {f"{text}a" for text in texts[:50]}
        if "," not in phrase
    )
    texts += [None, "", f"{'z ' * 50_000},{texts[0]}"]
    phrases_df = spark.createDataFrame(
        [(None, 0), *zip(phrases, map(len, phrases))], "phrase string, size int"
    )
    actual = collect_column(
        with_phrase_matches(
            create_texts_df(spark, texts), col("text"), phrases_df, unit, "found"
        ),
        "found",
    )
    assert actual == [
        [
            {"phrase": phrase, "size": len(phrase)}
            for phrase in phrases
            if phrase and PHRASE_MATCHERS[unit](phrase, text or "")
        ]
        for text in texts
    ]


def test_empty_dictionary_returns_no_matches(spark):
    result_df = with_phrase_matches(
        create_texts_df(spark, ["a"]),
        col("text"),
        spark.createDataFrame([], "phrase string"),
        WORDS,
        "x",
    )
    assert collect_column(result_df, "x") == [[]]


def test_rule_index_returns_first_matching_label(spark):
    rng = random.Random(5)

    def sample_words(limit):
        return sorted(
            {
                "".join(rng.choices("abcd", k=rng.randint(2, 5)))
                for _ in range(rng.randrange(limit))
            }
        )

    rules = [
        (priority, f"L{priority}", sample_words(5), sample_words(3), rng.randint(1, 3))
        for priority in range(200)
    ]
    rules[150] = (150, "always", [], [], 0)
    texts = [" ".join(sample_words(8)) for _ in range(400)]

    def matches_rule(text, any_of, none_of, min_hits):
        return sum(phrase in text for phrase in any_of) >= min_hits and not any(
            phrase in text for phrase in none_of
        )

    schema = "priority long, label string, any_of array<string>, none_of array<string>, min_hits int"
    labelled_df = with_first_label(
        create_texts_df(spark, texts),
        [(col("text"), spark.createDataFrame(rules, schema))],
        "x",
    )
    assert collect_column(labelled_df, "x") == [
        next(label for _, label, *rule in rules if matches_rule(text, *rule))
        for text in texts
    ]


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (quality.role_rule_coverage, 1 << 20),
        (skill_queries.skill_matches, 0),
        (skill_queries.skill_features, 1 << 20),
        (skill_queries.unknown_skill_tokens, 1 << 20),
        (skill_queries.tag_mentions, 0),
        (models.link_known_employers, 0),
    ],
)
def test_queries_match_reference_sql_without_rule_inlining(
    spark, samples, configure, query, limit
):
    configure({INLINE_RULES: 0, BROADCAST_BYTES: limit})
    assert_same_rows(
        query(spark, samples), run_sql(samples, sql.build_statement(query.__name__))
    )


@pytest.mark.parametrize("limit", [64 << 20, 1 << 20], ids=["automaton", "join"])
def test_skill_extraction_scales_to_200k_skills_and_aliases(
    spark, rules, configure, limit
):
    configure({BROADCAST_BYTES: limit})
    aliases_df = spark.range(200_000).selectExpr(
        "'t' || id AS spelling", "'tool kit ' || id AS skill"
    )
    large_vocab = extend_rules(
        rules, skill_terms=aliases_df.select("skill"), skill_aliases=aliases_df
    ).vocabulary
    postings_df = create_cleaned_postings_df(
        spark,
        {
            "tech_stack": "T199999, K8s, t200000",
            "job_description": "Java and Tool Kit 7.",
        },
        {},
    )
    assert isinstance(large_vocab, VocabularyTables)
    result_df, baseline_df = (
        skills.with_skill_features(postings_df, vocab).checkpoint()
        for vocab in (large_vocab, rules.vocabulary)
    )
    assert collect_column(result_df, "skills_extracted", "job_id") == [
        ["tool kit 7", "java", "tool kit 199999", "kubernetes"],
        [],
    ]
    assert_same_rows(
        *(
            df.drop("skills_extracted", "skills_count")
            for df in (result_df, baseline_df)
        )
    )
    assert result_df.dtypes == baseline_df.dtypes


def test_company_classification_scales_to_100k_names(spark):
    rng = random.Random(6)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    names = list(
        dict.fromkeys(
            "".join(rng.choices(syllables, k=rng.randint(3, 5))) for _ in range(105_000)
        )
    )
    rules_df = create_texts_df(spark, names).selectExpr(
        "row_id AS priority",
        "text AS label",
        "array('company_name') AS searched",
        "array(text) any_of",
        "1 min_hits",
    )
    company_keys = [
        f"cong ty {rng.choice(names)}{rng.choice(syllables)} jsc" for _ in range(150)
    ] + ["unknown"]
    raw_df = raw_postings(
        spark, *({"company_name": name.title()} for name in company_keys)
    )
    actual = collect_column(
        normalize.with_company_type(raw_df, RuleBook(lambda _: rules_df)),
        "company_type",
    )
    assert len(names) > 100_000 and actual == [
        next((name for name in names if name in key), None) for key in company_keys
    ]


@pytest.mark.parametrize("limit", [64 << 20, 1 << 20], ids=["automaton", "join"])
def test_level_classification_scales_to_50k_rules(spark, rules, configure, limit):
    configure({BROADCAST_BYTES: limit})
    grades_df = spark.range(50_000).selectExpr(
        "id + 1000000 priority", "'grade ' || id || 'x' keyword", "'G' || id label"
    )
    catch_all_df = spark.createDataFrame([(2_000_000, "", "Any")], grades_df.columns)
    cases = [
        ({"level": "Grade 49999x", "job_title": "Head of QA"}, "G49999"),
        ({"job_title": "Tester, grade 12x or grade 7x"}, "G7"),
        ({"job_title": "Sr Tester, grade 7x"}, "Senior"),
        ({"job_title": "Head of grade 7x"}, "Manager"),
        ({}, "Unknown"),
    ]
    raw_df = normalize.with_experience(raw_postings(spark, *(row for row, _ in cases)))
    assert collect_column(
        normalize.with_level(raw_df, extend_rules(rules, level_rules=grades_df)),
        "level",
    ) == [expected for _, expected in cases]
    rules_with_catch_all = extend_rules(
        rules, level_rules=grades_df.union(catch_all_df)
    )
    assert collect_column(
        normalize.with_level(raw_df, rules_with_catch_all), "level"
    ) == ["G49999", *["Any"] * 4]


def test_employer_linking_uses_longest_match_and_most_frequent_type(spark):
    known_employers = [
        ("Đại Việt", None),
        ("dai  viet", None),
        ("DAI VIET", "b"),
        ("Dai Viet", "a"),
        ("Viet", None),
    ]
    postings_df = create_cleaned_postings_df(
        spark,
        *(
            {"company_name": name, "company_type": company_type}
            for name, company_type in [*known_employers, ("!", "x")]
        ),
    )
    raw_df = raw_postings(
        spark, {"company_name": "CP Dai Vietnam"}, {"company_name": "Soviet"}, {}
    )
    assert sorted(
        employers.link(raw_df, employers.build_employer_directory(postings_df))
        .drop("company_key")
        .collect()
    ) == [
        (0, "dai viet", 4, "a"),
        (1, "viet", 1, None),
        (2, None, 0, None),
    ]


def test_tag_mentions_do_not_span_fields(spark, rules):
    postings_df = create_cleaned_postings_df(
        spark,
        {
            "tech_stack": "Spring Boot, Spring, spring",
            "job_title": "Spring",
            "job_description": "Boot camp",
        },
        {"job_description": "SPRING BOOT, spring boot"},
    )
    assert sorted(skills.tag_mentions(postings_df, rules).collect()) == [
        ("spring", True, 1, 2, 1),
        ("spring boot", True, 1, 1, 1),
    ]


def test_starter_dictionary_contents_and_coverage_counts(spark, small_samples):
    starter_rules = RuleBook.starter(spark)
    coverage = {
        row["skill"]: row
        for row in records(skill_queries.starter_skill_coverage(spark, small_samples))
    }
    postings_df = spark.read.parquet(f"{small_samples}/posting_archive.parquet")
    skill_lists = collect_column(
        skills.with_skills(postings_df, starter_rules.vocabulary),
        "skills_extracted",
        "job_id",
    )
    assert (
        sorted(coverage) == starter_rules.vocabulary.skills
        and len(coverage) >= 97
        and "k8s" in coverage["kubernetes"]["aliases"]
    )
    for skill, row in coverage.items():
        assert (
            row["postings"]
            == sum(skill in skill_list for skill_list in skill_lists)
            == round(row["share"] * len(skill_lists))
        )
