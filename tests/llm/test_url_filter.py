"""Test URL filtering and the Bloom filter cascade against brute-force rule matching."""

import random

import pytest
from pyspark.sql.functions import array, col

from jobloom.llm import queries
from jobloom.llm.bloom_cascade import build_cascade, estimate_cascade_bytes, hash_key
from jobloom.llm.url_filter import apply_url_rules
from jobloom.operators.bounded import BROADCAST_BYTES
from tests.llm import plain
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, records, read_sample_table

RULES = [(rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES]


def judged(spark, urls, rules):
    pages_df = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)
    )
    return apply_url_rules(
        pages_df,
        spark.createDataFrame(
            rules, "host string, path string, verdict string"
        ).coalesce(1),
    )


def assert_matches_brute_force(spark, urls, rules):
    actual_df = judged(spark, urls, rules).select(
        "url", "host", "path", "rule", "verdict", "key"
    )
    assert_same_rows(
        actual_df,
        [
            {"url": url, **plain.get_url_verdict(url, rules), "key": "mine"}
            for url in urls
        ],
    )


def test_sample_pages_match_reference(spark, samples):
    pages = read_sample_table(samples, "pages")
    expected = [
        {"page_id": page["page_id"], **plain.get_url_verdict(page["url"], RULES)}
        for page in pages
    ]
    assert_same_rows(queries.url_verdicts(spark, samples), expected)


def test_handles_edge_case_urls(spark):
    hosts = [
        "example.org",
        "A.Example.ORG",
        "badexample.org",
        "org",
        ".org",
        "example.org:80",
        "İ.com",
        "x.com.",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/12?a=/es/",
        "?/es/",
        "#/de/",
        "/de/x\ny",
        "/fr/" + "z" * 100_000,
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    assert_matches_brute_force(
        spark,
        [*urls, *urls[:3], None, "", "example.org/es/", "a://b://example.org/es/"],
        RULES,
    )


def test_applies_rule_precedence_and_ignores_invalid_rules(spark):
    rules = [
        ("Example.COM", None, "block"),
        ("example.com", "/ok", "allow"),
        ("example.com", "/tie", "allow"),
        ("example.com", "/tie", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    expected = {
        "http://example.com": ("example.com", "block"),
        "http://a.example.com/okay": ("example.com/ok", "allow"),
        "http://example.com/tie": ("example.com/tie", "block"),
        "http://example.net/": (None, "allow"),
    }
    assert {
        row["url"]: (row["rule"], row["verdict"])
        for row in records(judged(spark, expected, rules))
    } == expected


def test_handles_empty_pages_or_rules(spark):
    assert judged(spark, [], RULES).isEmpty()
    assert_matches_brute_force(spark, ["http://example.org/es/"], [])


@pytest.mark.parametrize("room", [1 << 20, 0])
def test_handles_large_rule_set_within_and_over_broadcast_limit(spark, configure, room):
    configure({BROADCAST_BYTES: room})
    rng = random.Random(1)
    rules = [
        (
            f"h{host_id}.test",
            rng.choice(["", "/", "/1", "/12"]),
            rng.choice(["allow", "block"]),
        )
        for host_id in rng.choices(range(1500), k=700)
    ]
    urls = [
        f"http://{rng.choice(['', 'w.'])}h{rng.randrange(3000)}.test/{rng.randrange(200)}"
        for _ in range(3000)
    ]
    assert_matches_brute_force(spark, urls, rules)


def test_multilevel_cascade_is_exact_and_within_size_estimate(spark):
    def hash_ids(ids_df):
        return ids_df.select(hash_key(col("id")).alias("key")).select("key.*")

    universe_df = spark.range(200_000)
    cascade = build_cascade(
        hash_ids(universe_df.filter("id % 50 = 0")), hash_ids(universe_df), 200_000
    )
    membership_df = universe_df.withColumn(
        "listed", cascade.are_listed(spark, array(hash_key(col("id"))))[0]
    )
    assert membership_df.filter("listed != (id % 50 = 0)").isEmpty()
    assert len(cascade.levels) >= 3
    assert sum(
        level.words.nbytes for level in cascade.levels
    ) <= estimate_cascade_bytes(4000, 200_000)


def test_url_filter_avoids_joins_and_shuffles(spark, small_samples, capsys):
    queries.url_verdicts(spark, small_samples).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Join" not in plan
        and "Exchange" not in plan
        and "struct<page_id:bigint,url:string>" in plan
    )
