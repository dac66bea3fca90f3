"""Test text normalization and key generation against the standard library's Unicode tables."""

import random
import unicodedata

from pyspark.sql.functions import col, concat, lit, repeat

from jobloom.functions.text import is_not_blank, slug, tidy, title_key
from tests import plain
from tests.support import collect_column, evaluate_column_function, records


def generate_random_texts():
    # Synthetic dirty text: combining marks, unusual whitespace, full-width letters, ligatures, emoji and control codes.
    alphabet = "abZ09 -.,#ĐđİßΣệƯＡｂ７ﬁ™½日が🍜\t\n\r\x00\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}"
    alphabet += "\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW}\N{COMBINING HORN}\N{LINE SEPARATOR}   "
    rng = random.Random(1)
    return [
        None,
        "",
        *("".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)),
    ]


def test_tidy_and_slug_match_standard_library(spark):
    assigned_chars = (
        chr(code)
        for code in range(0x10000)
        if unicodedata.ucd_3_2_0.category(chr(code)) not in ("Cn", "Cs")
    )
    texts = [*generate_random_texts(), *(f"a{char}b" for char in assigned_chars)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    text = col("text")
    for row in records(
        df.select(
            text,
            tidy(text).alias("tidy"),
            slug(text).alias("slug"),
            is_not_blank(text).alias("filled"),
        )
    ):
        expected = (
            plain.tidy(row["text"]),
            plain.slug(row["text"]),
            plain.tidy(row["text"]) is not None,
        )
        assert (row["tidy"], row["slug"], row["filled"]) == expected, ascii(row["text"])


def test_text_normalization_is_idempotent(spark):
    for normalize in (tidy, slug, title_key):
        normalized = evaluate_column_function(spark, normalize, generate_random_texts())
        assert evaluate_column_function(spark, normalize, normalized) == normalized


def test_title_key_drops_only_whole_seniority_words(spark):
    titles = [
        "Senior  Java Dev",
        "JUNIOR java dev",
        "Mid/Senior Lead",
        "Leader of Internal Tools",
        "Data Lead Engineer",
        None,
    ]
    assert evaluate_column_function(spark, title_key, titles) == [
        "java dev",
        "java dev",
        "",
        "leader of internal tools",
        "data engineer",
        "",
    ]


def test_long_text_is_not_truncated(spark):
    df = spark.range(1).select(
        "id", concat(repeat(lit("Lập trình "), 200_000), lit("\n hết!")).alias("text")
    )
    assert collect_column(df.withColumn("text", slug(col("text"))), "text", "id") == [
        "lap trinh " * 200_000 + "het"
    ]
    assert collect_column(df.withColumn("text", tidy(col("text"))), "text", "id") == [
        "Lập trình " * 200_000 + "hết!"
    ]
