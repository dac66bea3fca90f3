"""Small synthetic corpora for tests."""

import random

from tests.support import records

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "host path rule verdict range ids decoded score terms toxic spans license family dice signature fingerprint own "
    "first size label key position lang_pred start offset count kind votes shard block ticket rank component_id"
).split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri wo".split(),
    "bb": "sch ung ein ber keit ach über".split(),
    "cc": "eau oi que ment é ç ille".split(),
}


def prose(seed, num_words=80, lang="aa"):
    """Generate synthetic sentences that are deterministic for a given seed and language."""
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def generate_edge_case_texts(count):
    # Build synthetic strings from pre-tokenization edge cases.
    parts = [
        *"aZ0é中🍜'.,-_<▁",
        "'s",
        "'ll",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
    ]
    parts += [
        "\u2003",
        "\u3000",
        "\u0301",
        "\ufeff",
        "²",
        "the",
        "<|endoftext|>",
        "<unk>",
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(count)]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts (numbered from 0), (doc_id, text) or (doc_id, text, lang) tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    full_rows = [
        (doc_id, text, *(lang or [None]), None, len(text or ""))
        for doc_id, text, *lang in rows_with_ids
    ]
    return spark.createDataFrame(full_rows, SCHEMA).coalesce(3)


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*CLASHING_COLUMNS, "a.b")
            if name not in df.columns
        ),
    )


def collect_by_doc_id(df, column):
    """Collect one column into a dict keyed by doc_id."""
    return {row["doc_id"]: row[column] for row in records(df)}
