"""Test each corpus pipeline stage and the physical plans of its operators."""

import re

import pytest
from pyspark.sql.functions import col, expr

import corpus_pipeline
from jobloom.llm import order_minhash, queries
from tests.llm import plain
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import records

CLEAN_ROWS = [
    (doc_id, prose(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 15)
]
# The toxic text and email address below are synthetic.
REJECTED_ROWS_BY_STAGE = {
    "language_id": [(100, None, "aa"), (101, "1 2 3", None)],
    "toxicity": [(102, f"{prose(102)} you stupid idiot, you moron", "aa")],
    "simhash_near_dedup": [
        (103, CLEAN_ROWS[0][1], "aa"),
        (104, CLEAN_ROWS[3][1].upper(), None),
    ],
}
PII_ROW = (105, f"{prose(105)} ann@example.org", "aa")


def write_corpus(spark, folder, rows):
    with_clashing_columns(create_documents_df(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rows = [
        *CLEAN_ROWS,
        PII_ROW,
        PII_ROW,
        *(
            row
            for rejected_rows in REJECTED_ROWS_BY_STAGE.values()
            for row in rejected_rows
        ),
    ]
    folder = write_corpus(spark, tmp_path, rows)
    docs_df, remaining_ids = spark.read.parquet(f"{folder}/documents.parquet"), {
        row[0] for row in rows
    }
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        remaining_ids -= {row[0] for row in REJECTED_ROWS_BY_STAGE.get(name, ())}
        assert (
            docs_df.dtypes == expected_dtypes
            and {row["doc_id"] for row in records(docs_df)} == remaining_ids
        ), name

    texts = {
        **{doc_id: text for doc_id, text, _ in CLEAN_ROWS},
        105: f"{prose(105)} [EMAIL]",
    }
    actual = sorted(
        (row["doc_id"], row["text"], row["n_chars"]) for row in records(docs_df)
    )
    assert actual == [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    encoded_texts = plain.encode_texts(
        plain.get_tokenizer_path(queries.PACKING_TOKENIZER), texts.values()
    )
    expected = [
        (doc_id, [*token_ids, 0]) for doc_id, token_ids in zip(texts, encoded_texts)
    ]
    assert (
        plain.validate_packing_and_get_padding_ratio(
            records(corpus_pipeline.run(spark, folder)), expected, 1024
        )
        < 0.05
    )


def test_stages_handle_null_empty_long_and_duplicate_texts(spark, tmp_path, limits):
    long_text = prose(7, 100_000)
    rows = [
        *CLEAN_ROWS[:3],
        (7, None, "aa"),
        (8, "", None),
        (9, long_text, "aa"),
        (9, long_text, "aa"),
    ]
    folder = write_corpus(spark, tmp_path, rows)
    docs_df, (*filters, (_, pack)) = (
        queries.read_documents(spark, folder).drop("n_chars"),
        corpus_pipeline.STAGES,
    )
    for (_, stage), expected_ids in zip(
        filters, [[9, 9], [7, 8, 9, 9], [7, 9], [7, 8, 9, 9]]
    ):
        result_df = stage(spark, docs_df, folder)
        texts = sorted(
            result_df.filter("doc_id >= 7").select("doc_id", "text").collect()
        )
        assert result_df.dtypes == docs_df.dtypes and texts == [
            rows[doc_id - 4][:2] for doc_id in expected_ids
        ]
    first_segments = records(pack(spark, docs_df, folder).filter("start = 0"))
    assert sorted(row["doc_id"] for row in first_segments) == [row[0] for row in rows]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def signatures(spark, folder):
    return order_minhash.with_signatures(queries.read_documents(spark, folder))


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.document_licenses, signatures]
)
def test_expression_operators_avoid_shuffles_joins_and_python_udfs(
    spark, small_samples, capsys, monkeypatch, query
):
    monkeypatch.setattr("jobloom.sources.tables.SMALL_INPUT_BYTES_PER_CORE", 0)
    query(spark, small_samples).explain()
    assert not re.search("Exchange|Join|Python|Arrow", capsys.readouterr().out)


def test_stages_handle_invalid_utf8(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, CLEAN_ROWS)
    # Deliberately corrupt the text by appending two bytes of invalid UTF-8, then a synthetic email address.
    corrupted_text = expr("concat(text, cast(X'FFC3' AS string), ' ann@example.org')")
    docs_df = queries.read_documents(spark, folder).withColumn("text", corrupted_text)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, folder).checkpoint()
    assert docs_df.filter(col("text").endswith(" [EMAIL]")).count() == len(CLEAN_ROWS)
    assert corpus_pipeline.pack_sequences(spark, docs_df, folder).filter(
        "start = 0"
    ).count() == len(CLEAN_ROWS)
