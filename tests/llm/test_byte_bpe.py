"""Tests for SentencePiece-backed byte-level BPE: parity with tiktoken and encode/decode round trips."""

from itertools import batched

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from jobloom.llm import fragments, queries
from jobloom.llm.byte_bpe import ByteBpe, read_ranks
from tests.llm import plain
from tests.llm.corpus import (
    generate_edge_case_texts,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, read_sample_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(plain.get_tokenizer_path(queries.MULTILINGUAL_RANKS))


def assert_matches_tiktoken(spark, ranks, texts):
    tokenizer = ByteBpe(ranks)
    reference_encoder = plain.build_tiktoken_encoder(ranks)
    rows = records(
        tokenizer.decode(
            tokenizer.encode(with_clashing_columns(create_documents_df(spark, texts)))
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == reference_encoder.encode_ordinary(row["text"] or ""), row[
            "text"
        ]
        assert (row["decoded"], row["a.b"]) == ((row["text"] or "").encode(), "mine")


def test_sample_documents_match_tiktoken_and_round_trip(spark, samples, ranks):
    encoder = plain.build_tiktoken_encoder(ranks)
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_sample_table(samples, "documents")
    }
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": plain.sha256(",".join(map(str, ids))),
            "decoded_sha256": plain.sha256(text),
        }
        for (doc_id, text), ids in zip(
            texts.items(), map(encoder.encode_ordinary, texts.values())
        )
    ]
    assert_same_rows(queries.token_round_trip(spark, samples), expected)


def test_handles_edge_case_null_duplicate_and_long_texts(spark, ranks):
    long_texts = [prose(1, 400_000), "ab" * 5000, " " * 3000]
    assert_matches_tiktoken(
        spark,
        ranks,
        [
            *generate_edge_case_texts(6000),
            None,
            "",
            (None, "x"),
            (None, "x"),
            *long_texts,
        ],
    )


def test_pre_tokenization_matches_tiktoken_and_tokenizers_across_unicode(spark, ranks):
    # Unicode planes 4 to 13 are unassigned and the last two are private use, so they are only sampled.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE1000),
        *range(0x40000, 0x110000, 997),
    ]
    texts = [
        " ".join(f"a{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 2000)
    ]
    assert_matches_tiktoken(spark, ranks, texts)
    path = plain.get_tokenizer_path(queries.PACKING_TOKENIZER)
    ids, _ = fragments.FragmentEncoder.of_tokenizer(
        fragments.read_tokenizer(path)
    ).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id
        for encoding in Tokenizer.from_file(path).encode_batch(texts)
        for token_id in encoding.ids
    ]


def test_fragment_cache_eviction_does_not_change_output(
    spark, ranks, monkeypatch, configure
):
    monkeypatch.setattr(fragments, "MEMO_BYTES", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert_matches_tiktoken(spark, ranks, generate_edge_case_texts(100))


def test_handles_rank_gaps_and_token_unreachable_by_merges(spark):
    assert_matches_tiktoken(
        spark,
        {**BYTE_RANKS, b"aa": 300, b"ab": 280, b"xyz": 900},
        ["aab aaa", "xyz", "xyzz"],
    )


def test_handles_empty_input(spark):
    assert_matches_tiktoken(spark, BYTE_RANKS, [])


def test_rejects_incomplete_vocabulary_and_unknown_ids(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        ByteBpe(BYTE_RANKS).decode(spark.sql("SELECT array(256) AS ids")).collect()
    assert (
        ByteBpe(BYTE_RANKS).decode(spark.sql("SELECT NULL AS ids")).first().decoded
        == b""
    )
