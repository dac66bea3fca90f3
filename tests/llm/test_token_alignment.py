"""Test cross-tokenizer alignment against encoding full texts with both libraries and intersecting token end offsets."""

import functools
from collections import Counter
from itertools import accumulate, count, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobloom.llm import queries
from jobloom.llm.fragments import from_letters
from jobloom.llm.shared_cuts import find_minimal_aligned_groups
from jobloom.llm.token_alignment import (
    ALIGNMENT_SCHEMA,
    TokenAligner,
    count_links,
    with_link_support,
)
from tests.llm import plain
from tests.llm.corpus import (
    generate_edge_case_texts,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, read_sample_table


def paths():
    return [plain.get_tokenizer_path(name) for name in queries.ALIGNED_TOKENIZERS]


@functools.cache
def tokenizers():
    byte_level = Tokenizer.from_file(paths()[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=paths()[1])


def compute_reference_alignment(text):
    """Return the aligned token groups as (tokenizer A IDs, tokenizer B IDs) pairs."""
    if not text:
        return []
    byte_level, sp_model = tokenizers()
    a = byte_level.encode(f" {text}", add_special_tokens=False).ids
    b = sp_model.encode(text)
    a_bytes = [from_letters(byte_level.id_to_token(token_id)) for token_id in a]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b, sp_model.id_to_piece(b))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_index, b_index = (
        dict(zip(accumulate(map(len, token_bytes), initial=0), count()))
        for token_bytes in (a_bytes, b_bytes)
    )
    shared_offsets = sorted(a_index.keys() & b_index.keys())
    return [
        (a[a_index[start] : a_index[end]], b[b_index[start] : b_index[end]])
        for start, end in pairwise(shared_offsets)
    ]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


@given(st.lists(st.sampled_from(["a", "a", "b", "b", "ab", "ab."]), max_size=200))
def test_divide_and_conquer_finds_all_shared_boundaries(markers):
    markers = [*markers, "ab."]
    a_ends, b_ends, text_ends = (
        np.array([pos + 1 for pos, marker in enumerate(markers) if kind in marker])
        for kind in "ab."
    )
    a_last, b_last = find_minimal_aligned_groups(
        a_ends, b_ends, np.append(0, np.searchsorted(a_ends, text_ends) + 1)
    )
    assert (
        a_ends[a_last].tolist()
        == b_ends[b_last].tolist()
        == sorted({*a_ends} & {*b_ends})
    )


def test_sample_documents_match_reference(spark, samples):
    alignments = [
        (row["doc_id"], compute_reference_alignment(row["text"]))
        for row in read_sample_table(samples, "documents")
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in alignments for a, b in groups)
    max_counts = Counter()
    for (_, b), link_count in counts.items():
        max_counts[b] = max(max_counts[b], link_count)
    expected = [
        {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(groups),
            "n_best": sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            "count_sum": sum(counts[a[-1], b[-1]] for a, b in groups),
            "groups_sha256": plain.sha256(serialize_groups(groups)) if groups else "",
        }
        for doc_id, groups in alignments
    ]
    assert_same_rows(queries.token_alignments(spark, samples), expected)


def test_aligns_edge_case_texts_with_clashing_columns(spark):
    long_texts = [
        prose(1, 150_000),
        "a" * 20_001,
        " " * 3000,
        "中文🍜" * 3000,
        "f(x);\r\n" * 50,
    ]
    texts = [
        *generate_edge_case_texts(4000),
        None,
        "",
        " ",
        "<s>",
        "<0x41>",
        (None, "x"),
        (None, "x"),
        *long_texts,
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, texts)).selectExpr(
        "*", "1 AS links", "2 AS row"
    )
    rows = records(TokenAligner(*paths()).align(docs_df))
    assert len(rows) == len(texts)
    for row in rows:
        groups = compute_reference_alignment(row["text"])
        assert (row["groups"], row["a.b"], row["row"]) == (
            serialize_groups(groups),
            "mine",
            2,
        ), row["text"]
        assert row["links"] == [(a[-1] << 32) + b[-1] for a, b in groups]
        for name, token_groups in (
            ("a", [a for a, _ in groups]),
            ("b", [b for _, b in groups]),
        ):
            assert row[f"{name}_ids"] == [
                token_id for token_ids in token_groups for token_id in token_ids
            ]
            assert (row[f"{name}_sizes"], row[f"n_{name}"]) == (
                list(map(len, token_groups)),
                len(row[f"{name}_ids"]),
            )


def test_link_support_handles_ties_and_unseen_links(spark):
    tied_1 = (1 << 32) + 7
    tied_2 = (2 << 32) + 7
    rare = (3 << 32) + 7
    other = (3 << 32) + 8
    corpus_df = spark.createDataFrame(
        [([tied_1, tied_2, rare],), ([tied_1, tied_2, other],), (None,)],
        "links array<long>",
    )
    unseen_df = spark.createDataFrame([([5, tied_1],)], "links array<long>")
    support_df = with_link_support(corpus_df.union(unseen_df), count_links(corpus_df))
    assert [(row["n_best"], row["count_sum"]) for row in records(support_df)] == [
        (2, 5),
        (3, 5),
        (0, 0),
        (1, 2),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["▁"]])
def test_handles_input_without_aligned_tokens(spark, texts):
    aligned_df = TokenAligner(*paths()).align(create_documents_df(spark, texts))
    assert aligned_df.columns[-len(ALIGNMENT_SCHEMA) :] == ALIGNMENT_SCHEMA.names
    assert [
        row["count_sum"]
        for row in records(with_link_support(aligned_df, count_links(aligned_df)))
    ] == [0] * len(texts)
