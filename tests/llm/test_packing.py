"""Tests for sequence packing, checked against whole-text tokenization and a quadratic search for optimal splits."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32
from tokenizers import Tokenizer

from jobloom.llm import queries
from jobloom.llm.id_ranges import compute_range_bounds, get_range_index
from jobloom.llm.packing import (
    PackingCosts,
    find_optimal_splits,
    pack_documents,
    assemble_sequences,
)
from tests.llm import plain
from tests.llm.corpus import create_documents_df, prose, with_clashing_columns
from tests.llm.test_byte_bpe import generate_edge_case_texts
from tests.support import assert_same_rows, records, read_sample_table


@pytest.fixture(scope="module")
def tokenizer_path():
    return plain.get_tokenizer_path(queries.PACKING_TOKENIZER)


def encode_with_eos(path, rows):
    encoded_texts = plain.encode_texts(path, [text for _, text in rows])
    return [
        (doc_id, [*token_ids, 0]) for (doc_id, _), token_ids in zip(rows, encoded_texts)
    ]


def test_packs_sample_documents_losslessly_with_low_padding(
    spark, samples, tokenizer_path
):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_table(samples, "documents")
    )
    pieces = records(queries.packed_pieces(spark, samples))
    assert (
        plain.validate_packing_and_get_padding_ratio(
            pieces, encode_with_eos(tokenizer_path, rows), 1024
        )
        < 0.02
    )


@pytest.mark.parametrize("seed", range(40))
def test_optimal_split_cost_matches_exhaustive_search(seed):
    rng = random.Random(seed)
    costs = PackingCosts(
        window=rng.choice([16, 24, 64]), short_sequence=rng.choice([0, 3, 50])
    )
    positions = np.cumsum([0, *(rng.randint(1, 16) for _ in range(60))])
    penalties = {position: rng.choice([0, 2, 9]) for position in positions.tolist()}

    def compute_cost(start, end):
        length = end - start
        padding = costs.window - length
        return penalties[end] + (
            min(padding, costs.short_sequence) if length.bit_count() == 1 else padding
        )

    min_costs = {0: 0}
    for end in positions.tolist()[1:]:
        min_costs[end] = min(
            prefix_cost + compute_cost(start, end)
            for start, prefix_cost in min_costs.items()
            if end - start <= costs.window
        )
    splits = find_optimal_splits(
        positions, np.array(list(penalties.values())), costs
    ).tolist()
    assert (splits[0], splits[-1]) == (0, positions[-1]) and np.diff(
        splits
    ).max() <= costs.window
    assert (
        sum(compute_cost(*bounds) for bounds in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_splits_only_at_sentence_boundaries_when_sentences_are_short(
    spark, tokenizer_path
):
    texts = [
        " ".join(f"Sentence {'very ' * (n * k % 9)}number {k}." for k in range(40 * n))
        for n in range(1, 12)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = records(
        pack_documents(create_documents_df(spark, texts), tokenizer_path, end_id=0)
    )
    non_final_pieces = [
        piece
        for piece in pieces
        if piece["start"] + piece["length"] < piece["doc_tokens"]
    ]
    assert non_final_pieces and all(
        tokenizer.decode(np.frombuffer(piece["ids"], "<u4")).endswith(".")
        for piece in non_final_pieces
    )


def test_packs_edge_case_rows_across_ranges_regardless_of_input_order(
    spark, tokenizer_path, configure
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, "same"),
        (3, "same"),
        (4, prose(1, 30_000)),
        (5, "x1" * 900),
    ]
    rows += [
        (10**15 * i, text) for i, text in enumerate(generate_edge_case_texts(1500), 1)
    ]

    def pack(df):
        return pack_documents(
            df,
            tokenizer_path,
            end_id=0,
            costs=PackingCosts(window=100),
            range_bytes=8000,
        )

    pieces = records(
        pack(with_clashing_columns(create_documents_df(spark, rows))).withColumn(
            "ids_crc32", crc32("ids")
        )
    )
    assert (
        plain.validate_packing_and_get_padding_ratio(
            pieces, encode_with_eos(tokenizer_path, rows), 100
        )
        < 0.25
    )
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 2
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 13})
    reordered_df = pack(create_documents_df(spark, rows[::-1]).repartition(5))
    assert_same_rows(reordered_df.withColumn("ids_crc32", crc32("ids")), pieces)


def test_handles_empty_input(spark, tokenizer_path):
    assert pack_documents(
        create_documents_df(spark, []), tokenizer_path, end_id=0
    ).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two(spark, tokenizer_path):
    def pack_and_assemble(*texts):
        pieces_df = pack_documents(
            create_documents_df(spark, texts),
            tokenizer_path,
            end_id=0,
            costs=PackingCosts(window=8),
        )
        (row,) = records(assemble_sequences(pieces_df, pad_id=7, window=8))
        return row["doc_ids"], row["offsets"], np.frombuffer(row["ids"], "<u4").tolist()

    assert pack_and_assemble("a", "") == ([0, 1], [0, 2], [64, 0, 0, 7, 7, 7, 7, 7])
    assert pack_and_assemble("a", "b") == ([0, 1], [0, 2], [64, 0, 65, 0])


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="no byte-level tokenizer"):
        pack_documents(
            create_documents_df(spark, ["a"]),
            plain.get_tokenizer_path("word_bpe_49k.json"),
            end_id=0,
        )


def test_ranges_are_balanced_by_text_size_with_skewed_ids(spark):
    df = spark.range(20_000).selectExpr(
        "id * id * id AS doc_id", "repeat('x', IF(id < 2000, 900, 100)) AS text"
    )
    range_sizes_df = df.groupBy(
        get_range_index(col("doc_id"), compute_range_bounds(df, 200_000))
    ).agg(F.sum(F.length("text")))
    sizes = [size for _, size in range_sizes_df.collect()]
    assert len(sizes) > 10 and max(sizes) < 2.5 * 200_000
