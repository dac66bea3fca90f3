"""Tests for Order MinHash: parity with a per-slot reference and sensitivity to edits, order and repetition."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from jobloom.llm import order_minhash
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import records


def compute_reference_signature(text, num_slots):
    """Yield, for each slot, the hashes of its two lowest-ranked (bigram, occurrence) pairs in text order."""
    words = re.findall(r"\S+", text)
    kmer_counts = Counter()
    position_hashes = []
    for position in range(max(len(words) - 1, 1)):
        hash_value = 42
        for word in words[position : position + 2]:
            hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
        kmer = hash_value >> 32 << 32
        seed = xxhash.xxh64_intdigest(kmer.to_bytes(8, "little"), 42)
        position_hashes.append(
            (
                position,
                xxhash.xxh64_intdigest(kmer_counts[kmer].to_bytes(4, "little"), seed)
                >> 32,
            )
        )
        kmer_counts[kmer] += 1
    for slot in range(num_slots):
        offset = (slot << 32) // num_slots - (1 << 31)
        min_entries = sorted(
            position_hashes, key=lambda entry: (entry[1] - offset) % (1 << 32)
        )[:2]
        yield tuple(hash_value for _, hash_value in sorted(min_entries))


def compute_similarities(spark, pairs, **signature_kwargs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, one string, other string",
    )
    signatures = (
        order_minhash.signature(col(column), **signature_kwargs)
        for column in ("one", "other")
    )
    similarities = collect_by_doc_id(
        pairs_df.withColumn(
            "likeness", order_minhash.signature_similarity(*signatures)
        ),
        "likeness",
    )
    return [similarities[doc_id] for doc_id in range(len(pairs))]


def test_similarity_matches_reference_signatures(spark):
    rng = random.Random(3)
    pairs = [
        [" ".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(2)]
        for _ in range(400)
    ]
    pairs += [(prose(seed, 200), prose(seed, 150)) for seed in range(20)]
    expected = [
        sum(
            map(
                tuple.__eq__,
                compute_reference_signature(left, 48),
                compute_reference_signature(right, 48),
            )
        )
        / 48
        for left, right in pairs
    ]
    assert compute_similarities(spark, pairs, slots=48) == pytest.approx(expected)


def test_similarity_decreases_with_edit_distance(spark):
    words = prose(1, 3000).split()
    edit_intervals = (9999, 40, 8, 3, 1)
    edited_texts = [
        " ".join("X" if n % interval == 0 else word for n, word in enumerate(words, 1))
        for interval in edit_intervals
    ]
    similarities = compute_similarities(
        spark, [(" ".join(words), edited) for edited in edited_texts], slots=256
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_similarity_reflects_order_and_counts_for_near_identical_kmer_sets(spark):
    first = prose(1, 1000)
    second = prose(2, 1000, "bb")
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, " ".join([first] * 4))]
    swapped_similarity, repeated_similarity = compute_similarities(
        spark, pairs, slots=256
    )
    assert 0.35 < swapped_similarity < 0.65 and repeated_similarity < 0.15


def test_supports_unsegmented_text_and_character_kmers(spark):
    han_text = "".join(
        random.Random(1).choices([chr(0x4E00 + offset) for offset in range(500)], k=400)
    )
    assert 0.5 < compute_similarities(spark, [(han_text, han_text[:-20])])[0] < 1
    dna_sequence = "".join(random.Random(1).choices("ACGT", k=2000))
    assert (
        0.5
        < compute_similarities(
            spark,
            [(dna_sequence, dna_sequence[100:])],
            k=8,
            symbols=order_minhash.CHARACTER_PATTERN,
        )[0]
        < 1
    )


def test_handles_edge_case_rows(spark):
    texts = [None, "", " \n", "one", (None, "one"), "ha " * 200_000]
    signatures_df = order_minhash.with_signatures(
        with_clashing_columns(create_documents_df(spark, texts))
    )
    actual = collect_by_doc_id(
        signatures_df.withColumn(
            "hex", order_minhash.signature_to_hex(col("signature"))
        ),
        "hex",
    )
    assert all(
        re.fullmatch("[0-9a-f]{512}", hex_signature)
        for hex_signature in actual.values()
    )
    assert actual[0] == actual[1] == actual[2] != actual[3] == actual[None] != actual[5]
    assert records(order_minhash.with_signatures(create_documents_df(spark, []))) == []
