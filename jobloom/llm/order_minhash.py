"""Order MinHash: locality-sensitive signatures for edit distance, implemented as Spark column expressions.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
Repeated k-mers are numbered by occurrence to capture their frequency, and each signature slot hashes several
minimal k-mers in text order to capture their relative order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobloom.functions.columns import nested_literal, let
from jobloom.llm.expressions import count_below, shingle_hashes

# Token patterns for building k-mers. Each Kana or Han character counts as a word.
WORD_PATTERN = r"[^\s぀-鿿]+|\S"
CHARACTER_PATTERN = r"(?s)."

# An entry packs a 32-bit hash and the k-mer's position into one long, so it sorts by hash and then by position.
_POSITION_MASK = 0xFFFFFFFF


def _pack_entry(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK) + place


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK).cast("int")


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Hash each k-mer together with its occurrence number and return the sorted packed entries."""

    def rehash_entries(entries: Column) -> Column:
        def rehash_entry(entry: Column, i: Column) -> Column:
            kmer_hash = entry.bitwiseAND(~_POSITION_MASK)
            occurrence = when(
                get(entries, i - 1) >= kmer_hash, i - count_below(entries, kmer_hash)
            ).otherwise(0)
            return _pack_entry(xxhash64(kmer_hash, occurrence), _unpack_position(entry))

        return sort_array(transform(entries, rehash_entry))

    return let(sort_array(transform(kmers, _pack_entry)), rehash_entries)


def signature(
    text: Column,
    *,
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
    symbols: str = WORD_PATTERN,
) -> Column:
    """Compute the Order MinHash signature of a full text as an array of ``slots`` 32-bit hashes.

    Each slot orders the numbered k-mers by their hash, rotated by the slot's offset. It takes the first
    ``tuple_size`` of them, restores their text order and hashes them. Rotation makes each slot's ordering
    uniformly random while requiring only one sort for all slots.

    A text with fewer than ``k`` tokens is a single k-mer, and null is treated as empty, so every text has a signature.
    """
    offsets = nested_literal(
        [(slot << 32) // slots - (1 << 31) << 32 for slot in range(slots)],
        "array<long>",
    )

    def compute_slots(ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            entries = array(
                *(get(ring, (start + step) % size(ring)) for step in range(tuple_size))
            )
            by_position = transform(
                entries,
                lambda entry: shiftleft(entry, 32) + shiftrightunsigned(entry, 32),
            )
            return F.hash(
                transform(
                    sort_array(by_position),
                    lambda entry: entry.bitwiseAND(_POSITION_MASK),
                )
            )

        return transform(
            transform(offsets, lambda offset: count_below(ring, offset)), hash_tuple
        )

    kmers = shingle_hashes(
        regexp_extract_all(coalesce(text, lit("")), lit(symbols), 0), k
    )
    return let(_hash_kmer_occurrences(kmers), compute_slots)


def with_signatures(documents: DataFrame, **parameters: int | str) -> DataFrame:
    """Add or overwrite a ``signature`` column computed from the full text. Null text is treated as empty.

    The signature depends only on the text, so duplicate rows get the same value. Empty input gives empty output.
    """
    return documents.withColumn("signature", signature(col("text"), **parameters))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots in two signatures: 1 for identical texts, about 0 for unrelated ones."""
    matches = F.filter(
        zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return size(matches) / size(left)


def signature_to_hex(hashes: Column) -> Column:
    """Encode a signature as a string of eight lowercase hex digits per slot."""
    digits = transform(
        hashes, lambda slot: lpad(F.hex(slot.bitwiseAND(_POSITION_MASK)), 8, "0")
    )
    return lower(array_join(digits, ""))
