"""Ratcliff-Obershelp similarity of slugs, with fingerprints for blocking and candidate filtering.

The ratio is 2M / (len(a) + len(b)) for M matched characters, so a threshold implies an edit budget: the
maximum number of unmatched characters. The fingerprints rely only on that bound and give no false negatives.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, call_function, col, expr, floor, shiftright

# The slug alphabet, in roughly descending order of frequency in job titles.
# The order affects only the selectivity of the fingerprints, not which pairs are found.
_ALPHABET = b" eniartoslcdupghmyvkbfjwqxz1234567890"
_SKETCH_OFFSETS = {
    letter: int(126 * (rank / len(_ALPHABET)) ** 0.7)
    for rank, letter in enumerate(_ALPHABET)
}
_WORD_MASK = (1 << 63) - 1
# A signature packs the edit budget, the deletion set index and a 32-bit hash of the remaining text.
_BUDGET_SHIFT = 44
_WILDCARD_SIGNATURE = -1
# Prevents floating-point error from flooring an integer budget to the next lower value.
_EPSILON = 1e-9
_DIGIT_PAIR_BITS = {
    pair: 1 << bit for bit, pair in enumerate(combinations("0123456789", 2))
}
_SKETCH_FIELDS = (
    "length",
    "letters_low",
    "letters_high",
    "digits_rising",
    "digits_falling",
)


def count_matching_characters(later: str, earlier: str) -> int:
    """Count the characters in the longest common substring and, recursively, in the matches on either side.

    Ties are broken by the leftmost position in ``later``, then in ``earlier``.
    """
    matched, stack = 0, [(later, earlier)]
    while stack:
        later_part, earlier_part = stack.pop()
        start = size = 0
        for position in range(len(later_part)):
            while (
                position + size < len(later_part)
                and later_part[position : position + size + 1] in earlier_part
            ):
                start, size = position, size + 1
        if size:
            before, _, after = earlier_part.partition(later_part[start : start + size])
            stack += [(later_part[:start], before), (later_part[start + size :], after)]
            matched += size
    return matched


def ratio(later: str, earlier: str) -> float:
    """Return the Ratcliff-Obershelp ratio of two non-empty strings. The ratio is not symmetric."""
    return 2 * count_matching_characters(later, earlier) / (len(later) + len(earlier))


def similarity(later: Column, earlier: Column) -> Column:
    """Compute the ``ratio`` of two string columns."""

    @arrow_udf("double")
    def ratio_udf(later_batch: pa.Array, earlier_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(ratio, later_batch.to_pylist(), earlier_batch.to_pylist())),
            pa.float64(),
        )

    # Mark as nondeterministic so filters are not pushed below the projection, which would compute each ratio twice.
    return ratio_udf.asNondeterministic()(later, earlier)


def _build_covering_family(budget: int, strength: int) -> tuple[bytes, ...]:
    """Build deletion sets such that any ``budget`` characters are all contained in at least one set.

    This is a covering family (Pagh, "Locality-sensitive hashing without false negatives", 2016).
    The alphabet is partitioned into ``budget + 1`` buckets, which form groups of up to ``strength``
    buckets, so some group contains fewer of those characters than it has buckets. Each character in a
    group of p buckets gets a p-bit code, and each p-bit mask retains the characters for which
    ``code & mask`` has odd parity. For fewer than p codes, some mask always retains none of them.
    """
    bucket_count = budget + 1
    if bucket_count > len(_ALPHABET):
        return (bytes(range(256)),)
    zigzag_order = [*range(bucket_count), *reversed(range(bucket_count))]
    group_count = -(-bucket_count // strength)
    retained_sets = []
    for group in range(group_count):
        letters = [
            c
            for rank, c in enumerate(_ALPHABET)
            if zigzag_order[rank % (2 * bucket_count)] % group_count == group
        ]
        retained_sets += _find_balanced_subsets(
            letters, bits=len(range(group, bucket_count, group_count))
        )
    return tuple(
        bytes(c for c in range(256) if c not in retained) for retained in retained_sets
    )


def _find_balanced_subsets(letters: list[int], bits: int) -> list[set[int]]:
    """Return the letters each mask retains, using the seeded encoding that maximises the minimum subset weight."""
    rng = random.Random(bits)
    masks = range(1, 1 << bits)
    encodings = ({letter: rng.choice(masks) for letter in letters} for _ in range(64))
    families = (
        [{c for c in letters if (codes[c] & mask).bit_count() % 2} for mask in masks]
        for codes in encodings
    )
    return max(
        families,
        key=lambda family: min(
            sum(0.9 ** _ALPHABET.index(c) for c in subset) for subset in family
        ),
    )


@dataclass
class SignatureGenerator:
    """Generates blocking signatures such that any two keys with a ratio of at least ``threshold`` share one.

    Deleting all occurrences of the unmatched characters reduces both keys to the same text. If ``exact``
    is false, large budgets are only partially covered, as that many characters rarely span every bucket.
    """

    threshold: float
    exact: bool = True
    _families: dict[tuple[int, int], tuple[bytes, ...]] = field(default_factory=dict)

    def _budgets(self, length: int) -> range:
        """Return the edit budgets for a key of this length, from its shortest to its longest possible match."""
        base_budget = 2 * length * (1 - self.threshold)
        return range(
            int(base_budget / (2 - self.threshold) - _EPSILON),
            int(base_budget / self.threshold + 2 * _EPSILON) + 1,
        )

    def _family(self, budget: int, strength: int) -> tuple[bytes, ...]:
        if (budget, strength) not in self._families:
            covered_budget = budget if self.exact else min(budget, 3 + budget // 2)
            self._families[budget, strength] = _build_covering_family(
                covered_budget, strength
            )
        return self._families[budget, strength]

    def signatures(self, key: str, strength: int) -> list[int]:
        """Return the blocking signatures of ``key``.

        A higher ``strength`` gives more signatures with fewer false positives; 0 gives every key the wildcard.
        """
        if not strength:
            return [_WILDCARD_SIGNATURE]
        key_bytes = key.encode()
        return [
            (budget << _BUDGET_SHIFT)
            | (index << 32)
            | zlib.crc32(key_bytes.translate(None, deletion_set))
            for budget in self._budgets(len(key))
            for index, deletion_set in enumerate(self._family(budget, strength))
        ]


def compute_letter_sketch(key: str) -> int:
    """Return a 126-bit sketch of character counts. Inserting or deleting a character flips at most one bit."""
    bits = 0
    for letter, count in Counter(key.encode()).items():
        if letter in _SKETCH_OFFSETS:
            bits ^= ((1 << count) - 1) << _SKETCH_OFFSETS[letter]
    return bits & ((1 << 126) - 1)


def compute_sketch(key: str) -> tuple[int, ...]:
    """Return the key's length, both halves of its letter sketch, and bitmasks of ascending and descending digit pairs.

    A pair's bit is set only if all occurrences of one digit precede those of the other. If two keys have a
    pair in opposite orders, one of its digits is unmatched in both. This distinguishes most serial numbers
    that are permutations of the same digits.
    """
    letter_sketch = compute_letter_sketch(key)
    ascending = 0
    descending = 0
    for smaller, larger in combinations(
        [digit for digit in "0123456789" if digit in key], 2
    ):
        ascending |= _DIGIT_PAIR_BITS[smaller, larger] * (
            key.rindex(smaller) < key.index(larger)
        )
        descending |= _DIGIT_PAIR_BITS[smaller, larger] * (
            key.rindex(larger) < key.index(smaller)
        )
    return (
        len(key),
        letter_sketch & _WORD_MASK,
        letter_sketch >> 63,
        ascending,
        descending,
    )


def find_sketch_candidates(
    threshold: float, query: np.ndarray, sketches: np.ndarray
) -> np.ndarray:
    """Return the indices of the columns of ``sketches`` that could match the ``query`` sketch."""
    slack = ((sketches[0] + query[0]) * (1 - threshold) + _EPSILON).astype(int)
    slack -= np.bitwise_count(sketches[1] ^ query[1]) + np.bitwise_count(
        sketches[2] ^ query[2]
    )
    idx = np.flatnonzero(slack >= 0)
    return (
        idx[
            (slack[idx] >= 2)
            | (sketches[3, idx] & query[4] | sketches[4, idx] & query[3] == 0)
        ]
        if len(idx)
        else idx
    )


def fingerprint(key: Column, strength: Column, generator: SignatureGenerator) -> Column:
    """Return a struct of the key's ``signatures`` and its sketch fields."""

    @arrow_udf(
        f"struct<signatures array<bigint>, {', '.join(f'{name} bigint' for name in _SKETCH_FIELDS)}>"
    )
    def fingerprint_udf(keys: pa.Array, strengths: pa.Array) -> pa.Array:
        texts = keys.to_pylist()
        signatures = pa.array(
            list(map(generator.signatures, texts, strengths.to_pylist())),
            pa.list_(pa.int64()),
        )
        sketches = np.array([compute_sketch(text) for text in texts], np.int64).reshape(
            -1, len(_SKETCH_FIELDS)
        )
        return pa.StructArray.from_arrays(
            [signatures, *sketches.T.copy()], ["signatures", *_SKETCH_FIELDS]
        )

    return fingerprint_udf(key, strength)


def _edit_budget(threshold: float, left: str, right: str) -> Column:
    return floor(
        (col(f"{left}.length") + col(f"{right}.length")) * (1 - threshold) + _EPSILON
    )


def signature_matches_budget(threshold: float, left: str, right: str) -> Column:
    """Check whether two aliased rows were joined on the wildcard or on a ``signature`` for their edit budget.

    Matches on any other signature are duplicates.
    """
    signature = col(f"{left}.signature")
    return (signature == _WILDCARD_SIGNATURE) | (
        shiftright(signature, _BUDGET_SHIFT) == _edit_budget(threshold, left, right)
    )


def passes_sketch_filter(threshold: float, left: str, right: str) -> Column:
    """Check whether the sketch fields of two aliased rows differ by no more than their edit budget."""
    hamming_distance = " + ".join(
        f"bit_count({left}.letters_{half} ^ {right}.letters_{half})"
        for half in ("low", "high")
    )
    swapped_digits = f"{left}.digits_rising & {right}.digits_falling | {left}.digits_falling & {right}.digits_rising"
    min_unmatched = f"greatest({hamming_distance}, abs({left}.length - {right}.length)) + IF(({swapped_digits}) = 0, 0, 2)"
    return expr(min_unmatched) <= _edit_budget(threshold, left, right)


def is_within_edit_budget(threshold: float, left: str, right: str) -> Column:
    """Check whether the Levenshtein distance between two aliased rows' ``key`` values is within their edit budget.

    This filters out pairs with reordered words.
    """
    budget = _edit_budget(threshold, left, right).cast("int")
    return (
        call_function("levenshtein", col(f"{left}.key"), col(f"{right}.key"), budget)
        >= 0
    )
