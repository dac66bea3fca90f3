"""A bit-sliced index of equal-length strings that compares a query against 64 strings per operation."""

from __future__ import annotations

import numpy as np

_BITS = 64
_ALL_BITS_MASK = np.uint64(2**_BITS - 1)


def _low_bits_mask(counts: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with the lowest ``counts`` bits set."""
    return np.where(
        counts >= _BITS,
        _ALL_BITS_MASK,
        (np.uint64(1) << counts.clip(0, _BITS - 1).astype(np.uint64)) - np.uint64(1),
    )


class PositionIndex:
    """Index mapping each (position, character) pair to the bitset of matching strings.

    Strings and queries are matrices with one row of character codes each. Bitsets are built on demand for each
    position, so memory usage does not grow with string length.
    """

    def __init__(self, strings: np.ndarray, alphabet_size: int):
        self._strings = strings
        self._alphabet_size = alphabet_size
        self._word, bit_idx = np.divmod(np.arange(len(strings)), _BITS)
        self._bit = np.uint64(1) << bit_idx.astype(np.uint64)

    def bitsets(self, position: int) -> np.ndarray:
        """Return one row of 64-bit words per character. One position past the end, every character matches."""
        shape = self._alphabet_size, -(-len(self._strings) // _BITS)
        if position == self._strings.shape[1]:
            return np.broadcast_to(_ALL_BITS_MASK, shape)
        masks = np.zeros(shape, np.uint64)
        np.add.at(masks, (self._strings[:, position], self._word), self._bit)
        return masks

    def one_edit_away(
        self,
        queries: np.ndarray,
        is_shorter: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and string indices of pairs one edit apart, searching strings in ``[start, end)`` for each query.

        A query matches if it differs in exactly one character or, where ``is_shorter`` is set, if it lags the string
        by one position from the first mismatch onwards. The scan tracks three bitsets: strings that match exactly,
        with one substitution, and with one insertion.
        """
        word_counts = np.where(end > start, (end - 1) // _BITS - start // _BITS + 1, 0)
        query_idx = np.repeat(np.arange(len(queries)), word_counts)
        word_idx = np.arange(len(query_idx)) + np.repeat(
            start // _BITS - word_counts.cumsum() + word_counts, word_counts
        )
        exact = _low_bits_mask(end[query_idx] - word_idx * _BITS) & ~_low_bits_mask(
            start[query_idx] - word_idx * _BITS
        )
        substituted = np.zeros_like(exact)
        inserted = np.zeros_like(exact)
        current_bitsets = self.bitsets(0)
        for position, query_chars in enumerate(queries.T):
            chars = query_chars[query_idx]
            next_bitsets = self.bitsets(position + 1)
            char_matches = current_bitsets[chars, word_idx]
            first_mismatch = exact & ~char_matches
            substituted = substituted & char_matches | first_mismatch
            inserted = (inserted | first_mismatch) & next_bitsets[chars, word_idx]
            exact = exact & char_matches
            current_bitsets = next_bitsets
        matches = np.where(is_shorter[query_idx], inserted, substituted)
        hits = np.flatnonzero(matches)
        bits = np.unpackbits(
            matches[hits].astype("<u8").view(np.uint8), bitorder="little"
        ).view(bool)
        hit_idx, bit_idx = np.divmod(np.flatnonzero(bits), _BITS)
        return query_idx[hits[hit_idx]], word_idx[hits[hit_idx]] * _BITS + bit_idx
