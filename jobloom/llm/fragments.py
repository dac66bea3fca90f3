"""Vectorized byte-level BPE that encodes each distinct text fragment once and caches the result.

Texts are split only where the split pattern is guaranteed to end a match regardless of context, so the
token ids of a text are exactly the concatenated ids of its fragments.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobloom.llm.batches import split_bytes, flatten_bytes, release_memory, iter_slices

# GPT-2 style pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPLIT = regex.compile(SPLIT_PATTERN)
# Code points up to this one were assigned long ago, so all Unicode versions agree on which are letters.
_MAX_STABLE_CHARACTER = "\u036f"

# Per-worker memory budget for cached fragments and their token ids.
MEMO_BYTES = 48 << 20
_BYTES_PER_CALL = 64 << 10
_CACHE_SCHEMA = pa.schema({"fragment": pa.large_binary(), "ids": pa.list_(pa.int32())})

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Two adjacent bytes mark a boundary when the first byte's left flags and the second byte's right flags share a bit.
_AFTER_WORD, _BEFORE_LAST_BLANK = 1, 2
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_LEFT_BOUNDARY_FLAGS = bytes(
    _AFTER_WORD * bytes([byte]).isalnum() | _BEFORE_LAST_BLANK * bytes([byte]).isspace()
    for byte in range(256)
)
_RIGHT_BOUNDARY_FLAGS = bytes(
    _AFTER_WORD * (byte < 0x80 and not chr(byte).isalnum())
    | _BEFORE_LAST_BLANK * (byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES)
    for byte in range(256)
)


def bytes_to_unicode(token: bytes) -> str:
    """Map each byte to the printable character that represents it in a byte-level vocabulary."""
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def from_letters(piece: str) -> bytes:
    """Convert a vocabulary piece back to bytes. This is the inverse of ``bytes_to_unicode``."""
    return piece.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _fragment_offsets(
    data: np.ndarray, text_offsets: np.ndarray, no_split_pairs: np.ndarray | None
) -> np.ndarray:
    """Find split offsets: at text boundaries, after ASCII words and numbers, and before a whitespace run's last byte."""
    left_flags, right_flags = (
        np.frombuffer(data.tobytes().translate(table), np.uint8)
        for table in (_LEFT_BOUNDARY_FLAGS, _RIGHT_BOUNDARY_FLAGS)
    )
    pair_flags = left_flags[:-1] & right_flags[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (pair_flags == _BEFORE_LAST_BLANK) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= pair_flags == _AFTER_WORD
    if no_split_pairs is not None:
        left_indices = np.flatnonzero(is_boundary[1:-1])
        is_boundary[left_indices + 1] = ~no_split_pairs[
            data[left_indices], data[left_indices + 1]
        ]
        is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pre_tokenize(fragment: str) -> list[str]:
    """Return the matches of ``SPLIT_PATTERN`` in their ``bytes_to_unicode`` representation.

    ``regex`` is faster than the ``tokenizers`` pre-tokenizer, but may classify newly assigned code points as letters.
    """
    if fragment.isascii() or max(fragment) <= _MAX_STABLE_CHARACTER:
        return [bytes_to_unicode(match.encode()) for match in _SPLIT.findall(fragment)]
    return [
        pre_token
        for pre_token, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(fragment)
    ]


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file and validate that it splits text as ``FragmentEncoder`` expects."""
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_added_words = any(
        not token["special"] for token in config.get("added_tokens", ())
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or has_added_words
    ):
        raise ValueError(
            f"{path} is no byte-level tokenizer without normaliser, prefix space and added words."
        )
    return content


class FragmentEncoder:
    """Caching encoder for text columns. ``encode_fragments`` must return a list of token ids for each fragment.

    For vocabularies that do not split on ``SPLIT_PATTERN``, pass ``no_split_pairs``, a 256 x 256 mask of the byte
    pairs that are adjacent within any token. Texts are never split inside those pairs.
    """

    def __init__(
        self,
        encode_fragments: Callable[[list[str]], pa.Array],
        no_split_pairs: np.ndarray | None = None,
    ):
        self._encode_fragments = encode_fragments
        self._joined = no_split_pairs
        self._memo = _CACHE_SCHEMA.empty_table()

    @classmethod
    def of_pre_tokens(
        cls, encode_pre_tokens: Callable[[list[str]], list[list[int]]]
    ) -> FragmentEncoder:
        """Create an encoder from a function that maps ``SPLIT_PATTERN`` matches in ``bytes_to_unicode`` form to ids."""

        def encode_fragments(fragments: list[str]) -> pa.Array:
            pre_tokens = list(map(_pre_tokenize, fragments))
            ids = pa.array(
                encode_pre_tokens(list(chain.from_iterable(pre_tokens))),
                pa.list_(pa.int32()),
            )
            return pa.ListArray.from_arrays(
                ids.offsets.take(np.cumsum([0, *map(len, pre_tokens)])), ids.values
            )

        return cls(encode_fragments)

    @classmethod
    def of_tokenizer(cls, tokenizer_json: str) -> FragmentEncoder:
        """Create an encoder from the output of ``read_tokenizer``. Special token strings are encoded as plain text."""
        model = Tokenizer.from_str(tokenizer_json).model
        return cls.of_pre_tokens(
            lambda words: [
                [token.id for token in model.tokenize(word)] for word in words
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Nulls are treated as empty."""
        release_memory()
        data, text_offsets = flatten_bytes(texts)
        offsets = _fragment_offsets(data, text_offsets, self._joined)
        fragments = split_bytes(data, offsets).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(offsets, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the ids of distinct fragments. The cache lookup builds its hash table on them, as the smaller side."""
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = _CACHE_SCHEMA.empty_table()
        match_indices = pc.index_in(self._memo["fragment"], fragments)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(match_indices.is_valid())
        miss_indices = np.setdiff1d(
            np.arange(len(fragments)), hit_indices, assume_unique=True
        )
        chunks = iter_slices(fragments.take(miss_indices), _BYTES_PER_CALL)
        new_entries = pa.Table.from_batches(
            [
                pa.record_batch([chunk, self._encoded(chunk)], _CACHE_SCHEMA)
                for chunk in chunks
            ],
            _CACHE_SCHEMA,
        )
        self._memo = pa.concat_tables([self._memo, new_entries])
        ids = pa.chunked_array(
            [*cached_ids.chunks, *new_entries["ids"].chunks], cached_ids.type
        ).combine_chunks()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encoded(self, fragments: pa.Array) -> pa.Array:
        fragment_bytes = fragments.to_numpy(zero_copy_only=False)
        return self._encode_fragments(
            [fragment.decode(errors="replace") for fragment in fragment_bytes]
        )
