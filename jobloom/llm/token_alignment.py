"""Align the output of two tokenizers on the same text, for distillation or vocabulary transfer.

A is a byte-level BPE tokenizer and B is a SentencePiece model. A *group* ends wherever an A token and a B token end
at the same byte offset, and those two tokens form a *link*.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from sentencepiece import SentencePieceProcessor

from jobloom.llm.batches import (
    split_bytes,
    add_columns_by_slice,
    flatten_bytes,
    get_list_offsets,
    iter_slices,
)
from jobloom.llm.fragments import FragmentEncoder, from_letters, read_tokenizer
from jobloom.llm.shared_cuts import find_minimal_aligned_groups
from jobloom.operators.workers import cache_per_worker

ALIGNMENT_SCHEMA = pa.schema(
    {
        "n_a": pa.int64(),
        "n_b": pa.int64(),
        "a_ids": pa.list_(pa.int32()),
        "b_ids": pa.list_(pa.int32()),
        "a_sizes": pa.list_(pa.int32()),
        "b_sizes": pa.list_(pa.int32()),
        "links": pa.list_(pa.int64()),
        "groups": pa.string(),
    }
)
SUPPORT_SCHEMA = pa.schema({"n_best": pa.int64(), "count_sum": pa.int64()})

# Alignment uses about 100 bytes of working memory per byte of text.
_SLICE_BYTES = 512 << 10
_ID_BITS = 32
# Appending these bytes to a serialised SentencePiece model sets normalizer_spec.add_dummy_prefix to false.
_WITHOUT_PREFIX_SPACE = b"\x1a\x02\x18\x00"
# Delimiters in serialised groups: between ids on the same side, after side A, and after side B.
_SEPARATORS = ",|;"


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]


def _read_piece_model(path: str) -> bytes:
    """Read a SentencePiece model and validate that it prepends a space but otherwise preserves the text."""
    model_proto = Path(path).read_bytes()
    sample_text = " A  \N{LATIN SMALL LIGATURE FI}\t"
    model = SentencePieceProcessor(model_proto=model_proto)
    tokens = _piece_bytes(model)
    if (
        b"".join(tokens[token_id] for token_id in model.encode(sample_text))
        != f" {sample_text}".encode()
    ):
        raise ValueError(
            f"{path} is no SentencePiece model that adds a space and otherwise keeps every byte."
        )
    return model_proto


class _TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts: token ids, end byte offsets and each text's token index bounds."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> _TokenBatch:
        """Keep only the tokens of the texts selected by ``text_mask``."""
        if text_mask.all():
            return self
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        ends = np.diff(self.ends, prepend=0)[token_mask].cumsum()
        return _TokenBatch(
            self.ids[token_mask], ends, np.append(0, (counts * text_mask).cumsum())
        )


class _TokenizerAdapter:
    """Wraps a tokenizer and its mapping from token id to bytes."""

    def __init__(self, encoder: FragmentEncoder, tokens: list[bytes]):
        self._encoder = encoder
        self.tokens = pa.array(tokens, pa.large_binary())

    @classmethod
    def byte_level(cls, tokenizer_json: str) -> _TokenizerAdapter:
        id_to_piece = {
            token_id: piece
            for piece, token_id in json.loads(tokenizer_json)["model"]["vocab"].items()
        }
        tokens = [
            from_letters(id_to_piece.get(token_id, ""))
            for token_id in range(max(id_to_piece) + 1)
        ]
        return cls(FragmentEncoder.of_tokenizer(tokenizer_json), tokens)

    @classmethod
    def pieces(cls, model_proto: bytes) -> _TokenizerAdapter:
        model = SentencePieceProcessor(model_proto=model_proto + _WITHOUT_PREFIX_SPACE)
        tokens = _piece_bytes(model)
        mergeable_pairs = np.zeros((256, 256), bool)
        mergeable_pairs[
            list(b"".join(token[:-1] for token in tokens)),
            list(b"".join(token[1:] for token in tokens)),
        ] = True

        def encode(fragments: list[str]) -> pa.Array:
            return pa.array(
                model.encode(fragments, num_threads=1), pa.list_(pa.int32())
            )

        return cls(FragmentEncoder(encode, mergeable_pairs), tokens)

    def encode(self, texts: pa.Array) -> tuple[_TokenBatch, np.ndarray]:
        """Return the tokens and a mask of the texts that round-trip exactly."""
        ids, bounds = self._encoder.encode(texts)
        decoded, offsets = flatten_bytes(self.tokens.take(ids))
        is_lossless = pc.equal(split_bytes(decoded, offsets[bounds]), texts)
        return _TokenBatch(ids, offsets[1:], bounds), is_lossless.to_numpy(
            zero_copy_only=False
        )


class _Aligner:
    """Per-worker aligner that holds both tokenizers."""

    def __init__(self, tokenizer_json: str, model_proto: bytes):
        self._sides = _TokenizerAdapter.byte_level(
            tokenizer_json
        ), _TokenizerAdapter.pieces(model_proto)
        token_ids = range(max(len(tokenizer.tokens) for tokenizer in self._sides))
        self._written = pa.array(
            (f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS),
            pa.large_string(),
        )

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
        (a, a_lossless), (b, b_lossless) = (
            tokenizer.encode(prefixed) for tokenizer in self._sides
        )
        is_valid = a_lossless & b_lossless & (pc.binary_length(texts).to_numpy() > 0)
        a, b = a.of_texts(is_valid), b.of_texts(is_valid)
        a_last, b_last = find_minimal_aligned_groups(a.ends, b.ends, a.bounds)
        group_bounds = np.searchsorted(a_last, a.bounds)
        to_list_array = pa.LargeListArray.from_arrays
        return pa.record_batch(
            {
                "n_a": np.diff(a.bounds),
                "n_b": np.diff(b.bounds),
                "a_ids": to_list_array(a.bounds, a.ids),
                "b_ids": to_list_array(b.bounds, b.ids),
                "a_sizes": to_list_array(group_bounds, np.diff(a_last, prepend=-1)),
                "b_sizes": to_list_array(group_bounds, np.diff(b_last, prepend=-1)),
                "links": to_list_array(
                    group_bounds,
                    a.ids[a_last].astype(np.int64) << _ID_BITS | b.ids[b_last],
                ),
                "groups": self._written_out(a, b, a_last, b_last),
            }
        )

    def _written_out(
        self, a: _TokenBatch, b: _TokenBatch, a_last: np.ndarray, b_last: np.ndarray
    ) -> pa.Array:
        sizes = np.diff(np.column_stack([a_last, b_last]), axis=0, prepend=-1).ravel()
        is_a = np.repeat(np.tile([True, False], len(a_last)), sizes)
        indices = np.empty(len(is_a), np.int32)
        indices[is_a], indices[~is_a] = a.ids * len(_SEPARATORS), b.ids * len(
            _SEPARATORS
        )
        indices[sizes.cumsum() - 1] += np.tile([1, 2], len(a_last))
        data, offsets = flatten_bytes(self._written.take(indices))
        return pc.ascii_rtrim(
            split_bytes(data, offsets[a.bounds + b.bounds]).cast(pa.large_string()), ";"
        )


class TokenAligner:
    """Aligns tokens for a DataFrame of documents, given a ``tokenizers`` file for A and a SentencePiece model for B."""

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        models = read_tokenizer(byte_level_path), _read_piece_model(sentencepiece_path)
        self._make_aligner = lambda: _Aligner(*models)

    def align(
        self,
        documents: DataFrame,
        columns: Sequence[str] = tuple(ALIGNMENT_SCHEMA.names),
    ) -> DataFrame:
        """Encode each text, prefixed with a space, with both tokenizers and add the requested alignment ``columns``.

        The available columns are each side's token count (``n_a``, ``n_b``), token ids (``a_ids``, ``b_ids``) and
        tokens per group (``a_sizes``, ``b_sizes``); ``links``, one per group, packed as ``a_id * 2**32 + b_id``;
        and ``groups``, serialised as ``a1,a2|b1;a3|b2,b3``. Special token strings are treated as plain text.

        Text that is null, empty or does not round-trip through both tokenizers gets zero counts and empty values.
        Long texts are not truncated, duplicate rows are preserved, and empty input returns no rows. Existing
        columns with the requested names are replaced. No shuffle is required.
        """
        get_aligner = cache_per_worker(documents.sparkSession, self._make_aligner)
        added_schema = pa.schema(map(ALIGNMENT_SCHEMA.field, columns))
        return add_columns_by_slice(
            documents,
            "text",
            lambda texts: get_aligner().align(texts),
            added_schema,
            _SLICE_BYTES,
        )


def _count_batch_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["links"]):
            yield pa.record_batch(
                pc.value_counts(chunk.flatten()).flatten(), ["link", "count"]
            )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the ``count`` of links for each (``a_id``, ``b_id``) pair. Tasks pre-aggregate before the shuffle.

    In every link, one token is a suffix of the other. Regardless of corpus size, the row count is therefore bounded
    by the number of token suffixes in the vocabularies, each counted once per id that decodes to it.
    """
    partial_counts = aligned.select("links").mapInArrow(
        _count_batch_links, "link long, count long"
    )
    a_id = shiftright("link", _ID_BITS).cast("int")
    b_id = (col("link") % (1 << _ID_BITS)).cast("int")
    return partial_counts.groupBy(a_id.alias("a_id"), b_id.alias("b_id")).agg(
        F.sum("count").alias("count")
    )


class _LinkCountLookup:
    """Per-worker lookup table built from the output of ``count_links``."""

    def __init__(self, a_ids: np.ndarray, b_ids: np.ndarray, counts: np.ndarray):
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, counts)
        self._links = pa.array(a_ids.astype(np.int64) << _ID_BITS | b_ids)
        self._figures = np.append(counts == max_counts[b_ids], False), np.append(
            counts, 0
        )

    def support(self, links: pa.Array) -> pa.RecordBatch:
        indices = pc.index_in(links.flatten(), self._links).fill_null(-1).to_numpy()
        bounds = get_list_offsets(links)
        sums = [
            np.diff(np.append(0, metric[indices].cumsum())[bounds])
            for metric in self._figures
        ]
        return pa.record_batch(sums, SUPPORT_SCHEMA)


def with_link_support(aligned: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add link frequency metrics based on the output of ``count_links``, replacing columns with the same names.

    ``n_best`` is the number of a row's links that have the highest count for their B id, including ties, and
    ``count_sum`` is the sum of all its links' counts. Unseen links contribute to neither, and rows without links
    get zeros. ``link_counts`` is broadcast, since its size is bounded by the vocabularies.
    """
    columns = [
        column.to_numpy()
        for column in link_counts.select("a_id", "b_id", "count").toArrow().columns
    ]
    get_lookup = cache_per_worker(
        aligned.sparkSession, lambda: _LinkCountLookup(*columns)
    )
    return add_columns_by_slice(
        aligned, "links", lambda links: get_lookup().support(links), SUPPORT_SCHEMA
    )
