"""Byte-level BPE backed by a SentencePiece model built directly from a table of token ranks.

Each byte maps to one printable character, each token becomes a piece made of those characters, and a piece's
score is its negated rank. SentencePiece merges the highest-scoring pair first, so the lowest rank takes priority.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobloom.llm.batches import (
    split_bytes,
    add_columns_by_slice,
    flatten_bytes,
    get_list_offsets,
)
from jobloom.llm.fragments import FragmentEncoder, from_letters, bytes_to_unicode
from jobloom.operators.workers import cache_per_worker

# Field numbers and enum values of SentencePiece's ModelProto.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_message(numbers: Mapping[str, int], **fields: int | float | bytes) -> bytes:
    """Serialize ``fields`` in the Protocol Buffers wire format, using the field numbers in ``numbers``."""
    encoded = b""
    for name, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(numbers[name] << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(numbers[name] << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(numbers[name] << 3) + _encode_varint(value)
    return encoded


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized SentencePiece model with pieces in rank order, followed by the required unknown piece."""
    if any(bytes([byte]) not in ranks for byte in range(256)) or b"" in ranks:
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes, and no empty token."
        )
    pieces = [
        _encode_message(
            _PIECE_FIELDS,
            piece=bytes_to_unicode(token).encode(),
            score=-float(ranks[token]),
        )
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces.append(_encode_message(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE))
    normalizer_options = {
        "add_dummy_prefix": False,
        "remove_extra_whitespaces": False,
        "escape_whitespaces": False,
    }
    return b"".join(
        _encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
    ) + _encode_message(
        _MODEL_FIELDS,
        trainer_spec=_encode_message(_TRAINER_FIELDS, model_type=_BPE_MODEL),
        normalizer_spec=_encode_message(
            _NORMALIZER_FIELDS, name=b"identity", **normalizer_options
        ),
    )


class _Codec:
    """Per-worker encoder and decoder that holds the SentencePiece model and the rank of each piece."""

    def __init__(self, model: bytes, piece_ranks: list[int]):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._piece_ranks = piece_ranks
        pieces = self._processor.id_to_piece(list(range(len(piece_ranks))))
        self._rank_of = dict(zip(pieces, piece_ranks))
        self._tokens = pa.array(map(from_letters, pieces), pa.large_binary())
        self._fragments = FragmentEncoder.of_pre_tokens(self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        return list(
            map(
                self._ranks,
                pre_tokens,
                self._processor.encode(pre_tokens, num_threads=1),
            )
        )

    def _ranks(self, pre_token: str, piece_ids: list[int]) -> list[int]:
        """Map piece ids to ranks. An in-vocabulary pre-token is one token, even if no merge sequence produces it."""
        if pre_token in self._rank_of:
            return [self._rank_of[pre_token]]
        return [self._piece_ranks[piece_id] for piece_id in piece_ids]

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._fragments.encode(texts)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        piece_ids = pc.index_in(
            id_lists.flatten(), pa.array(self._piece_ranks, pa.int32())
        )
        if piece_ids.null_count:
            raise ValueError("An id to decode is null or not in the vocabulary.")
        data, offsets = flatten_bytes(self._tokens.take(piece_ids))
        return split_bytes(data, offsets[get_list_offsets(id_lists)])


class _CodecOperation(NamedTuple):
    source: str
    apply: Callable[[_Codec, pa.Array], pa.Array]
    result: pa.Field


_ENCODE_OPERATION = _CodecOperation(
    "text", _Codec.encode, pa.field("ids", pa.list_(pa.int32()))
)
_DECODE_OPERATION = _CodecOperation(
    "ids", _Codec.decode, pa.field("decoded", pa.binary())
)


class ByteBpe:
    """Byte-level BPE tokenizer for DataFrames. A token's id is its rank, and there are no special tokens.

    Rows are processed independently, without truncation or deduplication, and empty input gives empty output.
    Output columns overwrite input columns of the same name; all other columns are preserved.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        model = build_sentencepiece_model(ranks)
        piece_ranks = sorted(ranks.values())
        self._make_codec = lambda: _Codec(model, piece_ranks)

    def encode(self, documents_df: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of the full text. Null or empty text gives an empty array."""
        return self._extended(documents_df, _ENCODE_OPERATION)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column. Null arrays give empty bytes; unknown ids raise an error."""
        return self._extended(
            df.withColumn("ids", col("ids").cast("array<int>")), _DECODE_OPERATION
        )

    def round_trip(self, documents_df: DataFrame) -> DataFrame:
        """Run ``encode`` and then ``decode`` in the same worker, sharing one copy of the model."""
        return self._extended(documents_df, _ENCODE_OPERATION, _DECODE_OPERATION)

    def _extended(self, df: DataFrame, *operations: _CodecOperation) -> DataFrame:
        get_codec = cache_per_worker(df.sparkSession, self._make_codec)

        def apply_operations(values: pa.Array) -> pa.RecordBatch:
            columns = {}
            for op in operations:
                columns[op.result.name] = values = op.apply(get_codec(), values)
            return pa.record_batch(columns)

        return add_columns_by_slice(
            df,
            operations[0].source,
            apply_operations,
            pa.schema(op.result for op in operations),
        )
