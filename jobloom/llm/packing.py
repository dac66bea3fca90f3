"""Pack tokenised documents, in order, into training sequences while minimising padding and split penalties."""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from jobloom.llm.batches import split_bytes, release_memory
from jobloom.llm.expressions import text_or_empty
from jobloom.llm.fragments import FragmentEncoder, from_letters, read_tokenizer
from jobloom.llm.id_ranges import compute_range_bounds, get_range_index
from jobloom.operators.workers import cache_per_worker

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_SENTENCE_END = re.compile(r"[.!?…][\"'”’)\]]*$")
_NEWLINE_OR_CJK_STOP = re.compile(r"[\n。！？]$")


@dataclass(frozen=True)
class PackingCosts:
    """Packing penalties, measured in padding tokens. Splitting at a document boundary has no penalty.

    A sequence is padded to ``window`` tokens unless its length is a power of two, in which case it goes into
    a batch of that length at a cost of ``short_sequence``. Splitting at a sentence boundary within a document
    costs ``sentence_cut``. A sentence longer than a sixteenth of the window may also be split at regular
    intervals, at a cost of ``truncation``.
    """

    window: int = 1024
    sentence_cut: int = 8
    truncation: int = 64
    short_sequence: int = 48

    @property
    def run_on(self) -> int:
        """Maximum length, in tokens, of a sentence that is never split."""
        return max(1, self.window // 16)


def _unpadded_spans(positions: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) indices of ``positions`` whose distance is a power of two below ``window``, sorted by end."""
    index_by_position = np.full(positions[-1] + window, -1, np.int32)
    index_by_position[positions] = np.arange(len(positions))
    starts = index_by_position[
        positions[:, None] - (1 << np.arange((window - 1).bit_length()))
    ]
    return zip(starts[starts >= 0].tolist(), np.nonzero(starts >= 0)[0].tolist())


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, costs: PackingCosts
) -> np.ndarray:
    """Select splits from the sorted ``positions``, including both endpoints, that minimise padding plus penalties.

    Padding is the total sequence capacity minus the fixed token count, so a padded sequence costs one
    window regardless of where it starts. The best start is therefore the lowest-cost position within the
    window, which a monotonic queue provides in constant time.
    """
    spans = _unpadded_spans(positions, costs.window)
    span_start, span_end = next(spans, (0, 0))
    offsets, window = positions.tolist(), costs.window
    min_costs = [0]
    predecessors = [0]
    start_queue = deque([0])
    for end, penalty in enumerate(penalties[1:].tolist(), 1):
        while offsets[end] - offsets[start_queue[0]] > window:
            start_queue.popleft()
        best_start = start_queue[0]
        cost = min_costs[best_start] + window
        while span_end == end:
            if (
                unpadded_cost := min_costs[span_start]
                + offsets[end]
                - offsets[span_start]
                + costs.short_sequence
            ) < cost:
                best_start, cost = span_start, unpadded_cost
            span_start, span_end = next(spans, (0, 0))
        cost += penalty
        while start_queue and min_costs[start_queue[-1]] >= cost:
            start_queue.pop()
        start_queue.append(end)
        min_costs.append(cost)
        predecessors.append(best_start)

    split_indices = [len(offsets) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return positions[split_indices[::-1]]


class _Packer:
    """Per-worker document packer that holds the tokenizer and sentence boundary lookup tables."""

    def __init__(self, tokenizer_json: str, end_id: int, costs: PackingCosts):
        self._encoder = FragmentEncoder.of_tokenizer(tokenizer_json)
        id_to_token = {
            token_id: token
            for token, token_id in json.loads(tokenizer_json)["model"]["vocab"].items()
        }
        tokens = [
            from_letters(id_to_token.get(i, "")).decode(errors="replace")
            for i in range(max(end_id, *id_to_token) + 1)
        ]
        self._is_stop = np.array(
            [bool(_SENTENCE_END.search(token)) for token in tokens]
        )
        self._is_break = np.array(
            [bool(_NEWLINE_OR_CJK_STOP.search(token)) for token in tokens]
        )
        self._starts_word = np.array([token.startswith(" ") for token in tokens])
        self._end_id, self._costs = end_id, costs

    def _possible_cuts(
        self, ids: np.ndarray, document_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        penalties = np.full(len(ids) + 1, -1, np.int32)
        is_sentence_end = (
            self._is_break[ids[:-1]]
            | self._is_stop[ids[:-1]] & self._starts_word[ids[1:]]
        )
        penalties[1:-1][is_sentence_end] = self._costs.sentence_cut
        penalties[document_bounds] = 0
        bounds = np.flatnonzero(penalties >= 0)
        step = max(1, self._costs.run_on // 4)
        for sentence_idx in np.flatnonzero(np.diff(bounds) > self._costs.run_on):
            penalties[bounds[sentence_idx] + step : bounds[sentence_idx + 1] : step] = (
                self._costs.truncation
            )
        positions = np.flatnonzero(penalties >= 0)
        return positions, penalties[positions]

    def pieces(
        self, documents: pa.RecordBatch, first_sequence_id: int
    ) -> pa.RecordBatch:
        ids, offsets = self._encoder.encode(documents["text"])
        ids = np.insert(ids, offsets[1:], self._end_id).astype("<u4")
        bounds = offsets + np.arange(len(offsets))
        splits = find_optimal_splits(*self._possible_cuts(ids, bounds), self._costs)
        piece_bounds = np.union1d(splits, bounds)
        starts = piece_bounds[:-1]
        doc_idx, sequence_idx = (
            np.searchsorted(positions, starts, side="right") - 1
            for positions in (bounds, splits)
        )
        return pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_idx),
                "start": starts - bounds[doc_idx],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(bounds)[doc_idx],
                "sequence_id": first_sequence_id + sequence_idx,
                "offset": starts - splits[sequence_idx],
                "ids": split_bytes(ids.view(np.uint8), 4 * piece_bounds).cast(
                    pa.binary()
                ),
            }
        )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of text, independent of the input batch boundaries."""

    def iter_indexed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + 1
            batch_ids = (bytes_seen + np.cumsum(sizes) - sizes) // target_bytes
            bytes_seen += sizes.sum()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch)]
            ):
                yield batch_ids[start], batch[start:end]

    for _, slices in groupby(iter_indexed_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in slices])


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    costs: PackingCosts = PackingCosts(),
    range_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack all documents, by ascending ``doc_id``, into sequences of at most ``costs.window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``; special token strings are treated as plain text.
    The result has one row per document piece: its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``offset`` in the sequence ``sequence_id``, and its token ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids increase in document order but are not consecutive.

    Null or empty text produces only the end id, long text spans as many sequences as needed, and empty input
    produces no pieces. Null document ids sort first. Rows with duplicate ids are all packed, ordered by text.

    The corpus is range-partitioned by id into about ``range_bytes`` of text per task, and each task
    optimises at most twice that much at a time. The output is deterministic.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    get_packer = cache_per_worker(
        documents.sparkSession, lambda: _Packer(tokenizer_json, end_id, costs)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for batch in _rebatch_by_size(batches, 2 * range_bytes):
            pieces = get_packer().pieces(
                batch, max(next_sequence_id, batch["range"][0].as_py() << 32)
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
        release_memory()

    range_bounds = compute_range_bounds(documents, range_bytes)
    doc_id = col("doc_id").cast("long")
    return (
        documents.select(
            doc_id,
            text_or_empty().alias("text"),
            get_range_index(doc_id, range_bounds).alias("range"),
        )
        .repartitionById(max(1, len(range_bounds)), "range")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = PackingCosts.window
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``doc_ids``, ``offsets``, ``length`` and padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    length = col("length")
    padded_length = when(bit_count(length) == 1, length).otherwise(window).cast("int")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            "length",
            call_function(
                "rpad",
                concatenated_ids,
                4 * padded_length,
                lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
        )
    )
