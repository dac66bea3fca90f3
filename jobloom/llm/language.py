"""Language identification using a string kernel and kernel ridge regression.

The kernel counts the character n-grams, up to a maximum length, that two texts share, and is normalised so that
self-similarity is 1. A subset of the examples serve as Nyström landmarks: each language's one-vs-rest score is a
weighted sum of a text's kernel values with the landmarks. Binary presence features cannot measure each language's
proportion of a text, so texts are scored in consecutive windows, weighted by letter count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from jobloom.llm.batches import map_slices
from jobloom.llm.expressions import valid_utf8_text, with_struct_fields
from jobloom.operators.bounded import collect_at_most
from jobloom.operators.ranking import top_per_group
from jobloom.operators.workers import cache_per_worker
from jobloom.scratch import stage_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
WINDOW_CHARACTERS = 500

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_MATMUL_BATCH_SIZE = 128
# Up to this many columns, a sparse product over the nonzero features is faster than a dense one.
_SMALL_COLUMN_COUNT = 16
_NON_LETTER_START_BYTES = bytes(
    byte for byte in range(0xC0) if not bytes([byte]).isalpha()
)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def windows(text: str) -> list[str]:
    """Split a text into the fewest consecutive, evenly sized windows of at most ``WINDOW_CHARACTERS`` characters."""
    num_windows = -(-len(text) // WINDOW_CHARACTERS)
    return [
        text[len(text) * i // num_windows : len(text) * (i + 1) // num_windows]
        for i in range(num_windows)
    ]


@dataclass(frozen=True)
class SpectrumKernel:
    """A blended spectrum kernel over n-grams of 1 to ``longest`` characters, hashed to ``2 ** bits`` features.

    Texts are lowercased, and ASCII digits and punctuation are treated as spaces.
    """

    longest: int = 3
    bits: int = 15

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix of the features present in each full text."""
        present = np.zeros((len(texts), 1 << self.bits), bool)
        padded = [f" {text.lower()} " for text in texts]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        codes = np.where(
            (codes < ord("a")) | (codes > ord("z")) & (codes < 0x80), ord(" "), codes
        )
        row_offsets = np.repeat(
            np.arange(len(texts)) << self.bits, list(map(len, padded))
        )
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for start in range(min(self.longest, len(codes))):
            hashes = ((hashes[:-1] ^ (hashes[:-1] >> 15)) + codes[start:]) * np.uint32(
                0x9E3779B1
            )
            within_one_text = row_offsets[start:] == row_offsets[: len(hashes)]
            present.ravel()[
                (row_offsets[start:] + (hashes >> (32 - self.bits)))[within_one_text]
            ] = True
        return present

    @staticmethod
    def unit_rows(present: np.ndarray) -> np.ndarray:
        """L2-normalise the rows so that their inner products equal the kernel values."""
        rows = present.astype(np.float32)
        rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
        return rows

    def products(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' normalised feature vectors by ``matrix``, in batches."""

        def multiply_batch(present: np.ndarray) -> np.ndarray:
            if matrix.shape[1] > _SMALL_COLUMN_COUNT:
                return self.unit_rows(present) @ matrix
            flat_indices = np.flatnonzero(present)
            offsets = np.searchsorted(
                flat_indices, np.arange(len(present) + 1) << self.bits
            )
            sums = np.add.reduceat(
                matrix.take(flat_indices & (len(matrix) - 1), axis=0), offsets[:-1]
            )
            return sums / np.sqrt(np.diff(offsets).astype(np.float32))[:, None]

        return np.vstack(
            [
                multiply_batch(self.presence(batch))
                for batch in batched(texts, _MATMUL_BATCH_SIZE)
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Each column of ``weights`` is one language's weighted sum of the landmark vectors."""

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def _mean_fits(self, texts: Sequence[str]) -> np.ndarray:
        """Average each text's window scores, weighted by the number of characters not treated as spaces."""
        text_windows = list(map(windows, texts))
        chunks = list(chain.from_iterable(text_windows))
        starts = np.cumsum([0, *map(len, text_windows[:-1])])
        sizes = np.array(
            [
                [len(chunk.encode().translate(None, _NON_LETTER_START_BYTES))]
                for chunk in chunks
            ],
            float,
        )
        raw_scores = self.kernel.products(chunks, self.weights)
        return np.add.reduceat(sizes * raw_scores, starts) / np.add.reduceat(
            sizes, starts
        )

    def _fits(self, texts: pa.Array) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return the indices of scorable texts, their raw language scores, and scores scaled to sum to at most 1."""
        texts = texts.to_pylist()
        indices = [
            i
            for i, text in enumerate(texts)
            if self.languages and any(map(str.isalpha, text))
        ]
        raw_scores = (
            self._mean_fits([texts[i] for i in indices])
            if indices
            else np.zeros((0, len(self.languages)))
        )
        clipped_scores = np.maximum(raw_scores, 0)
        return (
            indices,
            raw_scores,
            clipped_scores / np.maximum(clipped_scores.sum(axis=1, keepdims=True), 1),
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        indices, raw_scores, scaled_scores = self._fits(texts)
        if indices:
            labels[indices] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[indices] = scaled_scores.max(axis=1).round(4)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], type=_PREDICTION_TYPE
        )

    def _per_text(
        self,
        documents: DataFrame,
        func: Callable[..., pa.Array],
        return_type: pa.DataType,
    ) -> Column:
        return map_slices(
            valid_utf8_text(),
            cache_per_worker(documents.sparkSession, lambda: self),
            func,
            return_type,
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` from 0 to 1, which is low for mixed or unknown languages.

        Predictions use the full text and no other column. Ties go to the language that sorts first. Null texts, texts
        without letters, and all texts under an untrained model get 'und' with score 0. Duplicate rows get the same
        result and empty input gives empty output. Columns with these names, such as a toxicity score, are overwritten.
        """
        return with_struct_fields(
            documents,
            self._per_text(documents, LanguageModel._predict, _PREDICTION_TYPE),
        )

    def keep_identified(
        self,
        documents: DataFrame,
        *,
        min_score: float = 0.5,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose total score for the ``wanted`` languages (default: all known) is at least ``min_score``.

        A model fitted without examples cannot score texts, so it keeps every text that contains a letter.
        """
        if not self.languages:
            return documents.filter(_has_letter())
        is_wanted = np.isin(
            self.languages, self.languages if wanted is None else list(wanted)
        )

        def meets_min_score(model: LanguageModel, texts: pa.Array) -> pa.Array:
            (indices, _, scaled_scores), keep_mask = model._fits(texts), np.zeros(
                len(texts), bool
            )
            keep_mask[indices] = scaled_scores @ is_wanted >= min_score
            return pa.array(keep_mask)

        return documents.filter(self._per_text(documents, meets_min_score, pa.bool_()))


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 10_000,
    landmarks: int = 256,
    ridge: float = 1e-4,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Train a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    At most ``max_examples`` distinct texts are sampled by hash, with an equal quota per language. About
    ``landmarks`` of them, and at least four per language, become landmarks. ``ridge`` is the L2 penalty per
    example. Training is deterministic, regardless of row order or partitioning.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", valid_utf8_text().alias("text")
    )
    language_rows = collect_at_most(
        valid_df.select("lang").distinct(), MAX_LANGUAGES, "list of languages"
    )
    languages = tuple(sorted(row["lang"] for row in language_rows))
    if not languages:
        return LanguageModel(
            kernel, languages, np.zeros((1 << kernel.bits, 0), np.float32)
        )

    examples = _sample_examples(valid_df, max(1, max_examples // len(languages)))
    landmark_bits = _build_landmarks(
        examples.filter(col("position") <= max(4, landmarks // len(languages))), kernel
    )
    similarities, labels = _compute_kernel_matrix(examples, landmark_bits, kernel)
    landmark_vectors = kernel.unit_rows(np.unpackbits(landmark_bits, axis=1))

    # In an orthonormal basis of the landmarks, kernel ridge regression reduces to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmark_vectors @ landmark_vectors.T).astype(float)
    )
    basis = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = similarities @ basis
    targets = labels[:, None] == np.array(languages, object)
    normal_matrix = features.T @ features + ridge * len(features) * np.eye(
        basis.shape[1]
    )
    coefficients = basis @ np.linalg.solve(normal_matrix, features.T @ targets)
    return LanguageModel(
        kernel, languages, landmark_vectors.T @ coefficients.astype(np.float32)
    )


def _sample_examples(df: DataFrame, max_per_language: int) -> DataFrame:
    """Sample texts by hash, with their ``position`` within each language. Selection shuffles only the hashes."""
    keyed_df = df.withColumn("key", xxhash64("text"))
    sampled_keys = top_per_group(
        keyed_df.select("lang", "key").distinct(), ["lang"], ["key"], max_per_language
    )
    return stage_as_parquet(
        keyed_df.join(broadcast(sampled_keys), ["lang", "key"]).distinct()
    )


def _build_landmarks(examples: DataFrame, kernel: SpectrumKernel) -> np.ndarray:
    """Return one bit-packed feature vector per example."""

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [
                np.packbits(kernel.presence([text.as_py()])).tobytes()
                for text in batch["text"]
            ]
            yield pa.record_batch([pa.array(bits, pa.binary())], ["bits"])

    rows = sorted(
        examples.select("text")
        .mapInArrow(pack_features, "bits binary")
        .toArrow()["bits"]
        .to_pylist()
    )
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def _compute_kernel_matrix(
    examples: DataFrame, landmark_bits: np.ndarray, kernel: SpectrumKernel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the example-by-landmark kernel matrix and the examples' language labels."""

    def compute_similarities(vectors: np.ndarray, texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            kernel.products(texts.to_pylist(), vectors).ravel(), vectors.shape[1]
        )

    get_vectors = cache_per_worker(
        examples.sparkSession,
        lambda: kernel.unit_rows(np.unpackbits(landmark_bits, axis=1)).T,
    )
    values = map_slices(
        col("text"), get_vectors, compute_similarities, pa.list_(pa.float32())
    ).alias("values")
    table = (
        examples.select("lang", "key", values)
        .toArrow()
        .sort_by([("lang", "ascending"), ("key", "ascending")])
    )
    matrix = (
        table["values"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return matrix.astype(float), table["lang"].to_numpy()
