"""Bloom filter cascade for exact set membership over a known universe of keys, using a few bits per member.

The first level stores the member keys. The second stores the first level's false positives from the rest of
the universe, the third stores the members that are false positives of the second, and so on until a level has
no false positives. A key is a member if the last level it passes is one that stores members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, lit, struct, xxhash64

from jobloom.llm.batches import map_slices
from jobloom.operators.workers import cache_per_worker
from jobloom.scratch import checkpoint_with_count

# Each level after the first has a false positive rate of 2 ** -LATER_LEVEL_NUM_HASHES.
LATER_LEVEL_NUM_HASHES = 4


def hash_key(*columns: Column) -> Column:
    """Hash the columns into a 128-bit cascade key, returned as a struct of ``high`` and ``low``."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _keys_to_numpy(keys: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([keys["high"].to_numpy(), keys["low"].to_numpy()]).view(
        np.uint64
    )


@dataclass(frozen=True)
class Level:
    """A single Bloom filter. Hashes are seeded by depth, so a false positive at one level rarely recurs at the next."""

    depth: int
    probes: int
    word_count: int
    words: np.ndarray | None = None

    def slots(self, keys: np.ndarray, hash_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for one hash function."""
        seed = _splitmix64(np.array([self.depth << 8 | hash_index], np.uint64))
        bit_indices = _splitmix64(
            _splitmix64(keys[:, 0] + seed) ^ keys[:, 1]
        ) % np.uint64(64 * self.word_count)
        return (bit_indices >> 6).view(np.int64), (
            np.uint64(1) << (bit_indices & 63)
        ).view(np.int64)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose bits are all set."""
        candidates = np.arange(len(keys))
        for hash_index in range(self.probes):
            word_indices, masks = self.slots(keys[candidates], hash_index)
            candidates = candidates[self.words[word_indices] & masks != 0]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Lookups are exact only for keys in the universe it was built from."""

    levels: tuple[Level, ...]

    def _listed(self, key_lists: pa.Array) -> pa.Array:
        keys = _keys_to_numpy(pa.RecordBatch.from_struct_array(key_lists.flatten()))
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passing(keys[candidates])]
            is_member[candidates] = level.depth % 2 == 0
        return pa.ListArray.from_arrays(
            pc.subtract(key_lists.offsets, key_lists.offsets[0]), is_member
        )

    def are_listed(self, spark: SparkSession, keys: Column) -> Column:
        """Test each key in an array column for membership and return an array of booleans."""
        return map_slices(
            keys,
            cache_per_worker(spark, lambda: self),
            BloomCascade._listed,
            pa.list_(pa.bool_()),
        )


def _first_level_num_hashes(member_count: int, universe_size: int) -> int:
    """Return a hash count that keeps the first level's expected false positives at or below the member count."""
    return max(
        LATER_LEVEL_NUM_HASHES,
        math.ceil(math.log2(max(universe_size, 1) / max(member_count, 1))),
    )


def estimate_cascade_bytes(member_count: int, universe_size: int) -> int:
    """Return an upper bound on a cascade's expected size, which grows only logarithmically with the universe."""
    hashes_per_key = (
        _first_level_num_hashes(member_count, universe_size)
        + 2 * LATER_LEVEL_NUM_HASHES
    )
    return math.ceil(member_count * hashes_per_key / math.log(2) / 8)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, universe_size: int
) -> BloomCascade:
    """Build a cascade for the keys in ``members_df``. Both inputs must have the ``hash_key`` fields as their columns.

    ``universe_df`` has at most ``universe_size`` distinct keys and may contain duplicates. It is scanned once,
    and only the few keys that pass the first level are shuffled.
    """
    included_df, count = checkpoint_with_count(members_df.distinct())
    excluded_df, levels = universe_df, []
    while count:
        num_hashes = (
            LATER_LEVEL_NUM_HASHES
            if levels
            else _first_level_num_hashes(count, universe_size)
        )
        level = _filled(
            Level(
                len(levels),
                num_hashes,
                math.ceil(count * num_hashes / math.log(2) / 64),
            ),
            included_df,
        )
        false_positives_df = (
            _apply_bloom_filter(level, excluded_df)
            if levels
            else _apply_bloom_filter(level, excluded_df)
            .distinct()
            .subtract(included_df)
        )
        levels.append(level)
        excluded_df = included_df
        included_df, count = checkpoint_with_count(false_positives_df)
    return BloomCascade(tuple(levels))


def _filled(level: Level, keys: DataFrame) -> Level:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_keys in map(_keys_to_numpy, batches):
            for hash_index in range(level.probes):
                yield pa.record_batch(
                    list(level.slots(batch_keys, hash_index)), ["word", "mask"]
                )

    masks_df = (
        keys.mapInArrow(compute_bit_masks, "word long, mask long")
        .groupBy("word")
        .agg(bit_or("mask").alias("mask"))
    )
    masks_table = masks_df.toArrow()
    words = np.zeros(level.word_count, np.int64)
    words[masks_table["word"].to_numpy()] = masks_table["mask"].to_numpy()
    return replace(level, words=words)


def _apply_bloom_filter(level: Level, keys: DataFrame) -> DataFrame:
    get_level = cache_per_worker(keys.sparkSession, lambda: level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(get_level().passing(_keys_to_numpy(batch))) for batch in batches
        )

    return keys.mapInArrow(filter_batches, "high long, low long")
