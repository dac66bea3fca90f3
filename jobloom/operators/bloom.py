"""A Bloom filter built from DataFrame operations, used to drop rows with no matching join key before a shuffle.

This is a split-block filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007):
each key hashes to one block and sets one bit in each of that block's words. Each block is stored as one row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from jobloom.operators.bounded import get_max_broadcast_bytes

_WORDS = tuple(f"_bloom_word_{number}" for number in range(4))
# Size of one block in a broadcast table, including its words, its ID and Spark's overhead.
_BLOCK_BYTES = 64
# The false positive rate is 3 percent at the target number of keys per block and 55 percent at the maximum.
_KEYS_PER_BLOCK, _MAX_KEYS_PER_BLOCK = 32, 128


def _bit(key_hash: Column, word_index: int) -> Column:
    # Only the lowest six bits of the shift amount are used.
    shift = shiftrightunsigned(key_hash, 40 + 6 * word_index).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), shift)


def possibly_among(
    rows: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Return all ``rows`` whose ``key`` is in ``keys``, plus some false positives, without shuffling ``rows``.

    ``key`` must have the same type in both inputs. The filter is sized for ``key_count`` keys, up to the broadcast
    limit. Beyond that the false positive rate rises, and filtering is skipped once it would exceed about 50 percent.
    """
    num_blocks = min(
        key_count // _KEYS_PER_BLOCK + 1,
        get_max_broadcast_bytes(rows.sparkSession) // _BLOCK_BYTES,
    )
    if key_count >= num_blocks * _MAX_KEYS_PER_BLOCK:
        return rows
    key_hash = xxhash64(key)
    block_id = pmod(key_hash, lit(num_blocks))
    masks = {name: _bit(key_hash, i) for i, name in enumerate(_WORDS)}
    bloom = keys.groupBy(block_id.alias("_bloom_block")).agg(
        *(bit_or(mask).alias(name) for name, mask in masks.items())
    )
    all_bits_set = reduce(
        and_, (col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    )
    return rows.join(
        broadcast(bloom), (col("_bloom_block") == block_id) & all_bits_set, "left_semi"
    )
