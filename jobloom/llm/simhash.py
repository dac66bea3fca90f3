"""Detect and remove near-duplicate documents using SimHash fingerprints."""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from jobloom.functions.columns import named
from jobloom.llm.expressions import build_struct, text_or_empty, temp_column_name
from jobloom.llm.pivot_tables import find_spanning_edges
from jobloom.operators.bounded import get_max_broadcast_bytes
from jobloom.operators.components import connected_components
from jobloom.operators.joins import join_group_stats
from jobloom.scratch import checkpoint, checkpoint_with_metrics

SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_KEY_BYTES = 100


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as eight little-endian bytes. On bytes, ``lower`` and ``split`` are ASCII-only."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), _SHINGLES_PER_BATCH
    ):
        bit_counts += (
            np.unpackbits(np.array(hashes, "<u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return fingerprints(text.cast("binary"))


def _row_sort_key() -> Column:
    """Build the key that identifies and orders rows: ``doc_id`` (nulls last), then a hash of the text."""
    return build_struct(
        unnamed=isnull("doc_id"),
        doc_id=col("doc_id"),
        content=xxhash64(text_or_empty()),
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``fingerprint``, its sort key (``own``) and the smallest sort key in its group (``first``)."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = checkpoint(
        documents.select(_row_sort_key().alias("own"), "text").select(
            "own", fingerprint
        )
    )
    distinct = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("own").alias("first"), count("*").alias("size")
        )
    )
    components = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "label"
    )
    component_members = checkpoint(distinct.join(components, "fingerprint"))
    near_matches = join_group_stats(
        component_members.drop("first"),
        component_members.groupBy("label").agg(
            F.min("first").alias("first"), count("*").alias("members")
        ),
        ["label"],
        group_size="members",
        spread_by=["fingerprint"],
    )
    exact_matches = distinct.filter("size > 1").join(
        components, "fingerprint", "left_anti"
    )
    groups = near_matches.select(*distinct.columns).unionByName(exact_matches)
    assigned = join_group_stats(
        fingerprinted,
        groups,
        ["fingerprint"],
        group_size="size",
        spread_by=["own"],
        how="left",
    )
    return assigned.select(
        "fingerprint", "own", coalesce("first", "own").alias("first")
    )


def find_near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in
    the connected component. It is null only if every id in the component is null. All texts without words share
    one fingerprint, and empty input returns no rows. Fingerprints are deduplicated before comparison, and only
    ids and fingerprints are shuffled. Long texts are not truncated, and other columns are ignored.
    """
    assignments = _assign_groups(documents, shingle_words, max_distance)
    return assignments.select(
        "own.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicate_groups`` group, preserving all columns.

    Ties between rows with the same id and text are broken by a hash of all columns. If the keys to drop are small
    enough to broadcast, text is shuffled only for rows with the same id and text.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    flagged = _assign_groups(documents, shingle_words, max_distance).selectExpr(
        f"own AS {key_col}", "own = first AS stays"
    )
    is_tied = col("stays") & (col("count") > 1)
    keys, metrics = checkpoint_with_metrics(
        flagged.groupBy(key_col, "stays").count(),
        going=count_if(~col("stays")),
        repeats=count_if(is_tied),
    )
    keyed = documents.withColumn(key_col, _row_sort_key())
    row_json = to_json(struct(*map(named, documents.columns)))

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(key_col).orderBy(xxhash64(row_json))),
        )
        return ranked.filter(col(rank_col) == 1).drop(rank_col)

    if (metrics["going"] + metrics["repeats"]) * _KEY_BYTES > get_max_broadcast_bytes(
        documents.sparkSession
    ):
        return (
            deduplicate_by_key(keyed)
            .join(keys.filter("stays"), key_col, "left_semi")
            .drop(key_col)
        )
    deduplicated = keyed.join(
        broadcast(keys.filter(~col("stays") | is_tied)), key_col, "left_anti"
    )
    if metrics["repeats"]:
        deduplicated = deduplicated.union(
            deduplicate_by_key(
                keyed.join(broadcast(keys.filter(is_tied)), key_col, "left_semi")
            )
        )
    return deduplicated.drop(key_col)
