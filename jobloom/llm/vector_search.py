"""Exact top-k inner product search using one KD-tree per shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    monotonically_increasing_id,
    pmod,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobloom.llm.kd_tree import (
    NO_SCORE,
    MAX_SCORE,
    TopKSearch,
    build_tree,
    select_exact_dtype,
)
from jobloom.operators.ranking import top_per_group
from jobloom.scratch import checkpoint, checkpoint_with_metrics, new_scratch_path

# Shards are searched in waves. Each wave has this many times as many shards as all previous waves combined.
WAVE_GROWTH = 7

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Quantise each component x to floor(``scale`` * x). Return null if any component is null or non-finite."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda component: F.abs(component) < float("inf"))
    return when(
        all_finite, transform(components, lambda component: floor(component * scale))
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    leaf_size: int = 64,
    tile_values: int = 2 << 20,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties go to the smaller ID, and a query never matches
    a row with its own ID. Rows with a null ID, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate rows in ``vectors`` can each be returned; queries with the same ID share one result
    list. A query with fewer than ``k`` candidates returns them all, and empty input gives empty output.
    Other columns are ignored. A 64-bit overflow raises an error only if that score is returned and read.

    Rows are distributed evenly across shards regardless of ID or value, and each shard's tree is built once and
    checkpointed. Queries are broadcast one block at a time and search the trees in waves of increasing size. Each
    query's current k-th score is broadcast as a lower bound, which prunes bounding boxes from the start and keeps a
    wave's output small regardless of its shard count. Each shard and block has about ``tile_values`` components.
    """
    spark = vectors.sparkSession
    (vectors, vector_stats), (queries, query_stats) = _prepare_vectors(
        vectors
    ), _prepare_vectors(queries.select("vec_id", "vector").distinct())
    dim = max(vector_stats["width"] or 1, query_stats["width"] or 1)
    parallelism = spark.sparkContext.defaultParallelism
    num_shards, num_blocks = (
        -(-stats["rows"] * dim // tile_values) for stats in (vector_stats, query_stats)
    )
    num_shards = max(num_shards, parallelism)
    num_blocks = max(num_blocks, 1)

    sharded = vectors.withColumn("shard", pmod("ticket", num_shards))
    waves = []
    start_shard = 0
    while start_shard < num_shards:
        wave_size = WAVE_GROWTH * start_shard or min(parallelism, -(-num_shards // 2))
        wave_rows = sharded.where(
            col("shard").between(start_shard, start_shard + wave_size - 1)
        )
        wave_rows = wave_rows.repartitionById(
            min(wave_size, num_shards - start_shard), col("shard")
        ).groupBy("shard")
        waves.append(
            checkpoint(
                wave_rows.applyInArrow(
                    lambda shard: _build_tree(shard, dim, leaf_size), "tree binary"
                )
            )
        )
        start_shard += wave_size

    output_dir = new_scratch_path(spark, "hits")
    for block in range(num_blocks):
        block_hits = _search_query_block(
            queries.where(pmod("ticket", num_blocks) == block).toArrow(), waves, dim, k
        )
        block_hits.write.parquet(f"{output_dir}/{block}")
    overflow_error = raise_error(
        "A score exceeds 64 bits; quantise the vectors more coarsely."
    )
    hits = spark.read.schema(block_hits.schema).parquet(
        output_dir, recursiveFileLookup=True
    )
    return hits.withColumn(
        "score",
        when(F.abs("score") == MAX_SCORE, overflow_error).otherwise(col("score")),
    )


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    """Checkpoint valid rows with a random partition key (``ticket``); return them with their count and max dimension."""
    is_valid = col("vec_id").isNotNull() & forall(
        "vector", lambda component: component.isNotNull()
    )
    partition_key = F.hash(monotonically_increasing_id()).alias("ticket")
    valid_rows = df.where(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>"), partition_key
    )
    return checkpoint_with_metrics(
        valid_rows, rows=count("*"), width=F.max(size("vector"))
    )


def _matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _build_tree(shard: pa.Table, dim: int, leaf_size: int) -> pa.Table:
    root = build_tree(
        shard["vec_id"].to_numpy(), _matrix(shard["vector"], dim), leaf_size
    )
    return pa.table({"tree": [cloudpickle.dumps(root)]})


def _search_query_block(
    block: pa.Table, waves: list[DataFrame], dim: int, k: int
) -> DataFrame:
    """Search all trees for one block of queries, merging the top-k results after each wave."""
    ids, vectors, kth_hits, top_k = (
        block["vec_id"].to_numpy(),
        _matrix(block["vector"], dim),
        {},
        None,
    )
    for trees in waves:
        if top_k is not None:
            kth_hits = {
                query_id: (score, vec_id)
                for query_id, _, vec_id, score in top_k.where(
                    col("rank") == k
                ).collect()
            }
        lower_bounds = (
            np.array(
                [kth_hits.get(query_id, (NO_SCORE, 0)) for query_id in ids], np.int64
            )
            .reshape(-1, 2)
            .T
        )
        query_broadcast = trees.sparkSession.sparkContext.broadcast(
            (ids, vectors, tuple(lower_bounds))
        )
        hits = trees.mapInArrow(
            partial(_search_trees, query_broadcast, k), from_arrow_schema(_HITS_SCHEMA)
        )
        candidates = hits if top_k is None else hits.union(top_k.drop("rank"))
        ranked = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        top_k = checkpoint(
            ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")
        )
        query_broadcast.unpersist()
    return top_k


def _search_trees(
    asked: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids, queries, lower_bounds = asked.value
    for root in (
        cloudpickle.loads(tree.as_py())
        for batch in batches
        for tree in batch["tree"]
        if len(ids)
    ):
        search = TopKSearch(
            ids, queries.astype(select_exact_dtype(root, queries)), k, lower_bounds
        )
        search.visit(root)
        hits = [
            ids[np.nonzero(search.found)[0]],
            search.ids[search.found],
            search.scores[search.found],
        ]
        yield pa.record_batch(hits, _HITS_SCHEMA)
