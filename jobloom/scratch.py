"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from jobloom.session import is_local
from jobloom.sources import storage

_checkpoint_folder_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, below ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_folder_lock:
        current_dir = context.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not current_dir.startswith(storage.qualify_path(spark, configured_dir))
        ):
            context.setCheckpointDir(configured_dir or _create_local_folder(spark))
        return context.getCheckpointDir()


def _create_local_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = "file:" + tempfile.mkdtemp(prefix="jobloom-")
    storage.remove_at_exit(spark, folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a scratch folder on shared storage."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation and truncate lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, count=count("*"))
    return checkpointed_df, metrics["count"]


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet. Prefer this to a checkpoint for wide rows that benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    storage.remove_at_exit(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
