"""File system operations that the DataFrame API does not provide, for any Hadoop-compatible storage."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path matching a glob pattern."""
    return [status.getPath().getName() for status in _glob_status(spark, pattern)]


def list_hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """List files in ``folder`` and its visible subdirectories that start with ``.`` or ``_`` and end in ``suffix``."""
    paths, dir_glob = [], literal(folder)
    while len(_glob_status(spark, f"{dir_glob}/*")):
        paths += [
            status.getPath().toString()
            for status in _glob_status(spark, f"{dir_glob}/[._]*{suffix}")
            if status.isFile()
        ]
        dir_glob += "/[^._]*"
    return paths


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` to ``target``, overwriting any existing file and creating missing parent directories."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_path(
        spark, source
    ), _resolve_path(spark, target)
    streams = source_fs.open(source_path), target_fs.create(target_path, True)
    getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
        *streams, spark._jsc.hadoopConfiguration(), True
    )


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a temporary directory created by this run for deletion on exit."""
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
