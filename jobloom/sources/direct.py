"""List folders and read byte ranges from within a task, using Arrow file systems.

Spark's built-in readers cannot seek to a byte offset, and skip names that start with a dot or an underscore.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

from jobloom.operators.workers import remembering

# Hadoop URI schemes mapped to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_QUALIFIED_PATH_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)


@remembering
def _store(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/")


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a path from ``storage.qualify_path`` to an Arrow file system and the path within it."""
    scheme, authority, uri_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    fs, root = _store(scheme, authority)
    return fs, root.rstrip("/") + uri_path


def can_reach(path: str) -> bool:
    """Return whether Arrow has a client and credentials for a path that is known to exist."""
    try:
        fs, fs_path = resolve_path(path)
        return fs.get_file_info(fs_path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def entries(path: str) -> list[tuple[str, FileInfo]]:
    """List the path and metadata of a folder's direct children, or of a single file. Missing paths are omitted."""
    fs, fs_path = resolve_path(path)
    if (file_info := fs.get_file_info(fs_path)).is_file:
        return [(path, file_info)]
    children = fs.get_file_info(FileSelector(fs_path, allow_not_found=True))
    return [
        (f"{path.rstrip('/')}/{entry.base_name}", entry)
        for entry in children
        if entry.type != FileType.NotFound
    ]


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = resolve_path(path)
    return fs.open_input_file(fs_path)
