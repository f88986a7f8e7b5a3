"""Filesystem helpers for tasks that stream files directly to and from shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs

from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or unescaped, Spark-style URI to a filesystem and the path within it."""
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path.replace("s3a://", "s3://"), "/:@")
    )


@contextmanager
def private_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory under ``parent`` for one task attempt, and delete it on exit."""
    filesystem, parent_path = resolve_filesystem(parent)
    temp_dir = f"{parent_path}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield fs.SubTreeFileSystem(temp_dir, filesystem)
    finally:
        filesystem.delete_dir(temp_dir)
