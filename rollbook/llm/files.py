"""File I/O from within Spark tasks, on any filesystem that PyArrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and a path within it."""
    scheme, separator, rest = folder.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:/{quote(rest, safe='/:@')}"
    )


def read_range(folder: str, name: str, start: int, length: int) -> bytes:
    """Read up to ``length`` bytes from a file, beginning at offset ``start``."""
    filesystem, path = resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{name}") as file:
        return file.read_at(length, start)


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task leaves no partial output."""
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    file = filesystem.open_output_stream(temp_path)
    try:
        with file:
            yield file
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{path}/{name}")
