"""Hadoop FileSystem wrapper for the small metadata files that track progress."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified URI, for readers that do not share Spark's default file system."""
        return self._files.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        return self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._path_of(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self.holds(name) and self._files.rename(
            temp_path, self._path_of(self._path, name)
        ):
            return True
        self._files.delete(temp_path, False)
        return False

    def publish_version(self, content: bytes) -> None:
        """Publish a file under the next available version number."""
        version = self._last_number() + 1
        while not self.publish_bytes(str(version), content):
            version += 1

    def latest_version(self) -> bytes | None:
        """Return the content of the latest version, or None if there are no versions."""
        version = self._last_number()
        return self.read_bytes(str(version)) if version else None

    def temporary_subfolder(self, prefix: str) -> Folder:
        """Create a subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(folder._path)
        self._files.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def disposable_subfolder(self) -> Iterator[Folder]:
        """Yield a new subfolder that is deleted when the context exits."""
        folder = OwnedFolder(self)
        try:
            yield folder
        finally:
            folder.remove()

    @contextmanager
    def attempt(self) -> Iterator[str]:
        """Yield a unique subfolder name to write to, and delete partial output on failure."""
        name = uuid.uuid4().hex
        try:
            yield name
        except Exception:
            self._files.delete(self._path_of(self._path, name), True)
            raise

    def _last_number(self) -> int:
        return max((int(name) for name in self.names() if name.isdecimal()), default=0)


class OwnedFolder(Folder):
    """A uniquely named subfolder that is safe to delete because no other writer uses it."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
