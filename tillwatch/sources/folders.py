"""Directory listing and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillwatch.runtime import new_shared_path

_VERSION_PREFIX = "version-"
_MANIFEST = "manifest.json"


class IncompleteStoreError(FileNotFoundError):
    """Raised when a fitted artifact is missing, was never committed, or has lost files."""


@dataclass(frozen=True)
class Folder:
    """A directory identified by a path or URI; it need not exist yet."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> Folder:
        """Return the child entry with the given name."""
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._located()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._located()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size_bytes(self) -> int:
        """Return the total size of all files under the path, or 0 if it does not exist."""
        fs, path = self._located()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file."""
        self.write_bytes(name, json.dumps(content, indent=2).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to a temporary path and rename it, so readers never see a partial write."""
        fs, temp_path = self.child(f"_{name}.unfinished")._located()
        stream = fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, self.child(name)._located()[1]):
            raise OSError(f"Could not write {self.child(name).path}")

    def read_json(self, name: str) -> Any:
        """Read and parse a file written by `write_json`."""
        fs, path = self.child(name)._located()
        if not fs.exists(path):
            raise IncompleteStoreError(f"{self.path} has no {name}")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _located(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    folder = Folder(spark, new_shared_path(spark, "scratch"))
    fs, path = folder._located()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def new_version(store: Folder) -> Iterator[Folder]:
    """Yield a new version directory and commit it as the current version when the block exits.

    Readers see the previous version until the commit. If the block raises, nothing is committed.
    """
    version_numbers = [
        int(name.removeprefix(_VERSION_PREFIX)) for name in _list_versions(store)
    ]
    version = store.child(f"{_VERSION_PREFIX}{max(version_numbers, default=0) + 1:06d}")
    yield version
    version.write_json(
        _MANIFEST, {name: version.child(name).size_bytes() for name in version.names()}
    )


def has_version(store: Folder) -> bool:
    """Return whether the store has a version committed by `new_version`."""
    return bool(_list_committed_versions(store))


def get_current_version(store: Folder) -> Folder:
    """Return the latest committed version, after validating file sizes against its manifest."""
    committed_versions = _list_committed_versions(store)
    if not committed_versions:
        raise IncompleteStoreError(f"{store.path} holds no finished version")
    version = committed_versions[-1]
    for name, expected_size in version.read_json(_MANIFEST).items():
        if version.child(name).size_bytes() != expected_size:
            raise IncompleteStoreError(
                f"{version.child(name).path} has changed since it was stored"
            )
    return version


def _list_versions(store: Folder) -> list[str]:
    return [name for name in store.names() if name.startswith(_VERSION_PREFIX)]


def _list_committed_versions(store: Folder) -> list[Folder]:
    versions = map(store.child, _list_versions(store))
    return [version for version in versions if version.child(_MANIFEST).exists()]
