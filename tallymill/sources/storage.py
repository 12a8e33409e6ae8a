"""Directory listings, renames and small metadata files on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

RENAMES_PER_THREAD = 100
MAX_THREADS = 32


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    n_bytes: int
    is_folder: bool


class Storage:
    """Wraps the Hadoop FileSystem for ``location``, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def uri(self, path: str) -> str:
        """Return the path as a fully qualified URI that resolves the same way on every node."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def entries(self, folder: str) -> list[DirectoryEntry]:
        """List entries visible to Spark readers, sorted by name. Empty for a missing directory."""
        if not self.exists(folder):
            return []
        all_entries = (
            DirectoryEntry(
                status.getPath().getName(), status.getLen(), status.isDirectory()
            )
            for status in self._files.listStatus(self._path(folder))
        )
        return sorted(
            entry for entry in all_entries if not entry.name.startswith(("_", "."))
        )

    def count(self, folder: str, pattern: str) -> int:
        """Count the directory entries matching a glob pattern without fetching each one."""
        return len(
            self._files.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        )

    def make_folder(self, folder: str) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(folder))

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named ``PREFIX-...`` directory under ``parent``."""
        return OwnFolder(self, parent, prefix)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists already")
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def rename_all(self, renames: Sequence[tuple[str, str]]) -> None:
        """Rename each source to its target, in parallel batches."""

        def rename_batch(start: int) -> None:
            for source, target in renames[start : start + RENAMES_PER_THREAD]:
                self.rename(source, target)

        with ThreadPoolExecutor(MAX_THREADS) as pool:
            list(pool.map(rename_batch, range(0, len(renames), RENAMES_PER_THREAD)))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Fails if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._path(path))


class OwnFolder:
    """A directory created by this run. The library never deletes outside such directories."""

    def __init__(self, storage: Storage, parent: str, prefix: str):
        self._files = storage._files
        self._path = storage._path
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        storage.make_folder(self.path)

    def delete(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path(self.path), True)

    def delete_file(self, name: str) -> None:
        """Delete a single file from the directory."""
        self._files.delete(self._path(f"{self.path}/{name}"), False)

    def delete_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path(self.path))


def require_locations_set(**locations: str | list[str] | None) -> None:
    """Fail fast if any required location is unset or empty."""
    if missing := [name for name, location in locations.items() if not location]:
        raise ValueError(f"no location given for {' and '.join(missing)}")


def require_locations_absent(spark: SparkSession, *locations: str) -> None:
    """Fail fast if any output location already exists."""
    for location in locations:
        if Storage(spark, location).exists(location):
            raise FileExistsError(f"output location {location} exists already")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def sibling_location(location: str, suffix: str) -> str:
    """Return a suffixed sibling path: ``/data/out/`` and ``bad`` give ``/data/out_bad``."""
    return f"{location.rstrip('/')}_{suffix}"
