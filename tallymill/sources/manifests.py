"""JSON manifests that record a table's commit log and the contents of each version."""

import json
from bisect import bisect_left, bisect_right
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from tallymill.sources.loads import Load, LoadChecksumMismatchError
from tallymill.sources.storage import Storage


class VersionNotAvailableError(LookupError):
    """Raised when a version was never committed or has expired."""


class DataFolder(NamedTuple):
    """The number of files a commit wrote to a data directory, and those since logically removed."""

    n_written: int
    retired: list[str]


@dataclass(frozen=True)
class Manifest:
    """The commit metadata, schema and data directories of one table version.

    Its size grows with the number of commits it references, not the number of files they wrote.
    """

    version: int
    schema: dict
    committed_at: float = 0.0
    operation: str = ""
    condition: str | None = None
    load_id: str | None = None
    load_checksum: str | None = None
    n_added: int = 0
    n_removed: int = 0
    n_rows: int = 0
    n_files: int = 0
    folders: dict[str, DataFolder] = field(default_factory=dict)


class ManifestStore:
    """Reads and writes the manifests of the table at ``location``.

    Manifests are self-contained, so opening a table reads only one regardless of history length.
    Each is split into a log entry and a contents file, so reading the history skips the contents.
    """

    def __init__(self, storage: Storage, location: str):
        self.folder = f"{location}/versions"
        self._storage = storage
        self._location = location

    def count(self) -> int:
        """Count all versions ever committed, using exponential search to avoid a listing."""
        upper = 1
        while self._exists(upper):
            upper *= 2
        return bisect_left(
            range(upper), True, upper // 2, key=lambda v: not self._exists(v)
        )

    def latest(self) -> Manifest:
        """Return the manifest of the latest version."""
        if not (n_versions := self.count()):
            raise FileNotFoundError(f"{self._location} holds no table")
        return self._read(n_versions - 1)

    def get(self, version: int) -> Manifest:
        """Return the manifest of an unexpired version."""
        if not self._exists(version):
            raise VersionNotAvailableError(f"{self._location} has no version {version}")
        if version < self.oldest_version():
            raise VersionNotAvailableError(
                f"version {version} of {self._location} has expired"
            )
        return self._read(version)

    def version_at(self, timestamp: float) -> int:
        """Return the version as of a Unix timestamp, or -1 if it precedes the first commit."""
        versions = range(self.count())
        return (
            bisect_right(
                versions, timestamp, key=lambda v: self.entry(v)["committed_at"]
            )
            - 1
        )

    def add(self, manifest: Manifest, previous: Manifest) -> None:
        """Commit a version. Fails if another writer already committed that version number."""
        # The latest load ID is read from its manifest. Write its marker before committing the next
        # version, so a failure between the steps cannot lose a load or record an uncommitted one.
        if previous.load_id is not None:
            marker = self._load_marker(previous.load_id)
            if not self._storage.exists(marker):
                self._storage.create_text(marker, previous.load_checksum or "")
        entry = asdict(manifest) | {
            "contents": f"contents/{manifest.version}-{uuid4().hex}"
        }
        contents = {name: entry.pop(name) for name in ("schema", "folders")}
        self._storage.create_text(
            f"{self._location}/{entry['contents']}", json.dumps(contents)
        )
        self._storage.create_text(self._path(manifest.version), json.dumps(entry))

    def entry(self, version: int) -> dict:
        """Return the commit log entry for a version, even if it has expired."""
        return json.loads(self._storage.read_text(self._path(version)))

    def has_load(self, load: Load) -> bool:
        """Return whether the load ID was already committed. Raises on a checksum mismatch."""
        n_versions = self.count()
        if self._storage.exists(marker := self._load_marker(load.id)):
            stored_checksum = self._storage.read_text(marker)
        elif (
            n_versions and (latest := self.entry(n_versions - 1))["load_id"] == load.id
        ):
            stored_checksum = latest["load_checksum"]
        else:
            return False
        if load.checksum and stored_checksum and load.checksum != stored_checksum:
            raise LoadChecksumMismatchError(
                f"{self._location} has {load.id!r} with {stored_checksum}, not with {load.checksum}"
            )
        return True

    def oldest_version(self) -> int:
        """Return the oldest unexpired version."""
        markers = self._storage.entries(f"{self._location}/kept_from")
        return max((int(marker.name) for marker in markers), default=0)

    def expire_before(self, version: int) -> None:
        """Make all earlier versions unreadable, retaining their manifests as commit history."""
        self._storage.touch(f"{self._location}/kept_from/{version}")

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"

    def _load_marker(self, load_id: str) -> str:
        return f"{self._location}/loads/{quote(load_id, safe='')}.committed"

    def _exists(self, version: int) -> bool:
        return self._storage.exists(self._path(version))

    def _read(self, version: int) -> Manifest:
        entry = self.entry(version)
        contents = json.loads(
            self._storage.read_text(f"{self._location}/{entry.pop('contents')}")
        )
        folders = {
            name: DataFolder(*folder) for name, folder in contents["folders"].items()
        }
        return Manifest(**entry, schema=contents["schema"], folders=folders)
