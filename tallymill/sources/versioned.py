"""A versioned Parquet table with atomic commits and time travel.

Data files are immutable. Each commit runs a Spark job that writes a new folder under ``data/``,
then adds a manifest listing the folders of the new version, including those shared with the
previous version. Readers resolve files only through manifests, so commits are atomic. Concurrent
writers are not supported.
"""

import dataclasses
import math
import time
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    substring_index,
    timestamp_seconds,
)
from pyspark.sql.types import StructType

from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize
from tallymill.plans.scratch import scratch_scope
from tallymill.plans.sizes import fits_broadcast
from tallymill.session import limit_listing_parallelism
from tallymill.sources.loads import Load
from tallymill.sources.manifests import DataFolder, Manifest, ManifestStore
from tallymill.sources.storage import OwnFolder, Storage

TARGET_FILE_BYTES = 128 << 20
RETENTION = timedelta(days=7)

_HISTORY = (
    "version bigint, committed_at double, operation string, condition string, load_id string, "
    "n_added bigint, n_removed bigint, n_rows bigint, n_files bigint"
)
_DATA_FILES = "part-*"

# Data folders created by this run, keyed by URI. Only these are eligible for deletion.
_made_in_this_run: dict[str, OwnFolder] = {}


class SchemaMismatch(ValueError):
    """The input's column names or types do not match the table schema."""


@dataclass(frozen=True)
class VacuumResult:
    """Files not referenced by any readable version, split by whether they were deleted."""

    deleted: list[str]
    left_in_place: list[str]


class VersionedTable:
    """A versioned table at ``location``, which need not exist until ``create`` is called.

    Writes accept an optional ``load`` or load id as an idempotency key. If the id is already
    committed, the write is skipped, so a retried job applies each load exactly once. If it was
    committed with a different checksum, the write is rejected. ``max_rows_per_file`` caps the row
    count of each file written by this instance.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_rows_per_file: int | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._max_rows_per_file = max_rows_per_file or 0
        self._data_folder = f"{self.location}/data"
        self._storage = Storage(spark, location)
        self._manifests = ManifestStore(self._storage, self.location)

    def exists(self) -> bool:
        """Return whether a table has been created at the location."""
        return self._manifests.count() > 0

    @property
    def version(self) -> int:
        """The latest version number. Versions start at 0."""
        return self._manifests.latest().version

    @property
    def readable_versions(self) -> range:
        """The range of versions that have not expired."""
        return range(self._manifests.oldest_version(), self.version + 1)

    @property
    def schema(self) -> StructType:
        """The table schema, shared by all versions."""
        return StructType.fromJson(self._manifests.latest().schema)

    def has_load(self, load: Load | str | None) -> bool:
        """Return whether the load has already been committed.

        Raises ``LoadChecksumMismatchError`` if it was committed with a different checksum.
        """
        return load is not None and self._manifests.has_load(_as_load(load))

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest of a version (default: latest)."""
        return (
            self._manifests.latest()
            if version is None
            else self._manifests.get(version)
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version (default: latest), unaffected by later commits."""
        manifest = self.manifest(version)
        paths = [
            name for name, folder in manifest.folders.items() if not folder.retired
        ]
        partial_folders = manifest.folders.keys() - paths
        return self._read(manifest, [*paths, *self._list(manifest, partial_folders)])

    def files(self, version: int | None = None) -> dict[str, int]:
        """Map each data file of a version (default: latest) to its size in bytes."""
        manifest = self.manifest(version)
        return self._list(manifest, manifest.folders)

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read a subset of the data files returned by ``files()``."""
        return self._read(self.manifest(), files)

    def commits(self) -> Iterator[dict]:
        """Iterate lazily over the ``history`` entries, newest first, without a Spark job."""
        return map(self._manifests.entry, reversed(range(self._manifests.count())))

    def history(self) -> DataFrame:
        """Return the full commit history, one row per version, newest first."""
        return (
            self.spark.read.json(self._manifests.folder, schema=_HISTORY)
            .withColumn("committed_at", timestamp_seconds("committed_at"))
            .withColumn("readable", col("version") >= self._manifests.oldest_version())
            .orderBy(desc("version"))
        )

    def create(self, df: DataFrame, load: Load | str | None = None) -> "VersionedTable":
        """Write ``df`` as version 0. Its schema becomes the table schema."""
        if self.exists():
            raise FileExistsError(f"{self.location} holds a table already")
        self._commit(_empty_manifest(df.schema), "create", load, new=df)
        return self

    def append(self, df: DataFrame, load: Load | str | None = None) -> None:
        """Append rows without rewriting existing files."""
        base = self.manifest()
        df = _conform_to_schema(df, base)
        if not self.has_load(load):
            self._commit(base, "append", load, new=df)

    def create_or_append(self, df: DataFrame, load: Load | str | None = None) -> None:
        """Append to the table, or create it if it does not exist."""
        (self.append if self.exists() else self.create)(df, load)

    def delete(self, condition: Column | str, load: Load | str | None = None) -> None:
        """Delete rows matching the condition. Rows where it evaluates to null are retained.

        The history records the condition as SQL.
        """
        if self.has_load(load):
            return
        base, existing_df = self.manifest(), self.read()
        if isinstance(condition, str):
            sql, condition = condition, expr(condition)
        else:
            sql = (
                existing_df.filter(condition)
                ._jdf.queryExecution()
                .analyzed()
                .condition()
                .sql()
            )
        match_counts = _count_rows_per_file(
            existing_df, lambda df: df.filter(condition)
        )
        retained_df = self._read(base, match_counts).filter(~condition.eqNullSafe(True))
        self._commit(
            base,
            "delete",
            load,
            match_counts,
            sum(match_counts.values()),
            retained_df,
            condition=sql,
        )

    @scratch_scope()
    def replace(
        self, keys_df: DataFrame, new_df: DataFrame, load: Load | str | None = None
    ) -> None:
        """Delete rows matching ``keys_df`` and insert ``new_df`` in a single commit."""
        if self.has_load(load):
            return
        base, join_keys = self.manifest(), keys_df.columns
        new_df = _conform_to_schema(new_df, base)
        if not fits_broadcast(keys_df):
            keys_df = materialize(keys_df.distinct())
        match_counts = _count_rows_per_file(
            self.read(), lambda df: skew_aware_join(df, keys_df, join_keys, "left_semi")
        )
        retained_df = skew_aware_join(
            self._read(base, match_counts), keys_df, join_keys, "left_anti"
        )
        self._commit(
            base,
            "replace",
            load,
            match_counts,
            sum(match_counts.values()),
            retained_df,
            new_df,
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform`` applied to its rows, in a single commit."""
        base = self.manifest()
        transformed_df = _conform_to_schema(transform(self.read(base.version)), base)
        empty_base = dataclasses.replace(base, folders={})
        self._commit(
            empty_base, "rewrite", None, n_removed=base.n_rows, new=transformed_df
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact files below half the target size into larger ones, without a shuffle.

        The output files are close to the target size, so the next compaction skips them.
        """
        base = self.manifest()
        small_files = self._list(base, base.folders, below_bytes=target_file_bytes / 2)
        n_files = math.ceil(sum(small_files.values()) / target_file_bytes)
        if n_files < len(small_files):
            compacted_df = self._read(base, small_files).coalesce(n_files)
            self._commit(base, "compact", None, small_files, kept=compacted_df)
        else:
            self._commit(base, "compact", None)

    def vacuum(
        self, keep_versions: int = 1, retention: timedelta = RETENTION
    ) -> VacuumResult:
        """Expire old versions and clean up files that are no longer referenced.

        A version is kept if it is among the newest ``keep_versions``, or if it was still the latest
        less than ``retention`` ago. Expired versions stay in the history.

        Only files written by this run are deleted. Unreferenced files from earlier runs are
        reported so that the storage owner can remove them.
        """
        if keep_versions < 1:
            raise ValueError("the latest version cannot expire")
        cutoff_version = self._manifests.version_at(
            time.time() - retention.total_seconds()
        )
        min_retained_version = min(cutoff_version, self.version + 1 - keep_versions)
        if min_retained_version > 0:
            self._manifests.expire_before(min_retained_version)

        # Removed files are never re-added. If a file was written at or before the oldest readable
        # version and that version does not reference it, no later version does either.
        oldest_manifest = self.manifest(self._manifests.oldest_version())
        result = VacuumResult([], [])
        for folder in self._storage.entries(self._data_folder):
            if _parse_folder_version(folder.name) <= oldest_manifest.version:
                self._free_unused(folder.name, oldest_manifest, result)
        return result

    def _free_unused(
        self, folder: str, oldest_manifest: Manifest, result: VacuumResult
    ) -> None:
        path = f"{self._data_folder}/{folder}"
        is_referenced = folder in oldest_manifest.folders
        if is_referenced:
            removed_files = oldest_manifest.folders[folder].retired
            unused_files = [
                name for name in removed_files if self._storage.exists(f"{path}/{name}")
            ]
        else:
            unused_files = [file.name for file in self._storage.entries(path)]
        paths = [f"{path}/{name}" for name in unused_files]
        uri = self._storage.uri(path)
        if uri not in _made_in_this_run:
            result.left_in_place.extend(paths)
            return
        if is_referenced:
            for name in unused_files:
                _made_in_this_run[uri].delete_file(name)
        else:
            _made_in_this_run.pop(uri).delete()
        result.deleted.extend(paths)

    def _read(self, manifest: Manifest, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*(f"{self._data_folder}/{path}" for path in paths))

    def _list(
        self,
        manifest: Manifest,
        folders: Collection[str],
        below_bytes: float = math.inf,
    ) -> dict[str, int]:
        """List the version's active files in ``folders`` with their sizes, using a Spark job."""
        if not folders:
            return {}
        with limit_listing_parallelism(self.spark):
            paths = [f"{self._data_folder}/{folder}" for folder in folders]
            files_df = self.spark.read.load(paths, "binaryFile")
        sizes_df = files_df.filter(col("length") < below_bytes).select(
            _relative_file_path("path"), "length"
        )
        removed_files = {
            f"{f}/{name}" for f in folders for name in manifest.folders[f].retired
        }
        return {
            file: size for file, size in sizes_df.collect() if file not in removed_files
        }

    def _commit(
        self,
        base: Manifest,
        operation: str,
        load: Load | str | None,
        retired: Collection[str] = (),
        n_removed: int = 0,
        kept: DataFrame | None = None,
        new: DataFrame | None = None,
        condition: str | None = None,
    ) -> None:
        """Commit the version after ``base``, replacing the ``retired`` files with ``kept`` rows."""
        written_folders, n_added = self._write(
            base.version + 1, kept if retired else None, new
        )
        folders = _mark_files_removed(base.folders, retired) | written_folders
        load_id, load_checksum = _as_load(load)
        manifest = Manifest(
            version=base.version + 1,
            schema=base.schema,
            committed_at=max(time.time(), base.committed_at),
            operation=operation,
            condition=condition,
            load_id=load_id,
            load_checksum=load_checksum,
            n_added=n_added,
            n_removed=n_removed,
            n_rows=base.n_rows - n_removed + n_added,
            n_files=sum(
                folder.n_written - len(folder.retired) for folder in folders.values()
            ),
            folders=folders,
        )
        self._manifests.add(manifest, base)

    def _write(
        self, version: int, kept: DataFrame | None, new: DataFrame | None
    ) -> tuple[dict[str, DataFolder], int]:
        """Write retained and new rows in one job. Return their folder and the new row count."""
        dfs = [
            df.withColumn("_new", lit(is_new))
            for df, is_new in ((kept, False), (new, True))
            if df is not None
        ]
        if not dfs:
            return {}, 0
        row_counts = Observation()
        output_df = reduce(DataFrame.union, dfs).observe(
            row_counts, count("*").alias("all"), count_if("_new").alias("new")
        )
        folder = self._storage.new_folder(self._data_folder, str(version))
        _made_in_this_run[self._storage.uri(folder.path)] = folder
        writer = output_df.drop("_new").write.option(
            "maxRecordsPerFile", self._max_rows_per_file
        )
        writer.parquet(folder.path, mode="append")

        # Spark writes one file even for an empty DataFrame. Leave it out of the manifest.
        if not row_counts.get["all"]:
            return {}, 0
        n_files = self._storage.count(folder.path, _DATA_FILES)
        return {folder.name: DataFolder(n_files, retired=[])}, row_counts.get["new"]


def _empty_manifest(schema: StructType) -> Manifest:
    """Return the empty manifest used as the base of version 0."""
    return Manifest(version=-1, schema=schema.toNullable().jsonValue())


def _mark_files_removed(
    folders: dict[str, DataFolder], files: Iterable[str]
) -> dict[str, DataFolder]:
    """Copy ``folders``, marking ``files`` as removed and dropping folders with no active files."""
    updated = {
        name: DataFolder(n_written, [*retired])
        for name, (n_written, retired) in folders.items()
    }
    for folder, name in (file.split("/") for file in files):
        updated[folder].retired.append(name)
    return {name: f for name, f in updated.items() if len(f.retired) < f.n_written}


def _as_load(load: Load | str | None) -> Load:
    return load if isinstance(load, Load) else Load(load)


def _parse_folder_version(folder: str) -> int:
    return int(folder.partition("-")[0])


def _relative_file_path(path_col: str) -> Column:
    """Extract ``folder/filename`` from a column of data file paths."""
    return substring_index(path_col, "/", -2)


def _count_rows_per_file(
    df: DataFrame, row_filter: Callable[[DataFrame], DataFrame]
) -> dict[str, int]:
    """Count the rows matching ``row_filter`` in each file, omitting files with no matches."""
    matched_df = row_filter(
        df.withColumn("_file", _relative_file_path("_metadata.file_path"))
    )
    return dict(matched_df.groupBy("_file").count().collect())


def _conform_to_schema(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Validate ``df`` against the table schema and reorder its columns to match."""
    schema = StructType.fromJson(manifest.schema)
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected):
        raise SchemaMismatch(f"the table has the columns {expected}, not {df.dtypes}")
    return df if df.dtypes == expected else df.select(*schema.names)
