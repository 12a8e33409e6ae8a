"""Idempotently append rows to multiple output folders in a single pass."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.sources.storage import Storage

ROUTE = "route"


@dataclass(frozen=True)
class RoutedOutput:
    """Output folders keyed by route name, such as a table and its quarantine, on one file system.

    The first folder also stores the commit markers of previous loads under ``_loads``. JSON
    omits null fields, so in that format each route can have its own columns.
    """

    folders: Mapping[str, str]
    file_format: str = "json"
    partition_by: Sequence[str] = ()

    @property
    def main_folder(self) -> str:
        """The output folder of the first route."""
        return next(iter(self.folders.values()))

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append each row to the folder for its ``route`` and return whether the load was new.

        All rows are written to a staging folder before any files are published, so a failed
        computation leaves the output data untouched. If ``load_id`` is already committed, nothing
        is recomputed and only its remaining staged files are published. Publishing is not atomic:
        readers may see a partial load while the files are being moved.
        """
        if load_id and self.finish(df.sparkSession, load_id):
            return False
        if self.partition_by:
            # Rebalance so that each task does not write a small file to every partition.
            df = df.hint("rebalance", ROUTE, *self.partition_by)

        storage = Storage(df.sparkSession, self.main_folder)
        staging_folder = storage.new_folder(self._loads_folder, "attempt")
        writer = df.write.partitionBy(ROUTE, *self.partition_by)
        writer.save(staging_folder.path, self.file_format, mode="append")
        storage.create_text(self._receipt(load_id or uuid4().hex), staging_folder.name)
        self._publish(storage, staging_folder.path)
        staging_folder.delete()
        return True

    def finish(self, spark: SparkSession, load_id: str) -> bool:
        """Return whether the load is already committed, and if so publish its remaining files."""
        storage = Storage(spark, self.main_folder)
        marker_path = self._receipt(load_id)
        if is_committed := storage.exists(marker_path):
            self._publish(
                storage, f"{self._loads_folder}/{storage.read_text(marker_path)}"
            )
        return is_committed

    @property
    def _loads_folder(self) -> str:
        return f"{self.main_folder}/_loads"

    def _receipt(self, load_id: str) -> str:
        return f"{self._loads_folder}/{quote(load_id, safe='')}.written"

    def _publish(self, storage: Storage, staging_path: str) -> None:
        renames = []
        for route, folder in self.folders.items():
            storage.make_folder(folder)
            renames += _plan_renames(storage, f"{staging_path}/{ROUTE}={route}", folder)
        storage.rename_all(renames)


def append_once(df: DataFrame, folder: str, load_id: str | None = None) -> bool:
    """Append all rows to a single Parquet folder using ``RoutedOutput.append``."""
    output = RoutedOutput({"all": folder}, "parquet")
    return output.append(df.withColumn(ROUTE, lit("all")), load_id)


def _plan_renames(
    storage: Storage, folder: str, destination: str
) -> Iterator[tuple[str, str]]:
    """Yield the fewest (source, target) renames that merge ``folder`` into ``destination``."""
    for entry in storage.entries(folder):
        source = f"{folder}/{entry.name}"
        target = f"{destination}/{entry.name}"
        if entry.is_folder and storage.exists(target):
            yield from _plan_renames(storage, source, target)
        else:
            yield source, target
