"""Merge-on-read table for aggregates or latest state, where merge cost scales with batch size."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.loads import Load
from tallymill.sources.versioned import RETENTION, VersionedTable

# Maintenance runs a full compaction once the row count has grown by this factor. This bounds read
# amplification and keeps the amortized rewrite cost per merged row constant at any table size.
COMPACTION_GROWTH_FACTOR = 1.25

# Between full compactions, small files are compacted when the directory count exceeds this limit.
MAX_FOLDERS = 16

Transform = Callable[[DataFrame], DataFrame]


class MergeOnReadTable:
    """A table that applies ``reduce_fn``, then an optional ``view_fn``, to all rows ever merged.

    ``reduce_fn`` reduces rows by key. It must preserve the columns and give the same result on
    partially reduced input. A merge appends its reduced batch to the versioned table ``stored``
    without touching existing files. A read reduces the stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        reduce_fn: Transform,
        view_fn: Transform | None = None,
    ):
        self.stored = VersionedTable(spark, location)
        self._fold, self._view = reduce_fn, view_fn

    def merge(self, df: DataFrame, load: Load | str | None = None) -> None:
        """Merge a batch as a single version, unless the load was already committed."""
        self.stored.create_or_append(self._fold(df).hint("rebalance"), load)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        manifest = self.stored.manifest(version)
        df = self.stored.read(manifest.version)
        if not _is_compacted(manifest.operation):
            df = self._fold(df)
        return self._view(df) if self._view else df

    def maintain(self, retention: timedelta = RETENTION) -> None:
        """Run a full or small-file compaction if its threshold is exceeded, then vacuum."""
        latest = self.stored.manifest()
        last_compaction = next(
            commit
            for commit in self.stored.commits()
            if _is_compacted(commit["operation"])
        )
        if latest.n_rows > last_compaction["n_rows"] * COMPACTION_GROWTH_FACTOR:
            self.stored.rewrite(self._fold)
        elif len(latest.folders) > MAX_FOLDERS:
            self.stored.compact()
        self.stored.vacuum(retention=retention)


def _is_compacted(operation: str) -> bool:
    return operation in ("create", "rewrite")
