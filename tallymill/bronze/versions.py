"""Read, summarise and diff the versions of a table."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize
from tallymill.sources.versioned import VersionedTable


def read_versions(table: VersionedTable, versions: Iterable[int]) -> DataFrame:
    """Union the rows of the given versions, tagged with a ``version`` column."""
    return reduce(
        DataFrame.union,
        (table.read(v).select(_version_column(v), "*") for v in versions),
    )


def summarise_versions(table: VersionedTable, *aggregates: Column) -> DataFrame:
    """Aggregate the stored rows into one row per readable version, including empty versions."""
    summaries = (
        table.read(v).select(_version_column(v), *aggregates)
        for v in table.readable_versions
    )
    return reduce(DataFrame.union, summaries)


def diff_versions(table: VersionedTable, before: int, after: int) -> DataFrame:
    """Return the rows whose occurrence count differs between two versions, with both counts.

    Only files unique to one version are compared. Shared files are scanned only to count additional
    occurrences of the changed rows.
    """
    old_files = table.files(before).keys()
    new_files = table.files(after).keys()
    columns = table.schema.names

    def scan(files: Collection[str], n_before: int, n_after: int) -> DataFrame:
        counts = {"n_before": lit(n_before), "n_after": lit(n_after)}
        return table.read_files(files).withColumns(counts)

    def sum_counts(left: DataFrame, right: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_before", "n_after"))
        return left.union(right).groupBy(*columns).agg(*sums)

    row_counts = sum_counts(
        scan(old_files - new_files, 1, 0), scan(new_files - old_files, 0, 1)
    )
    diff = row_counts.filter(col("n_before") != col("n_after"))
    if old_files.isdisjoint(new_files):
        return diff
    diff = materialize(diff)
    shared = skew_aware_join(
        scan(old_files & new_files, 1, 1), diff, columns, "left_semi", nulls_match=True
    )
    return sum_counts(diff, shared)


def _version_column(version: int) -> Column:
    return lit(version).cast("bigint").alias("version")
