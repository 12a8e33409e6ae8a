"""Streaming sinks with exactly-once semantics across restarts, including for late-arriving data.

The sinks do not set a watermark, because that would drop late rows. They also need no separate
state store: all state is derived from the output already written.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallymill.operators.joins import prefilter_by_keys
from tallymill.plans.lineage import materialize
from tallymill.sources.folded import MergeOnReadTable
from tallymill.sources.routed import ROUTE, RoutedOutput
from tallymill.sources.storage import Storage
from tallymill.streaming.runner import StreamOptions, for_each_batch

VERSIONS_BETWEEN_MAINTENANCE = 20

# Each batch commits a version, so retain old versions only as long as a reader may need them.
STREAM_RETENTION = timedelta(hours=1)


def merge_into_table(
    stream: DataFrame,
    location: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    options: StreamOptions,
) -> MergeOnReadTable:
    """Merge the stream into a ``MergeOnReadTable``, committing one version per batch.

    Table maintenance runs periodically and when the stream ends.
    """
    table = MergeOnReadTable(stream.sparkSession, location, merge_fn)

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(batch_df, load_id)
        if table.stored.version % VERSIONS_BETWEEN_MAINTENANCE == 0:
            table.maintain(STREAM_RETENTION)

    for_each_batch(stream, merge_batch, location, options)
    if not table.stored.exists():
        table.merge(stream.sparkSession.createDataFrame([], stream.schema))
    table.maintain(STREAM_RETENTION)
    return table


def append_routed(
    stream: DataFrame,
    route_fn: Callable[[DataFrame], DataFrame],
    output: RoutedOutput,
    options: StreamOptions,
) -> None:
    """Apply ``route_fn`` to each batch and append the result to the output."""

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        output.append(route_fn(batch_df), load_id)

    for_each_batch(stream, append_batch, output.main_folder, options)


def append_deduplicated(
    stream: DataFrame,
    keys: Sequence[str],
    day: Column,
    folder: str,
    options: StreamOptions,
) -> None:
    """Append the stream to a Parquet folder, deduplicating across batches with no time limit.

    The ``keys`` must be non-null, identify a row and determine its ``day``, the partition column.
    Each batch is checked against existing keys only in the day partitions it touches.
    """
    output = RoutedOutput({"new": folder}, "parquet", partition_by=["day"])
    storage = Storage(stream.sparkSession, folder)

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        if output.finish(batch_df.sparkSession, load_id):
            return
        distinct_df = materialize(batch_df.distinct().withColumn("day", day))
        partition_paths = (
            f"{folder}/day={row.day}"
            for row in distinct_df.select("day").distinct().collect()
        )
        batch_keys_df = distinct_df.select(*keys)
        reader = batch_df.sparkSession.read.schema(batch_keys_df.schema)
        existing_keys_df = reader.parquet(*filter(storage.exists, partition_paths))
        new_df = distinct_df.join(
            prefilter_by_keys(existing_keys_df, batch_keys_df), list(keys), "left_anti"
        )
        output.append(new_df.withColumn(ROUTE, lit("new")), load_id)

    for_each_batch(stream, append_batch, folder, options)
