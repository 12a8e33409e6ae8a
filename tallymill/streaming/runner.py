"""Start a streaming query over a watched folder and await its termination."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.plans.scratch import scratch_scope
from tallymill.sources.storage import Storage


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and checkpoint settings for a file stream.

    ``follow`` keeps the stream running until it is stopped; otherwise it ends after processing the
    files available at startup. ``checkpoint`` defaults to a hidden folder inside the output, so
    that the checkpoint stays with the data it tracks.
    """

    files_per_batch: int | None = None
    follow: bool = False
    poll_interval: str = "10 seconds"
    checkpoint: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a reader for up to ``files_per_batch`` files per trigger, regardless of age."""
        # By default Spark skips files modified over a week before the newest file it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.files_per_batch)


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    output_path: str,
    options: StreamOptions,
) -> None:
    """Resume from the checkpoint and call ``batch_fn(batch_df, load_id)`` on each micro-batch.

    Blocks until the query terminates. After a failure Spark replays the last batch, which gets the
    same load id so that sinks can detect the replay. The load id includes the query id, because
    batch ids restart from 0 with a new checkpoint. For streaming aggregations, a batch contains
    only the updated groups.
    """
    checkpoint = options.checkpoint or f"{output_path.rstrip('/')}/_checkpoint"
    storage = Storage(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"]
        with scratch_scope():
            batch_fn(batch_df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch)
    if options.follow:
        writer = writer.trigger(processingTime=options.poll_interval)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(outputMode="update", checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
