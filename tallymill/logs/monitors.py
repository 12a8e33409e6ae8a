"""Streaming jobs that incrementally update device error tables as log files arrive.

Each function runs its stream and returns the stored result. Late-arriving lines are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallymill.functions.dates import utc_day, utc_hour
from tallymill.logs.parsing import filter_known_devices, extract_timestamped_errors
from tallymill.operators.sessions import merge_sessions
from tallymill.sources.line_files import read_lines
from tallymill.streaming.runner import StreamOptions
from tallymill.streaming.sinks import append_deduplicated, merge_into_table

BURST_GAP_SECONDS = 30 * 60


def hourly_counts(
    spark: SparkSession,
    input_folder: str,
    table: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain error counts per action and event-time hour."""
    keys = ["hour_start", "action"]
    increments = _read_error_stream(spark, input_folder, options).select(
        utc_hour(col("error_time")).alias("hour_start"),
        "action",
        lit(1).alias("n_errors"),
    )

    def sum_error_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n_errors").alias("n_errors"))

    return merge_into_table(increments, table, sum_error_counts, options).read()


def device_bursts(
    spark: SparkSession,
    input_folder: str,
    table: str,
    options: StreamOptions = StreamOptions(),
    gap_seconds: int = BURST_GAP_SECONDS,
) -> DataFrame:
    """Sessionise each device's errors into bursts. A late line can extend a burst or merge two."""
    intervals = filter_known_devices(
        _read_error_stream(spark, input_folder, options)
    ).select(
        "cpe_id",
        col("error_time").alias("burst_start"),
        col("error_time").alias("burst_end"),
        lit(1).alias("n_errors"),
    )

    def merge_bursts(df: DataFrame) -> DataFrame:
        return merge_sessions(
            df, "cpe_id", "burst_start", "burst_end", "n_errors", gap_seconds
        )

    return merge_into_table(intervals, table, merge_bursts, options).read()


def last_errors(
    spark: SparkSession,
    input_folder: str,
    table: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain one row per device with its latest error and its error count.

    Timestamp ties are broken by the greatest URL, so the table also stores that URL.
    """
    errors = filter_known_devices(
        _read_error_stream(spark, input_folder, options)
    ).select(
        "cpe_id",
        col("error_time").alias("last_time"),
        "url",
        "action",
        "code",
        lit(1).alias("n_errors"),
    )

    def get_latest_per_device(df: DataFrame) -> DataFrame:
        device_stats = df.groupBy("cpe_id").agg(
            F.max(struct("last_time", "url", "action", "code")).alias("latest"),
            F.sum("n_errors").alias("n_errors"),
        )
        return device_stats.select("cpe_id", "latest.*", "n_errors")

    return (
        merge_into_table(errors, table, get_latest_per_device, options)
        .read()
        .drop("url")
    )


def distinct_errors(
    spark: SparkSession,
    input_folder: str,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append errors to daily Parquet partitions, deduplicating by timestamp and URL."""
    errors = _read_error_stream(spark, input_folder, options).select(
        "error_time", col("url").alias("message"), "cpe_id", "action", "code"
    )
    dedup_keys = ["error_time", "message"]
    day = utc_day(col("error_time"))
    append_deduplicated(errors, dedup_keys, day, output, options)
    return spark.read.schema(errors.schema).parquet(output).select(*errors.columns)


def _read_error_stream(
    spark: SparkSession, input_folder: str, options: StreamOptions
) -> DataFrame:
    return extract_timestamped_errors(read_lines(options.reader(spark), input_folder))
