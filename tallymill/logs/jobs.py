"""Jobs that ingest device errors from JSON access logs.

Files are read line by line and each line is parsed with the declared schema. Spark's JSON source
would do both at once, but it does not retain raw lines for quarantine and accepts some malformed
ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    raise_error,
    replace,
    substring_index,
    when,
)

from tallymill.functions.dates import iso_date
from tallymill.logs import parsing, reports
from tallymill.sources.line_files import read_lines
from tallymill.sources.routed import ROUTE, RoutedOutput, append_once
from tallymill.sources.storage import require_locations_set, sibling_location
from tallymill.streaming.runner import StreamOptions
from tallymill.streaming.sinks import append_routed

# Output schema. Timestamps are formatted like 2024-09-09T08:05:03.00Z.
RECORD_SCHEMA = "timestamp string, cpe_id string, fqdn string, action string, error_code float, message string"
ORIGIN_SCHEMA = "source_file string, run_no int"
QUARANTINE_SCHEMA = "source_file string, line_text string, reason string"


def stream_errors(
    spark: SparkSession,
    input_folder: str,
    output: str,
    options: StreamOptions = StreamOptions(),
    quarantine: str | None = None,
    strict: bool = False,
    run_no: int | None = None,
) -> None:
    """Append errors from new log files to ``output``, exactly once per file across restarts.

    Lines whose URL has the error marker but is malformed go to ``quarantine``, by default a sibling
    of the output. With ``strict``, such a line fails the job before its batch is written. If
    ``run_no`` is set, every row also records that number and its source file.
    """
    require_locations_set(input=input_folder, output=output)
    lines = read_lines(options.reader(spark), input_folder)
    routed_output = _build_routed_output(output, quarantine)
    append_routed(
        lines, lambda batch: _route_lines(batch, strict, run_no), routed_output, options
    )


def backfill_errors(
    spark: SparkSession,
    inputs: str | list[str],
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
    load_id: str | None = None,
) -> None:
    """Append errors from the given files in one batch, using the layout of ``stream_errors``.

    The output can be shared with a stream. Reruns with the same ``load_id`` are idempotent.
    """
    require_locations_set(input=inputs, output=output)
    routed_df = _route_lines(read_lines(spark.read, inputs), strict, run_no=None)
    _build_routed_output(output, quarantine).append(routed_df, load_id)


def store_device_sketches(
    lines: DataFrame, folder: str, load_id: str | None = None
) -> DataFrame:
    """Append daily device sketches to a Parquet folder and return all stored sketches.

    Sketches for the same day are mergeable, so late-arriving lines can be appended as another load.
    """
    sketches = reports.build_daily_device_sketches(lines)
    append_once(sketches, folder, load_id)
    return lines.sparkSession.read.schema(sketches.schema).parquet(folder)


def read_errors(
    spark: SparkSession, output: str, with_origin: bool = False
) -> DataFrame:
    """Read the error records that the jobs have written to ``output``."""
    schema = f"{RECORD_SCHEMA}, {ORIGIN_SCHEMA}" if with_origin else RECORD_SCHEMA
    return spark.read.json(output, schema=schema)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the quarantined lines with their source file and rejection reason."""
    return spark.read.json(quarantine, schema=QUARANTINE_SCHEMA)


def count_rows_per_day_and_host(records: DataFrame) -> DataFrame:
    """Count the rows of ``read_errors`` per day and ``fqdn``, to check what a load has added."""
    day = iso_date(substring_index("timestamp", "T", 1)).alias("log_date")
    return records.groupBy(day, "fqdn").agg(count("*").alias("n_rows"))


def count_rows_per_file_and_run(records: DataFrame) -> DataFrame:
    """Count rows per source file and run. A file ingested twice would appear in two runs."""
    return records.groupBy("source_file", "run_no").agg(count("*").alias("n_errors"))


def _build_routed_output(output: str, quarantine: str | None) -> RoutedOutput:
    quarantine = quarantine or sibling_location(output, "quarantine")
    return RoutedOutput({parsing.ERROR: output, parsing.BAD_URL: quarantine}, "json")


def _route_lines(lines: DataFrame, strict: bool, run_no: int | None) -> DataFrame:
    """Build output and quarantine rows from log lines, routed by ``kind``."""
    route = col("kind")
    is_malformed = col("kind") == parsing.BAD_URL
    if strict:
        error_message = format_string(
            "malformed error report in %s: %s", "file_name", "url"
        )
        route = when(is_malformed, raise_error(error_message)).otherwise(route)
    # Build the timestamp from the raw text, since date_format would apply the session time zone.
    timestamp_str = concat("day", lit("T"), "clock", lit(".00Z"))
    return parsing.extract_marked_requests(lines).select(
        when(parsing.request_time().isNotNull(), timestamp_str).alias("timestamp"),
        "cpe_id",
        "fqdn",
        "action",
        replace("code", lit("/"), lit(".")).cast("float").alias("error_code"),
        when(~is_malformed, col("url")).alias("message"),
        when(is_malformed | (run_no is not None), col("file_name")).alias(
            "source_file"
        ),
        lit(run_no).cast("int").alias("run_no"),
        when(is_malformed, col("line_text")).alias("line_text"),
        when(is_malformed, parsing.malformed_url_reason()).alias("reason"),
        route.alias(ROUTE),
    )
