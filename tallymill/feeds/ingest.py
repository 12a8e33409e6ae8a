"""Ingest records from validated files into JSON output partitioned by header date.

A job reads its input twice: once to audit the files, and once to write both the records and the
quarantine. No data from a file is written until that file has been audited.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from tallymill.feeds import files
from tallymill.feeds.files import RECORD_COLUMNS
from tallymill.plans.scratch import scratch_scope
from tallymill.sources.line_files import (
    find_empty_files,
    read_lines,
    with_empty_files,
    with_line_order,
)
from tallymill.sources.routed import ROUTE, RoutedOutput
from tallymill.sources.storage import (
    Storage,
    require_locations_set,
    require_locations_absent,
    sibling_location,
)
from tallymill.streaming.runner import StreamOptions
from tallymill.streaming.sinks import append_routed

RECORD = "record"
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS) + ", date date"
QUARANTINE_SCHEMA = "source_file string, line_text string, reason string, date date"


def audit_files(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Validate a file, or all files under a folder, against header and footer without ingesting.

    With ``strict``, a file that would be rejected fails the job.
    """
    return files.audit(read_feed_lines(spark, source), "line_order", strict)


def ingest_files(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> None:
    """Ingest a file, or all files under a folder, into ``output``, which must not exist yet.

    Lines from rejected files and lines with too few fields are written with a reason to
    ``quarantine``, by default a sibling of ``output``. With ``strict`` they fail the job instead.
    """
    require_locations_set(input=source, output=output)
    lines = read_feed_lines(spark, source)
    ingest_lines(lines, output, quarantine, strict, order="line_order")


def ingest_lines(
    lines: DataFrame,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
    order: str = "line_no",
) -> None:
    """Ingest files already read into a DataFrame of lines. See ``ingest_files``."""
    require_locations_absent(lines.sparkSession, output)
    routed_rows = route_lines(
        files.with_file_audit(lines, order, strict), strict, with_source=False
    )
    build_routed_output(output, quarantine).append(routed_rows)


def stream_files(
    spark: SparkSession,
    input_folder: str,
    output: str,
    options: StreamOptions = StreamOptions(),
    quarantine: str | None = None,
) -> None:
    """Validate each file that arrives in a folder and append its records with ``source_file``.

    Files must appear atomically, for example by being renamed into the folder. Spark streams emit
    no rows for empty files, so the job scans for them on every start and quarantines each once.
    """
    require_locations_set(input=input_folder, output=output)

    def route_batch(batch: DataFrame) -> DataFrame:
        audited_lines = files.with_file_audit(with_line_order(batch), "line_order")
        return route_lines(audited_lines, strict=False, with_source=True)

    lines = read_lines(options.reader(spark), input_folder)
    routed_output = build_routed_output(output, quarantine)
    with scratch_scope():
        _quarantine_empty_files(spark, input_folder, routed_output)
    append_routed(lines, route_batch, routed_output, options)


def read_records(
    spark: SparkSession, output: str, with_source: bool = False
) -> DataFrame:
    """Read all ingested records. ``date`` is null where the file's header date is invalid."""
    schema = f"source_file string, {RECORD_SCHEMA}" if with_source else RECORD_SCHEMA
    return spark.read.json(output, schema=schema)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the quarantined lines with their source file and rejection reason."""
    return spark.read.json(quarantine, schema=QUARANTINE_SCHEMA)


def read_latest_days(spark: SparkSession, output: str, n_days: int = 7) -> DataFrame:
    """Read the ``n_days`` days ending at the latest date, without listing other partitions' files."""
    partition_values = (
        entry.name.removeprefix("date=")
        for entry in Storage(spark, output).entries(output)
    )
    dates = [
        date.fromisoformat(value) for value in partition_values if value[0].isdigit()
    ]
    latest_dates = [day for day in dates if dates[-1] - day < timedelta(days=n_days)]
    partition_paths = [f"{output}/date={day}" for day in latest_dates]
    return spark.read.option("basePath", output).json(
        partition_paths, schema=RECORD_SCHEMA
    )


def summarise_daily_completeness(records: DataFrame) -> DataFrame:
    """Count records, distinct orders and records with an empty field for each date."""
    return records.groupBy("date").agg(
        count("*").alias("n_records"),
        count_distinct(nullif(RECORD_COLUMNS[0], lit(""))).alias("n_orders"),
        count_if(array_contains(array(*RECORD_COLUMNS), "")).alias("n_incomplete"),
    )


def summarise_daily_deliveries(records: DataFrame) -> DataFrame:
    """Count distinct source files and total records for each date."""
    return records.groupBy("date").agg(
        count_distinct("source_file").alias("n_files"), count("*").alias("n_records")
    )


def read_feed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read feed lines with their ``line_order``. An empty file yields one row with null text."""
    return with_empty_files(with_line_order(read_lines(spark.read, source)), source)


def build_routed_output(
    output: str, quarantine: str | None = None, **extra_routes: str
) -> RoutedOutput:
    """Build the date-partitioned JSON sink for ``route_lines`` rows and any extra routes."""
    route_paths = {
        RECORD: output,
        "quarantine": quarantine or sibling_location(output, "quarantine"),
    }
    return RoutedOutput(route_paths | extra_routes, "json", partition_by=["date"])


def route_lines(audited_lines: DataFrame, strict: bool, with_source: bool) -> DataFrame:
    """Route lines to records or quarantine. A rejected file's control lines are quarantined too."""
    line, status = col("line_text"), col("status")
    is_rejected = status != files.ACCEPTED
    reason = when(is_rejected, status).when(
        files.has_too_few_fields(col("fields")), files.SHORT
    )
    classified_lines = audited_lines.filter(
        is_rejected | ~files.is_control(line)
    ).withColumn("reason", reason)
    is_record = col("reason").isNull()
    if strict and (invalid_row := classified_lines.filter(~is_record).first()):
        raise files.FeedRejectedError(
            f"{invalid_row.file_name}: too few fields in {invalid_row.line_text!r}"
        )
    record_fields = when(is_record, col("fields"))
    return classified_lines.select(
        *(record_fields[i].alias(name) for i, name in enumerate(RECORD_COLUMNS)),
        when(~is_record | with_source, col("file_name")).alias("source_file"),
        when(~is_record, line).alias("line_text"),
        "reason",
        "date",
        when(is_record, RECORD).otherwise("quarantine").alias(ROUTE),
    )


def _quarantine_empty_files(
    spark: SparkSession, source: str, output: RoutedOutput
) -> None:
    if (empty_files := find_empty_files(spark, source)) is None:
        return
    new_files = empty_files.toDF("source_file")
    quarantine = output.folders["quarantine"]
    if Storage(spark, quarantine).exists(quarantine):
        undated_rows = read_quarantine(spark, quarantine).filter(col("date").isNull())
        new_files = new_files.join(
            undated_rows.select("source_file").distinct(), "source_file", "left_anti"
        )
    rejection_columns = {"reason": lit("no_header"), "date": lit(None).cast("date")}
    if not new_files.isEmpty():
        output.append(
            new_files.withColumns(rejection_columns).withColumn(
                ROUTE, lit("quarantine")
            )
        )
