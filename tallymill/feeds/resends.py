"""Idempotently load deliveries with files resent after a failed transfer or as a precaution.

All runs append to the same output and the same ledger of processed files. A rejected file is
loaded once it is resent intact, and an accepted file is never loaded again.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl2, substring_index

from tallymill.feeds import files, ingest
from tallymill.functions.text import percent_decode
from tallymill.plans.lineage import materialize
from tallymill.plans.scratch import scratch_scope
from tallymill.sources.routed import ROUTE
from tallymill.sources.storage import Storage, require_locations_set, sibling_location

ALREADY_LOADED = "already_loaded"

_LEDGER_SCHEMA = "run_no int, source_file string, status string"


def base_name(uri: Column) -> Column:
    """Extract the percent-decoded file name from a URI."""
    return percent_decode(substring_index(uri, "/", -1))


@scratch_scope()
def load_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    name_of: Callable[[Column], Column] = base_name,
) -> int:
    """Ingest the files under ``source`` that no earlier run accepted, and return the run number.

    ``name_of`` maps a file's URI to its deduplication key, which must be unique within a delivery.
    Rejected files, including empty ones, go to ``OUTPUT_quarantine``, or fail the run with
    ``strict``. Records, quarantine and ledger are written as a single load; if it is interrupted,
    the next run completes it.
    """
    require_locations_set(input=source, output=output)
    routed_output = ingest.build_routed_output(
        output, ledger=sibling_location(output, "files")
    )
    run_no = next(n for n in count(1) if not routed_output.finish(spark, f"run {n}"))

    lines = ingest.read_feed_lines(spark, source)
    file_key = name_of(col("file_name")).alias("source_file")
    loaded_files = (
        _read_ledger(spark, output)
        .filter(col("status") == files.ACCEPTED)
        .drop("status")
    )
    audit_results = materialize(
        files.audit(lines, "line_order")
        .select("*", file_key)
        .join(loaded_files, "source_file", "left")
        .withColumn("status", nvl2("run_no", lit(ALREADY_LOADED), "status"))
    )
    if (
        duplicate := audit_results.groupBy("source_file")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise files.FeedRejectedError(
            f"{source} has {duplicate['count']} files named {duplicate.source_file}"
        )

    pending_files = audit_results.filter(col("status") != ALREADY_LOADED)
    audited_lines = files.join_audit_results(
        lines, files.require_accepted(pending_files) if strict else pending_files
    )
    routed_rows = ingest.route_lines(
        audited_lines.withColumn("file_name", file_key), strict, with_source=True
    )
    ledger_entries = audit_results.select(
        "source_file", "status", lit("ledger").alias(ROUTE)
    )
    routed_rows = routed_rows.unionByName(ledger_entries, allowMissingColumns=True)
    routed_output.append(routed_rows.withColumn("run_no", lit(run_no)), f"run {run_no}")
    return run_no


def build_delivery_report(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``status`` and number of loaded records for each run and file."""
    record_counts = (
        spark.read.json(output, schema=_LEDGER_SCHEMA)
        .groupBy("run_no", "source_file")
        .count()
    )
    report = (
        _read_ledger(spark, output)
        .join(record_counts, ["run_no", "source_file"], "left")
        .fillna(0)
    )
    return report.toDF("run_no", "file_name", "status", "n_records")


def _read_ledger(spark: SparkSession, output: str) -> DataFrame:
    existing_paths = filter(
        Storage(spark, output).exists, [sibling_location(output, "files")]
    )
    return spark.read.json(list(existing_paths), schema=_LEDGER_SCHEMA).select(
        "run_no", "source_file", "status"
    )
