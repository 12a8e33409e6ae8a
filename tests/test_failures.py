"""Test that jobs process every row exactly once despite task failures and mid-commit crashes."""

from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tallymill.feeds import ingest
from tallymill.logs import jobs, monitors
from tallymill.operators.joins import salted_join
from tallymill.sources.storage import Storage
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.runner import StreamOptions
from tests.odd_tables import error_url, log_line
from tests.support import collect_sorted_rows, write_lines

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


@pytest.fixture
def logs(tmp_path):
    """Write two log files, each with one unique error and one duplicated across both."""
    for name in "ab":
        lines = [log_line(error_url(device)) for device in (name, "both")]
        write_lines(tmp_path / "logs" / f"{name}.json", lines)
    return str(tmp_path / "logs")


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Crash a job after its ``nth`` rename to a path ending in ``suffix``, then restart it."""

    def run(job, suffix, nth):
        original_rename = Storage.rename
        renamed_paths = []

        def rename_and_crash(storage, source, target):
            original_rename(storage, source, target)
            if target.endswith(suffix):
                renamed_paths.append(target)
            if len(renamed_paths) == nth:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Storage, "rename", rename_and_crash)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job()
        return job()

    return run


def test_commit_row_count_is_correct_after_task_retries(spark, tmp_path, as_if_large):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    left_df = spark.range(1000).select(lit(1).alias("key"), "id")
    joined_df = salted_join(left_df, spark.range(1, 3).toDF("key"), ["key"], lit(5))
    flaky_df = joined_df.mapInArrow(fail_at_end_of_first_attempt, joined_df.schema)
    table = VersionedTable(spark, str(tmp_path)).create(flaky_df)
    assert table.manifest().n_rows == 1000
    assert collect_sorted_rows(table.read()) == [(1, number) for number in range(1000)]


def test_salted_join_recovers_from_lost_shuffle_files(spark, as_if_large):
    left_df = spark.range(2000).groupBy("id").count().withColumnRenamed("count", "key")
    joined_df = salted_join(
        left_df, spark.range(3).toDF("key"), ["key"], lit(64), n_partitions=8
    )
    # The iterator computes one partition at a time, so later ones need the lost shuffle files.
    rows = joined_df.toLocalIterator()
    first_row = next(rows)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(row.id for row in (first_row, *rows)) == list(range(2000))


@pytest.mark.parametrize(
    "suffix", [".written", ".json"], ids=["before_moves", "after_moves"]
)
def test_error_stream_completes_batch_on_restart(
    spark, logs, tmp_path, crash_and_restart, suffix
):
    output = str(tmp_path / "errors")
    crash_and_restart(
        lambda: jobs.stream_errors(spark, logs, output, ONE_FILE_PER_BATCH),
        suffix,
        nth=1,
    )
    device_counts = jobs.read_errors(spark, output).groupBy("cpe_id").count()
    assert collect_sorted_rows(device_counts) == [("a", 1), ("b", 1), ("both", 2)]


@pytest.mark.parametrize("nth", [1, 2], ids=["after_creating", "after_merging"])
def test_replayed_batch_is_not_double_counted(
    spark, logs, tmp_path, crash_and_restart, nth
):
    def job():
        return monitors.hourly_counts(
            spark, logs, str(tmp_path / "counts"), ONE_FILE_PER_BATCH
        )

    assert collect_sorted_rows(crash_and_restart(job, ".json", nth)) == [
        (datetime(2024, 9, 9, 8), "boot", 4)
    ]


@pytest.mark.parametrize("nth", [1, 2])
def test_deduplication_state_survives_restart(
    spark, logs, tmp_path, crash_and_restart, nth
):
    def job():
        return monitors.distinct_errors(
            spark, logs, str(tmp_path / "once"), ONE_FILE_PER_BATCH
        )

    deduplicated_df = crash_and_restart(job, ".written", nth)
    assert collect_sorted_rows(deduplicated_df.select("cpe_id")) == [
        ("a",),
        ("b",),
        ("both",),
    ]


def test_partially_moved_feed_batch_completes_on_restart(
    spark, tmp_path, crash_and_restart
):
    for day in ("20240101", "20240102"):
        write_lines(tmp_path / "in" / day, [f"HEADER|{day}", "1|2|3|4|5", "FOOTER|1"])
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    crash_and_restart(
        lambda: ingest.stream_files(spark, source, output), "2024-01-01", nth=1
    )
    assert [
        day.day
        for (day,) in collect_sorted_rows(ingest.read_records(spark, output)[["date"]])
    ] == [1, 2]
