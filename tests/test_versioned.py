"""Tests for versioned table writes, history and maintenance."""

import time
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tallymill.sources.folded import MergeOnReadTable
from tallymill.sources.loads import LoadChecksumMismatchError, build_load_with_checksum
from tallymill.sources.manifests import VersionNotAvailableError
from tallymill.sources.storage import Storage
from tallymill.sources.versioned import SchemaMismatch, VersionedTable
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "id bigint, n bigint"
ROWS = [(1, 10), (2, 20), (2, 20), (None, 30), (3, None)]


@pytest.fixture
def table(spark, frame, tmp_path):
    """Create a table with one file per row, at a path that requires URI escaping."""
    location = str(tmp_path / "my table")
    return VersionedTable(spark, location, max_rows_per_file=1).create(
        frame(SCHEMA, ROWS)
    )


def list_data_files(table):
    return {str(path) for path in Path(table.location).glob("data/*/*.parquet")}


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_every_version_stays_readable(table, frame, either_size):
    table.delete("id = 2")
    table.append(frame("n bigint, id bigint", [(40, 4)]))
    table.replace(
        frame("id bigint", [(1,), (1,), (None,), (8,)]), frame(SCHEMA, [(1, 11)])
    )
    table.delete(col("id") == 99)

    reopened = VersionedTable(table.spark, table.location)
    assert_same_rows(reopened.read(0), ROWS)
    assert_same_rows(reopened.read(1), [(1, 10), (None, 30), (3, None)])
    assert_same_rows(reopened.read(), [(1, 11), (None, 30), (3, None), (4, 40)])
    history = reopened.history().collect()
    assert [
        (c.version, c.operation, c.n_added, c.n_removed, c.n_rows) for c in history
    ] == [
        (4, "delete", 0, 0, 4),
        (3, "replace", 1, 1, 4),
        (2, "append", 1, 0, 4),
        (1, "delete", 0, 2, 3),
        (0, "create", 5, 0, 5),
    ]
    assert [c.condition for c in history if c.condition] == [
        "(id = CAST(99 AS BIGINT))",
        "id = 2",
    ]
    commit_times = [commit.committed_at for commit in history]
    assert commit_times == sorted(commit_times, reverse=True)


def test_append_succeeds_after_deleting_all_rows(table, frame):
    table.delete("true")
    assert table.files() == {} and collect_sorted_rows(table.read()) == []
    table.append(frame(SCHEMA, [(1, 1)]))
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_delete_and_replace_rewrite_only_affected_files(table, frame):
    files_before = table.files().keys()
    table.delete("id = 1")
    assert len(files_before - table.files().keys()) == 1
    table.replace(frame("id bigint", [(2,)]), frame(SCHEMA, [(2, 41), (9, 9)]))
    assert len(files_before - table.files().keys()) == 3
    assert_same_rows(table.read(), [(2, 41), (9, 9), (None, 30), (3, None)])


def test_append_does_not_list_or_record_existing_data_files(table, frame, monkeypatch):
    monkeypatch.delattr(Storage, "entries")
    table.append(frame(SCHEMA, ROWS))
    table_dir = Path(table.location)
    metadata_files = [
        *table_dir.glob("versions/*.json"),
        *table_dir.glob("contents/1*"),
    ]
    assert len(metadata_files) == 3 and not any(
        "parquet" in path.read_text() for path in metadata_files
    )
    assert table.manifest().n_files == 10


def test_merge_keeps_existing_files_and_counts_only_added_rows(
    spark, frame, tmp_path, either_size
):
    table = MergeOnReadTable(spark, str(tmp_path), add_up)
    table.merge(spark.range(1000).withColumn("n", col("id")))
    files_before = table.stored.files().keys()
    table.merge(frame(SCHEMA, [(7, 1), (7, 2)]))
    table.maintain()
    assert files_before < table.stored.files().keys()
    assert (table.stored.manifest().n_added, table.stored.manifest().n_removed) == (
        1,
        0,
    )
    assert_same_rows(table.read(), [(n, n + 3 * (n == 7)) for n in range(1000)])


def test_maintenance_compacts_merge_on_read_table_after_growth(spark, frame, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), add_up)
    for load_id in ("a", "b", "a"):
        table.merge(frame(SCHEMA, ROWS), load_id)
    table.maintain(retention=timedelta(0))
    assert_same_rows(table.stored.read(), [(1, 20), (2, 80), (None, 60), (3, None)])
    assert len(list_data_files(table.stored)) == table.stored.manifest().n_files == 1


def test_rejects_committed_load_id_with_different_checksum(table, frame):
    def append_load(load_id, *rows):
        table.append(
            frame(SCHEMA, rows), build_load_with_checksum(load_id, frame(SCHEMA, rows))
        )

    for load_id in ("first", "latest"):
        append_load(load_id, (1, None), (2, 2))
    for load_id in ("first", "latest"):
        append_load(load_id, (2, 2), (1, None))
        with pytest.raises(LoadChecksumMismatchError, match=load_id):
            append_load(load_id, (None, 1), (2, 2))
    assert table.version == 2


def test_append_is_idempotent_per_load_id(table, frame):
    df = frame(SCHEMA, [(4, 40)])
    for load_id in ("a/b", "a/b", "..", "a/b", ".."):
        VersionedTable(table.spark, table.location).append(df, load_id)
    assert table.version == 2


def test_invalid_operations_raise_without_committing(table, frame, tmp_path):
    with pytest.raises(FileExistsError):
        table.create(frame(SCHEMA, ROWS))
    for schema in ("id bigint, n int", "id bigint, m bigint"):
        with pytest.raises(SchemaMismatch):
            table.append(frame(schema, [(1, 1)]))
    for version in (-1, 1):
        with pytest.raises(VersionNotAvailableError, match="has no version"):
            table.read(version)
    with pytest.raises(FileNotFoundError):
        VersionedTable(table.spark, str(tmp_path / "nothing")).read()
    assert table.version == 0


def test_failed_append_leaves_table_unchanged(table, frame):
    failing_df = (
        frame(SCHEMA, [(4, 0)]).repartition(2).withColumn("n", expr("id DIV n"))
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.append(failing_df, "load")
    assert table.version == 0 and not table.has_load("load")
    assert_same_rows(table.read(), ROWS)


def test_rewrite_fails_on_concurrent_commit(table):
    def transform_with_concurrent_delete(df):
        VersionedTable(table.spark, table.location).delete("id = 1")
        return add_up(df)

    with pytest.raises(FileExistsError):
        table.rewrite(transform_with_concurrent_delete)
    assert_same_rows(table.read(), ROWS[1:])


def test_compaction_preserves_rows_and_reduces_file_count(table):
    reopened = VersionedTable(table.spark, table.location)
    reopened.compact()
    reopened.compact()
    assert [reopened.manifest(version).n_files for version in range(3)] == [5, 1, 1]
    assert reopened.files(1) == reopened.files(2)
    for version in range(3):
        assert_same_rows(reopened.read(version), ROWS)


def test_compaction_skips_already_compacted_files(spark, tmp_path):
    df = spark.range(40_000).select("id", xxhash64("id").alias("n"))
    VersionedTable(spark, str(tmp_path), max_rows_per_file=1250).create(df)
    table = VersionedTable(spark, str(tmp_path))
    target_file_size = sum(table.files().values()) // 4 + 1
    table.compact(target_file_size)
    compacted_files = table.files().keys()
    table.append(df.limit(1))
    table.compact(target_file_size)
    assert len(compacted_files) == 4 and compacted_files < table.files().keys()


def test_vacuum_from_another_instance_in_same_run_deletes_unreferenced_files(table):
    table.delete("id = 2")
    vacuum_result = VersionedTable(table.spark, table.location).vacuum(
        retention=timedelta(0)
    )
    assert vacuum_result.left_in_place == [] and len(list_data_files(table)) == 3


def test_vacuum_deletes_only_files_unreferenced_by_retained_versions(
    table, as_if_large
):
    for key in (1, 2, 3):
        table.delete(col("id") == key)
    assert table.vacuum().deleted == [] and table.readable_versions == range(4)

    files_before = list_data_files(table)
    vacuum_result = table.vacuum(keep_versions=2, retention=timedelta(0))
    assert files_before - list_data_files(table) == set(vacuum_result.deleted)
    assert_same_rows(table.read(2), [(None, 30), (3, None)])
    assert len(list(Path(table.location).glob("data/0-*/*.parquet"))) == 2
    with pytest.raises(VersionNotAvailableError, match="has expired"):
        table.read(1)
    assert [commit.readable for commit in table.history().collect()] == [
        True,
        True,
        False,
        False,
    ]
    assert table.vacuum(keep_versions=3, retention=timedelta(0)).deleted == []
    assert table.readable_versions == range(2, 4)


def test_vacuum_keeps_version_that_was_current_within_retention_period(
    table, monkeypatch
):
    start_time = time.time()
    for day, key in [(1, 1), (9, 2)]:
        monkeypatch.setattr(time, "time", lambda day=day: start_time + day * 86_400)
        table.delete(col("id") == key)
    table.vacuum()
    assert table.readable_versions == range(1, 3)
    assert len(list(Path(table.location).glob("data/0-*/*.parquet"))) == 4


def test_vacuum_reports_files_of_earlier_runs_without_deleting_them(table, new_run):
    table.rewrite(add_up)
    new_run()
    files_before = list_data_files(table)
    vacuum_result = VersionedTable(table.spark, table.location).vacuum(
        retention=timedelta(0)
    )
    assert vacuum_result.deleted == [] and len(vacuum_result.left_in_place) == 5
    assert list_data_files(table) == files_before


def test_random_operation_sequence_matches_in_memory_model(table, frame, as_if_large):
    rng, snapshots = Random(21), [ROWS]
    operations = ["append", "delete", "replace", "compact", "vacuum"] * 4
    for operation in rng.sample(operations, len(operations)):
        key = rng.randrange(4)
        new_rows = [
            (rng.choice([None, 0, 1, 2, 3]), n) for n in range(rng.randrange(4))
        ]
        remaining_rows = [row for row in snapshots[-1] if row[0] != key]
        match operation:
            case "append":
                table.append(frame(SCHEMA, new_rows))
                snapshots.append(snapshots[-1] + new_rows)
            case "delete":
                table.delete(col("id") == key)
                snapshots.append(remaining_rows)
            case "replace":
                table.replace(frame("id bigint", [(key,)]), frame(SCHEMA, new_rows))
                snapshots.append(remaining_rows + new_rows)
            case "compact":
                table.compact()
                snapshots.append(snapshots[-1])
            case "vacuum":
                table.vacuum(keep_versions=key + 1, retention=timedelta(0))
        assert table.manifest().n_rows == len(snapshots[-1])
        for version in table.readable_versions:
            assert_same_rows(table.read(version), snapshots[version])
