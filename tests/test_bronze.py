"""Test the bronze jobs: loading versioned tables, applying corrections and resuming loads."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list

from tallymill.bronze import changes, jobs, queries, sql, versions
from tallymill.bronze.lakehouse import Lakehouse
from tallymill.bronze.undo import UndoError, undo_delete
from tallymill.sources.loads import LoadChecksumMismatchError
from tallymill.sources.tables import SCHEMAS, read_tables
from tallymill.sources.versioned import VersionedTable
from tests.support import (
    arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    write_lines,
)


@pytest.mark.parametrize("infer_types", [False, True])
def test_load_products_applies_delete_and_append(spark, frame, tmp_path, infer_types):
    lines = [f"{number},product_{number},{number + 20}" for number in range(14)]
    csv_path = write_lines(
        tmp_path / "products.csv", ["product_id,product_name,price", *lines]
    )
    additions = frame(SCHEMAS["products"], [(14, "product_14", 105)])
    location = str(tmp_path / "t")
    load = jobs.load_products(
        spark, csv_path, location, "product_id = 5", additions, infer_types
    )

    ids = dict(
        load.versions.groupBy("version").agg(collect_list("product_id")).collect()
    )
    assert sorted(ids[0]) == list(range(14))
    assert sorted(ids[1]) == [number for number in range(14) if number != 5]
    assert sorted(ids[2]) == [*sorted(ids[1]), 14]
    operations = [commit.operation for commit in load.history.collect()]
    assert operations == ["compact", "append", "delete", "create"]
    with pytest.raises(FileExistsError):
        jobs.load_products(spark, csv_path, location)


def test_history_reports_row_counts_per_batch(spark, tables):
    history = queries.bronze_history(spark, tables)
    counts = history.drop("operation", "committed_at")
    assert_matches_sql(counts, sql.BRONZE_HISTORY_COUNTS, tables)
    commits = history.select("version", "committed_at", "operation").collect()
    assert commits == sorted(commits, reverse=True) and all(
        c.operation for c in commits
    )
    assert commits == sorted(
        commits, key=lambda commit: commit.committed_at, reverse=True
    )


@pytest.mark.parametrize(
    ("apply", "statement"),
    [
        (changes.replay, sql.BRONZE_CHANGE_REPLAY),
        (changes.upsert, sql.BRONZE_PRODUCTS_UPSERT),
    ],
    ids=["replay", "upsert"],
)
def test_rerun_resumes_from_next_batch(spark, odd_folder, tmp_path, apply, statement):
    products, product_changes = read_tables(
        spark, odd_folder, "products", "product_changes"
    )
    target_table = VersionedTable(spark, str(tmp_path))
    apply(products, product_changes.filter("batch_no <= 2"), str(tmp_path))
    with pytest.raises(LoadChecksumMismatchError, match="batch"):
        apply(
            products,
            product_changes.withColumn("price", col("price") - 1),
            str(tmp_path),
        )
    assert target_table.version == 2
    for _ in range(2):
        table = apply(products, product_changes, str(tmp_path))
    assert target_table.version == 4
    assert_matches_sql(table.read(), statement, odd_folder)


def test_diff_counts_duplicates_in_shared_files(spark, frame, tmp_path, as_if_large):
    table = VersionedTable(spark, str(tmp_path), max_rows_per_file=1)
    table.create(
        frame("id int, name string", [(1, None), (1, None), (2, "gone"), (3, "same")])
    )
    added_df = frame("id int, name string", [(1, None), (3, "same")])
    table.replace(frame("id int", [(2,), (3,)]), added_df)
    assert collect_sorted_rows(versions.diff_versions(table, 0, 1)) == [
        (1, None, 2, 3),
        (2, "gone", 1, 0),
    ]
    assert collect_sorted_rows(versions.diff_versions(table, 1, 1)) == []


def test_backfill_loads_each_year_once(frame, tmp_path):
    initial_days = [(None,), (date(2024, 1, 1),), (date(2024, 12, 31),)]
    for days in (initial_days, [*initial_days, (date(2020, 6, 1),)]):
        table = jobs.load_orders_by_year(frame("sale_date date", days), str(tmp_path))
    assert collect_sorted_rows(jobs.summarise_yearly_loads(table)) == [
        (0, None, 1, 1),
        (1, 2024, 2, 3),
        (2, 2020, 1, 4),
    ]


@pytest.mark.parametrize("extra", [None, date(2024, 5, 5)])
def test_new_row_in_loaded_year_raises_checksum_mismatch(frame, tmp_path, extra):
    days = [(date(2024, 1, 1),)]
    table = jobs.load_orders_by_year(frame("sale_date date", days), str(tmp_path))
    with pytest.raises(LoadChecksumMismatchError):
        updated_days = [*days, (extra,), (date(2020, 1, 1),)]
        jobs.load_orders_by_year(frame("sale_date date", updated_days), str(tmp_path))
    assert table.version == 1


@pytest.mark.parametrize("order", [(1, 3), (3, 1)])
def test_deletes_can_be_undone_in_any_order(spark, frame, tmp_path, order):
    table = VersionedTable(spark, str(tmp_path)).create(
        frame("n int", zip([None, 6, *range(9)]))
    )
    table.delete("n % 2 = 0")
    table.append(frame("n int", [(10,), (12,)]))
    table.delete(col("n") % 3 == 0)
    after_first_undo = {1: [None, 1, 2, 4, 5, 7, 8, 10], 3: [None, 1, 3, 5, 7, 10, 12]}[
        order[0]
    ]
    for version, expected in zip(
        order, [after_first_undo, [None, 6, *range(9), 10, 12]], strict=True
    ):
        undo_delete(table, version)
        undo_delete(table, version)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(zip(expected))


def test_undo_rejects_non_delete_and_expired_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).create(spark.range(3))
    table.delete("id = 1")
    table.vacuum(retention=timedelta(0))
    for version, message in [
        (0, "not a delete"),
        (7, "not a delete"),
        (1, "have expired"),
    ]:
        with pytest.raises(UndoError, match=message):
            undo_delete(table, version)


@pytest.mark.parametrize("order", [(1, 2, 3), (1, 3, 2), (2, 1, 3), (3, 1, 2)])
def test_undo_preserves_other_deletes(spark, tmp_path, order):
    divisors = {1: 2, 2: 3, 3: 5}
    table = VersionedTable(spark, str(tmp_path)).create(
        spark.range(30, numPartitions=1)
    )
    for divisor in divisors.values():
        table.delete(f"id % {divisor} = 0")
    for version in order:
        undo_delete(table, version)
        del divisors[version]
        expected = [
            (n,) for n in range(30) if all(n % divisor for divisor in divisors.values())
        ]
        assert collect_sorted_rows(table.read()) == expected


def test_undo_fails_if_rows_excluded_from_earlier_undo_have_expired(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path)).create(spark.range(8))
    table.delete("id % 2 = 0")
    table.delete("id % 3 = 0")
    undo_delete(table, 1)
    table.delete("id > 3")
    monkeypatch.setattr(VersionedTable, "readable_versions", range(1, 6))

    # Rows 0 and 6 exist only in version 0. The second delete blocked their restore, not the last.
    undo_delete(table, 4)
    with pytest.raises(UndoError, match="deleted by version 1 .* have expired"):
        undo_delete(table, 2)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        zip([1, 2, 4, 5, 7])
    )


def test_gold_retains_sales_of_products_removed_from_catalogue(spark, frame, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path))
    for product in (7, 8):
        orders = frame(
            SCHEMAS["sales_orders"], [(product, product, 1, date(2024, 1, 9), 2, "x")]
        )
        lakehouse.refresh(
            orders, frame(SCHEMAS["products"], [(product, "a", 5)]), f"load {product}"
        )
    january = date(2024, 1, 1)
    assert collect_sorted_rows(lakehouse.gold.read()) == [
        (january, 7, 1, 2, None),
        (january, 8, 1, 2, 10),
    ]


def test_lakehouse_refresh_resumes_and_preserves_other_months(
    spark, frame, tmp_path, monkeypatch
):
    january = (1, 7, 1, date(2024, 1, 9), 2, "x")
    march = (2, 7, None, date(2024, 3, 31), 3, None)
    invalid = [
        (3, 7, 1, None, 1, ""),
        (4, 7, 1, march[3], None, ""),
        (5, 8, 1, march[3], 1, ""),
    ]
    products = frame(SCHEMAS["products"], [(7, "a", 5), (7, "a", 10), (8, "b", None)])
    lakehouse = Lakehouse(spark, str(tmp_path))
    lakehouse.refresh(
        frame(SCHEMAS["sales_orders"], [january, march]), products, "first"
    )

    second_batch = frame(SCHEMAS["sales_orders"], [march, (6, *march[1:]), *invalid])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "replace")
        lakehouse.refresh(second_batch, products, "second")
    lakehouse.refresh(second_batch, products, "second")

    expected = [(date(2024, 1, 1), 7, 1, 2, 20), (date(2024, 3, 1), 7, 2, 6, 60)]
    assert (
        collect_sorted_rows(lakehouse.gold.read()) == expected
        and lakehouse.gold.manifest().n_removed == 1
    )
    assert (lakehouse.bronze.manifest().n_rows, lakehouse.silver.manifest().n_rows) == (
        7,
        3,
    )
    reasons = [row[-1] for row in collect_sorted_rows(lakehouse.quarantine.read())]
    assert reasons == ["no_date", "bad_pieces", "no_price"]


def test_late_arriving_changes_do_not_overwrite_newer_changes(spark, tmp_path):
    older = datetime(2024, 1, 1)
    newer = datetime(2024, 1, 2)
    (tmp_path / "in").mkdir()
    for name, rows in {
        "first": [
            (1, 1, "delete", 1, None, None, newer),
            (2, 1, "append", 2, "new", 5, newer),
        ],
        "second": [
            (3, 2, "append", 1, "old", 9, older),
            (4, 2, "delete", 2, None, None, older),
        ],
    }.items():
        pq.write_table(
            arrow_table(SCHEMAS["product_changes"], rows), tmp_path / "in" / name
        )
        current_df = changes.stream_current_products(
            spark, str(tmp_path / "in"), str(tmp_path / "table")
        )
    assert collect_sorted_rows(current_df) == [(2, "new", 5, newer)]
