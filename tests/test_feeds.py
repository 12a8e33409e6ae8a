"""Test the feed jobs against files on disk. All files, including invalid ones, are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import count, spark_partition_id, substring_index

from tallymill.feeds import export, ingest, orders, resends, sql
from tallymill.feeds.files import FeedRejectedError, with_file_audit
from tallymill.session import session_settings
from tallymill.sources.line_files import read_lines, with_line_order
from tallymill.sources.tables import SCHEMAS, read_table, read_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_lines

DAY = date(2017, 11, 23)
VALID_FEED = ["HEADER|20171123", "a||c|d|e", "a|b|c|d|", "a|b|c|d|e|more", "FOOTER|3"]
EXPECTED_RECORDS = [
    ("a", "", "c", "d", "e", DAY),
    ("a", "b", "c", "d", "", DAY),
    (*"abcde", DAY),
]
COUNT_MISMATCH_FEED = ["HEADER|20171123", "v|w|x|y|z", "FOOTER|2"]
SHORT_LINE_FEED = ["HEADER|20171124", "too|short", "FOOTER|1"]


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "in"), str(tmp_path / "out")


@pytest.fixture
def deliver(folders):
    def write_files(**files):
        for name, lines in files.items():
            write_lines(Path(folders[0], name), lines)

    return write_files


def test_ingest_partitions_by_date_and_quarantines_invalid_lines(
    spark, folders, deliver
):
    deliver(sound=VALID_FEED, miscounted=COUNT_MISMATCH_FEED, short=SHORT_LINE_FEED)
    source, output = folders
    ingest.ingest_files(spark, source, output)
    assert_same_rows(ingest.read_records(spark, output), EXPECTED_RECORDS)
    assert [folder.name for folder in Path(output).glob("date=*")] == [
        "date=2017-11-23"
    ]
    quarantine_df = ingest.read_quarantine(spark, f"{output}_quarantine").select(
        "line_text", "reason"
    )
    rejected = [(line, "count_mismatch") for line in COUNT_MISMATCH_FEED]
    assert_same_rows(quarantine_df, [*rejected, ("too|short", "short")])
    with pytest.raises(FileExistsError):
        ingest.ingest_files(spark, source, output)


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (COUNT_MISMATCH_FEED, "faulty: count_mismatch"),
        (SHORT_LINE_FEED, "faulty: too few fields"),
        ([], "faulty: no_header"),
    ],
)
def test_strict_ingest_fails_without_writing_output(
    spark, folders, deliver, lines, complaint
):
    deliver(sound=VALID_FEED, faulty=lines)
    with pytest.raises(FeedRejectedError, match=complaint):
        ingest.ingest_files(spark, *folders, strict=True)
    assert not Path(folders[1]).exists()


def test_empty_file_is_audited_and_quarantined(spark, folders, deliver):
    deliver(**{"sound é": VALID_FEED, "empty é": []})
    statuses = [
        status
        for *_, status in collect_sorted_rows(ingest.audit_files(spark, folders[0]))
    ]
    assert statuses == ["no_header", "accepted"]
    ingest.ingest_files(spark, *folders)
    ((file, *entry),) = collect_sorted_rows(
        ingest.read_quarantine(spark, f"{folders[1]}_quarantine")
    )
    assert "empty" in Path(file).name and entry == [None, "no_header", None]


def test_resent_file_is_loaded_once(spark, folders, deliver):
    deliver(sound=VALID_FEED, empty=[], bad=COUNT_MISMATCH_FEED)
    with pytest.raises(FeedRejectedError):
        resends.load_delivery(spark, *folders, strict=True)
    resends.load_delivery(spark, *folders)
    deliver(sound=[], empty=VALID_FEED, bad=VALID_FEED)
    resends.load_delivery(spark, *folders, strict=True)
    assert collect_sorted_rows(resends.build_delivery_report(spark, folders[1])) == [
        (1, "bad", "count_mismatch", 0),
        (1, "empty", "no_header", 0),
        (1, "sound", "accepted", 3),
        (2, "bad", "accepted", 3),
        (2, "empty", "accepted", 3),
        (2, "sound", "already_loaded", 0),
    ]
    assert_same_rows(ingest.read_records(spark, folders[1]), EXPECTED_RECORDS * 3)


def test_ingest_accepts_crlf_line_endings(spark, folders, deliver):
    deliver(sound=[f"{line}\r" for line in VALID_FEED])
    ingest.ingest_files(spark, *folders, strict=True)
    assert_same_rows(ingest.read_records(spark, folders[1]), EXPECTED_RECORDS)


def test_audit_uses_first_header_and_footer_across_file_splits(spark, folders, deliver):
    data = ["1|2|3|4|5"] * 500
    deliver(
        long=[*data, "HEADER|9", "FOOTER|1500", *data, "HEADER|1", "FOOTER|1", *data]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ((_, *audit_result),) = collect_sorted_rows(
            ingest.audit_files(spark, folders[0])
        )
    assert audit_result == ["9", 1500, 1500, "accepted"]


def test_audit_distributes_large_file_across_partitions(
    spark, folders, deliver, as_if_large
):
    deliver(large=[f"{number}|2|3|4|5" for number in range(4000)], small=VALID_FEED)
    lines_df = with_file_audit(
        with_line_order(read_lines(spark.read, folders[0])), "line_order"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = (
            lines_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in sizes) == 4005 and max(size for _, size in sizes) < 1200
    )


def test_late_file_is_appended_to_its_date_partition(spark, folders, deliver):
    for files in (
        {"first": VALID_FEED, "bad": COUNT_MISMATCH_FEED},
        {"late": VALID_FEED},
        {},
    ):
        deliver(**files)
        ingest.stream_files(spark, *folders)
    records_df = ingest.read_records(spark, folders[1], with_source=True)
    assert collect_sorted_rows(ingest.summarise_daily_deliveries(records_df)) == [
        (DAY, 2, 6)
    ]


def test_read_latest_days_scans_only_matching_partitions(spark, folders, deliver):
    days = ["20240101", "20240102", "20240108", "someday"]
    deliver(**{day: [f"HEADER|{day}", "1|2|3|4|5", "FOOTER|1"] for day in days})
    ingest.ingest_files(spark, *folders)
    files = ingest.read_latest_days(spark, folders[1]).inputFiles()
    assert {Path(file).parent.name for file in files} == {
        "date=2024-01-02",
        "date=2024-01-08",
    }


def test_each_accepted_line_is_either_typed_or_quarantined(spark, odd_folder, tmp_path):
    outputs = orders.load_typed_records(
        read_table(spark, odd_folder, "feed_lines"), str(tmp_path / "out")
    )
    accepted = run_sql(f"WITH {sql.AUDITED_FILES_CTE} FROM accepted", odd_folder)
    assert (
        outputs["records"].count() + outputs["quarantine"].count() == accepted.num_rows
    )
    assert [dtype for _, dtype in outputs["records"].dtypes] == ["bigint"] * 4 + [
        "string"
    ]


def test_upsert_is_idempotent(spark, odd_folder, tmp_path):
    lines_df, orders_df = read_tables(spark, odd_folder, "feed_lines", "sales_orders")
    for _ in range(2):
        table = orders.upsert_reported_pieces(lines_df, orders_df, str(tmp_path))
    assert (
        collect_sorted_rows(table.read(0))
        != collect_sorted_rows(table.read(1))
        == collect_sorted_rows(table.read(2))
    )


def test_replayed_older_file_does_not_overwrite_newer_values(frame, tmp_path):
    for name, pieces in [("a", 10), ("b", 20), ("a", 10)]:
        raw_lines = ["HEADER|20240101", f"1|2|3|{pieces}|", "FOOTER|1"]
        lines_df = frame(
            SCHEMAS["feed_lines"], [(name, *line) for line in enumerate(raw_lines, 1)]
        )
        table = orders.upsert_reported_pieces(
            lines_df, frame(SCHEMAS["sales_orders"], []), str(tmp_path)
        )
    assert collect_sorted_rows(table.read()) == [(1, 2, 20, "inserted")]


def test_export_writes_one_file_for_day_with_millions_of_orders(spark, frame, folders):
    orders_df = spark.range(2_000_001).selectExpr(
        "1L order_id", "DATE '2024-01-01' sale_date"
    )
    export.export_orders(
        orders_df.to(frame(SCHEMAS["sales_orders"], []).schema), folders[0]
    )
    (file,) = Path(folders[0]).glob("*/*.txt")
    assert file.read_text().endswith("\nFOOTER|2000001\n")


def test_exported_orders_round_trip_through_strict_ingest(spark, frame, folders):
    busy_day = date(2024, 1, 1)
    quiet_day = date(2024, 1, 2)
    rows = [(1, 2, 3, busy_day, 4, "same")] * 100
    rows += [(5, None, 6, quiet_day, -7, "a|b\r\nc"), (8, 1, 1, None, 1, "undated")]
    feed_dir, output = folders
    export.export_orders(
        frame(SCHEMAS["sales_orders"], rows), feed_dir, lines_per_file=40
    )

    file_counts_df = (
        ingest.audit_files(spark, feed_dir).groupBy("header_value").agg(count("*"))
    )
    assert collect_sorted_rows(file_counts_df) == [("20240101", 3), ("20240102", 1)]
    footers = [
        (path.read_text().split()[-1],) for path in Path(feed_dir).glob("*/*.txt")
    ]
    assert_same_rows(export.summarise_export(spark, feed_dir)[["footer_line"]], footers)
    ingest.ingest_files(spark, feed_dir, output, strict=True)
    expected = [(*"1234", "same", busy_day)] * 100 + [
        ("5", "", "6", "-7", "a b  c", quiet_day)
    ]
    assert_same_rows(ingest.read_records(spark, output), expected)
    assert collect_sorted_rows(spark.read.parquet(f"{feed_dir}_undated")) == rows[-1:]


def test_stream_quarantines_each_empty_file_once(spark, folders, deliver):
    source, output = folders
    deliver(sound=VALID_FEED)
    for name in ("first", "second one"):
        Path(source, name).touch()
        ingest.stream_files(spark, source, output)
    quarantine_df = ingest.read_quarantine(spark, f"{output}_quarantine")
    reasons_df = quarantine_df.select(substring_index("source_file", "/", -1), "reason")
    assert collect_sorted_rows(reasons_df) == [
        ("first", "no_header"),
        ("second%20one", "no_header"),
    ]
    assert_same_rows(ingest.read_records(spark, output), EXPECTED_RECORDS)
