"""Test the log jobs, streams and models. All log lines, including malformed ones, are synthetic."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from random import Random
from urllib.parse import quote

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.logs import (
    jobs,
    monitors,
    parsing,
    queries,
    reports,
    risk,
    sql,
    templates,
)
from tallymill.sources.tables import read_table
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming import sinks
from tallymill.streaming.runner import StreamOptions
from tests.brute_force import area_under_curve
from tests.odd_tables import error_url, log_line
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_sorted_rows,
    run_sql,
    write_lines,
)

ERROR_REPORT_URL = error_url("BOX-1", "update", "0/5", "no%20space")
MALFORMED = log_line("http://omwssu.tv.example/health")
MIXED_LINES = [
    log_line(ERROR_REPORT_URL),
    log_line("http://tv.example/a"),
    '{"message": "cut',
    log_line(ERROR_REPORT_URL),
]


@pytest.fixture
def lines(frame):
    return lambda raw_lines: frame("line_text string", zip(raw_lines))


@pytest.fixture
def folders(tmp_path):
    """Return the stream's source directory and output path."""
    (tmp_path / "in").mkdir()
    return str(tmp_path / "in"), str(tmp_path / "out")


@pytest.fixture
def deliver(folders):
    """Atomically write the given lines to a new file in the source directory."""

    def write_file(raw_lines):
        path = Path(folders[0], f"{len(os.listdir(folders[0]))}.json")
        os.rename(write_lines(path.with_name("_arriving"), raw_lines), path)
        return path

    return write_file


def test_url_parsing_matches_reference_regex(lines):
    rng = Random(11)
    fragments = ["/errors", "/errors", "/", "/", "/1", "/23", "/a", "4", "b"]
    urls = ["omwssu" + "".join(rng.choices(fragments, k=9)) for _ in range(2000)]
    matches = (
        re.search(r"(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)(.*)", url) for url in urls
    )
    expected = [match.groups() for match in matches if match]
    parsed_df = parsing.extract_errors(lines(map(log_line, urls))).select(
        *parsing.URL_PARTS
    )
    assert len(expected) > 100
    assert_same_rows(parsed_df, expected)


def test_pathological_url_is_rejected_without_catastrophic_backtracking(lines):
    start = time.monotonic()
    pathological_df = lines([log_line("omwssu" + "/errors/" * 20_000)])
    assert parsing.classify_requests(pathological_df).first().kind == parsing.BAD_URL
    assert time.monotonic() - start < 60


def test_stream_writes_errors_and_quarantines_malformed_reports(
    spark, folders, deliver
):
    deliver([*MIXED_LINES, MALFORMED])
    jobs.stream_errors(spark, *folders)
    host = "http://omwssu.tv.example/errors"
    record = ("2024-09-09T08:00:00.00Z", "BOX-1", host, "update", 0.5, ERROR_REPORT_URL)
    assert collect_sorted_rows(jobs.read_errors(spark, folders[1])) == [record] * 2
    ((source, *rest),) = collect_sorted_rows(
        jobs.read_quarantine(spark, f"{folders[1]}_quarantine")
    )
    assert source.endswith("/in/0.json") and rest == [MALFORMED, "no_error_path"]


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(
    spark, folders, deliver, far_from_utc
):
    deliver([log_line(ERROR_REPORT_URL, day="2024-03-10", time="02:30:00")])
    jobs.backfill_errors(spark, *folders)
    assert (
        jobs.read_errors(spark, folders[1]).first().timestamp
        == "2024-03-10T02:30:00.00Z"
    )


def test_strict_stream_fails_before_writing_batch(spark, folders, deliver):
    deliver([*MIXED_LINES, MALFORMED])
    with pytest.raises(StreamingQueryException, match="malformed error report"):
        jobs.stream_errors(spark, *folders, strict=True)
    assert jobs.read_errors(spark, folders[1]).isEmpty()


def test_stream_requires_output_path(spark):
    with pytest.raises(ValueError, match="output"):
        jobs.stream_errors(spark, "logs", "")


def test_restart_processes_only_new_files_regardless_of_mtime(spark, folders, deliver):
    deliver(MIXED_LINES)
    jobs.stream_errors(spark, *folders, run_no=1)
    os.utime(deliver(MIXED_LINES[:1]), (0, time.time() - 400 * 86_400))
    for run_no in (2, 3):
        jobs.stream_errors(spark, *folders, run_no=run_no)
    counts_df = jobs.count_rows_per_file_and_run(
        jobs.read_errors(spark, folders[1], with_origin=True)
    )
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [(1, 2), (2, 1)]


def test_stream_in_follow_mode_runs_until_stopped(spark, folders, deliver):
    options = StreamOptions(follow=True, poll_interval="100 milliseconds")
    commits = Path(folders[1], "_checkpoint", "commits")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(jobs.stream_errors, spark, *folders, options)
        for batch in "01":
            deliver(MIXED_LINES)
            while (
                not ((commits / batch).exists() or job.done())
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    job.result()
    assert jobs.read_errors(spark, folders[1]).count() == 4


def test_backfill_appends_to_stream_output_idempotently(
    spark, folders, deliver, tmp_path
):
    deliver(MIXED_LINES)
    jobs.stream_errors(spark, *folders)
    backfill_path = write_lines(
        tmp_path / "old.json", [log_line(ERROR_REPORT_URL, day="2020-02-30")]
    )
    for _ in range(2):
        jobs.backfill_errors(spark, backfill_path, folders[1], load_id="old")
    counts_df = jobs.count_rows_per_day_and_host(jobs.read_errors(spark, folders[1]))
    assert [(str(day), n) for day, _, n in collect_sorted_rows(counts_df)] == [
        ("None", 1),
        ("2024-09-09", 2),
    ]


def test_late_event_merges_two_bursts(spark, folders, deliver, either_size):
    def make_error_lines(*event_times):
        return [
            log_line(ERROR_REPORT_URL, time=event_time) for event_time in event_times
        ]

    def collect_bursts():
        rows = collect_sorted_rows(monitors.device_bursts(spark, *folders))
        return [(f"{first:%X}", f"{last:%X}", n) for _, first, last, n in rows]

    deliver(make_error_lines("01:00:00", "08:00:00", "09:00:00", "09:30:01"))
    assert len(collect_bursts()) == 4
    deliver(make_error_lines("08:30:00"))
    merged = ("08:00:00", "09:00:00", 3)
    assert collect_bursts() == [
        ("01:00:00", "01:00:00", 1),
        merged,
        ("09:30:01", "09:30:01", 1),
    ]


def test_late_error_is_counted_without_replacing_latest_error(spark, folders, deliver):
    for action, event_time in [("new", "09:00:00"), ("old", "08:00:00")]:
        deliver([log_line(error_url(action=action), time=event_time)])
        devices_df = monitors.last_errors(spark, *folders)
    assert collect_sorted_rows(devices_df) == [
        ("BOX-1", datetime(2024, 9, 9, 9), "new", "1/2", 2)
    ]


def test_long_running_stream_runs_table_maintenance_and_cleans_up_checkpoints(
    spark, folders, deliver, monkeypatch, as_if_large
):
    monkeypatch.setattr(sinks, "VERSIONS_BETWEEN_MAINTENANCE", 2)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(checkpoint_dir))
    for raw_lines in (MIXED_LINES, [MALFORMED], MIXED_LINES + MIXED_LINES):
        deliver(raw_lines)
    counts_df = monitors.hourly_counts(
        spark, *folders, StreamOptions(files_per_batch=1)
    )
    assert counts_df.first().n_errors == 6
    assert VersionedTable(spark, folders[1]).manifest().operation == "rewrite"
    assert set(os.listdir(checkpoint_dir)) == initial_entries


def test_approx_device_counts_are_within_tolerance_daily_and_overall(spark, tables):
    estimates = collect_sorted_rows(queries.approx_error_devices(spark, tables))
    exact = collect_sorted_rows(run_sql(sql.EXACT_ERROR_DEVICES, tables))
    for (*group, estimate), (*expected_group, n_devices) in zip(
        estimates, exact, strict=True
    ):
        assert group == expected_group and abs(estimate - n_devices) <= max(
            2, n_devices * 0.05
        )


def test_every_device_with_prior_errors_gets_risk_score(spark, tables):
    predictions = collect_sorted_rows(queries.device_error_risk(spark, tables))
    assert_same_rows(
        [row[:3] for row in predictions], run_sql(sql.LAST_DAY_OUTCOMES, tables)
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_risk_model_meets_minimum_auc_on_holdout_day(spark):
    scores = {True: [], False: []}
    for _, _, failed, score in collect_sorted_rows(
        queries.device_error_risk(spark, data_dir("sf0.1"))
    ):
        scores[failed].append(score)
    assert area_under_curve(scores[True], scores[False]) >= 0.6


def test_risk_model_meets_minimum_auc_with_two_days_of_logs(spark):
    requests_df = parsing.parse_requests(
        read_table(spark, data_dir("sf0.1"), "cdn_log_lines")
    )
    scores = {True: [], False: []}
    for row in risk.predict_next_day_risk(
        requests_df.filter("day >= '2024-09-14'")[["line_text"]]
    ).collect():
        scores[row.failed].append(row.risk)
    assert area_under_curve(scores[True], scores[False]) >= 0.6


def test_latency_report_preserves_tail_latency_and_counts_invalid_values(lines):
    latencies = ["0.010", "8.5000", "9.1234", "12000.000", "-", "-1"]
    logs_df = lines(
        f'{{"message": "edge 2024-09-09 08:00:00 {seconds}"}}' for seconds in latencies
    )
    ((_, _, *metrics),) = collect_sorted_rows(
        reports.compute_edge_latency_percentiles(logs_df)
    )
    assert metrics == [4, 8500, 12_000_000, 12_000_000, 2]


def test_errors_are_deduplicated_by_day_partition_without_state_store(
    spark, folders, deliver
):
    for days in (["09"], ["09", "10", "10"]):
        deliver(log_line(ERROR_REPORT_URL, day=f"2024-09-{day}") for day in days)
        distinct_df = monitors.distinct_errors(spark, *folders)
    assert (
        distinct_df.count() == len(list(Path(folders[1]).glob("day=*/*.parquet"))) == 2
    )
    assert not Path(folders[1], "_checkpoint", "state").exists()


def test_holdout_day_errors_do_not_leak_into_risk_scores(lines):
    rng = Random(13)

    def make_error_lines(days):
        return [
            log_line(
                error_url(f"D{rng.randrange(30)}"), day=f"2024-09-0{rng.choice(days)}"
            )
            for _ in range(20 * len(days))
        ]

    history = make_error_lines([1, 2, 3])
    first_df, second_df = (
        risk.predict_next_day_risk(lines(history + make_error_lines([4])))
        for _ in range(2)
    )
    assert_same_rows(first_df.drop("failed"), second_df.drop("failed"))


def test_extracts_templates_from_error_details(lines):
    rng = Random(17)

    def generate_name():
        return "".join(rng.choices("abcdefghij", k=8))

    details = [f"no signal on channel {rng.randrange(99)}" for _ in range(50)]
    details += [
        f"cannot open {generate_name()} {generate_name()} for writing"
        for _ in range(30)
    ] + [""] * 5
    details += [
        "no signal on channel 7 since noon",
        "no signal on channel 8 writing",
        "cannot",
    ]
    logs_df = lines(log_line(error_url(detail=quote(detail))) for detail in details)
    expected = {
        "no signal on channel <*>": 52,
        "cannot open <*> for writing": 30,
        "": 5,
        None: 1,
    }
    assert (
        dict(
            collect_sorted_rows(
                templates.extract_error_templates(logs_df)[["template", "n_errors"]]
            )
        )
        == expected
    )


def test_template_counts_sum_to_total_errors(spark, tables):
    groups = collect_sorted_rows(queries.error_detail_grouping(spark, tables))
    errors = run_sql(f"WITH {sql.PARSED_LINES} SELECT url FROM errors", tables)
    assert sum(n_errors for _, n_errors, *_ in groups) == errors.num_rows
