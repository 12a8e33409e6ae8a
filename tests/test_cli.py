"""Test the CLI end to end, from argument parsing to output files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.cli import main
from tallymill.commands import COMMANDS
from tallymill.logs.jobs import read_errors
from tests.odd_tables import error_url, log_line
from tests.support import collect_sorted_rows, write_lines


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "command", ["logs stream", "logs stream in", "feeds ingest in", "logs"]
)
def test_missing_required_arguments_exit_with_error(command, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert "required" in capsys.readouterr().err


def test_empty_or_missing_input_path_exits_with_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("feeds", "ingest", "", tmp_path / "out")
    assert "must not be empty" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("feeds", "ingest", tmp_path / "nothing", tmp_path / "out")


@pytest.mark.parametrize("group", COMMANDS)
def test_help_lists_group_commands(group, capsys):
    with pytest.raises(SystemExit):
        main([group, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in COMMANDS[group])


def test_every_query_is_documented():
    docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert [name for name in COMMANDS["query"] if f"`{name}`" not in docs] == []


def test_query_result_is_printed_or_saved(run, odd_folder, tmp_path):
    assert "n_orders" in run("query", "sales_table_counts", odd_folder)
    assert (
        run("--save-to", tmp_path / "counts", "query", "sales_table_counts", odd_folder)
        == ""
    )
    assert collect_sorted_rows(pq.read_table(tmp_path / "counts")) == [(470, 15, 15)]


def test_imported_files_can_be_queried(run, tmp_path):
    marks = write_lines(
        tmp_path / "marks.csv", ["stud_id,sub_id,marks", "71,art,40", "72,art,60"]
    )
    feed = write_lines(tmp_path / "feed.txt", ["HEADER|20240101", "a", "FOOTER|1"])
    run("data", "import", "student_marks", marks, tmp_path)
    run("data", "import", "feed_lines", feed, tmp_path)
    assert "71" in run("query", "students_with_failing_mark", tmp_path)
    assert "accepted" in run("query", "control_file_validation", tmp_path, "--strict")


def test_devices_are_deduplicated_across_stored_sketches(run, tmp_path):
    for load_id, devices in [("first", "ab"), ("late", "bc"), ("late", "bc")]:
        logs = write_lines(
            tmp_path / load_id, [log_line(error_url(device)) for device in devices]
        )
        stdout = run(
            "logs", "sketch-devices", logs, tmp_path / "sketches", "--load-id", load_id
        )
    assert "|boot|NULL|4|3|" in stdout.replace(" ", "")


@pytest.mark.parametrize(
    "command",
    [
        "sales clean",
        "sales export-sorted",
        "feeds load-typed",
        "feeds merge",
        "feeds export",
        "bronze load-orders",
        "bronze apply-changes --upsert",
    ],
)
def test_job_writes_output_files(run, odd_folder, tmp_path, command):
    run(*command.split(), odd_folder, tmp_path / "out")
    assert any((tmp_path / "out").rglob("part-*"))


def test_stream_options_are_applied(spark, run, tmp_path):
    for name in "ab":
        write_lines(tmp_path / "in" / name, [log_line(error_url())])
    options = "--files-per-batch", 1, "--checkpoint", tmp_path / "progress"
    run("logs", "stream", tmp_path / "in", tmp_path / "out", *options)
    assert read_errors(spark, str(tmp_path / "out")).count() == 2
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 2


def test_rejected_feed_exits_with_error(run, tmp_path):
    feed = write_lines(tmp_path / "feed.txt", ["HEADER|20240101", "FOOTER|1"])
    with pytest.raises(SystemExit, match="feed.txt: count_mismatch"):
        run("feeds", "ingest", feed, tmp_path / "out", "--strict")


def test_skew_count_accepts_explicit_hot_keys(run, odd_folder, caplog):
    input_paths = f"{odd_folder}/sales_orders.parquet", f"{odd_folder}/products.parquet"
    assert "salted_pairs" in run(
        "skew", "count", *input_paths, "product_id", "--hot", 0, 1
    )
    assert "joined pairs" in caplog.text


def test_table_load_delete_and_vacuum(run, tmp_path, new_run):
    lines = ["product_id,product_name,price", "1,kept,5", "2,gone,6"]
    products = write_lines(tmp_path / "products.csv", lines)
    table = tmp_path / "table"
    run("bronze", "load-products", products, table)
    run("table", "delete", table, "product_id = 2")
    assert "gone" not in run("table", "show", table)
    assert "gone" in run("table", "show", table, "--version", 0)
    assert "kept" not in run("table", "diff", table, 0, 2)
    new_run()
    (unreferenced_path,) = run("table", "vacuum", table, "--retention-days", 0).split()
    assert Path(unreferenced_path).exists()
    with pytest.raises(SystemExit, match="has expired"):
        run("table", "show", table, "--version", 0)


def test_lakehouse_refresh_and_undo_delete(run, odd_folder, tmp_path):
    assert "revenue" in run("bronze", "refresh", odd_folder, tmp_path, "first load")
    run("table", "delete", tmp_path / "bronze", "true")
    run("table", "undo", tmp_path / "bronze", 1)
    assert "undo of version 1" in run("table", "history", tmp_path / "bronze")
    with pytest.raises(SystemExit, match="is not a delete"):
        run("table", "undo", tmp_path / "bronze", 2)


def test_ingestion_commands_report_validation_results(run, tmp_path):
    feed = write_lines(tmp_path / "feed.txt", ["HEADER|20240101", "FOOTER|0"])
    assert "accepted" in run("feeds", "receive", feed, tmp_path / "records")
    orders = write_lines(tmp_path / "orders.csv", ["order_id,date", "1,2024-01-01"])
    with pytest.raises(SystemExit, match="has no column product_id"):
        run("sales", "intake", orders, tmp_path / "orders", "--strict")
