"""Tests for CSV and text sources, routed appends and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallymill.plans.lineage import materialize
from tallymill.plans.scratch import (
    create_scratch_location,
    scratch_scope,
    get_checkpoint_dir,
)
from tallymill.session import session_settings
from tallymill.sources.csv_files import MissingColumnsError, read_csv, write_csv
from tallymill.sources.generated import generate_repeated_keys
from tallymill.sources.line_files import read_numbered_lines
from tallymill.sources.routed import RoutedOutput, append_once
from tests.odd_tables import TEXTS
from tests.support import assert_same_rows, collect_sorted_rows, write_lines


def test_csv_round_trip_preserves_strings_but_reads_empty_as_null(
    spark, frame, tmp_path
):
    schema = "id int, text string"
    rows = list(enumerate(TEXTS))
    write_csv(frame(schema, rows), str(tmp_path / "csv"), rows_per_file=2)
    loaded_df = read_csv(spark, str(tmp_path / "csv"), schema)
    assert_same_rows(loaded_df, [(row_id, text or None) for row_id, text in rows])


def test_read_csv_infers_types_for_declared_columns(spark, tmp_path):
    lines = ["w,x,y,z", "1,3000000000,2020-07-07,x", "2,1,,1.5"]
    path = write_lines(tmp_path / "in.csv", lines)
    loaded_df = read_csv(
        spark, path, "w string, x string, y string, z string", infer_types=True
    )
    assert loaded_df.dtypes == [
        ("w", "int"),
        ("x", "bigint"),
        ("y", "date"),
        ("z", "string"),
    ]


@pytest.mark.parametrize("infer_types", [False, True])
def test_read_csv_resolves_columns_by_name_per_file(spark, tmp_path, infer_types):
    write_lines(
        tmp_path / "plain.csv", ["product_id,seller_id,sale_date", "1,77,2024-01-02"]
    )
    reordered_lines = ['\ufeffDate,extra," seller_id",product_id', "2024-01-02,x,77,1"]
    write_lines(tmp_path / "other sender.csv", reordered_lines)
    schema = "product_id int, seller_id int, sale_date date"
    loaded_df = read_csv(spark, str(tmp_path), schema, infer_types)
    assert collect_sorted_rows(loaded_df) == [(1, 77, date(2024, 1, 2))] * 2
    with pytest.raises(MissingColumnsError, match="plain.csv has no column extra"):
        read_csv(spark, str(tmp_path), "product_id int, extra string")


def test_read_csv_preserves_quoted_line_endings_in_crlf_file(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'id,text\r\n1,"a\r\nb\nc\r"\r\n2,plain\r\n3,\r\n'
    )
    loaded_df = read_csv(spark, str(tmp_path), "id int, text string")
    assert collect_sorted_rows(loaded_df) == [
        (1, "a\r\nb\nc\r"),
        (2, "plain"),
        (3, None),
    ]


def test_read_csv_splits_file_across_partitions_without_multi_line(spark, tmp_path):
    path = write_lines(tmp_path / "in.csv", ["id", *map(str, range(2000))])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = read_csv(spark, path, "id int", multi_line=False)
        ids, partition_ids = zip(
            *collect_sorted_rows(loaded_df.select("id", spark_partition_id())),
            strict=True,
        )
    assert ids == tuple(range(2000)) and len(set(partition_ids)) > 5


def test_partitioned_append_writes_one_file_per_partition(spark, tmp_path):
    df = spark.range(0, 800, 1, 8).selectExpr("id", "id % 2 AS day", "'all' AS route")
    RoutedOutput({"all": str(tmp_path)}, partition_by=["day"]).append(df)
    assert len(list(tmp_path.glob("day=*/*.json"))) == 2


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    path = write_lines(tmp_path / "in.csv", ["id", "one"])
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, path, "id int").collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, either_size):
    files = {
        "long": [f"no {n % 7}" * (n % 3) for n in range(900)],
        "short": ["", "x" * 3000, "y"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_lines = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert [(Path(path).name, *line) for path, *line in numbered_lines] == expected


def test_generate_repeated_keys_matches_requested_counts(spark):
    keys_df = generate_repeated_keys(spark, {1: 1000, 2: 3, 3: 0}, n_partitions=5)
    assert collect_sorted_rows(keys_df.groupBy("id").count()) == [(1, 1000), (2, 3)]


def test_routed_append_is_idempotent_per_load_id(spark, frame, tmp_path):
    route_paths = {route: str(tmp_path / route) for route in ("good", "bad", "unused")}
    output = RoutedOutput(route_paths, "json", partition_by=["day"])
    rows = [(1, 1, "good"), (2, None, "good"), (3, 1, "bad")]
    df = frame("id int, day int, route string", rows)
    assert [output.append(df, load_id) for load_id in ("a", "b", "a")] == [
        True,
        True,
        False,
    ]

    def read_route(route):
        return spark.read.json(route_paths[route], "id int, day int")

    assert_same_rows(read_route("good"), [(1, 1), (2, None)] * 2)
    assert_same_rows(read_route("bad"), [(3, 1)] * 2)
    assert_same_rows(read_route("unused"), [])


def test_append_once_commits_all_files_of_multi_file_load(spark, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        append_once(spark.range(250), str(tmp_path))
    assert len(list(tmp_path.glob("*.parquet"))) == 250


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3).select(col("id") + 1).toDF("n")).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_dir = Path(create_scratch_location(spark)).parent
    with scratch_scope():
        scoped_dir = Path(create_scratch_location(spark)).parent
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
