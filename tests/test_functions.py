"""Test column expressions with valid and subtly malformed inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.functions import dates, numbers, text
from tallymill.functions.salting import register_salted_keys
from tests.support import collect_sorted_rows


@pytest.fixture
def check(frame):
    """Assert a string column function maps ``valid`` inputs as given and ``invalid`` ones to null."""

    def assert_results(function, valid, invalid=()):
        expected = {**valid, **dict.fromkeys([*invalid, None])}
        input_df = frame("text string", [(value,) for value in expected])
        assert (
            dict(collect_sorted_rows(input_df.select("text", function(F.col("text")))))
            == expected
        )

    return assert_results


def test_iso_date_requires_exact_format_and_valid_date(check):
    valid = {"2024-02-29": date(2024, 2, 29), "1999-12-31": date(1999, 12, 31)}
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        " 2024-02-09",
        "2024-02-09T",
        "-2024-02-09",
        "",
    ]
    check(dates.iso_date, valid, invalid)


def test_compact_date_requires_eight_digits_and_valid_date(check):
    invalid = [
        "20230229",
        "2024029",
        "202402290",
        "2024-02-29",
        "00000101",
        "20240229\n",
    ]
    check(dates.compact_date, {"20240229": date(2024, 2, 29)}, invalid)


def test_timestamps_are_utc_regardless_of_session_time_zone(check, far_from_utc):
    def parse_time(time_col):
        return dates.parse_utc_timestamp(lit("2024-03-10"), time_col)

    invalid = ["24:00:00", "2:30:00", "02:30", "02:30:60", "02:30:00.5"]
    check(parse_time, {"02:30:00": datetime(2024, 3, 10, 2, 30)}, invalid)
    check(lambda col: dates.utc_day(parse_time(col)), {"02:30:00": date(2024, 3, 10)})
    check(
        lambda col: dates.utc_hour(parse_time(col)),
        {"02:30:00": datetime(2024, 3, 10, 2)},
    )


def test_strict_integer_accepts_only_plain_integers(check):
    valid = {"0": 0, "-7": -7, "007": 7, "9" * 18: 10**18 - 1}
    check(
        numbers.strict_integer,
        valid,
        ["", " 1", "1\n", "+1", "1.0", "1e3", "9" * 19, "١", "-"],
    )


def test_strict_json_requires_exactly_one_object(check):
    valid = {'{"a": "x"}': "x", ' {"b": [1], "a": "\\u0041"} ': "A"}
    invalid = [
        '{"a": "x"} x',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        '[{"a": "x"}]',
    ]
    invalid += ["{'a': 'x'}", '{"a": "x"', '{"a": "x"}}', '{"a": "x", "b": }', ""]
    invalid += ['{"a": "x"},null] junk', '{"a": "x"},{}]', '{"a": "x"},{"_seal": "0"}]']
    check(lambda line: text.parse_strict_json(line, "a string")["a"], valid, invalid)


def test_percent_decode_preserves_plus_signs_and_malformed_escapes(check):
    check(text.percent_decode, {"a%20b+c": "a b+c", "%C3%A9": "é", "100%": "100%"})


def test_salted_keys_can_be_called_from_sql(spark):
    register_salted_keys(spark)
    result = spark.sql(
        "SELECT salted_keys(7, 3), salted_keys('a', 1), salted_keys(7, 0)"
    ).first()
    assert tuple(result) == (["7_0", "7_1", "7_2"], ["a_0"], [])
