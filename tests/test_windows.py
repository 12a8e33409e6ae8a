"""Tests for the window reports on worked examples and the forecast on a holdout period."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.sources.tables import SCHEMAS
from tallymill.windows import forecast, queries, reports, sql
from tallymill.windows.jobs import run_window_reports
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    collect_sorted_rows,
)


def test_previous_temperature_defaults_to_zero_for_readings_but_not_days(frame):
    readings = [
        (n, 1, f"2015–01–0{n}", degrees)
        for n, degrees in enumerate([10, 25, 20, 30], 1)
    ]
    temperatures_df = frame(SCHEMAS["temperatures"], readings)
    assert collect_sorted_rows(
        reports.warmer_readings(temperatures_df).select("id")
    ) == [(1,), (2,), (4,)]
    expected = [(1, date(2015, 1, 2), 25, 10), (1, date(2015, 1, 4), 30, 20)]
    assert collect_sorted_rows(reports.find_warmer_days(temperatures_df)) == expected


def test_items_with_equal_purchases_share_a_running_total(frame):
    totals = {
        ("leek", 2): 2,
        ("cabbage", 9): 20,
        ("onion", 9): 20,
        ("kale", None): None,
    }
    items_df = frame(
        SCHEMAS["item_purchases"], [(*item, "vegetable") for item in totals]
    )
    expected = [(*item, "vegetable", total) for item, total in totals.items()]
    assert_same_rows(reports.cumulative_purchases(items_df), expected)


def test_mark_of_exactly_50_is_neither_failing_nor_above_pass_mark(frame):
    marks_df = frame(
        "stud_id bigint, marks int", [(1, 60), (1, None), (2, 40), (2, 94), (3, 50)]
    )
    assert collect_sorted_rows(reports.failing_students(marks_df)) == [(2,)]
    assert collect_sorted_rows(reports.find_students_above_pass_mark(marks_df)) == [
        (1,)
    ]


def test_row_and_date_based_rolling_averages_differ_after_date_gap(frame):
    daily_sales = [("2012-11-12", 800), ("2012-11-13", 1100), ("2012-12-16", 200)]
    sales_df = frame(
        SCHEMAS["regional_sales"],
        [(day, "south", "a", amount) for day, amount in daily_sales],
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(reports.rolling_average_of_sales(sales_df))
    ] == [800, 950, 700]
    assert [
        row[-1]
        for row in collect_sorted_rows(reports.compute_daily_rolling_average(sales_df))
    ] == [800, 950, 200]


def test_high_earners_include_ties_in_top_three_salaries(frame):
    salary_rows = [
        ("a", 90, 1),
        ("b", 85, 1),
        ("c", 85, 1),
        ("d", 70, 1),
        ("e", 69, 1),
        ("f", None, 2),
    ]
    employees_df = frame(
        SCHEMAS["employees"], [(n, *row) for n, row in enumerate(salary_rows)]
    )
    departments_df = frame(SCHEMAS["departments"], [(1, "IT"), (2, "Sales")])
    names = [
        name
        for _, name, _ in collect_sorted_rows(
            reports.high_earners(employees_df, departments_df)
        )
    ]
    assert names == ["a", "b", "c", "d", "f"]


def test_job_output_matches_reference_sql_for_each_report(spark, odd_folder, tmp_path):
    report_sizes = collect_sorted_rows(
        run_window_reports(spark, odd_folder, str(tmp_path / "out"))
    )
    assert len(report_sizes) == 6
    for name, _ in report_sizes:
        report_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert_matches_sql(report_df, getattr(sql, name.upper()), odd_folder)


def test_backtest_holds_out_last_two_weeks(spark, tables):
    result_df = queries.regional_sales_forecast(spark, tables)
    assert_matches_sql(result_df.drop("forecast"), sql.HELD_OUT_DAYS, tables)
    assert all(
        0 <= value < float("inf")
        for (value,) in collect_sorted_rows(result_df.select("forecast"))
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_error_is_at_least_10_percent_below_rolling_average_baseline(
    spark, size
):
    result_df = queries.regional_sales_forecast(spark, data_dir(size))
    error_exprs = (
        F.sum(F.abs(col(prediction_col) - col("actual")))
        for prediction_col in ("forecast", "baseline")
    )
    forecast_error, baseline_error = result_df.agg(*error_exprs).first()
    assert forecast_error <= 0.9 * baseline_error


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(frame):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(42)]

    def get_seasonal_amount(day):
        return 200 if day.weekday() == 5 else 100

    rows = [
        (str(day), "north", "a", get_seasonal_amount(day) if day < days[28] else 9999)
        for day in days
    ]
    result_df = forecast.backtest(frame(SCHEMAS["regional_sales"], rows))
    assert_same_rows(
        result_df[["sale_date", "forecast"]],
        [(day, get_seasonal_amount(day)) for day in days[28:]],
    )
