"""Query entry points that run the window reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.scratch import create_scratch_location
from tallymill.sources.tables import read_table, read_tables
from tallymill.windows import forecast, jobs, reports


def window_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six window reports in one run and return their row counts."""
    return jobs.run_window_reports(spark, data_dir, create_scratch_location(spark))


def warmer_than_previous_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings warmer than the previous reading, across all stations."""
    return reports.warmer_readings(read_table(spark, data_dir, "temperatures"))


def warmer_than_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a station was warmer than on the previous day."""
    return reports.find_warmer_days(read_table(spark, data_dir, "temperatures"))


def purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total purchases per category."""
    return reports.category_totals(read_table(spark, data_dir, "item_purchases"))


def cumulative_purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its category's running total, accumulated by ascending purchases."""
    return reports.cumulative_purchases(read_table(spark, data_dir, "item_purchases"))


def students_with_failing_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with any mark below 50."""
    return reports.failing_students(read_table(spark, data_dir, "student_marks"))


def students_above_50_in_all_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose marks are all above 50."""
    return reports.find_students_above_pass_mark(
        read_table(spark, data_dir, "student_marks")
    )


def regional_rolling_avg_3_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the three-row rolling average for its region and product."""
    return reports.rolling_average_of_sales(
        read_table(spark, data_dir, "regional_sales")
    )


def regional_rolling_avg_3_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling average sale over three calendar days per region and product."""
    return reports.compute_daily_rolling_average(
        read_table(spark, data_dir, "regional_sales")
    )


def regional_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 14 days' mean sales, alongside actuals and a rolling mean baseline."""
    return forecast.backtest(read_table(spark, data_dir, "regional_sales"))


def department_high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees earning one of the top three salaries in their department."""
    return reports.high_earners(
        *read_tables(spark, data_dir, "employees", "departments")
    )
