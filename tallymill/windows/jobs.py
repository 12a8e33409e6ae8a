"""Batch job that writes the window reports in a single run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.delivery import build_and_write_tables, count_rows_per_table
from tallymill.sources.storage import require_locations_absent
from tallymill.sources.tables import read_table
from tallymill.windows import reports


def run_window_reports(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write six reports as Parquet tables under ``output`` and return their row counts."""
    require_locations_absent(spark, output)
    read = partial(read_table, spark, data_dir)
    builders = {
        "warmer_than_previous_reading": partial(
            reports.warmer_readings, read("temperatures")
        ),
        "purchases_by_category": partial(
            reports.category_totals, read("item_purchases")
        ),
        "cumulative_purchases_by_category": partial(
            reports.cumulative_purchases, read("item_purchases")
        ),
        "students_with_failing_mark": partial(
            reports.failing_students, read("student_marks")
        ),
        "regional_rolling_avg_3_rows": partial(
            reports.rolling_average_of_sales, read("regional_sales")
        ),
        "department_high_earners": partial(
            reports.high_earners, read("employees"), read("departments")
        ),
    }
    return count_rows_per_table(
        build_and_write_tables(spark, builders, output), "report"
    )
