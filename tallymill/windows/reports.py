"""Reports on weather readings, purchases, exam marks, regional sales and salaries."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lag,
    lit,
    replace,
    try_divide,
    unix_date,
    when,
)

from tallymill.functions.dates import iso_date
from tallymill.operators.joins import skew_aware_join
from tallymill.operators.ranking import get_top_k_values, with_rank_and_cumulative_sum
from tallymill.operators.series import with_sliding_window
from tallymill.plans.lineage import materialize_if_large

PASS_MARK = 50
EN_DASH = "–"


def warmer_readings(temperatures: DataFrame) -> DataFrame:
    """Return readings warmer than the previous reading, treating all stations as one series.

    Readings are ordered by the raw date string, then by id. The first is compared with 0.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"before": lag("temperature", 1, 0).over(window)}

    readings_df = temperatures.select("id", "record_date", "temperature")
    lagged_df = with_sliding_window(
        readings_df, [], ["record_date", "id"], 1, build_lag_columns
    )
    return lagged_df.filter(col("temperature") > col("before")).drop("before")


def find_warmer_days(temperatures: DataFrame) -> DataFrame:
    """Return days on which a station's maximum temperature exceeded the previous calendar day's."""
    reading_date = iso_date(replace("record_date", lit(EN_DASH), lit("-")))
    daily_max_df = temperatures.groupBy(
        "station_id", reading_date.alias("reading_date")
    ).agg(F.max("temperature").alias("temperature"))
    window = Window.partitionBy("station_id").orderBy("reading_date")
    is_consecutive_day = datediff("reading_date", lag("reading_date").over(window)) == 1
    prev_temperature = when(is_consecutive_day, lag("temperature").over(window))
    lagged_df = daily_max_df.withColumn("prev_temperature", prev_temperature)
    return lagged_df.filter(col("temperature") > col("prev_temperature"))


def category_totals(purchases: DataFrame) -> DataFrame:
    """Return total purchases per category."""
    return purchases.groupBy("category").agg(
        F.sum("purchases").alias("total_purchases")
    )


def cumulative_purchases(purchases: DataFrame) -> DataFrame:
    """Add a running total per category in ascending order of purchases. Ties share a total."""
    cumulative_df = with_rank_and_cumulative_sum(purchases, ["category"], "purchases")
    return cumulative_df.select(
        *purchases.columns, col("cumulative").alias("total_purchases")
    )


def failing_students(marks: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """Return students with any mark below the pass mark, regardless of retake results."""
    return marks.filter(col("marks") < pass_mark).select("stud_id").distinct()


def find_students_above_pass_mark(
    marks: DataFrame, pass_mark: int = PASS_MARK
) -> DataFrame:
    """Return students who have at least one mark and all marks strictly above the pass mark."""
    min_marks_df = marks.groupBy("stud_id").agg(F.min("marks").alias("lowest"))
    return min_marks_df.filter(col("lowest") > pass_mark).select("stud_id")


def parse_sale_dates(sales: DataFrame) -> DataFrame:
    """Parse ``sale_date`` as a date. Values that are not valid yyyy-MM-dd dates become null."""
    sale_date = iso_date(col("sale_date")).alias("sale_date")
    return sales.select("region", "product", sale_date, "sales_amount")


def rolling_average_of_sales(sales: DataFrame, n_sales: int = 3) -> DataFrame:
    """Add the rolling average amount over the last ``n_sales`` rows per region and product."""

    def build_average_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - n_sales, Window.currentRow)
        return {
            f"rolling_average_{n_sales}_days": avg("sales_amount").over(rolling_window)
        }

    order_by = ["sale_date", "sales_amount"]
    return with_sliding_window(
        parse_sale_dates(sales),
        ["region", "product"],
        order_by,
        n_sales - 1,
        build_average_columns,
    )


def compute_daily_rolling_average(sales: DataFrame, n_days: int = 3) -> DataFrame:
    """Return the mean amount over the last ``n_days`` calendar days per region, product and day."""
    daily_df = (
        parse_sale_dates(sales)
        .filter(col("sale_date").isNotNull())
        .groupBy("region", "product", "sale_date")
        .agg(
            count("sales_amount").alias("n_sales"),
            F.sum("sales_amount").alias("amount"),
        )
    )
    rolling_window = (
        Window.partitionBy("region", "product")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - n_days, Window.currentRow)
    )
    n_amounts = F.sum("n_sales").over(rolling_window)
    average = try_divide(F.sum("amount").over(rolling_window), n_amounts)
    return daily_df.withColumns(
        {"n_amounts": n_amounts, "rolling_average": average}
    ).drop("n_sales", "amount")


def high_earners(employees: DataFrame, departments: DataFrame, k: int = 3) -> DataFrame:
    """Return employees earning one of the top ``k`` distinct salaries in their department."""
    department_names_df = departments.select(
        col("id").alias("department_id"), "department_name"
    )
    top_salaries_df = get_top_k_values(employees, ["department_id"], "salary", k).join(
        department_names_df, "department_id"
    )
    join_keys = ["department_id", "salary"]
    joined_df = skew_aware_join(
        employees.drop("id"),
        materialize_if_large(top_salaries_df),
        join_keys,
        nulls_match=True,
    )
    return joined_df.select("department_name", "employee_name", "salary").toDF(
        "department", "employee", "salary"
    )
