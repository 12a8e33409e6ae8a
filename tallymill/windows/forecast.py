"""Forecast the daily average sale per region and product, and backtest on a holdout period.

The model multiplies a per-series level by a weekday seasonality factor shared by all series. It is
fitted using only grouped sums.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, desc, lit, row_number, when

from tallymill.plans.lineage import materialize
from tallymill.windows.reports import parse_sale_dates

SERIES_KEYS = ["region", "product"]
BASELINE_DAYS = 3


def backtest(sales: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Forecast the last ``holdout_days`` calendar days with a model fitted on the earlier days.

    For each holdout day with sales, returns the ``actual`` mean amount, the ``forecast`` and a
    ``baseline``: the mean of the series' last three training days with sales. Series with fewer
    training days are excluded, as are refunds and rows with nulls.
    """
    daily_df = materialize(
        parse_sale_dates(sales)
        .filter(col("sales_amount") > 0)
        .dropna()
        .groupBy(*SERIES_KEYS, "sale_date")
        .agg(avg("sales_amount").alias("actual"), count("*").alias("n_sales"))
        .withColumn("weekday", F.weekday("sale_date"))
    )
    (cutoff_date,) = daily_df.agg(date_sub(F.max("sale_date"), holdout_days)).first()
    is_train = col("sale_date") <= lit(cutoff_date)
    train_df = daily_df.filter(is_train)

    weekday_factor = lit(_compute_weekday_factors(train_df))[col("weekday")]
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy(desc("sale_date"))
    )
    models_df = (
        train_df.withColumn("age", recency_rank)
        .groupBy(*SERIES_KEYS)
        .agg(
            _sales_weighted_mean(col("actual") / weekday_factor).alias("level"),
            avg(when(col("age") <= BASELINE_DAYS, col("actual"))).alias("baseline"),
            count("*").alias("n_days"),
        )
        .filter(col("n_days") >= BASELINE_DAYS)
    )
    holdout_df = daily_df.filter(~is_train).join(models_df, SERIES_KEYS)
    forecast = (col("level") * weekday_factor).alias("forecast")
    return holdout_df.select(*SERIES_KEYS, "sale_date", "actual", "baseline", forecast)


def _compute_weekday_factors(daily_df: DataFrame) -> list[float]:
    """Return each weekday's ratio to the series mean, Monday to Sunday; 1 if it has no data."""
    series_mean = avg("actual").over(Window.partitionBy(*SERIES_KEYS))
    ratios_df = daily_df.withColumn("ratio", col("actual") / series_mean)
    factors = dict(
        ratios_df.groupBy("weekday").agg(_sales_weighted_mean(col("ratio"))).collect()
    )
    return [factors.get(weekday, 1.0) for weekday in range(7)]


def _sales_weighted_mean(daily_value: Column) -> Column:
    """Return the mean of daily values, weighted by each day's number of sales."""
    return F.sum(daily_value * col("n_sales")) / F.sum("n_sales")
