"""Predict which devices will report an error the next day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    lit,
    log1p,
    when,
)

from tallymill.functions.dates import utc_day
from tallymill.logs.parsing import filter_known_devices, extract_timestamped_errors
from tallymill.plans.lineage import materialize

FEATURES = ("log_errors", "error_days")

# Exponential decay factor: the weight of a day relative to the following day.
DAILY_DECAY = 0.9
REGULARISATION = 0.05


def predict_next_day_risk(lines: DataFrame) -> DataFrame:
    """Score each device's ``risk`` of an error on the log's last day, with its ``failed`` label.

    A logistic regression is trained on labels from the second-to-last day and features from earlier
    days, so no data from the last day leaks into the score.
    """
    daily_counts = materialize(
        filter_known_devices(extract_timestamped_errors(lines))
        .groupBy("cpe_id", utc_day(col("error_time")).alias("day"))
        .agg(count("*").alias("n_errors"))
    )
    latest_days = daily_counts.select("day").distinct().orderBy(desc("day")).take(2)
    scoring_day, training_day, *_ = [row.day for row in latest_days] + [None, None]
    risk = _fit_logistic_regression(_build_device_features(daily_counts, training_day))
    scoring_df = _build_device_features(daily_counts, scoring_day)
    return scoring_df.select(
        "cpe_id", "prior_errors", "failed", F.round(risk, 6).alias("risk")
    )


def _build_device_features(
    daily_counts: DataFrame, label_day: date | None
) -> DataFrame:
    """Build features and the ``failed`` label for devices with an error before ``label_day``."""
    age_days = datediff(lit(label_day), "day")
    weight = when(age_days > 0, F.pow(DAILY_DECAY, age_days - 1))
    device_features = daily_counts.groupBy("cpe_id").agg(
        F.sum(when(age_days > 0, col("n_errors"))).alias("prior_errors"),
        bool_or(age_days == 0).alias("failed"),
        log1p(F.sum(weight * col("n_errors"))).alias("log_errors"),
        F.sum(weight).alias("error_days"),
    )
    return device_features.filter(col("prior_errors") > 0)


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``FEATURES``."""
    n_examples, n_failed = examples.agg(count("*"), count_if("failed")).first()
    if n_failed in (0, n_examples):
        # Training needs both classes. Fall back to a heuristic that increases with each feature.
        return 1 - F.pow(DAILY_DECAY, sum(map(col, FEATURES)))
    training_df = examples.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("failed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARISATION).fit(training_df)
    terms = (
        col(name) * float(w)
        for name, w in zip(FEATURES, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
