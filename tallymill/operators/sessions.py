"""Sessionize events based on an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from tallymill.functions.dates import periods_since_epoch


def merge_sessions(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    count_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_seconds`` apart, summing ``count_col``.

    A single event is a zero-length interval. Sessions are also intervals, so stored sessions can
    be merged with new events in any order.

    Intervals that start in the same ``gap_seconds`` period always share a session, so they are
    pre-aggregated before the shuffle. Even for a hot key, the window has at most one row per period.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(count_col).alias(count_col),
    ]
    periods = intervals.groupBy(
        key, periods_since_epoch(col(start_col), gap_seconds)
    ).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy(start_col)
    previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros(start_col) - unix_micros(previous_end)
    return (
        periods.withColumn("_opens", idle_micros > gap_seconds * 1_000_000)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
