"""Size estimates and partition counts available at planning time."""

from pyspark.sql import DataFrame, SparkSession


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate starts from the input files and assumes that filters and grouping remove nothing,
    so a small result of a large input counts as large until it has been materialized. Rows that
    pass this check can also be sorted by one task.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(estimated_bytes)) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()
