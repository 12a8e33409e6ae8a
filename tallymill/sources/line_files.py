"""Read text files as one row per line, with source file metadata."""

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from tallymill.plans.lineage import materialize, materialize_if_large


def read_lines(
    reader: DataFrameReader | DataStreamReader, location: str | list[str]
) -> DataFrame:
    """Read lines from a file or directory tree, in batch or streaming mode.

    Large files are split across tasks. ``split_start`` is the byte offset of a line's input split.
    """
    return reader.text(location, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add ``line_order``, a sort key for each file's original line order, without a shuffle.

    Must be called directly on the output of ``read_lines``, or on one of its micro-batches.
    """
    return lines.withColumn(
        "line_order", struct("split_start", monotonically_increasing_id())
    )


def with_empty_files(lines: DataFrame, location: str) -> DataFrame:
    """Add one row with a null ``line_text`` for each zero-byte file under ``location``."""
    empty_files = find_empty_files(lines.sparkSession, location)
    return (
        lines
        if empty_files is None
        else lines.unionByName(empty_files, allowMissingColumns=True)
    )


def find_empty_files(spark: SparkSession, location: str) -> DataFrame | None:
    """Return the ``file_name`` of each zero-byte file under ``location``, or None if none exist.

    Spark lists these files but yields no rows for them, so comparing the listing with the rows
    finds them without reading file contents.
    """
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    if len(files_df._jdf.inputFiles()) == files_df.count():
        return None
    uris_df = spark.createDataFrame(pa.table({"uri": files_df.inputFiles()}))
    paths_df = uris_df.select(
        regexp_replace("uri", "^([^:]+):///", "$1:/").alias("file_name")
    )
    return materialize(paths_df.subtract(files_df.select("_metadata.file_path")))


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all lines under ``location`` as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Lines are numbered within their split, then offset by the line count of preceding splits. They
    are materialized in between because Spark may split the files differently on a second read.
    """
    lines = read_lines(spark.read, location).withColumn(
        "_id", monotonically_increasing_id()
    )
    lines = materialize(lines)
    split_keys = ["file_name", "split_start"]
    n_lines = col("n_lines")
    n_preceding = (
        F.sum(n_lines).over(Window.partitionBy("file_name").orderBy("split_start"))
        - n_lines
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.min("_id").alias("first_id"))
        .select(*split_keys, (n_preceding + 1 - col("first_id")).alias("shift"))
    )
    line_no = (col("_id") + col("shift")).cast("int").alias("line_no")
    return lines.join(materialize_if_large(offsets), split_keys).select(
        "file_name", line_no, "line_text"
    )
