"""Write independent tables concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallymill.plans.scratch import scratch_scope
from tallymill.sources.tables import write_table


def build_and_write_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build each table, write it as Parquet to ``output_dir/NAME`` and return the written tables.

    Tables are built concurrently so that straggler tasks do not leave the cluster idle.
    """

    def build_and_write(name: str) -> DataFrame:
        with scratch_scope():
            return write_table(builders[name](), f"{output_dir}/{name}")

    with ThreadPoolExecutor(len(builders)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(build_and_write), name)
            for name in builders
        }
    return {name: future.result() for name, future in futures.items()}


def count_rows_per_table(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its name in ``name_col`` and its row count in ``n_rows``."""
    counts = [
        table.select(lit(name).alias(name_col), count("*").alias("n_rows"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)
