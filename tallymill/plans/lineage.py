"""Materialize intermediate results so that they are computed once and survive executor loss."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, xxhash64

from tallymill.plans.scratch import create_scratch_location
from tallymill.plans.sizes import fits_broadcast
from tallymill.sources.tables import write_table

_ROW_WISE_PLAN_NODES = ("Project", "Filter", "SubqueryAlias")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    Unlike a checkpoint, the result has size statistics and supports column pruning.
    """
    return write_table(df, create_scratch_location(df.sparkSession))


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its input is small enough that recomputing it is cheaper."""
    return df if fits_broadcast(df) else materialize(df)


def row_position_hash(df: DataFrame) -> Column | None:
    """Hash each row's Parquet file path and row index; return None unless ``df`` scans one table.

    The hash distinguishes duplicate rows and, unlike a generated ID, is stable across reads.
    Joined, aggregated or mapped data yields None, even if Spark still exposes an input's metadata.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in _ROW_WISE_PLAN_NODES:
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return None
    try:
        df["_metadata.row_index"]
    except AnalysisException:
        return None
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def stored(df: DataFrame) -> DataFrame:
    """Return a DataFrame that supports ``row_position_hash``, materializing only if needed."""
    return materialize(df) if row_position_hash(df) is None else df


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the projected expressions. It cannot push
    the filter below a generator, so the columns are passed through a single-row generator.
    """
    struct_expr = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(struct_expr)))
