"""Split groups into tiles for all-pairs comparison, bounding the rows of a group held per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize

TILE_COLUMNS = ("low_part", "high_part")


def with_tiles(
    df: DataFrame, keys: Sequence[str], hash_column: str, part_rows: int
) -> DataFrame:
    """Replicate rows into tiles identified by ``keys`` and ``TILE_COLUMNS``.

    A group of at most ``part_rows`` rows forms one tile. A larger group is hash-partitioned on
    ``hash_column`` into parts of about that size, with one tile for each ``part`` and one for each
    pair of parts. A tile therefore holds up to about twice ``part_rows`` rows, and any two rows of
    a group appear together in the tile for their parts.
    """
    n_parts = ceil(count("*") / part_rows).cast("int").alias("n_parts")
    oversized_groups = materialize(
        df.groupBy(*keys).agg(n_parts).filter(col("n_parts") > 1)
    )
    ordered_parts = least("part", "partner"), greatest("part", "partner")
    return (
        skew_aware_join(df, oversized_groups, keys, "left")
        .fillna({"n_parts": 1})
        .withColumn("part", pmod(xxhash64(hash_column), col("n_parts")).cast("int"))
        .withColumn("partner", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumns(dict(zip(TILE_COLUMNS, ordered_parts, strict=True)))
        .drop("n_parts", "partner")
    )
