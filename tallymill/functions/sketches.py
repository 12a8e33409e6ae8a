"""Fixed-size sketches that can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
LOG2_REGISTERS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate into a HyperLogLog sketch for ``hll_sketch_estimate`` and ``hll_union_agg``."""
    return hll_sketch_agg(value, LOG2_REGISTERS)
