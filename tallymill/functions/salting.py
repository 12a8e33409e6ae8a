"""Salted string keys for skewed joins written in SQL."""

from pyspark.sql import SparkSession

SALTED_KEYS = "salted_keys"


def register_salted_keys(spark: SparkSession) -> None:
    """Register ``salted_keys(key, factor)`` in the session: (7, 3) returns ['7_0', '7_1', '7_2'].

    Spark inlines the body, so the function adds no overhead to the built-ins it calls. Select its
    result first and explode it in an outer query; Spark rejects a call directly inside ``explode``.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {SALTED_KEYS}(join_key STRING, factor INT)
        RETURNS ARRAY<STRING>
        RETURN CASE
            WHEN factor < 1 THEN array()
            ELSE transform(sequence(0, factor - 1), salt -> concat(join_key, '_', salt))
        END
    """)
