"""Medallion pipeline for orders: versioned raw, cleaned and monthly aggregate tables."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    last_day,
    lit,
    trunc,
    when,
    xxhash64,
)

from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize
from tallymill.plans.scratch import scratch_scope
from tallymill.sources.loads import Load, checksum
from tallymill.sources.versioned import VersionedTable


class Lakehouse:
    """The medallion tables under ``location``. Each load commits one version to each table.

    ``bronze`` holds all raw rows. ``silver`` holds deduplicated rows with a date, a positive
    quantity and a price, and ``quarantine`` holds the invalid rows with a ``reason``. ``gold``
    aggregates silver into line count, quantity and revenue per month and product.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.bronze, self.quarantine, self.silver, self.gold = (
            VersionedTable(spark, f"{location}/{layer}")
            for layer in ("bronze", "quarantine", "silver", "gold")
        )

    @scratch_scope()
    def refresh(self, orders: DataFrame, products: DataFrame, load_id: str) -> None:
        """Incrementally refresh all layers from a load, which may overlap earlier loads.

        Silver is append-only. Gold is recomputed for the months in the load, using each product's
        highest catalogue price. A product whose price was removed since an earlier load keeps its
        line count and quantity, with null revenue. Retrying a load, for example after a failure,
        resumes at the first layer that has not committed it.
        """
        digest, months = orders.agg(
            checksum(orders), collect_set(_month_start())
        ).first()
        load = Load(load_id, digest)
        if self.gold.has_load(load):
            return
        price_rows = products.select("product_id", "price").dropna()
        prices = materialize(
            price_rows.groupBy("product_id").agg(F.max("price").alias("price"))
        )
        validated = skew_aware_join(orders, prices, ["product_id"], "left")
        validated = validated.withColumn("reason", _rejection_reason()).drop("price")
        is_valid = col("reason").isNull()

        self.bronze.create_or_append(orders, load)
        self.quarantine.create_or_append(validated.filter(~is_valid), load)
        self._add_to_silver(validated.filter(is_valid).drop("reason"), months, load)
        self._sum_into_gold(prices, months, load)

    def _add_to_silver(
        self, valid: DataFrame, months: Sequence[date], load: Load
    ) -> None:
        new = valid.distinct()
        if self.silver.exists():
            new = new.subtract(
                self.silver.read().filter(_in_months(months)).select(*valid.columns)
            )
        # Cluster by date so that later loads can skip the files of unaffected months.
        clustered = new.repartitionByRange("sale_date", xxhash64(*new.columns))
        self.silver.create_or_append(clustered, load)

    def _sum_into_gold(
        self, prices: DataFrame, months: Sequence[date], load: Load
    ) -> None:
        totals = (
            self.silver.read()
            .filter(_in_months(months))
            .groupBy(_month_start(), "product_id")
            .agg(count("*").alias("n_lines"), F.sum("num_pieces_sold").alias("pieces"))
        )
        revenue = (col("pieces") * col("price")).alias("revenue")
        rows = totals.join(prices, "product_id", "left").select(
            *totals.columns, revenue
        )
        rows = rows.repartitionByRange("month_start", "product_id")
        if not self.gold.exists():
            self.gold.create(rows, load)
            return
        affected_months = pa.table({"month_start": pa.array(months, pa.date32())})
        self.gold.replace(
            rows.sparkSession.createDataFrame(affected_months), rows, load
        )


def _month_start() -> Column:
    return trunc("sale_date", "month").alias("month_start")


def _in_months(months: Sequence[date]) -> Column:
    """Match sales in the given months. The redundant date range allows Parquet filter pushdown."""
    first, last = (
        lit(agg_fn(months, default=None)).cast("date") for agg_fn in (min, max)
    )
    return col("sale_date").between(first, last_day(last)) & _month_start().isin(
        list(months)
    )


def _rejection_reason() -> Column:
    return (
        when(col("sale_date").isNull(), "no_date")
        .when(~(col("num_pieces_sold") > 0).eqNullSafe(True), "bad_pieces")
        .when(col("price").isNull(), "no_price")
    )
