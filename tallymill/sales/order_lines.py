"""Order line transformations: enrichment, pricing, validation and row numbering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallymill.bronze.changes import APPEND, CHANGE_ORDER, filter_valid_changes
from tallymill.functions.dates import utc_day
from tallymill.operators.joins import as_of_join, skew_aware_join, join_each_lookup
from tallymill.operators.ranking import get_latest_per_key
from tallymill.operators.series import with_running_totals
from tallymill.plans.lineage import materialize
from tallymill.plans.sizes import fits_broadcast
from tallymill.sales.revenue import row_revenue

CLEAN = "clean"
EXPORT_ORDER = ("product_id", "seller_id", "order_id", "sale_date", "num_pieces_sold")


def enrich_orders(
    orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add the product name, price, seller name and revenue to each order."""
    lookups = {
        "product_id": products,
        "seller_id": sellers.select("seller_id", "seller_name"),
    }
    return join_each_lookup(orders.drop("bill_raw_text"), lookups).select(
        "*", row_revenue()
    )


def price_orders_as_of(
    orders: DataFrame, changes: DataFrame, products: DataFrame
) -> DataFrame:
    """Price each order from the latest change on or before its sale date, or else the catalogue.

    ``price_source`` is 'change', 'deleted', 'catalogue' or 'unknown'. If a product has multiple
    catalogue prices, the highest is used.
    """
    is_append = col("op") == APPEND
    price_changes = filter_valid_changes(changes).select(
        "product_id",
        utc_day(col("changed_at")).alias("sale_date"),
        when(is_append, col("price")).alias("price"),
        when(is_append, "change").otherwise("deleted").alias("price_source"),
        *CHANGE_ORDER,
    )
    daily_prices = get_latest_per_key(
        price_changes, ["product_id", "sale_date"], CHANGE_ORDER
    ).drop(*CHANGE_ORDER)
    catalogue_prices = products.groupBy("product_id").agg(
        F.max("price").alias("price"), lit("catalogue").alias("price_source")
    )
    price_history = daily_prices.unionByName(catalogue_prices, allowMissingColumns=True)
    order_lines = orders.select(
        "order_id", "product_id", "sale_date", "num_pieces_sold"
    )
    priced_orders = as_of_join(order_lines, price_history, ["product_id"], "sale_date")
    return priced_orders.fillna({"price_source": "unknown"}).select("*", row_revenue())


def validate_orders(
    orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Deduplicate orders, adding ``n_copies`` and ``status`` (first failed check or 'clean')."""
    status = coalesce(
        "id_fault",
        when(col("sale_date").isNull(), "no_date")
        .when(col("num_pieces_sold") >= 1, CLEAN)
        .otherwise("bad_pieces"),
    )
    checked_orders = _with_foreign_key_error(orders, products, sellers)
    grouped = checked_orders.groupBy(*orders.columns, status.alias("status"))
    return grouped.agg(count("*").alias("n_copies")).select(
        *orders.columns, "n_copies", "status"
    )


def _with_foreign_key_error(
    orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add ``id_fault``: 'unknown_product', 'unknown_seller' or null, in that order of precedence.

    If either lookup is too large to broadcast, the keys are validated separately from the orders'
    large text column. Only the invalid key pairs are joined back, and those are often few enough
    to broadcast.
    """
    product_ids = products.select(
        "product_id", lit(True).alias("_is_product")
    ).distinct()
    seller_ids = sellers.select("seller_id", lit(True).alias("_is_seller")).distinct()

    def check_foreign_keys(df: DataFrame) -> DataFrame:
        joined = skew_aware_join(df, product_ids, ["product_id"], "left")
        joined = skew_aware_join(
            joined, seller_ids, ["seller_id"], "left", skewed_like=df
        )
        error = when(col("_is_product").isNull(), "unknown_product")
        error = error.when(col("_is_seller").isNull(), "unknown_seller")
        return joined.select(*df.columns, error.alias("id_fault"))

    if fits_broadcast(product_ids) and fits_broadcast(seller_ids):
        return check_foreign_keys(orders)
    join_keys = ["product_id", "seller_id"]
    invalid_keys = materialize(
        check_foreign_keys(orders.select(*join_keys))
        .dropna(subset=["id_fault"])
        .distinct()
    )
    return skew_aware_join(orders, invalid_keys, join_keys, "left", nulls_match=True)


def with_row_numbers(orders: DataFrame) -> DataFrame:
    """Sort orders globally by ``EXPORT_ORDER`` and add a 1-based ``row_no``."""
    order_lines = orders.select(*EXPORT_ORDER)
    numbered = with_running_totals(order_lines, [], EXPORT_ORDER, {"row_no": lit(1)})
    return numbered.select("row_no", *EXPORT_ORDER)
