"""Seller rankings, target attainment and seasonality clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    trunc,
    try_divide,
    when,
)

from tallymill.functions.numbers import snap_to_zero, sum_or_zero
from tallymill.operators.joins import skew_aware_join
from tallymill.operators.kmeans import kmeans
from tallymill.operators.quarters import (
    QUARTERS,
    quarter_column_names,
    quarterly_sum_exprs,
)
from tallymill.operators.ranking import with_dense_ranks
from tallymill.operators.salting import measured_salt_counts
from tallymill.plans.lineage import materialize, materialize_if_large
from tallymill.plans.sizes import fits_broadcast

# Labels for a seller's rank within a product.
TIED_SELLER_LABEL = "Only seller or multiple sellers with the same results"
SECOND_BEST_SELLER_LABEL = "Second top seller"
WORST_SELLER_LABEL = "Least seller"


def label_sellers_by_rank(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Label each product's second-best, worst and tied sellers by units sold.

    A total is *tied* if its ascending and descending dense ranks are equal: it is the only distinct
    total, or the middle of an odd number of them. The worst label applies only if no other label
    does, unless ``product_id`` is null. A seller can have up to two labels, or none.

    Hot products are ranked on their distinct totals. Cardinality stays low even if every seller
    sells the product, since n distinct totals require about n^2 / 2 units sold.
    """
    seller_counts = sellers.groupBy("seller_id").agg(count("*").alias("n_listings"))
    unit_totals = orders.groupBy("product_id", "seller_id").agg(
        F.sum("num_pieces_sold").alias("total")
    )
    seller_salt_counts, product_salt_counts = None, ()
    if not fits_broadcast(unit_totals):
        unit_totals = materialize(unit_totals)
        key_sets = [["seller_id"], ["product_id"], ["product_id", "total"]]
        seller_salt_counts, *product_salt_counts = measured_salt_counts(
            unit_totals, key_sets
        )
    joined = skew_aware_join(
        unit_totals, seller_counts, ["seller_id"], skewed_like=seller_salt_counts
    )
    totals = joined.withColumn("total", col("total") * col("n_listings")).drop(
        "n_listings"
    )
    totals = totals if product_salt_counts else materialize_if_large(totals)
    ranked = with_dense_ranks(totals, ["product_id"], "total", product_salt_counts)
    labelled = ranked.select(
        "product_id", "seller_id", explode(_rank_labels()).alias("type")
    )
    return labelled.dropna(subset=["type"])


def _rank_labels() -> Column:
    """Build an array of rank labels, with null for each label that does not apply."""
    rank_asc = col("from_bottom")
    rank_desc = col("from_top")
    is_tied = rank_desc == rank_asc
    is_second = rank_desc == 2
    is_worst = (rank_asc == 1) & (col("product_id").isNull() | ~(is_tied | is_second))
    return array(
        when(is_tied, TIED_SELLER_LABEL),
        when(is_second, SECOND_BEST_SELLER_LABEL),
        when(is_worst, WORST_SELLER_LABEL),
    )


def compute_target_contribution(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute the mean fraction of each seller's daily target contributed by one order row.

    Null quantities and null or zero targets are skipped. The mean over all joined rows equals the
    mean quantity times the mean reciprocal target, so both sides are pre-aggregated to one row per
    seller before the join.
    """
    mean_units = orders.groupBy("seller_id").agg(avg("num_pieces_sold").alias("pieces"))
    target_shares = sellers.groupBy("seller_id").agg(
        avg(try_divide(lit(1), "daily_target")).alias("share_per_piece")
    )
    contribution = snap_to_zero(col("pieces") * col("share_per_piece"), 1e-12)
    return mean_units.join(target_shares, "seller_id").select(
        "seller_id", contribution.alias("contribution")
    )


def get_daily_targets(sellers: DataFrame) -> DataFrame:
    """Return the maximum ``daily_target`` for each seller."""
    return sellers.groupBy("seller_id").agg(F.max("daily_target").alias("daily_target"))


def compute_target_attainment(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute monthly active days, days on target and attainment for sellers with a target > 0."""
    target = col("daily_target")
    daily_units = (
        orders.filter(col("sale_date").isNotNull())
        .groupBy("seller_id", "sale_date")
        .agg(sum_or_zero("num_pieces_sold").alias("pieces"))
    )
    return (
        daily_units.join(get_daily_targets(sellers).filter(target > 0), "seller_id")
        .groupBy("seller_id", trunc("sale_date", "month").alias("month_start"))
        .agg(
            count("*").alias("active_days"),
            count_if(col("pieces") >= target).alias("days_on_target"),
            (F.sum("pieces") / F.sum(target)).alias("attainment"),
        )
    )


def cluster_by_seasonality(orders: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Cluster sellers with k-means on the share of their units sold in each quarter.

    Centroid k is initialized with all sales in quarter k, so cluster numbers map to quarters.
    """
    share_columns = quarter_column_names("share")
    features = (
        orders.filter(col("num_pieces_sold") > 0)
        .dropna(subset=["seller_id", "sale_date"])
        .groupBy("seller_id")
        .agg(
            *quarterly_sum_exprs("sale_date", "num_pieces_sold", "share"),
            F.sum("num_pieces_sold").alias("pieces"),
        )
        .select(
            "seller_id",
            *((col(name) / col("pieces")).alias(name) for name in share_columns),
        )
    )
    centroids = [
        [float(quarter == peak_quarter) for quarter in QUARTERS]
        for peak_quarter in QUARTERS
    ]
    distance = snap_to_zero(col("squared_distance"), 1e-12).alias("squared_distance")
    return kmeans(features, share_columns, centroids, n_iterations).select(
        "seller_id", "cluster_no", distance
    )
