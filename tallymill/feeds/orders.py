"""Parse, reconcile and upsert order line feeds: ``order_id|product_id|seller_id|pieces|note``."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, get, lit, struct, when

from tallymill.feeds import files
from tallymill.functions.numbers import strict_integer, sum_or_zero
from tallymill.operators.joins import prefilter_by_keys
from tallymill.operators.ranking import get_latest_per_key
from tallymill.plans.lineage import with_pushdown_barrier, materialize_if_large
from tallymill.sources.folded import MergeOnReadTable
from tallymill.sources.routed import ROUTE, RoutedOutput
from tallymill.sources.storage import require_locations_absent

NUMBER_FIELDS = ("order_id", "product_id", "seller_id", "pieces")
KEY_COLUMNS = ["order_id", "product_id"]
ARRIVAL_ORDER = ["file_name", "line_no"]


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of accepted files into typed columns, setting ``reason`` on failure.

    The reason is 'short', 'missing_key' or 'bad_number'. An empty seller or pieces field is null.
    """
    raw_fields = {name: get("fields", i) for i, name in enumerate(NUMBER_FIELDS)}
    parsed_fields = {name: strict_integer(text) for name, text in raw_fields.items()}
    parse_failures = [
        (text != "") & col(name).isNull() for name, text in raw_fields.items()
    ]
    reason = (
        when(files.has_too_few_fields(col("fields")), files.SHORT)
        .when(
            (raw_fields["order_id"] == "") | (raw_fields["product_id"] == ""),
            "missing_key",
        )
        .when(reduce(or_, parse_failures), "bad_number")
    )
    parsed_lines = with_pushdown_barrier(
        files.get_accepted_data_lines(lines), **parsed_fields
    )
    return with_pushdown_barrier(
        parsed_lines, note=get("fields", len(NUMBER_FIELDS)), reason=reason
    )


def load_typed_records(lines: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write each data line of the accepted files to ``output/records`` or ``output/quarantine``."""
    require_locations_absent(lines.sparkSession, output)
    parsed_lines = parse_order_lines(lines)
    is_valid = col("reason").isNull()
    route_columns = {
        "records": [*NUMBER_FIELDS, "note"],
        "quarantine": [*ARRIVAL_ORDER, "line_text", "reason"],
    }
    routed_rows = parsed_lines.select(
        *(when(is_valid, col(name)).alias(name) for name in route_columns["records"]),
        *(
            when(~is_valid, col(name)).alias(name)
            for name in route_columns["quarantine"]
        ),
        when(is_valid, "records").otherwise("quarantine").alias(ROUTE),
    )
    RoutedOutput(
        {name: f"{output}/{name}" for name in route_columns}, "parquet"
    ).append(routed_rows)
    return {
        name: lines.sparkSession.read.schema(
            routed_rows.select(*columns).schema
        ).parquet(f"{output}/{name}")
        for name, columns in route_columns.items()
    }


def get_reported_pieces(lines: DataFrame) -> DataFrame:
    """Return every reported ``pieces`` value with its order, product, file name and line number.

    A line needs all five fields and a numeric order, product and pieces. The seller is ignored.
    """
    reported = parse_order_lines(lines).dropna(subset=[*KEY_COLUMNS, "pieces", "note"])
    return reported.select(*KEY_COLUMNS, "pieces", *ARRIVAL_ORDER)


def get_ordered_pieces(orders: DataFrame) -> DataFrame:
    """Return the total ``pieces`` per order and product in the orders table."""
    orders_with_product = orders.filter(col("product_id").isNotNull())
    return orders_with_product.groupBy(*KEY_COLUMNS).agg(
        sum_or_zero("num_pieces_sold").alias("pieces")
    )


def reconcile(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Label each key's latest feed record 'equal', 'different' or 'feed_only' against ``orders``."""
    latest = get_latest_per_key(
        get_reported_pieces(lines), KEY_COLUMNS, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)
    reported = materialize_if_large(latest).toDF(*KEY_COLUMNS, "feed_pieces")
    order_totals = get_ordered_pieces(
        prefilter_by_keys(orders, reported.select(*KEY_COLUMNS))
    ).toDF(*KEY_COLUMNS, "order_pieces")
    status = (
        when(col("order_pieces").isNull(), "feed_only")
        .when(col("order_pieces") == col("feed_pieces"), "equal")
        .otherwise("different")
    )
    return reported.join(order_totals, KEY_COLUMNS, "left").withColumn("status", status)


def upsert_reported_pieces(
    lines: DataFrame, orders: DataFrame, location: str
) -> MergeOnReadTable:
    """Upsert the reported pieces as one version of a table seeded from ``get_ordered_pieces``.

    A row's ``origin`` is 'kept', 'updated' or 'inserted'. The record with the greatest file name
    and line number wins regardless of merge order, so replaying the same or older files is
    idempotent.
    """

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*ARRIVAL_ORDER, "pieces")).alias("last")
        latest_per_key = df.groupBy(*KEY_COLUMNS).agg(
            latest, bool_or("was_ordered").alias("was_ordered")
        )
        return latest_per_key.select(*KEY_COLUMNS, "last.*", "was_ordered")

    def with_origin(df: DataFrame) -> DataFrame:
        origin = when(col("file_name").isNull(), "kept").when(
            col("was_ordered"), "updated"
        )
        return df.select(
            *KEY_COLUMNS, "pieces", origin.otherwise("inserted").alias("origin")
        )

    table = MergeOnReadTable(
        lines.sparkSession, location, deduplicate_by_key, with_origin
    )
    updates = get_reported_pieces(lines).withColumn("was_ordered", lit(False))
    if not table.stored.exists():
        order_totals = get_ordered_pieces(orders).withColumn("was_ordered", lit(True))
        table.merge(order_totals.to(updates.schema.toNullable()))
    table.merge(updates)
    return table
