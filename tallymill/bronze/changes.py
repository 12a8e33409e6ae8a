"""Product change data capture (CDC): replay, upsert, streaming merge and price history.

Each change appends or deletes a product id; a price update is one of each. The batch jobs commit
one version per batch and skip committed batches, so they are safe to rerun after a failure or when
new batches arrive. They reject a batch whose contents have changed since it was committed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, lead, lit, replace

from tallymill.operators.ranking import get_latest_per_key
from tallymill.operators.series import with_sliding_window
from tallymill.sources.folded import MergeOnReadTable
from tallymill.sources.loads import Load, checksum
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.runner import StreamOptions
from tallymill.streaming.sinks import merge_into_table

APPEND, DELETE = "append", "delete"
PRODUCT_COLUMNS = ("product_id", "product_name", "price")

# Event-time order of changes, which may differ from arrival order.
CHANGE_ORDER = ("changed_at", "change_id")

_LOAD_PREFIX = "batch "


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the appends and deletes that have a non-null product id."""
    return changes.filter(
        col("op").isin(APPEND, DELETE) & col("product_id").isNotNull()
    )


def replay(products: DataFrame, changes: DataFrame, location: str) -> VersionedTable:
    """Replay changes onto the catalogue, applying each batch's deletes before its appends.

    Appends do not overwrite existing rows, so a product id can have multiple rows.
    """
    table = VersionedTable(products.sparkSession, location)
    if not table.exists():
        table.create(products)
    for load, batch in _get_pending_batches(changes, table):
        deleted_ids = batch.filter(col("op") == DELETE).select("product_id")
        appended_rows = batch.filter(col("op") == APPEND).select(*PRODUCT_COLUMNS)
        table.replace(deleted_ids, appended_rows, load)
    return table


def upsert(products: DataFrame, changes: DataFrame, location: str) -> MergeOnReadTable:
    """Upsert changes by product id in arrival order, recording each row's ``last_batch_no``.

    The initial catalogue is deduplicated by highest price, then name. Deletes are stored as
    tombstones so that writes are append-only.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        order_by = ["last_batch_no", "change_id", "price", "product_name"]
        return get_latest_per_key(df, ["product_id"], order_by)

    def drop_tombstones(df: DataFrame) -> DataFrame:
        return df.filter(col("op") == APPEND).select(*PRODUCT_COLUMNS, "last_batch_no")

    def to_storage_schema(df: DataFrame) -> DataFrame:
        last_batch_no = col("batch_no").alias("last_batch_no")
        return filter_valid_changes(df).select(
            *PRODUCT_COLUMNS, last_batch_no, "change_id", "op"
        )

    table = MergeOnReadTable(
        products.sparkSession, location, deduplicate, drop_tombstones
    )
    if not table.stored.exists():
        initial_rows = products.withColumn("op", lit(APPEND))
        table.merge(to_storage_schema(initial_rows.to(changes.schema.toNullable())))
    for load, batch in _get_pending_batches(changes, table.stored):
        table.merge(to_storage_schema(batch), load)
    return table


def parse_batch_no(load_id: Column) -> Column:
    """Parse the batch number from a load id. Returns null for versions not created by a batch."""
    return replace(load_id, lit(_LOAD_PREFIX)).try_cast("int").alias("batch_no")


def _get_pending_batches(
    changes: DataFrame, table: VersionedTable
) -> list[tuple[Load, DataFrame]]:
    """Return a ``(load, rows)`` pair for each uncommitted batch, oldest first."""
    checksums = sorted(changes.groupBy("batch_no").agg(checksum(changes)).collect())
    loads = {
        Load(f"{_LOAD_PREFIX}{batch_no}", digest): batch_no
        for batch_no, digest in checksums
    }
    pending_loads = [load for load in loads if not table.has_load(load)]
    return [
        (load, changes.filter(col("batch_no") == loads[load])) for load in pending_loads
    ]


def stream_current_products(
    spark: SparkSession,
    changes_folder: str,
    table: str,
    options: StreamOptions = StreamOptions(),
    file_format: str = "parquet",
) -> DataFrame:
    """Stream change files, keep the latest change per product, and return the active products.

    Deletes are kept as tombstones so that a late-arriving older append cannot restore a product.
    """
    stream = options.reader(spark).load(
        changes_folder, file_format, SCHEMAS["product_changes"]
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["product_id"], CHANGE_ORDER)

    changes = filter_valid_changes(stream).drop("batch_no")
    latest = merge_into_table(changes, table, deduplicate, options).read()
    return latest.filter(col("op") == APPEND).select(*PRODUCT_COLUMNS, "changed_at")


def build_price_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of names and prices, with ``valid_from`` and ``valid_to``."""

    def build_valid_to(window: WindowSpec) -> dict[str, Column]:
        return {"valid_to": lead("changed_at").over(window)}

    events = filter_valid_changes(changes).drop("batch_no")
    intervals = with_sliding_window(
        events, ["product_id"], CHANGE_ORDER, 1, build_valid_to
    )
    valid_from = col("changed_at")
    periods = intervals.filter(
        (col("op") == APPEND) & ~valid_from.eqNullSafe(col("valid_to"))
    )
    return periods.select(
        "product_id",
        valid_from.alias("valid_from"),
        "valid_to",
        "product_name",
        "price",
    )
