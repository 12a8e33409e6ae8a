"""Reports on raw log lines. Each parses the lines once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_seconds,
    when,
)

from tallymill.functions.dates import (
    DAY_SECONDS,
    HOUR_SECONDS,
    iso_date,
    utc_day,
    utc_hour,
)
from tallymill.functions.numbers import strict_integer, sum_or_zero
from tallymill.functions.sketches import distinct_sketch
from tallymill.functions.text import full_match
from tallymill.logs import parsing
from tallymill.logs.parsing import (
    extract_errors,
    filter_known_devices,
    request_time,
    extract_timestamped_errors,
)
from tallymill.operators.components import connected_components
from tallymill.operators.joins import skew_aware_join
from tallymill.operators.ranking import get_top_k_rows, weighted_percentiles
from tallymill.plans.lineage import (
    with_pushdown_barrier,
    materialize,
    materialize_if_large,
)

MAX_BYTES_DIGITS = 12
LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}


def summarise_line_quality(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind, plus its errors without a valid timestamp."""
    kind = col("kind")
    rejected_kinds = (parsing.NO_MESSAGE, parsing.SHORT, parsing.OTHER, parsing.BAD_URL)
    is_error = kind == parsing.ERROR
    return (
        parsing.classify_requests(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(count_if(kind == name).alias(f"n_{name}") for name in rejected_kinds),
            count_if(is_error).alias("n_errors"),
            count_if(is_error & request_time().isNull()).alias("n_bad_time"),
        )
    )


def find_malformed_reports(lines: DataFrame) -> DataFrame:
    """Return the lines that the log jobs would quarantine, with their URL and rejection reason."""
    malformed_df = parsing.extract_marked_requests(lines).filter(
        col("kind") == parsing.BAD_URL
    )
    return malformed_df.select(
        "file_name", "line_no", "url", parsing.malformed_url_reason().alias("reason")
    )


def summarise_edge_traffic(lines: DataFrame) -> DataFrame:
    """Aggregate requests, cache hits, server errors and bytes per edge host and day."""
    n_bytes = strict_integer(col("bytes"), MAX_BYTES_DIGITS, signed=False)
    return (
        _get_dated_requests(lines)
        .dropna(subset=["bytes"])
        .groupBy("edge_host", "log_date")
        .agg(
            count("*").alias("n_requests"),
            count_if(col("cache_result").endswith("HIT")).alias("n_cache_hits"),
            count_if(full_match(col("status"), r"5\d\d")).alias("n_server_errors"),
            sum_or_zero(n_bytes).alias("total_bytes"),
        )
    )


def compute_edge_latency_percentiles(lines: DataFrame) -> DataFrame:
    """Compute exact latency percentiles in milliseconds per edge host and day.

    A valid latency is any non-negative decimal number of seconds, rounded to the millisecond.
    Requests with any other value are counted separately as ``n_unreadable``.
    """
    seconds = col("seconds_taken")
    keys = ["edge_host", "log_date"]
    millis = (seconds.try_cast("decimal(22,3)") * 1000).try_cast("bigint")
    latency_counts = materialize(
        _get_dated_requests(lines)
        .groupBy(
            *keys,
            when(full_match(seconds, r"\d+(\.\d*)?|\.\d+"), millis).alias("millis"),
        )
        .agg(count("*").alias("n_requests"))
    )
    n_invalid = sum_or_zero(when(col("millis").isNull(), col("n_requests")))
    invalid_counts = latency_counts.groupBy(*keys).agg(n_invalid.alias("n_unreadable"))
    percentiles = weighted_percentiles(
        latency_counts.dropna(), keys, "millis", "n_requests", LATENCY_PERCENTILES
    )
    return percentiles.join(invalid_counts, keys, "right")


def _get_dated_requests(lines: DataFrame) -> DataFrame:
    """Return requests with a valid date, added as ``log_date``."""
    dated_df = with_pushdown_barrier(
        parsing.parse_requests(lines), log_date=iso_date(col("day"))
    )
    return dated_df.dropna(subset=["log_date"])


def count_daily_errors_by_code(lines: DataFrame) -> DataFrame:
    """Count errors and distinct devices per day, action and error code."""
    return (
        extract_errors(lines)
        .groupBy(utc_day(request_time()).alias("log_date"), "action", "code")
        .agg(count("*").alias("n_errors"), count_distinct("cpe_id").alias("n_devices"))
    )


def get_top_error_devices(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return devices with the ``k`` highest distinct error counts per action, including ties."""
    grouped_errors = filter_known_devices(extract_errors(lines)).groupBy(
        "action", "cpe_id"
    )
    counts = materialize(grouped_errors.agg(count("*").alias("n_errors")))
    return get_top_k_rows(counts, ["action"], "n_errors", k)


def detect_hourly_error_spikes(
    lines: DataFrame, min_errors: int = 5, factor: int = 3
) -> DataFrame:
    """Find hours in which an action's errors exceed ``factor`` times its trailing 24-hour mean.

    The log's first 24 hours are excluded because they lack a full baseline window.
    """
    hourly_errors = extract_timestamped_errors(lines).groupBy(
        "action", utc_hour(col("error_time")).alias("hour_start")
    )
    hourly_errors = materialize(hourly_errors.agg(count("*").alias("n_errors")))
    n_errors = col("n_errors")
    epoch_seconds = unix_seconds("hour_start")
    n_hours = DAY_SECONDS // HOUR_SECONDS
    baseline_window = (
        Window.partitionBy("action")
        .orderBy(epoch_seconds)
        .rangeBetween(-DAY_SECONDS, -1)
    )
    return (
        hourly_errors.withColumn(
            "before", coalesce(F.sum(n_errors).over(baseline_window), lit(0))
        )
        .filter(
            epoch_seconds
            >= hourly_errors.select(F.min(epoch_seconds)).scalar() + DAY_SECONDS
        )
        .filter(
            (n_errors >= min_errors) & (n_errors * n_hours > col("before") * factor)
        )
        .select(
            "action",
            "hour_start",
            n_errors,
            (col("before") / n_hours).alias("baseline"),
        )
    )


def build_daily_device_sketches(lines: DataFrame) -> DataFrame:
    """Build an error count and a fixed-size HLL sketch of ``devices`` per action and day."""
    return (
        filter_known_devices(extract_timestamped_errors(lines))
        .groupBy("action", utc_day(col("error_time")).alias("log_date"))
        .agg(count("*").alias("n_errors"), distinct_sketch("cpe_id").alias("devices"))
    )


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per action and day using only the daily sketches.

    Each action also gets a rollup row across all days, with a null ``log_date``.
    """
    action, day = col("action"), col("log_date")
    return sketches.groupingSets([[action, day], [action]], action, day).agg(
        F.sum("n_errors").alias("n_errors"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("approx_devices"),
    )


def group_devices_by_shared_address(lines: DataFrame) -> DataFrame:
    """Group failing devices into connected components by shared client address.

    Each device is linked to one hub device per address rather than to every device at that address.
    This yields the same components with at most one edge per device-address pair.
    """
    device_addresses = materialize(
        filter_known_devices(extract_errors(lines))
        .select("cpe_id", "address")
        .distinct()
    )
    known_addresses = device_addresses.filter(col("address") != parsing.UNKNOWN)
    hubs = (
        known_addresses.groupBy("address")
        .agg(F.min("cpe_id").alias("hub"), count("*").alias("n_devices"))
        .filter(col("n_devices") > 1)
    )
    edges = skew_aware_join(
        known_addresses, materialize_if_large(hubs), ["address"]
    ).select("cpe_id", "hub")
    components = connected_components(
        device_addresses.select("cpe_id").distinct(), edges
    )
    return components.toDF("cpe_id", "group_id", "group_size")
