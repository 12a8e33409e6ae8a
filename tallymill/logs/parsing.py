"""Parse raw access-log lines into requests and device errors.

Each line is a JSON object whose ``message`` contains the whitespace-delimited request fields.
Set-top boxes report an error by requesting a URL such as
``http://omwssu.example/errors/DEVICE/ACTION/MAJOR/MINOR/DETAIL``.

The parsers take a DataFrame with a ``line_text`` column and work the same in batch and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    split,
    try_parse_json,
    try_variant_get,
    when,
)

from tallymill.functions.dates import parse_utc_timestamp
from tallymill.functions.text import parse_strict_json
from tallymill.plans.lineage import with_pushdown_barrier

LINE_SCHEMA = "message string"

# Zero-based field positions in a message, and the placeholder for unknown values.
FIELD_POSITIONS = {
    "edge_host": 0,
    "day": 1,
    "clock": 2,
    "seconds_taken": 3,
    "address": 4,
    "url": 12,
    "status": 18,
    "cache_result": 19,
    "bytes": 20,
}
UNKNOWN = "-"

# The marker identifies error report URLs; the pattern captures host and path, device, action and
# code. The atomic group does not affect matches, but long URLs full of slashes fail in linear time.
ERROR_MARKER = "omwssu"
ERROR_URL_PATTERN = r"(?>(.*?/errors)/(.*?)/)(.*?)/(\d+/\d+)"
URL_PARTS = ("fqdn", "cpe_id", "action", "code", "detail")

# Line categories in order of precedence. The first match becomes the line's ``kind``.
NO_MESSAGE = "no_message"
SHORT = "short"
OTHER = "other"
BAD_URL = "bad_url"
ERROR = "error"


def parse_requests(lines: DataFrame) -> DataFrame:
    """Add ``has_message`` and the ``FIELD_POSITIONS`` fields as strings, null where missing."""
    line = col("line_text")
    message = col("_message")
    parsed_df = lines.withColumn(
        "_message", parse_strict_json(line, LINE_SCHEMA)["message"]
    )
    tokens = when(_is_json_string(message, line), split(message, r"\s+"))
    split_df = with_pushdown_barrier(parsed_df, _words=tokens)
    fields = {
        name: get("_words", position) for name, position in FIELD_POSITIONS.items()
    }
    has_message = col("_words").isNotNull()
    return split_df.withColumns({"has_message": has_message, **fields}).drop(
        "_message", "_words"
    )


def classify_requests(lines: DataFrame) -> DataFrame:
    """Parse requests and add their ``kind`` and, for errors, the ``URL_PARTS`` columns."""
    url, parts = col("url"), col("_parts")
    # URLs contain no whitespace, so one match can return all capture groups delimited by spaces.
    delimited_groups = regexp_replace(
        url, rf"(?s)\A{ERROR_URL_PATTERN}", "$1 $2 $3 $4 "
    )
    marked_parts = when(url.contains(ERROR_MARKER), split(delimited_groups, " "))
    is_error = array_size(parts) == len(URL_PARTS)
    kind = (
        when(~col("has_message"), NO_MESSAGE)
        .when(url.isNull(), SHORT)
        .when(parts.isNull(), OTHER)
        .when(is_error, ERROR)
        .otherwise(BAD_URL)
    )
    columns = {name: when(is_error, parts[i]) for i, name in enumerate(URL_PARTS)}
    split_df = with_pushdown_barrier(parse_requests(lines), _parts=marked_parts)
    return split_df.withColumns({"kind": kind, **columns}).drop("_parts")


def request_time() -> Column:
    """Return the request timestamp, or null if ``day`` and ``clock`` do not form a valid one."""
    return parse_utc_timestamp(col("day"), col("clock"))


def extract_marked_requests(lines: DataFrame) -> DataFrame:
    """Return classified requests whose URL has the error marker, including malformed ones."""
    # Filter out other traffic before parsing JSON. Only a \u escape could hide the marker.
    line = col("line_text")
    candidates = lines.filter(line.contains(ERROR_MARKER) | line.contains("\\u"))
    return classify_requests(candidates).filter(col("kind").isin(ERROR, BAD_URL))


def extract_errors(lines: DataFrame) -> DataFrame:
    """Return one row per well-formed error report."""
    return extract_marked_requests(lines).filter(col("kind") == ERROR)


def extract_timestamped_errors(lines: DataFrame) -> DataFrame:
    """Return errors with a valid timestamp, added as ``error_time``."""
    timestamped_df = with_pushdown_barrier(
        extract_errors(lines), error_time=request_time()
    )
    return timestamped_df.filter(col("error_time").isNotNull())


def filter_known_devices(errors: DataFrame) -> DataFrame:
    """Return errors with a non-empty device id."""
    return errors.filter(col("cpe_id") != "")


def malformed_url_reason() -> Column:
    """Return the reason an error report URL is malformed: 'no_error_path' or 'no_code'."""
    return when(col("url").contains("/errors/"), "no_code").otherwise("no_error_path")


def _is_json_string(message: Column, line: Column) -> Column:
    """Check whether the message was a JSON string, since Spark coerces other types to strings.

    A line is re-parsed only if its message could be an array, an object or an unquoted scalar.
    """
    is_plain_text = message.contains(" ") & ~(
        message.startswith("[") | message.startswith("{")
    )
    value = try_variant_get(try_parse_json(line), "$.message", "variant")
    return is_plain_text | coalesce(schema_of_variant(value) == "STRING", lit(True))
