"""Validate feed files against their control lines and split their records into fields.

A valid file has ``HEADER|yyyyMMdd``, its data lines, and ``FOOTER|number of data lines``. Functions
take one row per line, with ``file_name`` and ``line_text``. A file is never collected onto one
node, so it can be of any size. A row with a null ``line_text`` represents an empty file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    split,
    struct,
    when,
)

from tallymill.functions.dates import compact_date
from tallymill.functions.numbers import strict_integer
from tallymill.functions.text import full_match
from tallymill.operators.joins import salted_join
from tallymill.operators.salting import proportional_salt_count
from tallymill.plans.lineage import materialize_if_large
from tallymill.plans.sizes import fits_broadcast

# File format: control line prefixes, field delimiter and record columns.
HEADER = "HEADER"
FOOTER = "FOOTER"
SEPARATOR = "|"
RECORD_COLUMNS = ("col1", "col2", "col3", "col4", "col5")

ACCEPTED = "accepted"
SHORT = "short"

# Ordered from narrowest to widest.
FIELD_TYPES = ("int", "bigint", "double", "string")


class FeedRejectedError(ValueError):
    """Raised in strict mode for a file or line that would otherwise be quarantined."""


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields. Extra fields stay unsplit in one trailing element."""
    return split(line, "\\" + SEPARATOR, len(RECORD_COLUMNS) + 1)


def has_too_few_fields(line_fields: Column) -> Column:
    """Return whether a line has too few fields to be a record."""
    return array_size(line_fields) < len(RECORD_COLUMNS)


def is_control(line: Column) -> Column:
    """Return whether a line is a header or footer. Every other line, even a blank one, is data."""
    return line.startswith(HEADER) | line.startswith(FOOTER)


def extract_control_value(line: Column) -> Column:
    """Extract the header date or footer count as a string, or null if it is missing."""
    return get(split_fields(line), 1)


def audit(lines: DataFrame, order: str = "line_no", strict: bool = False) -> DataFrame:
    """Return each file's ``header_value``, ``footer_count``, data line count and ``status``.

    If a file has multiple headers or footers, the first by ``order`` is used. The status is
    'no_header', 'no_footer', 'bad_footer', 'count_mismatch' or 'accepted'. With ``strict``, any
    status other than 'accepted' raises ``FeedRejectedError``.
    """
    line = col("line_text")
    # A file's data lines share one null grouping key, so they are counted without being sorted.
    control = when(is_control(line), struct(order, line)).alias("control")
    line_counts = lines.groupBy("file_name", control).agg(
        count_if(~is_control(line)).alias("n_data")
    )

    def get_first_control_line(prefix: str) -> Column:
        has_prefix = col("control.line_text").startswith(prefix)
        return F.min(when(has_prefix, col("control")))["line_text"]

    file_summaries = line_counts.groupBy("file_name").agg(
        get_first_control_line(HEADER).alias("header"),
        get_first_control_line(FOOTER).alias("footer"),
        F.sum("n_data").alias("n_data"),
    )
    control_values = {
        "header_value": nullif(extract_control_value(col("header")), lit("")),
        "footer_count": strict_integer(
            extract_control_value(col("footer")), signed=False
        ),
    }
    status = (
        when(col("header_value").isNull(), "no_header")
        .when(col("footer").isNull(), "no_footer")
        .when(col("footer_count").isNull(), "bad_footer")
        .when(col("footer_count") != col("n_data"), "count_mismatch")
        .otherwise(ACCEPTED)
    )
    audit_results = file_summaries.withColumns(control_values).select(
        "file_name", *control_values, "n_data", status.alias("status")
    )
    return require_accepted(audit_results) if strict else audit_results


def require_accepted(audit_results: DataFrame) -> DataFrame:
    """Return the ``audit`` results, or raise ``FeedRejectedError`` if any file was rejected."""
    audit_results = materialize_if_large(audit_results)
    if rejected_file := audit_results.filter(col("status") != ACCEPTED).first():
        raise FeedRejectedError(f"{rejected_file.file_name}: {rejected_file.status}")
    return audit_results


def with_file_audit(
    lines: DataFrame, order: str = "line_no", strict: bool = False
) -> DataFrame:
    """Add each line's ``fields`` and its file's audit ``status`` and header ``date``."""
    return join_audit_results(lines, audit(lines, order, strict))


def join_audit_results(lines: DataFrame, audit_results: DataFrame) -> DataFrame:
    """Inner-join lines to existing ``audit`` results, adding the ``with_file_audit`` columns."""
    header_date = compact_date(col("header_value")).alias("date")
    file_metadata = audit_results.select("file_name", "status", header_date, "n_data")
    file_metadata = materialize_if_large(file_metadata)
    if fits_broadcast(file_metadata):
        joined = lines.join(broadcast(file_metadata), "file_name")
    else:
        # Reuse the audit's line counts to find skewed keys without rescanning the lines.
        salt_count = proportional_salt_count(file_metadata, ["file_name"], "n_data")
        joined = salted_join(lines, file_metadata, ["file_name"], salt_count)
    return joined.drop("n_data").withColumn("fields", split_fields(col("line_text")))


def get_accepted_data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of accepted files, including the ``with_file_audit`` columns."""
    is_data = ~is_control(col("line_text"))
    return with_file_audit(lines).filter(is_data & (col("status") == ACCEPTED))


def infer_types(lines: DataFrame) -> DataFrame:
    """Count non-empty values per file and field, and infer the narrowest type that fits them all."""
    line, value = col("line_text"), col("value")
    number = value.try_cast("bigint")
    get_type_rank = FIELD_TYPES.index
    integer_rank = (
        when(number.between(-(2**31), 2**31 - 1), get_type_rank("int"))
        .when(number.isNotNull(), get_type_rank("bigint"))
        .otherwise(get_type_rank("double"))
    )
    type_rank = (
        when(full_match(value, r"-?\d+"), integer_rank)
        .when(full_match(value, r"-?\d+\.\d+"), get_type_rank("double"))
        .when(value != "", get_type_rank("string"))
    )
    padded_fields = array(*(get("fields", i) for i in range(len(RECORD_COLUMNS))))
    widest_type = coalesce(get(lit(list(FIELD_TYPES)), F.max("rank")), lit("string"))
    return (
        lines.filter(~is_control(line))
        .withColumn("fields", split_fields(line))
        .select("file_name", posexplode(padded_fields).alias("position", "value"))
        .withColumn("rank", type_rank)
        .groupBy("file_name", (col("position") + 1).alias("field_no"))
        .agg(widest_type.alias("inferred_type"), count("rank").alias("n_values"))
    )
