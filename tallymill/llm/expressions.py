"""String and array column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    zip_with,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SUM_BLOCK_SIZE = 256


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def utf8_bytes(col_name: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def split_words(text: Column) -> Column:
    """Split text on whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(
        regexp_replace(
            text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))", " "
        )
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 up to, but not including, ``count``."""
    count = greatest(count, lit(0))
    return F.slice(sequence(lit(0), count), 1, count)


def total(values: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column], step: int = 1
) -> Column:
    """Apply ``combine`` to each element and the element ``step`` positions after it."""
    n_pairs = greatest(size(values) - step, lit(0))
    return zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, step + 1, n_pairs), combine
    )


def in_blocks(values: Column) -> Column:
    """Split an array into small blocks to limit the cost of superlinear operations."""
    n_blocks = ceil(size(values) / _SUM_BLOCK_SIZE).cast("int")
    return transform(
        index_range(n_blocks),
        lambda i: F.slice(values, i * _SUM_BLOCK_SIZE + 1, _SUM_BLOCK_SIZE),
    )


def running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so the sums are computed within blocks and across blocks.
    """

    def scan(elements: Column, initial: Column) -> Column:
        return aggregate(
            elements,
            array(initial.cast("bigint")),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            scan(transform(blocks, lambda b: total(b)), lit(0)), 1, size(blocks)
        )
        return zip_with(
            blocks,
            offsets,
            lambda b, offset: F.slice(scan(b, offset), 2, _SUM_BLOCK_SIZE),
        )

    return flatten(bind(bind(values, in_blocks), scan_blocks))
