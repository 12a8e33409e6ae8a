"""Load IDs and checksums that distinguish a retried load from a different load with the same ID."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, format_string, isnull, xxhash64

from tallymill.functions.numbers import sum_or_zero

_CHECKSUM_FORMAT = "%s rows of checksum %s"
EMPTY_CHECKSUM = _CHECKSUM_FORMAT % (0, 0)


class LoadChecksumMismatchError(ValueError):
    """Raised when a load reuses a committed load ID with different data."""


class Load(NamedTuple):
    """A write's idempotency key, with a data checksum for when the ID alone is not sufficient."""

    id: str
    checksum: str | None = None


def checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum of row count and content, ignoring row and column order."""
    columns = sorted(df.columns)
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
    return format_string(
        _CHECKSUM_FORMAT, count("*"), sum_or_zero(row_hash).cast("string")
    )


def build_load_with_checksum(load_id: str, df: DataFrame) -> Load:
    """Build a ``Load`` from the given ID and the checksum of ``df``."""
    return Load(load_id, df.agg(checksum(df)).first()[0])
