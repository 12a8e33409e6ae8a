"""Read and write CSV files with a header and RFC 4180 quoting, resolving columns by name."""

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by
from pyspark.sql.types import StructType

from tallymill.plans.lineage import materialize
from tallymill.session import limit_listing_parallelism
from tallymill.sources.line_files import read_lines, with_line_order
from tallymill.sources.storage import escape_glob

# Maps a column to the alternative header name accepted for it.
COLUMN_ALIASES = {"sale_date": "date"}

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing required columns."""


def read_csv(
    spark: SparkSession,
    location: str,
    schema: str,
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read the ``schema`` columns from a CSV file or directory tree; empty fields become null.

    Files may differ in column order, extra columns and line endings. A missing column or a value
    that does not match its type fails the read. With ``infer_types``, types are inferred from the
    data at the cost of an extra pass.

    Multiline CSV files are not splittable, so each is read by a single task. Supply large inputs
    as many files, or disable ``multi_line`` if no field contains a line break.
    """
    headers_df = read_file_headers(spark, location)
    sample_file_by_header = dict(
        headers_df.groupBy("header").agg(F.min("file_name")).collect()
    )
    for header, file in sample_file_by_header.items():
        if missing := find_missing_columns(header, schema):
            raise MissingColumnsError(f"{file} has no column {', '.join(missing)}")
    if not sample_file_by_header:
        return spark.createDataFrame([], schema)
    paths_by_header = dict.fromkeys(sample_file_by_header, [location])
    if len(sample_file_by_header) > 1:
        headers_df = materialize(headers_df)
        paths_by_header = {
            header: get_files_with_header(headers_df, header)
            for header in sample_file_by_header
        }
    dfs = (
        read_csv_with_header(spark, paths, header, schema, infer_types, multi_line)
        for header, paths in paths_by_header.items()
    )
    return reduce(DataFrame.union, dfs)


def read_file_headers(spark: SparkSession, location: str) -> DataFrame:
    """Return ``file_name`` and ``header`` per non-empty file. CRLF headers keep the trailing CR."""
    lines = with_line_order(read_lines(spark.read.option("lineSep", "\n"), location))
    first_split = lines.filter(
        (col("split_start") == 0) & ~col("line_text").isin("", "\r")
    )
    return first_split.groupBy("file_name").agg(
        min_by("line_text", "line_order").alias("header")
    )


def get_files_with_header(headers_df: DataFrame, header: str) -> list[str]:
    """Return the glob-escaped paths from ``read_file_headers`` that have the given header."""
    rows = headers_df.filter(col("header") == header).select("file_name").collect()
    return [escape_glob(unquote(file_name)) for (file_name,) in rows]


def find_missing_columns(header: str, schema: str) -> list[str]:
    """Return the ``schema`` columns that are missing from the header."""
    return [
        name
        for name in StructType.fromDDL(schema).names
        if _find_column_index(name, header) is None
    ]


def parse_header(header: str) -> list[str]:
    """Parse a header line into unquoted column names."""
    return next(csv.reader([header]))


def read_csv_with_header(
    spark: SparkSession,
    paths: Sequence[str],
    header: str,
    schema: str,
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a header, selecting the ``schema`` columns it contains."""
    fields = {
        _find_column_index(field.name, header): field
        for field in StructType.fromDDL(schema)
    }
    fields.pop(None, None)
    indices = range(len(parse_header(header)))
    # Set the separator explicitly: auto-detection also normalizes line endings in quoted fields.
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    reader = spark.read.options(
        **DIALECT, multiLine=multi_line, mode="FAILFAST", lineSep=line_sep
    )
    if not infer_types:
        types = {
            i: fields[i].dataType.simpleString() if i in fields else "string"
            for i in indices
        }
        reader = reader.schema(
            ", ".join(f"c{i} {data_type}" for i, data_type in types.items())
        )
    with limit_listing_parallelism(spark):
        df = reader.csv(list(paths), inferSchema=infer_types, recursiveFileLookup=True)
    df = df.toDF(*(f"c{i}" for i in indices))
    return df.select(*(col(f"c{i}").alias(field.name) for i, field in fields.items()))


def _find_column_index(column: str, header: str) -> int | None:
    """Return the index of the first match, or None. Ignores case and surrounding whitespace."""
    names = [name.strip().lower() for name in parse_header(header)]
    matches = (
        name for name in (column.lower(), COLUMN_ALIASES.get(column)) if name in names
    )
    return next(map(names.index, matches), None)


def write_csv(df: DataFrame, location: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files that round-trip through ``read_csv``, except empty strings become null."""
    df.write.options(**DIALECT, emptyValue="", maxRecordsPerFile=rows_per_file).csv(
        location
    )
