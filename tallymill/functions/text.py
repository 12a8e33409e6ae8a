"""Text matching, parsing and decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    replace,
    transform,
    try_url_decode,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strict_json(text: Column, schema_ddl: str) -> Column:
    """Parse exactly one JSON object using ``schema_ddl``. Return null for any other input.

    ``from_json`` stops at the end of the first value, so it would accept two concatenated records.
    Wrapping the text as the first of two array elements forces the parser to consume all of it. The
    second is a sentinel holding the text's hash, so the input cannot forge it and close the array
    early.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped, f"array<struct<{schema_ddl}, _seal string>>", STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(elements: Column) -> Column:
        is_valid = (array_size(elements) == 2) & (get(elements, 1)["_seal"] == sentinel)
        return when(is_valid, elements[0].dropFields("_seal"))

    # Bind the result to a lambda variable so the JSON is parsed once rather than per reference.
    return transform(array(parsed), unwrap_if_valid)[0]


def percent_decode(text: Column) -> Column:
    """Decode the %XX escapes in a URL path. Text with a malformed escape is returned unchanged."""
    plus_escaped = replace(text, lit("+"), lit("%2B"))
    return coalesce(try_url_decode(plus_escaped), text)
