"""Extract message templates from the free text at the end of error URLs.

Uses frequent-word clustering (Vaarandi, IPOM 2003). Words that occur frequently at the same
position are kept, and all other words are treated as variables. The resulting patterns become
templates if they are themselves frequent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from tallymill.functions.sketches import distinct_sketch
from tallymill.functions.text import percent_decode
from tallymill.logs.parsing import extract_errors
from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize, materialize_if_large

WILDCARD = "<*>"
WORD = r"[^\s/?&=]+"


def extract_error_templates(
    lines: DataFrame, min_support: float = 0.001, min_errors: int = 3
) -> DataFrame:
    """Group all errors by template, with an error count, estimated device count and example.

    A word or pattern is frequent if it occurs in at least a ``min_support`` fraction of errors and
    at least ``min_errors`` errors. An infrequent pattern is assigned the longest template that is a
    word-level prefix of it, or null if there is none. Errors without a detail get the empty pattern.
    """
    masked_details = materialize(_aggregate_masked_details(extract_errors(lines)))
    (n_errors,) = masked_details.agg(F.sum("n_errors")).first()
    is_frequent = col("n_errors") >= max(min_errors, min_support * (n_errors or 0))
    patterns = materialize(
        _aggregate_error_stats(_with_pattern(masked_details, is_frequent), "pattern")
    )
    return _aggregate_error_stats(
        _with_template(patterns, is_frequent), "template"
    ).select(
        "template",
        "n_errors",
        hll_sketch_estimate("devices").alias("approx_devices"),
        "example",
    )


def _aggregate_masked_details(errors: DataFrame) -> DataFrame:
    """Aggregate errors by detail text with numbers masked, which greatly reduces the row count."""
    text = percent_decode(regexp_replace("detail", r"\A/", ""))
    words = transform(
        regexp_extract_all("text", lit(WORD), 0),
        lambda word: when(word.rlike(r"\d"), WILDCARD).otherwise(word),
    )
    return (
        errors.withColumn("text", text)
        .groupBy(words.alias("words"))
        .agg(
            count("*").alias("n_errors"),
            distinct_sketch("cpe_id").alias("devices"),
            F.min("text").alias("example"),
        )
        .withColumn("wording_id", unhex(md5(array_join("words", " "))))
    )


def _with_pattern(masked_details: DataFrame, is_frequent: Column) -> DataFrame:
    """Add ``pattern``: the frequent words, with one wildcard for each run of other words."""
    exploded_words = posexplode("words").alias("position", "word")
    words = masked_details.select("wording_id", "n_errors", exploded_words).filter(
        col("word") != WILDCARD
    )
    word_counts = words.groupBy("position", "word").agg(
        F.sum("n_errors").alias("n_errors")
    )
    frequent_words = materialize_if_large(word_counts.filter(is_frequent))
    frequent_positions = (
        skew_aware_join(words, frequent_words, ["position", "word"], "left_semi")
        .groupBy("wording_id")
        .agg(collect_list("position").alias("kept_positions"))
    )

    def mask_infrequent_word(word: Column, position: Column) -> Column:
        return when(array_contains("kept_positions", position), word).otherwise(
            WILDCARD
        )

    masked_text = array_join(transform("words", mask_infrequent_word), " ")
    pattern = regexp_replace(masked_text, r"<\*>(?: <\*>)++", WILDCARD)
    return masked_details.join(frequent_positions, "wording_id", "left").withColumn(
        "pattern", pattern
    )


def _with_template(patterns: DataFrame, is_frequent: Column) -> DataFrame:
    """Add ``template``: the longest frequent pattern matching exactly or as a word-level prefix."""
    templates = patterns.filter(is_frequent).select(col("pattern").alias("template"))
    words = split("pattern", " ")
    prefixes = patterns.withColumn(
        "n_words", explode(sequence(lit(1), size(words)))
    ).select(
        "pattern", array_join(F.slice(words, 1, col("n_words")), " ").alias("template")
    )
    longest_matches = (
        skew_aware_join(
            prefixes, materialize_if_large(templates), ["template"], "left_semi"
        )
        .groupBy("pattern")
        .agg(F.max("template").alias("template"))
    )
    return patterns.join(longest_matches, "pattern", "left")


def _aggregate_error_stats(df: DataFrame, group_key: str) -> DataFrame:
    return df.groupBy(group_key).agg(
        F.sum("n_errors").alias("n_errors"),
        hll_union_agg("devices").alias("devices"),
        F.min("example").alias("example"),
    )
