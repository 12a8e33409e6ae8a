"""Heuristic quality rules, evaluated once into a table of metrics and failure bitmasks.

Scanning the text is the expensive step, so it is done once, without a shuffle. Policies and
ablations only need the resulting ``failed_bits``, which makes them cheap to change and compare.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_count,
    bitwise_not,
    col,
    expr,
    flatten,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.expressions import (
    WHITESPACE_CHARS,
    bind,
    index_range,
    zip_with_next,
    text_or_empty,
    total,
    split_words,
)
from tallymill.plans.lineage import with_pushdown_barrier

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Failure condition per rule. A rule's position is its bit in stored results, so only append.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "stutter": "100 * n_stutters > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}

BASE_RULES = ("too_short", "repeated_phrases")


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - RULES.keys():
        raise ValueError(f"there is no rule named {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``strict`` rule and at most ``tolerance`` ``lenient`` rules."""

    version: int
    strict: Sequence[str]
    lenient: Sequence[str] = ()
    tolerance: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_lenient = bit_count(failed_bits.bitwiseAND(rules_to_bitmask(self.lenient)))
        return (failed_bits.bitwiseAND(rules_to_bitmask(self.strict)) == 0) & (
            n_lenient <= self.tolerance
        )


# Published versions are immutable, so that corpus builds stay reproducible.
POLICIES = {
    1: QualityPolicy(1, strict=BASE_RULES),
    2: QualityPolicy(
        2,
        strict=(
            *BASE_RULES,
            "repeated_lines",
            "stutter",
            "symbols",
            "few_letters",
            "shouting",
        ),
        lenient=("short_words", "long_words", "bullets", "ellipses"),
        tolerance=1,
    ),
}
LATEST_POLICY = POLICIES[max(POLICIES)]


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics for the full ``text``, and ``failed_bits`` for each row.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters from ``SYMBOLS``,
    and ``n_stutters`` counts words equal to the previous word. Blank lines are ignored, and
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words covered by
    an 8-gram that occurs more than once in the text. Null text is treated as empty and fails only
    ``too_short``. Duplicate rows and null ids get no special handling. No other column is read.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_docs = with_pushdown_barrier(
        docs.select("doc_id", text_or_empty("text").alias("text")),
        words=split_words(text),
        lines=F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ),
    )

    def count_matching_lines(regex: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(regex)))

    joined_words = array_join(words, "")
    metrics = {
        "n_words": size(words),
        "word_chars": length(joined_words),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": total(zip_with_next(words, lambda a, b: (a == b).cast("int"))),
        "n_letters": length(regexp_replace(joined_words, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching_lines(rf"^[{WHITESPACE_CHARS}]*[-*•‣◦]"),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    metrics_df = with_pushdown_barrier(
        split_docs, **{k: v.cast("bigint") for k, v in metrics.items()}
    )
    failures = [
        expr(rule).cast("bigint") * (1 << bit)
        for bit, rule in enumerate(RULES.values())
    ]
    return metrics_df.select("doc_id", *metrics, sum(failures).alias("failed_bits"))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = LATEST_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that determined it."""
    columns = {
        "kept": policy.keeps(col("failed_bits")),
        "policy_version": lit(policy.version),
    }
    return rule_results.withColumns(columns)


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = LATEST_POLICY
) -> DataFrame:
    """Count the documents that fail each ``rule`` and the effect of changing it in the policy.

    ``n_regained`` documents would pass if the rule were removed, and ``n_lost`` would be rejected
    if it were made strict. Documents are pre-aggregated by bitmask. Empty input returns no rows.
    """
    bitmask = col("failed_bits")
    rule_bit = col("bit")
    n = col("count")
    fails_rule = bitmask.bitwiseAND(rule_bit) != 0
    is_kept = policy.keeps(bitmask)
    conditions = {
        "n_failing": fails_rule,
        "n_regained": ~is_kept
        & policy.keeps(bitmask.bitwiseAND(bitwise_not(rule_bit))),
        "n_lost": is_kept & fails_rule,
    }
    return (
        rule_results.groupBy(bitmask)
        .count()
        .select("*", posexplode(lit(list(RULES))).alias("place", "rule"))
        .withColumn("bit", expr("shiftleft(1L, place)"))
        .groupBy("rule")
        .agg(
            *(
                F.sum(when(cond, n).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    A cheap hash check rules out most texts. Only the rest need an exact comparison.
    """

    def combine_hashes(hashes: Column, width: int) -> Column:
        return bind(
            hashes, lambda h: zip_with_next(h, lambda a, b: xxhash64(a, b), width)
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = combine_hashes(hashes, 1 << power)
    has_duplicate_hash = bind(hashes, lambda h: size(array_distinct(h)) < size(h))

    def build_ngram(start: Column) -> Column:
        phrase = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(xxhash64(phrase), phrase.alias("phrase"), start.alias("start"))

    def get_duplicate_starts(a: Column, b: Column) -> Column:
        starts = array(a["start"], b["start"])
        return when(a["phrase"] == b["phrase"], starts).otherwise(array())

    def count_covered_words(starts: Column) -> Column:
        increments = zip_with_next(
            starts, lambda a, b: least(b - a, lit(REPEAT_WINDOW))
        )
        return when(size(starts) > 0, total(increments) + REPEAT_WINDOW).otherwise(0)

    ngrams = sort_array(
        transform(index_range(size(words) - REPEAT_WINDOW + 1), build_ngram)
    )
    duplicate_starts = sort_array(
        flatten(bind(ngrams, lambda g: zip_with_next(g, get_duplicate_starts)))
    )
    return when(
        has_duplicate_hash, bind(duplicate_starts, count_covered_words)
    ).otherwise(0)
