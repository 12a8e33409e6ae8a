"""Statistical tests, as column expressions, that separate random strings from words and identifiers.

A token's encoding is the smallest known alphabet containing all its symbols. Three tests compare
the token with uniform samples from that alphabet. For a random key, each score is approximately
standard normal:

- chi-squared: whether all symbols are equally frequent.
- runs: whether transitions between digits, uppercase, lowercase and punctuation occur at the
  expected rate.
- serial correlation: whether each symbol's value is independent of the previous one.

These tests have little power on short tokens, so the usual hypotheses are reversed. The null
hypothesis is that the token is ordinary text, whose scores are at least
``MIN_STRUCTURE * sqrt(length)`` away from zero. A small p-value is then evidence of randomness,
and only a sufficiently long token can produce one.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    btrim,
    coalesce,
    exp,
    get,
    instr,
    lit,
    log,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from tallymill.llm.expressions import bind, zip_with_next, total

MIN_STRUCTURE = 0.9

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# The character classes of each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper_hex": (_DIGITS, "ABCDEF"),
    "base32": (_UPPER, "234567"),
    "base36": (_DIGITS, _LOWER),
    "upper_base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_UPPER, _LOWER, _DIGITS, "+/"),
    "base64url": (_UPPER, _LOWER, _DIGITS, "-_"),
}

_PLAIN_WORD_OR_NUMBER = "^([A-Z]?[a-z]*+|[A-Z]*+|[0-9]*+)$"


def infer_encoding(token: Column) -> Column:
    """Return the encoding and its constants; null for plain words, numbers and mixed alphabets."""
    encodings = array(
        *(_encoding_constants(name, classes) for name, classes in ENCODINGS.items())
    )
    matches = F.filter(
        encodings, lambda encoding: btrim(token, encoding["alphabet"]) == ""
    )
    return when(~token.rlike(_PLAIN_WORD_OR_NUMBER), get(matches, 0))


def randomness_scores(token: Column, encoding: Column) -> Column:
    """Compute ``uniformity``, ``runs`` and ``serial`` scores for a token of two or more symbols."""
    n = F.length(token).cast("double")
    k = F.length(encoding["alphabet"])

    def compute_scores(values: Column) -> Column:
        def squared_count(symbol: Column) -> Column:
            return (n - F.length(replace(token, symbol))) ** 2

        def get_class(value: Column) -> Column:
            return encoding["classes"].substr(value, lit(1))

        def centred_product(a: Column, b: Column) -> Column:
            return (a - (k + 1) / 2) * (b - (k + 1) / 2)

        sum_squares = total(
            transform(split(encoding["alphabet"], ""), squared_count), "double"
        )
        transitions = total(
            zip_with_next(
                values, lambda a, b: (get_class(a) != get_class(b)).cast("int")
            )
        )
        correlation = (
            total(zip_with_next(values, centred_product), "double")
            / (n - 1)
            / ((k * k - 1) / 12)
        )
        excess_transitions = transitions - (n - 1) * encoding["switch_chance"]
        return struct(
            ((sum_squares * k / n - n - (k - 1)) / sqrt(2 * (k - 1))).alias(
                "uniformity"
            ),
            (excess_transitions / sqrt((n - 1) * encoding["switch_variance"])).alias(
                "runs"
            ),
            (correlation * sqrt(n - 1)).alias("serial"),
        )

    return bind(
        transform(split(token, ""), lambda s: instr(encoding["alphabet"], s)),
        compute_scores,
    )


def p_value(scores: Column, length: Column) -> Column:
    """Upper-bound the probability that ordinary text of this length scores this close to zero."""
    distance = sqrt(
        scores["uniformity"] ** 2 + scores["runs"] ** 2 + scores["serial"] ** 2
    )
    return bind(distance - MIN_STRUCTURE * sqrt(length), _normal_cdf)


def select_significant_tokens(tokens: Column, max_fdr: float) -> Column:
    """Filter an array of tokens with ``p`` and ``length`` fields to those to report as random.

    Uses the Benjamini-Hochberg procedure with weights that increase with token length (Genovese,
    Roeder and Wasserman, 2006) to keep the false discovery rate at or below ``max_fdr``.
    """

    def apply_step_up(total_weight: Column) -> Column:
        def with_weighted_p(token: Column) -> Column:
            weighted_p = token["p"] * total_weight / log(token["length"])
            return struct(weighted_p.alias("level"), token.alias("token"))

        def take_significant(ranked: Column) -> Column:
            passing_ranks = transform(
                ranked, lambda r, i: when(r["level"] <= (i + 1) * max_fdr, i + 1)
            )
            return F.slice(
                ranked["token"], 1, coalesce(array_max(passing_ranks), lit(0))
            )

        return bind(sort_array(transform(tokens, with_weighted_p)), take_significant)

    return bind(
        total(transform(tokens, lambda token: log(token["length"])), "double"),
        apply_step_up,
    )


def _encoding_constants(name: str, classes: tuple[str, ...]) -> Column:
    alphabet = "".join(classes)
    p_same_pair, p_same_triple = (
        sum((len(c) / len(alphabet)) ** n for c in classes) for n in (2, 3)
    )
    # Adjacent transitions share a symbol, so the variance includes twice their covariance.
    variance = p_same_pair * (1 - p_same_pair) + 2 * (p_same_triple - p_same_pair**2)
    return struct(
        lit(name).alias("name"),
        lit(alphabet).alias("alphabet"),
        lit("".join(str(i) * len(c) for i, c in enumerate(classes))).alias("classes"),
        lit(1 - p_same_pair).alias("switch_chance"),
        lit(variance).alias("switch_variance"),
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with Page's logistic formula (maximum error 0.00015)."""
    return 1 / (1 + exp(-1.5976 * z - 0.070566 * z**3))
