"""Detect and redact credentials using known patterns and randomness tests on long tokens.

Everything runs as per-row column expressions, so no shuffle is needed.
"""

from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    element_at,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallymill.llm.expressions import bind, in_blocks, running_totals, text_or_empty
from tallymill.llm.randomness import (
    randomness_scores,
    select_significant_tokens,
    infer_encoding,
    p_value,
)
from tallymill.plans.lineage import with_pushdown_barrier

MAX_FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"
RANDOM = "random"


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    kind: str
    regex: str
    group: int
    min_length: int


# A value assigned to a credential-like name, an AWS access key id, and a long hexadecimal string.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", group=0, min_length=18),
    SecretPattern("hex", "[0-9a-f]{16,}", group=0, min_length=16),
)

_CANDIDATE_PATTERN = SecretPattern(RANDOM, r"[\w+/-]{20,}", group=0, min_length=20)


def with_secrets(
    docs: DataFrame,
    max_fdr: float = MAX_FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start and
    then by kind, in ``PATTERNS`` order with ``random`` last. Matches of the same kind are leftmost
    and non-overlapping; matches of different kinds may overlap. The false discovery rate among a
    document's random tokens is at most ``max_fdr``.

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the name.

    Null text has no secrets, rows are scanned independently, and an existing ``secrets`` column is
    overwritten.
    """
    text = text_or_empty("text")
    matches_by_kind = [
        _find_matches(text, pattern, whole_matches) for pattern in PATTERNS
    ]
    matches_by_kind.append(
        _find_random_tokens(_find_matches(text, _CANDIDATE_PATTERN), max_fdr)
    )
    kinds = lit([pattern.kind for pattern in (*PATTERNS, _CANDIDATE_PATTERN)])

    def to_sort_keys(kind_idx: int, matches: Column) -> Column:
        return transform(
            matches, lambda m: array(m.start, lit(kind_idx), m.start + m.length)
        )

    def to_span_struct(span: Column) -> Column:
        kind = get(kinds, span[1].cast("int"))
        return struct(kind.alias("kind"), span[0].alias("start"), span[2].alias("end"))

    spans = sort_array(
        flatten(array(*starmap(to_sort_keys, enumerate(matches_by_kind))))
    )
    return with_pushdown_barrier(
        docs.drop("secrets"), secrets=transform(spans, to_span_struct)
    )


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace the secrets in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Null text and text without secrets are unchanged.
    """
    scanned = with_secrets(docs.select("text", struct("*").alias("row")))
    text, secrets = col("text"), col("secrets")
    redacted = array_join(
        _extract_substrings(text, _find_gaps(secrets, F.length(text))), placeholder
    )
    row = col("row").withField(
        "text", when(size(secrets) > 0, redacted).otherwise(text)
    )
    return scanned.select(row.alias("row")).select("row.*")


def _find_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return the ``start``, ``length`` and ``token`` of each secret that matches ``pattern``.

    With ``whole_matches``, ``start`` and ``length`` cover the entire match. Spark does not return
    match offsets, so they are computed from a cumulative sum of match and gap lengths.
    """
    regex = lit(pattern.regex)

    def locate_matches(matches: Column) -> Column:
        def extract_secret(match: Column, end: Column) -> Column:
            token = regexp_extract(match, pattern.regex, pattern.group)
            length = F.length(match if whole_matches else token)
            return struct(
                (end - length).alias("start"),
                length.alias("length"),
                token.alias("token"),
            )

        gaps = F.slice(split(text, regex, size(matches) + 1), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        secrets = when(
            size(matches) > 0,
            zip_with(matches, running_totals(lengths), extract_secret),
        )
        secrets = coalesce(secrets, array())
        return F.filter(secrets, lambda m: F.length(m["token"]) >= pattern.min_length)

    return bind(regexp_extract_all(text, regex, 0), locate_matches)


def _find_random_tokens(candidates: Column, max_fdr: float) -> Column:
    def with_p_value(match: Column) -> Column:
        def compute_p_value(encoding: Column) -> Column:
            scores = randomness_scores(match["token"], encoding)
            return when(
                encoding.isNotNull(),
                bind(scores, lambda s: p_value(s, match["length"])),
            )

        return match.withField(
            "p", bind(infer_encoding(match["token"]), compute_p_value)
        )

    scored = F.filter(
        transform(candidates, with_p_value), lambda match: match["p"].isNotNull()
    )
    return bind(scored, lambda tokens: select_significant_tokens(tokens, max_fdr))


def _find_gaps(spans: Column, text_length: Column) -> Column:
    """Return the start and end of the text before, between and after possibly overlapping spans.

    With starts and ends sorted independently, a gap exists where the i-th end precedes start i + 1.
    """
    ends = array_prepend(sort_array(spans["end"]), lit(0).cast("bigint"))
    starts = array_append(spans["start"], text_length.cast("bigint"))
    gaps = zip_with(
        ends, starts, lambda end, start: array(end, start).cast("array<int>")
    )
    return F.filter(gaps, lambda gap, i: (gap[0] < gap[1]) | i.isin(0, size(spans)))


def _extract_substrings(text: Column, ranges: Column) -> Column:
    """Return the substring of ``text`` for each range.

    Seeking to a code point scans from the start of the string, so larger chunks are sliced first.
    """

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return source.substr(start + 1, end - start)

    def extract_block(block: Column) -> Column:
        offset = block[0][0]
        return bind(
            slice_text(text, offset, element_at(block, -1)[1]),
            lambda chunk: transform(
                block, lambda r: slice_text(chunk, r[0] - offset, r[1] - offset)
            ),
        )

    return flatten(transform(bind(ranges, in_blocks), extract_block))
