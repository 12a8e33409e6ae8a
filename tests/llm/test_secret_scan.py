"""Test secret patterns against Python's `re` module, and randomness checks on keys and identifiers.

All credentials in this module are synthetic.
"""

import hashlib
import random
import re
import statistics

from pyspark.sql.functions import array_contains, col

from tallymill.llm import queries, randomness
from tallymill.llm.secret_scan import redact_secrets, with_secrets
from tests.llm.support import EDGE_CASE_ROWS, assert_runs_in_jvm
from tests.support import assert_same_rows, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
VOCABULARY = (
    "get set abstract factory manager request handler default window buffer index value service "
    "provider context exception stream reader config client session table column partition"
).split()


def reference_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (regex, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detection_rate(documents, tokens):
    scanned_df = with_secrets(
        documents(enumerate(f"see {token} here" for token in tokens))
    )
    return scanned_df.filter(array_contains("secrets.kind", "random")).count() / len(
        tokens
    )


def test_sample_table_matches_reference(spark, sample_tables, sample_documents):
    def summarize_spans(text):
        spans = reference_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_RULES)
        return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result = queries.secret_spans(spark, sample_tables)
    assert_runs_in_jvm(result, n_shuffles=0)
    actual = result.collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(n, *summarize_spans(t)) for n, t in sample_documents],
    )
    assert all(
        row.n_random <= row.n_assign + row.n_access + row.n_hex for row in actual
    )


def test_reports_full_assignment_span_when_value_meets_min_length(
    spark, documents, tmp_path
):
    cases = {
        '😀 Token = "0123456789abcdef"': (1, 0, 1, "assign:2:27,hex:11:27"),
        f"api_key':AKIA{'Z' * 14}": (1, 1, 0, "assign:0:27,access:9:27"),
        f"{'0' * 15}apikey={'x' * 12}": (1, 0, 1, "hex:0:16,assign:15:34"),
        f"password = {'x' * 11}": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents(enumerate(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("n_random"), expected
    )


def test_spans_match_reference_for_random_text_edge_cases_and_many_secrets(documents):
    fragments = [*"=:\"' \n😀é", "ToKeN", "api_key", "secret = ", "toKen="]
    fragments += ["AKIA", "0123abcd", "Z9Z9Z9Z"]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=150))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (999, " é ".join(f"{rng.getrandbits(64):016x}" for _ in range(20_000))),
    ]
    actual = [
        (row.doc_id, [tuple(span) for span in row.secrets if span.kind != "random"])
        for row in with_secrets(documents(rows)).collect()
    ]
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])


def test_scores_of_random_keys_are_standard_normal(frame):
    rng = random.Random(1)
    alphabets = {
        name: "".join(classes) for name, classes in randomness.ENCODINGS.items()
    }
    rows = [
        (name, "".join(rng.choices(alphabets[name], k=300)))
        for name in [*alphabets] * 150
    ]
    keys_df = frame("name string, token string", rows)
    keys_df = keys_df.withColumn("encoding", randomness.infer_encoding(col("token")))
    scored_rows = keys_df.withColumn(
        "z", randomness.randomness_scores(col("token"), col("encoding"))
    ).collect()
    assert all(row.name == row.encoding.name for row in scored_rows)
    for name in alphabets:
        for scores in zip(
            *(row.z for row in scored_rows if row.name == name), strict=True
        ):
            assert (
                abs(statistics.mean(scores)) < 0.3
                and 0.8 < statistics.stdev(scores) < 1.2
            )


def test_detects_random_keys_and_ignores_identifiers(documents):
    rng = random.Random(2)
    alphabets = ["".join(classes) for classes in randomness.ENCODINGS.values()]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(32, 65)))
        for _ in range(500)
    ]
    assert detection_rate(documents, keys) >= 0.98

    phrases = [rng.sample(VOCABULARY, rng.randrange(4, 8)) for _ in range(200)]
    identifiers = [
        separator.join(words) for words in phrases for separator in ("", "_", "/")
    ]
    identifiers += [
        "".join(map(str.title, words)) + suffix
        for words in phrases
        for suffix in ("", "2024")
    ]
    identifiers += [*alphabets[2:], "0123456789ABCDEF" * 2, "aA1" * 20, "7" * 40]
    assert detection_rate(documents, identifiers) <= 0.01


def test_fdr_control_uses_length_weighted_step_up_procedure(spark):
    def collect_significant(*tokens):
        df = spark.createDataFrame(
            [(tokens,)], "tested array<struct<p: double, length: int>>"
        )
        return sorted(
            map(
                tuple,
                df.select(
                    randomness.select_significant_tokens(df.tested, 0.05)
                ).first()[0],
            )
        )

    assert collect_significant((0.04, 20), (0.045, 20)) == [(0.04, 20), (0.045, 20)]
    assert collect_significant((0.03, 20), (0.9, 400)) == []
    assert collect_significant((0.03, 400), (0.9, 20)) == [(0.03, 400)]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(documents):
    secret = "0123456789abcdef"
    cases = {
        f'😀 token = "x{secret}y{secret}z" and {secret}': '😀 token = "[SECRET]" and [SECRET]',
        f"{secret}AKIA{'Z' * 16} é": "[SECRET] é",
        f"é{secret}, " * 700: "é[SECRET], " * 700,
    }
    docs = documents([*enumerate(cases), *EDGE_CASE_ROWS])
    expected = documents([*enumerate(cases.values()), *EDGE_CASE_ROWS])
    assert redact_secrets(docs).columns == docs.columns
    assert_same_rows(redact_secrets(docs), expected)


def test_empty_table(documents):
    assert collect_sorted_rows(redact_secrets(documents([]))) == []
