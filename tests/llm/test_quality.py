"""Test quality rules against a Python reference, and filter policies against labelled data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tallymill.llm import quality, queries
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_runs_in_jvm,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_table_matches_reference_and_labels(
    spark, sample_tables, sample_documents
):
    result = queries.quality_verdicts(spark, sample_tables)
    metrics = [(doc_id, *reference_metrics(text)) for doc_id, text in sample_documents]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert_same_rows(result.select(*BASE_COLUMNS, "base_failed"), expected)
    assert result.filter("kept AND base_failed").isEmpty()

    labelled_df = result.join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id"
    )
    by_quality = labelled_df.filter("NOT base_failed").groupBy("quality")
    pass_rates = dict(by_quality.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


def test_metrics_match_reference_for_random_edge_case_and_long_texts(documents):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "b\r\n", "#😀 ", "\t"]
    rows = [(n, "".join(rng.choices(fragments[: 2 + n % 7], k=n))) for n in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        (500, generate_text(1, 100_000, n_distinct=5)),
        (501, "la " * 50_000),
    ]
    rule_results_df = quality.evaluate_rules(documents(rows))
    assert_runs_in_jvm(rule_results_df, n_shuffles=0)
    assert_same_rows(
        rule_results_df.select(*BASE_COLUMNS),
        [(n, *reference_metrics(text)) for n, text in rows],
    )


def test_each_rule_sets_its_own_bit(documents):
    # Synthetic texts, each designed to fail exactly one rule.
    words = generate_text(3, 60).split()
    failing_texts = {
        "too_short": None,
        "repeated_phrases": " ".join(words * 2),
        "repeated_lines": " ".join(words) + "\nmenu" * 5,
        "stutter": " ".join(f"{word} {word}" for word in words),
        "symbols": "# ".join(words),
        "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "long_words": " ".join(word * 3 for word in words),
        "few_letters": " 123456789 ".join(words),
        "shouting": " ".join(words).upper(),
        "bullets": "".join(f" • {word}\n" for word in words),
        "ellipses": "".join(f"{word}... \n" for word in words),
    }
    rule_results_df = quality.evaluate_rules(
        documents(enumerate([*failing_texts.values(), " ".join(words)]))
    )
    expected = [*(quality.rules_to_bitmask([name]) for name in failing_texts), 0]
    assert list(failing_texts) == list(quality.RULES)
    assert_same_rows(
        rule_results_df.select("doc_id", "failed_bits"), enumerate(expected)
    )


@pytest.mark.parametrize("policy", quality.POLICIES.values())
def test_computes_policy_decisions_and_ablations_from_bitmask(frame, policy):
    def passes_policy(failed):
        n_lenient = len(failed & set(policy.lenient))
        return not failed & set(policy.strict) and n_lenient <= policy.tolerance

    rng = random.Random(1)
    failures = [
        set(rng.sample(list(quality.RULES), rng.randrange(4))) for _ in range(500)
    ]
    rule_results_df = frame(
        "failed_bits bigint",
        [(quality.rules_to_bitmask(failed),) for failed in failures],
    )
    expected = [
        (quality.rules_to_bitmask(failed), passes_policy(failed), policy.version)
        for failed in failures
    ]
    assert_same_rows(quality.apply_policy(rule_results_df, policy), expected)

    def reference_ablation(rule):
        rule_failures = [failed for failed in failures if rule in failed]
        n_regained = sum(
            passes_policy(failed - {rule}) and not passes_policy(failed)
            for failed in rule_failures
        )
        return (
            rule,
            len(rule_failures),
            n_regained,
            sum(map(passes_policy, rule_failures)),
        )

    assert_same_rows(
        quality.compute_rule_ablations(rule_results_df, policy),
        map(reference_ablation, quality.RULES),
    )


def test_rejects_unknown_rule_and_handles_empty_table(documents):
    with pytest.raises(ValueError, match="no rule named typo"):
        quality.rules_to_bitmask(["typo"])
    assert (
        collect_sorted_rows(
            quality.compute_rule_ablations(quality.evaluate_rules(documents([])))
        )
        == []
    )
