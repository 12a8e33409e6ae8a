"""Test substring deduplication against a reference that indexes every word n-gram."""

import hashlib
import random
import re

import pytest

from tallymill.llm import queries
from tallymill.llm.substrings import find_long_factors, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_substring_removal(rows, window):
    """Yield (doc_id, word count, removed word count, remaining text) for each row."""

    def get_ngrams(text):
        words = split_words(text)
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        match_starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {i + n for i in match_starts for n in range(window)}
        remaining_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), " ".join(
            remaining_words
        )


def assert_matches_reference(docs, rows, window, **options):
    result = remove_repeated_passages(docs, window, **options).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in result
    ]
    assert_same_rows(actual, reference_substring_removal(rows, window))


def test_sample_table_matches_reference_and_scans_text_once(
    spark, as_if_large, sample_tables, sample_documents
):
    expected = [
        (*id_and_counts, hashlib.sha256(remaining_text.encode()).hexdigest())
        for *id_and_counts, remaining_text in reference_substring_removal(
            sample_documents, 50
        )
    ]
    result = queries.repeated_passages(spark, sample_tables)
    assert_same_rows(result.collect(), expected)
    assert (
        len(
            re.findall(r"FileScan parquet \[doc_id#\w+,text", get_physical_plan(result))
        )
        == 1
    )


@pytest.mark.parametrize(("window", "n_distinct"), [(1, 3000), (9, 2), (50, 500)])
def test_documents_with_shared_passages_match_reference(documents, window, n_distinct):
    rng = random.Random(window)
    texts = [generate_text(0, 300, n_distinct).split(), ["la"] * 200]
    for seed in range(150):
        words = []
        for source in rng.choices(texts, k=rng.randrange(4)):
            start = rng.randrange(len(source) + 1)
            words += source[start : start + window + rng.choice([-1, 0, 1, 30, 200])]
            words += generate_text(
                seed + len(words), rng.choice([0, 1, 20]), n_distinct
            ).split()
        texts.append(words)
    doc_ids = rng.sample(range(-100, 900), len(texts))
    rows = [
        (n, rng.choice(" \n\t").join(words))
        for n, words in zip(doc_ids, texts, strict=True)
    ]
    assert_matches_reference(documents(rows), rows, window, block_windows=7)


def test_edge_case_rows_long_text_and_high_frequency_passage(documents, as_if_large):
    long_text = generate_text(7, 60_000)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(-1000, 60)} {generate_text(n + 500, 5)}",
        )
        for n in range(100, 300)
    ]
    rows += [*EDGE_CASE_ROWS, (2, long_text), (3, long_text[5000:] + long_text)]
    rows += [(None, long_text[:900]), (4, generate_text(9, 60) * 3)]
    rows += [
        (5, long_text[:2000]),
        (5, long_text[:2000]),
        (6, long_text[:3000] + " a"),
        (6, "b " + long_text[:600]),
    ]
    assert_matches_reference(documents(rows), rows, 50)


def test_preserves_remaining_text_and_extra_columns(documents):
    docs = documents([(1, "a b c"), (2, " x\n\na  b\tc\ny z a b c"), (3, None)])
    result = remove_repeated_passages(docs, window=3)
    assert set(result.columns) == {*docs.columns, "n_removed", "removed_spans"}
    _, second, third = result.orderBy("doc_id").collect()
    assert (second.text, second.removed_spans) == (" x\n\ny z ", [(1, 4), (6, 9)])
    assert (third.text, third.n_words, third.key, third.c0) == (
        None,
        0,
        "extra",
        "extra",
    )


def test_finds_match_across_greedy_factor_boundary():
    blocks = [b"a b c d e".split(), b"c d e f".split(), b"g h".split()]
    assert list(find_long_factors(b"a b c d e f g h".split(), blocks, window=4)) == [
        (0, 5),
        (2, 6),
    ]


def test_empty_table(documents):
    assert collect_sorted_rows(remove_repeated_passages(documents([]))) == []
