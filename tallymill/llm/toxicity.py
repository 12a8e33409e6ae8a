"""Score document toxicity using ordinal regression on sparse text features.

Terms are lowercased words and their byte prefixes, which generalize to inflected forms. Features
are the log frequencies of terms that are significantly more common in toxic examples, weighted by
their log-count ratios (Wang and Manning, 2012). The model is fitted on a bounded sample of labelled
documents and then scores the full text of every document without a shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    log,
    log1p,
    make_valid_utf8,
    when,
    xxhash64,
)

from tallymill.llm.arrays import (
    lengths_to_offsets,
    find_word_spans,
    mix64,
    run_positions,
    iter_row_chunks,
    iter_text_chunks,
    hash_words,
    word_prefixes,
)
from tallymill.llm.expressions import text_or_empty
from tallymill.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal

MAX_EXAMPLES = 30_000
MAX_FEATURES = 4096
STEM_BYTES = (4, 6)
L2_PENALTY = 0.1
MIN_TOXIC_PROBABILITY = 0.5

# Minimum likelihood-ratio statistic for selecting a term; one term in 2,000 reaches it by chance.
MIN_EVIDENCE = 11.0

# In a large sample even common words are significant. A minimum ratio keeps the features sparse.
MIN_RATIO = 3

# Added to each text's word count so that a single occurrence cannot produce a high term frequency.
SMOOTHING_WORDS = 200

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class SeverityModel:
    """Feature term hashes, their toxicity weights (``leanings``), and the fitted regression."""

    terms: np.ndarray
    leanings: np.ndarray
    regression: OrdinalModel


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    n_grades: int = 3,
    max_examples: int = MAX_EXAMPLES,
) -> SeverityModel:
    """Fit a model of grades 0 (clean) to ``n_grades - 1`` on at most ``max_examples`` labels.

    ``labels`` has ``doc_id`` and either a ``grade`` or a ``toxic`` flag. Flagged documents are
    assigned to the grades above 0 by quantile of their feature sum. The sample consists of the
    labels with the lowest id hashes. Null labels and ids are dropped, and each document uses its
    highest label. With no toxic examples, the model classifies everything as clean.
    """
    if n_grades < 2:
        raise ValueError(f"n_grades must be at least 2, not {n_grades}")
    is_graded = "grade" in labels.columns
    sample = (
        labels.select(
            "doc_id", col("grade" if is_graded else "toxic").cast("int").alias("grade")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        .toArrow()
    )
    if not all(0 <= grade < n_grades for grade in sample["grade"].to_pylist()):
        raise ValueError(f"grades must be from 0 to {n_grades - 1}")
    examples = docs.select("doc_id", _valid_text().alias("text")).join(
        broadcast(docs.sparkSession.createDataFrame(sample)), "doc_id"
    )
    terms, term_weights = _select_toxic_terms(examples)
    counts, n_words, grades = _collect_examples(examples, terms)
    if not grades.any():
        return SeverityModel(
            terms, term_weights, OrdinalModel(0 * term_weights, np.full(1, np.inf))
        )
    features = _build_features(counts, n_words, term_weights)
    if not is_graded:
        grades = _flags_to_grades(
            grades > 0, features.times(np.ones(len(terms))), n_grades
        )
    return SeverityModel(
        terms, term_weights, fit_ordinal(features, grades, n_grades, L2_PENALTY)
    )


def with_severity(
    docs: DataFrame, model: SeverityModel, threshold: float = MIN_TOXIC_PROBABILITY
) -> DataFrame:
    """Add ``severity`` (expected grade), ``toxic_chance`` (probability of grade > 0) and ``toxic``.

    Existing columns of those names are replaced. Rows are scored independently, and text with no
    feature terms, including null or empty text, is never flagged as toxic.
    """
    scores = _severity_scores(model, threshold)
    return docs.withColumns(
        {name: scores[name] for name in ("severity", "toxic_chance", "toxic")}
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = MIN_TOXIC_PROBABILITY
) -> DataFrame:
    """Drop the rows that ``with_severity`` would flag as toxic, leaving the columns unchanged."""
    return docs.filter(~_severity_scores(model, threshold)["toxic"])


def _severity_scores(model: SeverityModel, threshold: float) -> Column:
    def score_chunk(texts: pa.Array) -> pa.Array:
        counts, n_words = _count_terms(texts, model.terms)
        exceedance_probs = model.regression.chances_above(
            _build_features(counts, n_words, model.leanings)
        )
        is_toxic = (exceedance_probs[:, 0] >= threshold) & np.isin(
            np.arange(len(texts)), counts.rows
        )
        columns = {
            "severity": exceedance_probs.sum(axis=1),
            "toxic_chance": exceedance_probs[:, 0],
            "toxic": is_toxic,
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf("severity double, toxic_chance double, toxic boolean")
    def severity(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    return severity(_valid_text())


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty("text"))


def _select_toxic_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the top toxic terms by Dunning's test, and their log ratios scaled to at most 1."""
    is_toxic = col("grade") > 0
    n_toxic, n_clean = examples.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    toxic_freq = col("toxic")
    clean_freq = col("clean")

    def log_likelihood(doc_freq: Column, n: int) -> Column:
        return sum(
            when(k > 0, k * log(k / n)).otherwise(0) for k in (doc_freq, n - doc_freq)
        )

    alt_log_likelihood = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
        clean_freq, n_clean
    )
    top_terms = (
        examples.mapInArrow(
            _document_frequencies, "term bigint, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(F.sum(toxic_freq).alias("toxic"), F.sum(clean_freq).alias("clean"))
        .filter(toxic_freq * n_clean > MIN_RATIO * clean_freq * n_toxic)
        .withColumn(
            "evidence",
            2
            * (
                alt_log_likelihood
                - log_likelihood(toxic_freq + clean_freq, n_toxic + n_clean)
            ),
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(MAX_FEATURES)
    )
    log_ratio = log1p(
        (toxic_freq + 0.5) / (clean_freq + 0.5) * ((n_clean + 1) / (n_toxic + 1))
    )
    terms, log_ratios = (
        column.to_numpy()
        for column in top_terms.select("term", log_ratio).toArrow().columns
    )
    return terms, log_ratios / log_ratios.max(initial=1)


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_chunks(batches):
        rows, terms, _ = _extract_terms(batch["text"])
        encoded = pa.array(terms).dictionary_encode()
        counts = _build_count_matrix(
            rows, encoded.indices.to_numpy(), (len(batch), len(encoded.dictionary))
        )
        is_toxic = batch["grade"].to_numpy()[counts.rows] > 0
        toxic_freq, clean_freq = (
            np.bincount(counts.columns[class_mask], minlength=counts.shape[1])
            for class_mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": encoded.dictionary, "toxic": toxic_freq, "clean": clean_freq}
        )


def _collect_examples(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect term counts, word counts and grades, deduplicated and sorted by ``doc_id`` hash."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_chunks(batches):
            counts, n_words = _count_terms(batch["text"], terms)
            offsets = lengths_to_offsets(
                np.bincount(counts.rows, minlength=len(batch))
            ).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, v.astype(np.int32))
                for v in counts[1:3]
            )
            names = ["doc_id", "grade", "n_words", "columns", "counts"]
            yield pa.record_batch(
                [batch["doc_id"], batch["grade"], n_words, *list_arrays], names
            )

    schema = "doc_id bigint, grade int, n_words bigint, columns array<int>, counts array<int>"
    summaries = examples.withColumn("doc_id", xxhash64("doc_id")).mapInArrow(
        summarise, schema
    )
    table = summaries.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    rows, _ = run_positions(pc.list_value_length(table["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "counts")
    )
    counts = SparseRows(rows, columns, values, (len(table), len(terms)))
    return counts, table["n_words"].to_numpy(), table["grade"].to_numpy()


def _flags_to_grades(
    is_toxic: np.ndarray, scores: np.ndarray, n_grades: int
) -> np.ndarray:
    thresholds = np.quantile(
        scores[is_toxic], np.arange(1, n_grades - 1) / (n_grades - 1)
    )
    return np.where(is_toxic, 1 + np.searchsorted(thresholds, scores), 0)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each term occurrence, and the word count of each text."""
    words = find_word_spans(pc.utf8_lower(texts), _PUNCTUATION_AS_SPACE)
    n_words = np.diff(words.bounds)
    word_rows = np.repeat(np.arange(len(texts)), n_words)
    rows, terms = [word_rows], [hash_words(words)]
    for n_bytes in STEM_BYTES:
        is_longer = words.lengths > n_bytes
        rows.append(word_rows[is_longer])
        terms.append(mix64(word_prefixes(words, n_bytes)[is_longer]))
    return np.concatenate(rows), np.concatenate(terms).view(np.int64), n_words


def _count_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    rows, terms, n_words = _extract_terms(texts)
    columns = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocabulary = columns >= 0
    return (
        _build_count_matrix(
            rows[in_vocabulary], columns[in_vocabulary], (len(texts), len(vocabulary))
        ),
        n_words,
    )


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> SparseRows:
    flat_indices, counts = np.unique(rows * shape[1] + columns, return_counts=True)
    return SparseRows(*np.divmod(flat_indices, shape[1]), counts, shape)


def _build_features(
    counts: SparseRows, n_words: np.ndarray, term_weights: np.ndarray
) -> SparseRows:
    per_thousand_words = 1000 * counts.values / (n_words[counts.rows] + SMOOTHING_WORDS)
    return counts._replace(
        values=term_weights[counts.columns] * np.log1p(per_thousand_words)
    )
