"""Test ordinal regression against known parameters and severity scoring on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallymill.llm.ordinal import SparseRows, fit_ordinal
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.toxicity import drop_toxic, fit_severity, with_severity
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, data_dir, collect_sorted_rows

# Synthetic insults, ordered from mild to severe.
INSULTS = ["grumb", "snarf", "vrex"]


def generate_toxic_text(seed, grade):
    rng = random.Random(seed)
    insults = [
        stem + rng.choice(["y!", "ish!", "er!"])
        for stem in INSULTS[:grade]
        for _ in range(2)
    ]
    return " ".join([generate_text(seed, rng.randrange(20, 200)), *insults])


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 4)) * (rng.random((8000, 4)) < 0.6)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    examples = SparseRows(
        *np.nonzero(features), features[features != 0], features.shape
    )
    model = fit_ordinal(examples, grades, n_grades=4, penalty=0.1)
    assert np.allclose(model.weights, weights, atol=0.12)
    assert np.allclose(model.thresholds, thresholds, atol=0.12)


def test_held_out_recall_and_false_positive_rate_on_largest_sample(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    model = fit_severity(docs, labels.filter("doc_id % 4 > 0"))
    held_out = labels.filter("doc_id % 4 = 0").select(
        "doc_id", col("toxic").alias("label")
    )
    scores_by_label = (
        with_severity(docs, model).join(held_out, "doc_id").groupBy("label")
    )
    toxic_rates = dict(scores_by_label.agg(avg(col("toxic").cast("int"))).collect())
    assert toxic_rates[1] >= 0.9 and toxic_rates[0] <= 0.02


def test_severity_matches_held_out_grades_and_edge_cases_are_not_toxic(
    documents, frame
):
    docs = documents(
        [*((n, generate_toxic_text(n, n % 4)) for n in range(600)), *EDGE_CASE_ROWS]
    )
    edge_case_labels = [(0, 0), (1, None), (None, 3), (9001, 0), (9005, 0), (77_777, 2)]
    labels = frame(
        "doc_id bigint, grade int", [(n, n % 4) for n in range(400)] + edge_case_labels
    )
    model = fit_severity(docs, labels, n_grades=4, max_examples=300)
    held_out = with_severity(docs.filter("doc_id BETWEEN 400 AND 599"), model).collect()
    assert all(round(row.severity) == row.doc_id % 4 for row in held_out)

    clean = [*EDGE_CASE_ROWS, (1, generate_text(1, 150_000))]
    toxic = [
        (2, "GRUMBY, Snarfish!"),
        (3, f"{generate_text(1, 150_000)} {'grumby snarfer ' * 1500}"),
    ]
    assert_same_rows(drop_toxic(documents(clean + toxic), model), documents(clean))


def test_empty_training_set_predicts_non_toxic(documents, frame):
    model = fit_severity(documents([]), frame("doc_id bigint, toxic int", []))
    assert collect_sorted_rows(with_severity(documents([]), model)) == []
    scores = with_severity(documents([(1, "grumby")]), model).select(
        "severity", "toxic"
    )
    assert collect_sorted_rows(scores) == [(0.0, False)]


def test_rejects_out_of_range_grades(documents, frame):
    with pytest.raises(ValueError, match="from 0 to 2"):
        fit_severity(documents([]), frame("doc_id bigint, grade int", [(1, 3)]))
