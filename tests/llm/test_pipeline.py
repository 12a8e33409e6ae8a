"""Test the pipeline on a corpus with injected defects. All toxic text and credentials are synthetic."""

import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.llm.tables import SCHEMAS
from tallymill.plans.lineage import materialize
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import arrow_table, assert_same_rows, collect_sorted_rows


def write_corpus(folder, rows, toxic_ids=()):
    tables = {
        "documents": [
            (n, text, "en", None, text and len(text) or None) for n, text in rows
        ],
        "labels": [(n, 1, int(n in toxic_ids)) for n, _ in rows[:60]],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], table_rows), folder / f"{name}.parquet"
        )
    return str(folder)


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer_file):
    texts = {
        n: generate_text(n, 200) + " you vrexing snarf" * 3 * (n < 20)
        for n in range(60)
    }
    passage = " ".join(texts[30].split()[50:110])
    dirty_texts = {
        100: f"{generate_text(100, 200)} vrexing snarf, you vrexing snarf",
        101: texts[25].title(),
        102: f"{generate_text(102, 80)}\n{passage}\n{generate_text(-5102, 80)}",
        103: passage,
        104: f"{generate_text(104, 50)} password: correct-horse-battery",
        105: None,
    }
    corpus_dir = write_corpus(
        tmp_path, list((texts | dirty_texts).items()), toxic_ids=range(20)
    )

    expected_texts = {n: texts[n] for n in range(20, 60)} | {
        102: f"{generate_text(102, 80)}\n{generate_text(-5102, 80)}",
        104: f"{generate_text(104, 50)} password: [SECRET]",
        105: "",
    }
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected_tokens = {
        n: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for n, text in expected_texts.items()
    }
    packed_df = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "ids_crc32")
    assert_same_rows(
        packed_df,
        [(n, zlib.crc32(token_ids)) for n, token_ids in expected_tokens.items()],
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, documents, tmp_path):
    corpus_dir = write_corpus(tmp_path, EDGE_CASE_ROWS)
    docs = documents(EDGE_CASE_ROWS).selectExpr(
        "*", "CAST(length(text) AS bigint) AS n_chars"
    )
    expected = docs.filter("doc_id IS NULL OR doc_id NOT IN (9002, 9003)").distinct()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == expected.dtypes
    assert_same_rows(docs, expected)


def test_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [])))
        == []
    )
