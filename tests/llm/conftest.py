"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tallymill.llm.queries import BYTE_BPE_FILE
from tallymill.llm.tokenizing import resolve_tokenizer_path
from tallymill.session import session_settings
from tests.llm.support import CLASHING_COLUMNS
from tests.support import data_dir


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions: Python tasks start slowly, and three can split any group."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def partitions_kept_apart(spark):
    """Disable AQE coalescing of small partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def documents(frame):
    """Return a factory that builds a documents DataFrame from (doc_id, text) rows.

    Extra columns reuse the operators' intermediate column names to expose name collisions.
    """

    def make_documents(rows):
        extra_columns = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
        return (
            frame("doc_id bigint, text string", rows)
            .coalesce(3)
            .selectExpr("*", *extra_columns)
        )

    return make_documents


@pytest.fixture(scope="session")
def sample_documents():
    """Return the (doc_id, text) rows of the sample table."""
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def tokenizer_file():
    return resolve_tokenizer_path(BYTE_BPE_FILE)
