"""Pipeline that turns raw documents into a packing plan for training sequences.

The stages filter toxic documents, drop near-duplicates, remove repeated passages, redact secrets
and pack the result. Each stage writes Parquet to shared storage and the next stage reads it back,
so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tallymill.llm.queries import packing_plan, severity_model
from tallymill.llm.secret_scan import redact_secrets
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.substrings import remove_repeated_passages
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.toxicity import drop_toxic
from tallymill.plans.scratch import create_scratch_location, scratch_scope
from tallymill.sources.tables import write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, dropping any document this empties."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    remaining = deduped.filter("n_removed = 0 OR n_removed < n_words")
    rows = remaining.select(col("row").withField("text", col("text")).alias("row"))
    return _with_char_count(rows.select("row.*"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. No documents are dropped, and null text stays null."""
    return _with_char_count(redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 token ids."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("secret_scans", without_secrets),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields an empty plan."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        location = create_scratch_location(spark)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), location)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )
