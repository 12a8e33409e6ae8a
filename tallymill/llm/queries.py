"""Queries that run each operator on a full table in a data directory, with production settings.

The operators return texts, spans and token ids. Most of these queries return digests instead, so
that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from tallymill.llm import quality, sentence_pieces
from tallymill.llm.embeddings import find_near_duplicate_vectors
from tallymill.llm.expressions import normalise_whitespace, text_or_empty
from tallymill.llm.packing import pack_pieces, tokenize_into_pieces
from tallymill.llm.piece_table import PieceModel
from tallymill.llm.secret_scan import PATTERNS, RANDOM, with_secrets
from tallymill.llm.simhash import find_near_duplicate_groups
from tallymill.llm.substrings import remove_repeated_passages
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokenizing import resolve_tokenizer_path
from tallymill.llm.toxicity import SeverityModel, fit_severity, with_severity
from tallymill.plans.lineage import materialize
from tallymill.plans.scratch import create_scratch_location

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 0


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, pattern span digest, and all ``spans``."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return with_secrets(
        _read_document_texts(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier documents.

    Returns each document's total and removed word counts, and a digest of the remaining text.
    """
    text_digest = sha2(normalise_whitespace(text_or_empty("text")), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_passages(_read_document_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's position, size and checksum."""
    location = create_scratch_location(spark)
    write_token_files(
        _read_document_texts(spark, data_dir),
        location,
        resolve_tokenizer_path(BYTE_BPE_FILE),
        END_ID,
    )
    return _with_checksum(read_token_files(spark, location))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rule results and return each document's main metrics and policy decision."""
    rule_results = materialize(
        quality.evaluate_rules(_read_document_texts(spark, data_dir))
    )
    base_failed = (
        col("failed_bits").bitwiseAND(quality.rules_to_bitmask(quality.BASE_RULES)) != 0
    )
    return quality.apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failed_bits", "policy_version"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), its group, and whether it is kept."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids`` and whether they decode to the original text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))
    encoded = sentence_pieces.encode(_read_document_texts(spark, data_dir), model)
    return sentence_pieces.decode(encoded, model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (col("decoded") == col("text")).alias("round_trip"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_document_texts(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 2), toxicity probability and prediction."""
    return with_severity(
        _read_document_texts(spark, data_dir), severity_model(spark, data_dir)
    ).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in a 2,048-token sequence."""
    return packing_plan(_read_document_texts(spark, data_dir))


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit the toxicity model on the labelled documents in ``data_dir``."""
    return fit_severity(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning the same columns as ``packed_pieces``."""
    return pack_pieces(
        _with_checksum(
            tokenize_into_pieces(docs, resolve_tokenizer_path(BYTE_BPE_FILE), END_ID)
        )
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
