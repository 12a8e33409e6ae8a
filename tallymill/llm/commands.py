"""CLI commands for ``python -m tallymill.llm``: data processing jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import chat, packing, quality, queries
from tallymill.llm.secret_scan import redact_secrets
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.substrings import WINDOW_WORDS, remove_repeated_passages
from tallymill.llm.token_files import write_token_files
from tallymill.llm.toxicity import drop_toxic, fit_severity


def detoxify(spark: SparkSession, docs: str, labels: str) -> DataFrame:
    """Fit a severity model on the labelled documents and use it to drop toxic documents."""
    docs_df = spark.read.parquet(docs)
    return drop_toxic(docs_df, fit_severity(docs_df, spark.read.parquet(labels)))


def deduplicate(spark: SparkSession, docs: str, max_distance: int = 3) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(spark.read.parquet(docs), max_distance=max_distance)


def cut_repeats(
    spark: SparkSession, docs: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    return remove_repeated_passages(spark.read.parquet(docs), window)


def redact(spark: SparkSession, docs: str) -> DataFrame:
    """Replace the secrets in each document with a placeholder."""
    return redact_secrets(spark.read.parquet(docs))


def measure(spark: SparkSession, docs: str) -> DataFrame:
    """Evaluate all quality rules and return a ledger of the results."""
    return quality.evaluate_rules(spark.read.parquet(docs))


def ablate(
    spark: SparkSession, ledger: str, policy: int = quality.LATEST_POLICY.version
) -> DataFrame:
    """Report each rule's contribution to a policy, using saved rule results."""
    return quality.compute_rule_ablations(
        spark.read.parquet(ledger), quality.POLICIES[policy]
    )


def format_chats(spark: SparkSession, log: str) -> DataFrame:
    """Render a chat event log or a table of completed turns as text with loss spans."""
    log_df = spark.read.parquet(log)
    events = log_df if "kind" in log_df.columns else chat.events_from_turns(log_df)
    return chat.format_conversations(events)


def write_tokens(
    spark: SparkSession, docs: str, output: str, tokenizer: str, end_id: int
) -> None:
    """Write the documents as bit-packed token files."""
    write_token_files(spark.read.parquet(docs), output, tokenizer, end_id)


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    capacity: int = packing.SEQUENCE_CAPACITY,
) -> DataFrame:
    """Pack the documents into training sequences."""
    pieces = packing.tokenize_into_pieces(
        spark.read.parquet(docs), tokenizer, end_id, capacity
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


_REPORTS = (
    queries.embedding_groups,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.secret_spans,
    queries.sentence_piece_ids,
    queries.simhash_groups,
    queries.token_file_contents,
    queries.toxicity_grades,
)

COMMANDS = {
    "clean": {
        "toxic": detoxify,
        "copies": deduplicate,
        "repeats": cut_repeats,
        "secrets": redact,
    },
    "quality": {"measure": measure, "ablate": ablate},
    "prepare": {"chats": format_chats, "tokens": write_tokens, "sequences": pack},
    "query": {report.__name__: report for report in _REPORTS},
}
