"""Test the corpus CLI commands by chaining their outputs. The chat turn is synthetic."""

import pyarrow.parquet as pq

from tallymill.cli import main
from tallymill.llm.commands import COMMANDS
from tallymill.llm.tables import SCHEMAS
from tallymill.llm.token_files import read_token_range
from tests.llm.support import generate_text
from tests.support import arrow_table


def run(output, *args):
    main(["--save-to", str(output), *map(str, args)], COMMANDS)
    return output


def test_cleans_and_prepares_documents(spark, tmp_path, tokenizer_file):
    docs_path = tmp_path / "docs"
    labels_path = tmp_path / "labels"
    rows = [(1, generate_text(1, 80)), (2, generate_text(1, 80))]
    pq.write_table(arrow_table("doc_id bigint, text string", rows), docs_path)
    pq.write_table(arrow_table(SCHEMAS["labels"], [(1, 1, 0)]), labels_path)
    docs_path = run(tmp_path / "toxic", "clean", "toxic", docs_path, labels_path)
    for subcommand in ("copies", "repeats", "secrets"):
        docs_path = run(tmp_path / subcommand, "clean", subcommand, docs_path)

    packed_path = run(
        tmp_path / "packed", "prepare", "sequences", docs_path, tokenizer_file, 0
    )
    run(
        tmp_path / "unused",
        "prepare",
        "tokens",
        docs_path,
        tmp_path / "tokens",
        tokenizer_file,
        0,
    )
    (sequence,) = pq.read_table(packed_path).to_pylist()
    assert sequence["doc_ids"] == [1]
    assert (
        sequence["ids"] == read_token_range(str(tmp_path / "tokens"), 0, 2048).tobytes()
    )


def test_quality_and_chat_commands(spark, tmp_path):
    input_path = tmp_path / "table"
    turns = arrow_table(
        f"doc_id bigint, {SCHEMAS['conversations']}", [(1, 1, 0, "user", "hi")]
    )
    pq.write_table(turns, input_path)
    rule_results_path = run(tmp_path / "ledger", "quality", "measure", input_path)
    ablations = pq.read_table(
        run(tmp_path / "effects", "quality", "ablate", rule_results_path)
    ).to_pylist()
    assert [ablation["rule"] for ablation in ablations if ablation["n_regained"]] == [
        "too_short"
    ]
    (chat,) = pq.read_table(
        run(tmp_path / "chats", "prepare", "chats", input_path)
    ).to_pylist()
    assert chat["formatted"] == "<|im_start|>user\nhi<|im_end|>\n"
