"""Test conversation reconstruction against a Python reference, and chat template round trips.

All chat turns in this module are synthetic.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tallymill.llm.chat import (
    CHAT_ML,
    ChatTemplate,
    events_from_turns,
    format_conversations,
    reconstruct_conversations,
)
from tests.llm.support import assert_runs_in_jvm
from tests.support import collect_sorted_rows

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def replay_events(events):
    turns = defaultdict(list)
    for conv_id, turn, _, kind, role, text in collect_sorted_rows(set(events)):
        messages = turns[conv_id, turn]
        if kind == "message" or (kind == "delta" and not messages):
            messages.append((role or "", text or ""))
        elif messages and kind in ("delta", "edit", "regenerate", "delete"):
            role, previous_text = messages.pop()
            if kind != "delete":
                messages.append(
                    (role, previous_text * (kind == "delta") + (text or ""))
                )
    conversations = defaultdict(list)
    for (conv_id, _), messages in turns.items():
        conversations[conv_id] += messages
    return conversations


def test_reconstructs_and_formats_event_log(frame):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "delta", "assistant", "Wrong"),
        (1, 0, 3, "edit", None, "Hello </s>"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 5, "delta", None, "Hi "),
        (1, 1, 5, "delta", None, "Hi "),
        (1, 1, 6, "delta", None, "😀"),
    ]
    result = format_conversations(frame(EVENTS_SCHEMA, events[::-1]))
    formatted = "<|im_start|>user\nHello <\\/s><|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
    assert_runs_in_jvm(result, n_shuffles=1)
    assert result.collect() == [(1, 0, formatted, [(61, 65)])]


def test_random_events_with_nulls_and_ties_match_reference(frame):
    rng = random.Random(0)
    kinds = [
        "message",
        "delta",
        "delta",
        "edit",
        "regenerate",
        "delete",
        "typing",
        None,
    ]
    choices = (
        [None, *range(20)],
        [None, -1, *range(9)],
        range(30),
        kinds,
        ["user", "tool", None],
    )
    events = [
        (*map(rng.choice, choices), rng.choice(["a", "b", None])) for _ in range(2000)
    ]
    events += events[:200]
    events_df = frame(EVENTS_SCHEMA, events).selectExpr(
        "*", "1 AS part", "2 AS log", "3 AS messages"
    )
    actual = defaultdict(list)
    for row in (
        reconstruct_conversations(events_df, turns_per_part=4).orderBy("part").collect()
    ):
        actual[row.conv_id] += map(tuple, row.messages)
    assert actual == replay_events(events)


@pytest.mark.parametrize(
    "template", [CHAT_ML, ChatTemplate("[INST]", "</s>", reserved=("[/INST]",))]
)
def test_escaping_prevents_control_token_injection(frame, template):
    rng = random.Random(1)
    control_tokens = [template.opening, template.closing, *template.reserved]
    fragments = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        *"<[\\\\\n\r$1 😀",
    ]
    roles = ["user", "assistant", "assistant", f"odd +%\n{template.closing}", ""]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 12)))
        for n in range(900)
    ]
    turns.append(("assistant", "long <\\ " * 100_000))
    events_df = events_from_turns(
        frame(TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    formatted = col("formatted")
    round_trip_columns = template.parse(formatted), template.under_loss(
        formatted, col("loss_spans")
    )
    rendered_df = format_conversations(events_df, template)
    text, parsed_turns, loss_texts = rendered_df.select(
        formatted, *round_trip_columns
    ).first()
    assert parsed_turns == turns
    assert loss_texts == [content for role, content in turns if role == "assistant"]
    assert [text.count(token) for token in control_tokens] == [len(turns)] * 2 + [
        0
    ] * len(template.reserved)


def test_keeps_duplicate_turns_and_splits_long_conversations(frame):
    rows = [(1, 0, "user", "b"), (1, 0, "user", None), (1, 0, "user", "b")]
    rows += [(2, turn, "user", "x") for turn in range(2500)]
    parts = (
        reconstruct_conversations(events_from_turns(frame(TURNS_SCHEMA, rows)))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert parts[0].messages == [("user", ""), ("user", "b"), ("user", "b")]
    assert [len(part.messages) for part in parts[1:]] == [1024, 1024, 452]


def test_rejects_unsafe_template_and_handles_empty_table(frame):
    with pytest.raises(ValueError, match="must start with a sign"):
        ChatTemplate(opening="<<SYS>>")
    assert collect_sorted_rows(format_conversations(frame(EVENTS_SCHEMA, []))) == []


def test_reconstructs_turns_with_many_events(spark):
    n = 300_000
    kind = "if(id % 2 = 0, 'delta', 'message') AS kind"
    columns = (
        "id % 2 AS conv_id",
        "0 AS turn",
        "id AS seq",
        kind,
        "'user' AS role",
        "'ab' AS text",
    )
    parts_df = reconstruct_conversations(spark.range(2 * n).selectExpr(*columns))
    sizes_df = parts_df.selectExpr(
        "conv_id", "size(messages)", "length(messages[0].text)"
    )
    assert collect_sorted_rows(sizes_df) == [(0, 1, 2 * n), (1, n, 2)]
