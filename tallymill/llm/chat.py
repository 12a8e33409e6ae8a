"""Reconstruct conversations from event logs and format them for training in a single shuffle.

An event log has the columns ``conv_id``, ``turn`` (position in the conversation), ``seq`` (arrival
order), ``kind``, ``role`` and ``text``. Within a turn, events are applied in ``seq`` order:

``message``     starts a new message. All other kinds modify the turn's latest message.
``delta``       appends streamed text, starting a new message if there is none.
``edit``        replaces the text.
``regenerate``  discards the text. The event's own text, often empty, starts the new attempt.
``delete``      removes the message.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tallymill.llm.expressions import (
    bind,
    index_range,
    zip_with_next,
    running_totals,
    text_or_empty,
)

TURNS_PER_PART = 1024

_EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_MESSAGES_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as ``opening``, role, newline, text, ``closing``, newline.

    Special tokens in message text are escaped with a backslash after their first character:
    ``</s>`` becomes ``<\/s>``, which in turn becomes ``<\\/s>``. This prevents turn injection, is
    reversible, and leaves all other backslashes unchanged. Roles are percent-encoded.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    # Special tokens from common tokenizers and chat formats, which are also escaped.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        reserved_chars = {token[:1] for token in self._controls} | {"\\", "\n"}
        for token in self._controls:
            if not re.fullmatch(r"[^\w\s\\%+*.-].+", token) or reserved_chars & set(
                token[1:]
            ):
                raise ValueError(
                    f"{token!r} must start with a sign found only at such starts"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in the text."""
        return regexp_replace(text, self._lead_before(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, self._lead_before(r"\\++") + r"\\", "$1")

    def render(self, messages: Column) -> Column:
        """Render messages as a struct of ``formatted`` text and ``loss_spans``.

        Spans cover the message bodies of ``trained_roles``, as end-exclusive code point offsets.
        """
        suffix = self.closing + "\n"

        def build_turn(message: Column) -> Column:
            header = concat(lit(self.opening), url_encode(message["role"]), lit("\n"))
            return struct(
                header.alias("header"),
                self.escape(message["text"]).alias("body"),
                message["role"].isin(list(self.trained_roles)).alias("is_trained"),
            )

        def format_turn(turn: Column) -> Column:
            return concat(turn["header"], turn["body"], lit(suffix))

        def get_loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(suffix)
            body_span = struct(
                (end - length(turn["body"])).alias("start"), end.alias("end")
            )
            return when(turn["is_trained"], body_span)

        def render_turns(turns: Column) -> Column:
            turn_ends = running_totals(
                transform(turns, lambda turn: length(format_turn(turn)))
            )
            return struct(
                array_join(transform(turns, format_turn), "").alias("formatted"),
                array_compact(zip_with(turns, turn_ends, get_loss_span)).alias(
                    "loss_spans"
                ),
            )

        return bind(transform(messages, build_turn), render_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, body = (split(turn, "\n", 2)[i] for i in range(2))
            return struct(
                url_decode(role).alias("role"), self.unescape(body).alias("text")
            )

        turn_pattern = f"(?s){re.escape(self.opening)}(.*?){re.escape(self.closing)}\n"
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 1), parse_turn
        )

    def under_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each loss span."""

        def extract_text(span: Column) -> Column:
            return self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return transform(loss_spans, extract_text)

    def _lead_before(self, backslashes: str) -> str:
        """Build a regex that captures the first character of a special token.

        The character must be followed by the ``backslashes`` pattern and the rest of the token.
        """
        suffixes = defaultdict(list)
        for token in self._controls:
            suffixes[re.escape(token[0])].append(re.escape(token[1:]))
        patterns = (
            f"{first}(?={backslashes}(?:{'|'.join(rest)}))"
            for first, rest in suffixes.items()
        )
        return f"({'|'.join(patterns)})"


CHAT_ML = ChatTemplate()


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``message`` events."""
    seq = lit(None).cast("bigint").alias("seq")
    kind = lit("message").alias("kind")
    return turns.select("conv_id", "turn", seq, kind, "role", "text")


def reconstruct_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final ``messages`` for each ``conv_id`` and ``part``, ordered by turn.

    A part is a range of ``turns_per_part`` turn numbers, which spreads a very long conversation
    across multiple tasks and rows. Shorter conversations only have part 0.

    A null role or text is treated as empty, null ids form one conversation, and a null turn or
    ``seq`` sorts first. Ties are broken by kind, role and text. Identical events with a ``seq`` are
    treated as redeliveries and deduplicated; those without one are all kept. Events of unknown kind
    and events with no message to modify are ignored. No other column is read.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be at least 1, not {turns_per_part}")
    part = expr(f"greatest(turn, 0) DIV {turns_per_part}").alias("part")
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turns = sort_array(
        collect_list(struct("turn", _fold(col("log")).alias("messages")))
    )
    return (
        events.select(
            "conv_id", part, "turn", struct("seq", "kind", *text_cols).alias("event")
        )
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn")
        .agg(sort_array(collect_list("event")).alias("log"))
        .groupBy("conv_id", "part")
        .agg(flatten(turns["messages"]).alias("messages"))
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the ``formatted`` text and ``loss_spans`` for each ``conv_id`` and ``part``.

    Parts come from ``reconstruct_conversations``. Concatenating them in order gives the full
    rendered conversation.
    """
    rendered = inline(array(template.render(col("messages"))))
    return reconstruct_conversations(events, turns_per_part).select(
        "conv_id", "part", rendered
    )


def _fold(log: Column) -> Column:
    """Fold a turn's sorted event log into its final messages.

    Each step copies the accumulated messages, so consecutive events of the same kind are applied
    in a single step.
    """

    def should_apply(event: Column, index: Column) -> Column:
        is_new = event["seq"].isNull() | ~event.eqNullSafe(get(log, index - 1))
        return event["kind"].isin(*_EVENT_KINDS) & is_new

    def make_message(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), text.alias("text"))

    def apply_run(messages: Column, run: Column) -> Column:
        kind = run[0]["kind"]
        n_messages = size(messages)
        latest = element_at(messages, -1)
        new_messages = transform(
            run, lambda event: make_message(event["role"], event["text"])
        )
        delta_text = array_join(run["text"], "")
        n_remaining = greatest(n_messages - size(run), lit(0))

        def with_latest_text(text: Column) -> Column:
            return array_append(
                F.slice(messages, 1, n_messages - 1), make_message(latest["role"], text)
            )

        return (
            when(kind == "message", concat(messages, new_messages))
            .when(
                (kind == "delta") & (n_messages == 0),
                array(make_message(run[0]["role"], delta_text)),
            )
            .when(n_messages == 0, messages)
            .when(kind == "delta", with_latest_text(concat(latest["text"], delta_text)))
            .when(kind == "delete", F.slice(messages, 1, n_remaining))
            .otherwise(with_latest_text(element_at(run, -1)["text"]))
        )

    return aggregate(
        bind(F.filter(log, should_apply), _split_runs_by_kind),
        array().cast(_MESSAGES_TYPE),
        apply_run,
    )


def _split_runs_by_kind(events: Column) -> Column:
    """Split an event array into runs of consecutive events of the same kind."""

    def is_boundary(index: Column) -> Column:
        return ~get(events, index)["kind"].eqNullSafe(get(events, index - 1)["kind"])

    def slice_runs(boundaries: Column) -> Column:
        return zip_with_next(
            boundaries, lambda start, end: F.slice(events, start + 1, end - start)
        )

    return bind(F.filter(index_range(size(events) + 1), is_boundary), slice_runs)
