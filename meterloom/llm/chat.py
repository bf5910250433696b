"""Reconstruct conversations from event logs and render them for training.

An event log has the columns ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``.
Events are applied to their message in ``seq`` order, according to ``kind``:

- ``message`` and ``edit`` set the text;
- ``regenerate`` resets the message, usually to empty text;
- ``delta`` appends streamed text;
- ``delete`` removes the message until its text is set again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    when,
)

from meterloom.operators.joins import prepare_for_skew_join
from meterloom.operators.ordering import with_position

RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
ESCAPE_CHAR = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Delimiters and ``reserved`` strings in the text are escaped by inserting a backslash after their
    first character. Literal backslashes are doubled.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or ESCAPE_CHAR in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} is too short, has a backslash or can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """Control strings that must not appear unescaped inside a turn."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = replace(text, lit(ESCAPE_CHAR), lit(ESCAPE_CHAR * 2))
        for control in self.controls:
            text = replace(
                text, lit(control), lit(control[0] + ESCAPE_CHAR + control[1:])
            )
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``message`` events.

    Duplicate rows remain separate messages. Null turns sort last; ties are broken by role and text.
    """
    sort_keys = [asc_nulls_last("turn"), asc_nulls_last("role"), "text"]
    rows = turns.select("conv_id", "turn", "role", "text")
    return with_position(rows, ["conv_id"], sort_keys, "seq").selectExpr(
        "conv_id", "seq", "seq AS message_id", "'message' AS kind", "role", "text"
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The output has ``conv_id``, ``message_id``, the earliest ``seq``, the latest non-null ``role``
    and ``text``, which is the text of the latest reset event followed by all subsequent deltas.
    Reset events are aggregated before the shuffle and superseded deltas are never collected, so a
    task buffers at most one final message, regardless of conversation length or edit history.

    Duplicate events are applied once, and ties in ``seq`` are broken by kind and text. Null texts
    and roles become empty strings; null ids are treated as regular keys. Events with a null ``seq``
    or an unknown kind are ignored, as are extra columns.
    """
    message_key = struct("conv_id", "message_id").alias("message")
    events = events.select(message_key, "seq", "kind", "role", "text").fillna(
        {"text": ""}
    )
    events = events.filter(
        col("seq").isNotNull() & col("kind").isin("delta", *RESET_EVENT_TYPES)
    )
    message_state = events.groupBy("message").agg(
        F.min("seq").alias("seq"),
        F.max(when(col("role").isNotNull(), struct("seq", "role")))["role"].alias(
            "role"
        ),
        F.max(when(col("kind") != "delta", struct("seq", "kind", "text"))).alias(
            "restart"
        ),
    )
    latest_resets = (
        events.filter("kind != 'delta'")
        .groupBy("message")
        .agg(F.max("seq").alias("since"))
    )
    deltas = (
        events.filter("kind = 'delta'")
        .join(prepare_for_skew_join(latest_resets), "message", "left")
        .filter("since IS NULL OR seq >= since")
        .groupBy("message")
        .agg(sort_array(collect_set(struct("seq", "text"))).alias("deltas"))
    )
    return (
        message_state.filter("restart.kind IS DISTINCT FROM 'delete'")
        .join(deltas, "message", "left")
        .select(
            "message.*",
            "seq",
            coalesce("role", lit("")).alias("role"),
            concat_ws("", "restart.text", "deltas.text").alias("text"),
        )
    )


def render_chats(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = 512,
) -> DataFrame:
    """Render final messages as ``conv_id``, ``part``, ``formatted`` text and ``loss_spans``.

    Conversations are split into parts of at most ``turns_per_part`` turns, numbered from 0.
    Loss spans are half-open code point ranges, one per message text from a trained role.
    """
    role, text = (template.escape(col(name)) for name in ("role", "text"))
    header = concat(lit(template.start), role, lit(template.separator))
    turns = with_position(
        messages, ["conv_id"], ["seq", "message_id"], "position"
    ).select(
        "conv_id",
        "position",
        floor(col("position") / turns_per_part).alias("part"),
        col("role").isin(*template.trained_roles).alias("is_trained"),
        length(header).alias("head_length"),
        concat(header, text, lit(template.end)).alias("turn"),
    )
    cumulative_window = Window.partitionBy("conv_id", "part").orderBy("position")
    turn_end = F.sum(length("turn")).over(cumulative_window)
    span = struct(
        (turn_end - length("turn") + col("head_length")).alias("start"),
        (turn_end - len(template.end)).alias("end"),
    )
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return (
        turns.withColumn("span", when(col("is_trained"), span))
        .groupBy("conv_id", "part")
        .agg(
            array_join(sorted_turns["turn"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse rendered text into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        body = substring_index(turn, template.end, 1)
        fields = (split_part(body, lit(template.separator), lit(n)) for n in (1, 2))
        role, text = map(template.unescape, fields)
        return struct(role.alias("role"), text.alias("text"))

    turns = array_remove(split(formatted, rf"\Q{template.start}\E"), "")
    return transform(turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text covered by ``loss_spans`` in order, and unescape it."""
    span_texts = transform(
        loss_spans, lambda s: formatted.substr(s.start + 1, s.end - s.start)
    )
    return ChatTemplate.unescape(array_join(span_texts, ""))


def compute_chat_digests(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and digests per rendered conversation, for reconciliation with the source.

    SHA-256 cannot be merged from partial results, so this collects all parts of a conversation.
    """
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = rendered.withColumn("turns", parse_turns(formatted, template)).withColumns(
        {
            "lines": array_join(lines, ""),
            "loss": extract_loss_text(formatted, col("loss_spans")),
        }
    )

    def compute_digest(col_name: str) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", col_name)))
        return sha2(array_join(sorted_parts[col_name], ""), 256)

    return parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        compute_digest("lines").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        compute_digest("loss").alias("loss_sha256"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
