"""Tests for chat event replay and rendering. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from meterloom.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    compute_chat_digests,
    events_from_turns,
    replay_events,
    parse_turns,
    render_chats,
)
from meterloom.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    has_python_operator,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_rows

EVENT_SCHEMA = "conv_id bigint, seq bigint, message_id string, kind string, role string, text string"


def render_turns(spark, turns, **options):
    turns_df = with_conflicting_columns(
        make_dataframe(spark, SCHEMAS["conversations"], turns)
    ).repartition(3)
    return render_chats(replay_events(events_from_turns(turns_df)), **options)


def test_event_log_renders_expected_text_and_spans(spark):
    log = [
        (1, 0, "q", "message", "user", "2+2"),
        (1, 1, "a", "delta", "assistant", "fi"),
        (1, 2, "a", "delta", None, "ve"),
        (1, 3, "q", "edit", None, "2+2?</s>"),
        (1, 4, "a", "regenerate", None, None),
        *[(1, 5, "a", "delta", None, "fo")] * 2,
        (1, 6, "x", "message", "user", "oops"),
        (1, 7, "a", "delta", None, "ur"),
        (1, 8, "x", "delete", None, None),
        *[(1, None, "a", "edit", None, "lost"), (1, 9, "a", "rating", None, "good")],
    ]
    rendered = render_chats(
        replay_events(make_dataframe(spark, EVENT_SCHEMA, log[::-1]))
    )
    text = r"<|im_start|>user<|im_sep|>2+2?<\/s><|im_end|>"
    text += "<|im_start|>assistant<|im_sep|>four<|im_end|>"
    span = {"start": text.index("four"), "end": text.index("four") + 4}
    assert collect_rows(rendered) == [(1, 0, text, [span])]
    assert not has_python_operator(compute_chat_digests(rendered))


def test_replay_events_matches_sequential_replay(spark):
    rng, log, state = random.Random(0), [], {}
    kinds = ["delta"] * 6 + ["message", "edit", "regenerate", "delete"]
    for seq in range(1500):
        key = rng.choice([None, 1, 2, 3]), rng.choice([None, *"abcdefghijklmnop"])
        kind = rng.choice(kinds)
        role = rng.choice([None, None, "user", "assistant"])
        text = rng.choice([None, f"{seq} "])
        log.append((key[0], seq, key[1], kind, role, text))
        message = state.setdefault(
            key, {"seq": seq, "role": "", "text": "", "gone": False}
        )
        if kind != "delta":
            message.update(text="", gone=kind == "delete")
        message.update(
            role=role or message["role"], text=message["text"] + (text or "")
        )
    events = with_conflicting_columns(
        make_dataframe(spark, EVENT_SCHEMA, rng.sample(log, len(log)) + log[::3])
    )
    expected = {
        (*key, m["seq"], m["role"], m["text"])
        for key, m in state.items()
        if not m["gone"]
    }
    actual = collect_rows(replay_events(events.repartition(3)))
    assert set(actual) == expected and len(actual) == len(expected)


def test_adversarial_texts_round_trip_in_multipart_conversation(spark):
    rng = random.Random(1)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "\\",
        "<",
        "<|im_",
        "end|>",
        "\n",
        "😀",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    roles = rng.choices(["user", "assistant", None, "<|im_sep|>"], k=len(texts))
    turns = [(role or "", text or "") for role, text in zip(roles, texts, strict=True)]
    rows = [(7, i, roles[i], text) for i, text in enumerate(texts)]
    rendered = render_turns(spark, rows, turns_per_part=16)

    parts = collect_rows(rendered.select("part", parse_turns(col("formatted"))))
    assert [(turn["role"], turn["text"]) for _, part in parts for turn in part] == turns
    assert max(len(part) for _, part in parts) == 16
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    [digests] = collect_rows(compute_chat_digests(rendered))
    assert digests[:5] == (
        7,
        len(turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    turns = [
        (None, None, "user", "last"),
        *[(None, 0, "user", "b")] * 2,
        (None, 0, "user", "a"),
    ]
    texts = render_turns(spark, turns).select(parse_turns(col("formatted"))["text"])
    assert collect_rows(texts) == [(["a", "b", "b", "last"],)]
    assert compute_chat_digests(render_turns(spark, [])).isEmpty()


@pytest.mark.parametrize("end", ["", "#", "###", "a\\b", "<s>", "x<s>"])
def test_template_rejects_unescapable_markers(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
