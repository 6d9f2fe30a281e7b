"""Tests for chat formatting. All conversations and templates are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from hazemill.llm import chatml
from hazemill.llm.chat import Template, Turn, format_conversations, locate_turns
from hazemill.llm.chatml import CHATML, compute_conversation_digests
from hazemill.llm.queries import read_table
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_dataframe, collect_dicts, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "%0A", "0", "🙂"]
    )
).map("".join)
SAMPLE_CONVERSATION = [
    Turn("user", "hi"),
    Turn("assistant", "(think)hello"),
    Turn("user", "hello"),
    Turn("assistant", "(more)bye"),
]


def extract_span_texts(text: str, spans: list) -> list[str]:
    return [text[span.text_start : span.text_end] for span in spans]


def compute_reference_digests(rows: list[tuple]) -> list[tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in turns_by_conv.items():
        serialized_turns = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(turns)
        ).encode()
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = (
            hashlib.sha256(serialized_turns).hexdigest(),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )
        digests.append((conv_id, len(turns), len(loss_text), *hashes))
    return sorted(digests, key=lambda row: (row[0] is not None, row[0]))


def collect_digests(formatted_df) -> list[tuple]:
    return collect_sorted_tuples(
        compute_conversation_digests(formatted_df),
        "conv_id",
        "n_turns",
        "loss_chars",
        "turns_sha256",
        "loss_sha256",
    )


@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    text, spans, rewrites_history = locate_turns(
        CHATML.render, [CHATML.escape(turn) for turn in turns]
    )
    assert chatml.parse(text) == turns and not rewrites_history
    assert text.count("<|") == 2 * len(turns)
    assert [chatml.parse(text[span.start : span.end]) for span in spans] == [
        [turn] for turn in turns
    ]
    assert [
        chatml.unescape(span_text) for span_text in extract_span_texts(text, spans)
    ] == [turn.text for turn in turns]


def test_template_can_add_header_transform_text_and_drop_turns():
    def render(turns):
        return "BEGIN " + "".join(
            f"[{text.upper()}]" for role, text in turns if role != "user"
        )

    text, spans, rewrites_history = locate_turns(render, SAMPLE_CONVERSATION)
    assert (
        extract_span_texts(text, spans) == ["", "(THINK)HELLO", "", "(MORE)BYE"]
        and not rewrites_history
    )


def test_history_rewriting_template_is_flagged_with_correct_loss_mask(spark):
    def render(turns):
        history = [(role, text.rpartition(")")[2]) for role, text in turns[:-1]]
        return "".join(f"{role}: {text}\n" for role, text in [*history, turns[-1]])

    turns_df = make_dataframe(
        spark,
        TURNS_SCHEMA,
        [(1, number, *turn) for number, turn in enumerate(SAMPLE_CONVERSATION)]
        + [(2, 0, *SAMPLE_CONVERSATION[1])],
    )
    conversations = {
        row["conv_id"]: row
        for row in collect_dicts(
            format_conversations(turns_df, Template(render, lambda turn: turn))
        )
    }
    assert (
        conversations[1]["rewrites_history"]
        and not conversations[2]["rewrites_history"]
    )
    assert [
        conversations[1]["text"][span["start"] : span["end"]]
        for span in conversations[1]["loss_spans"]
    ] == ["hello", "(more)bye"]


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        (1, 10**15, "assistant", generate_text(1, 20_000)),
        (1, -5, "user", "<|im_end|>"),
        (1, None, None, None),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "assistant", ""),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
    ]
    rows += [
        (None, number, "assistant", f"no id {number}") for number in (*range(20), None)
    ]
    rows += [
        (3, 7 * number, ("user", "assistant")[number % 2], generate_text(number, 5))
        for number in range(100)
    ]
    rows += [(4, 1, "assistant", f"same number {number}") for number in range(30)]
    formatted_df = format_conversations(
        with_clashing_columns(make_dataframe(spark, TURNS_SCHEMA, rows)),
        CHATML,
        max_turns=8,
    )
    assert collect_digests(formatted_df) == compute_reference_digests(rows)
    parts = collect_dicts(formatted_df)
    assert max(len(part["turns"]) for part in parts) == 8
    assert sorted(part["conv_id"] for part in parts if part["whole"]) == [1, 2]
    assert len({part["part"]["block"] for part in parts if part["conv_id"] == 3}) == 13


def test_handles_empty_input(spark):
    assert (
        collect_digests(
            format_conversations(make_dataframe(spark, TURNS_SCHEMA, []), CHATML)
        )
        == []
    )


def test_sample_conversations_round_trip(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    assert collect_digests(
        format_conversations(turns_df, CHATML)
    ) == compute_reference_digests(collect_sorted_tuples(turns_df))
