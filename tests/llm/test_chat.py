"""Tests for chat formatting. All chat turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.chat import (
    DEFAULT_TEMPLATE,
    EVENT_SCHEMA,
    ChatTemplate,
    audit_chats,
    format_chats,
)
from clicktide.sources.tables import from_rows
from tests.llm.brute_force import digest

adversarial_texts = st.lists(
    st.sampled_from([*"\\[]<>/s\n ", "</s>", "[INST]", "[/INST]", "[SAYS]", "INST"])
).map("".join)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_text_and_role_cannot_inject_markers(turns):
    formatted = "".join(
        DEFAULT_TEMPLATE.escape(text).join(DEFAULT_TEMPLATE.frame(role))
        for role, text in turns
    )
    assert list(DEFAULT_TEMPLATE.parse(formatted)) == turns


def test_template_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlaps"):
        ChatTemplate({"user": ("##", "\n\n")}, ("<a>", "<b>", "<c>"))


def test_merges_events_into_final_messages(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Pardon?"),
        (1, 0, 0, 4, "edit", None, "Hello </s>"),
        (1, 1, 0, 5, "regenerate", None, "H"),
        (1, 1, 0, 6, "delta", None, "é"),
        (1, 1, 0, 6, "delta", None, "é"),
        (1, 1, 0, None, "delta", None, "😀!"),
        (1, 1, 0, 7, "rating", "user", "5"),
        (1, 2, 0, 8, "message", "user", "Never mind"),
        (1, 2, 0, 9, "delete", None, None),
        (1, 2, 0, 10, "delta", None, "late"),
        (1, None, None, 0, "message", None, "last"),
        (2, 0, 0, 1, None, None, None),
        (None, 0, 0, 1, "message", "system", ""),
    ]
    events_df = from_rows(spark, events[::-1], EVENT_SCHEMA).selectExpr(
        "*", "1 AS stretch", "2 AS formatted"
    )
    sections = {
        (row.conv_id, row.first_turn): row for row in format_chats(events_df).collect()
    }
    assert {key: row.formatted for key, row in sections.items()} == {
        (1, 0): "[INST]Hello <\\/s>[/INST]<s>Hé😀!</s>",
        (1, None): "[ROLE][SAYS]last[/ROLE]",
        (None, 0): "[SYS][/SYS]",
    }
    assert [
        sections[1, 0].formatted[start:end] for start, end in sections[1, 0].loss_spans
    ] == ["Hé😀!"]


def test_long_conversation_splits_into_sections_and_round_trips(spark):
    turns = [
        (["user", "assistant"][n % 2], f"[INST] \\ {n}" * (100_000 if n == 7 else 1))
        for n in range(1_000)
    ]
    events_df = from_rows(
        spark,
        [(5, n // 2, n % 2, n, "message", *turn) for n, turn in enumerate(turns)],
        EVENT_SCHEMA,
    )
    sections = format_chats(events_df, section_turns=50, section_chars=1_000)
    assert max(row.n_turns for row in sections.collect()) < 100
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    (audit,) = audit_chats(sections).collect()
    assert audit[:5] == (
        5,
        1_000,
        digest("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(assistant_text),
        digest(assistant_text),
    )


def test_empty_event_log_returns_no_rows(spark):
    assert audit_chats(format_chats(from_rows(spark, [], EVENT_SCHEMA))).collect() == []
