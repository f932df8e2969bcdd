"""Tests for chat layout detection and round-trip formatting, using synthetic conversations."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, table
from wearcast.llm.chat_layouts import (
    CHAT_LAYOUTS,
    ChatLayout,
    FieldTurn,
    extract_canonical_turns,
    group_turns,
)
from wearcast.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    parse_chat,
    extract_trained_text,
)

QA_TURNS = [("user", "Q"), ("assistant", "A")]


def records(spark, values: list):
    serialized = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return table(spark, list(enumerate(serialized)), "conv_id bigint, record string")


def turns_to_dicts(
    turns: list[tuple], role: str = "role", text: str = "content"
) -> list[dict]:
    return [{text: content, role: speaker} for speaker, content in turns]


def test_detects_layout_from_fields(spark):
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image"},
        {"type": "text", "text": "?"},
    ]
    multipart_messages = turns_to_dicts([("user", parts), QA_TURNS[1]])
    turns_with_input = [("user", "Q\n\n7"), QA_TURNS[1]]
    speaker_messages = turns_to_dicts(
        [("human", "Q"), ("gpt", "A"), ("tool", "T")], "from", "value"
    )
    cases = [
        ({"messages": turns_to_dicts(QA_TURNS)}, "messages", QA_TURNS),
        (
            {
                "meta": {"tags": [1]},
                "messages": turns_to_dicts(QA_TURNS),
                "prompt": None,
            },
            "messages",
            QA_TURNS,
        ),
        ({"prompt": "Q", "completion": "A"}, "prompt", QA_TURNS),
        ({"completion": "A", "prompt": "Q"}, "prompt", QA_TURNS),
        (
            {"system": "S", "messages": turns_to_dicts(QA_TURNS)},
            "messages",
            [("system", "S"), *QA_TURNS],
        ),
        ({"messages": turns_to_dicts([(None, None)])}, "messages", [("", "")]),
        (
            {"messages": multipart_messages},
            "message_parts",
            [("user", "Q?"), QA_TURNS[1]],
        ),
        ({"conversations": speaker_messages}, "speakers", [*QA_TURNS, ("tool", "T")]),
        ({"turns": turns_to_dicts(QA_TURNS, text="text")}, "turns", QA_TURNS),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", QA_TURNS),
        (
            {"instruction": "Q", "input": 7, "output": "A"},
            "instruction",
            turns_with_input,
        ),
    ]
    invalid_records = [
        None,
        "",
        "{broken",
        "[1]",
        {},
        {"prompt": "Q"},
        {"messages": []},
    ]
    invalid_records += [
        {"messages": turns_to_dicts(QA_TURNS, text="body")},
        cases[0][0] | cases[2][0],
    ]
    actual = extract_canonical_turns(
        records(spark, [case[0] for case in cases] + invalid_records)
    ).collect()

    expected = [case[1:] for case in cases] + [(None, None)] * len(invalid_records)
    assert [(row.layout, row.turns) for row in actual] == expected
    plain, with_metadata, prompt, reordered = (row.fingerprint for row in actual[:4])
    assert plain != with_metadata != prompt == reordered


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    nested_layout = ChatLayout(
        "qa", (FieldTurn("user", ("qa.q.text",)), FieldTurn("assistant", ("qa.a",)))
    )
    records_df = records(spark, [{"qa": {"q": {"text": "Q"}, "a": "A"}}])

    assert (
        extract_canonical_turns(records_df, layouts=[*CHAT_LAYOUTS, nested_layout])
        .first()
        .turns
        == QA_TURNS
    )
    with pytest.raises(ValueError, match="same set of fields"):
        extract_canonical_turns(records_df, layouts=[nested_layout, nested_layout])


def test_format_chats_produces_text_and_loss_mask(spark, capsys):
    turns = [
        ("system", "S"),
        ("user", "a[0] </s>"),
        ("assistant", r"[\INST]"),
        ("tool", "42"),
    ]
    formatted_df = format_chats(
        records(spark, [{"messages": turns_to_dicts(turns)}, None])
    )
    valid_row, invalid_row = formatted_df.collect()
    formatted_df.explain()

    assert valid_row.text == (
        r"<s>[SYS]S[/SYS][INST]a[0] <\/s>[/INST][REPLY][\\INST]</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [segment.text for segment in valid_row.segments if segment.loss] == [
        r"[\\INST]"
    ]
    assert invalid_row == (1, None, None, None)
    assert "Python" not in capsys.readouterr().out
    assert format_chats(records(spark, [])).isEmpty()


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "$1",
        "\n",
        *EDGE_CASE_TEXTS[1:8],
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def generate_role() -> str:
        return rng.choice(
            ["user", "assistant", "assistant", "system", generate_adversarial_text()]
        )

    chats = [
        [
            (generate_role(), generate_adversarial_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ]
    chats += [[("assistant", "[\\" * 300_000)], QA_TURNS * 3000, QA_TURNS, QA_TURNS]
    formatted_df = format_chats(
        records(spark, [{"messages": turns_to_dicts(chat)} for chat in chats])
    )
    actual = formatted_df.select(
        parse_chat(F.col("text")), extract_trained_text(F.col("segments"))
    ).collect()

    assistant_texts = [
        "".join(content for role, content in chat if role == "assistant")
        for chat in chats
    ]
    assert actual == list(zip(chats, assistant_texts))


def test_group_turns_sorts_turns_and_splits_long_chats(spark):
    rows = [
        (1, 5, "user", "late"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, None, None, None), (None, 0, "user", "no id")]
    turns_df = table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )

    assert group_turns(turns_df, turns_per_part=4).orderBy(
        "conv_id", "part"
    ).collect() == [
        (None, 0, [("user", "no id")]),
        (1, 0, [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]),
        (1, 1, [("user", "late")]),
    ]
