"""Convert between canonical turns and loss-masked training text using built-in Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

Control strings in the text are escaped with a backslash after the first character, as in
``[\\INST]``; already escaped ones get an extra backslash. This prevents turn injection, leaves all
other text unchanged, and is exactly reversed by removing one backslash.
"""

import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.chat_layouts import (
    CHAT_LAYOUTS,
    ChatLayout,
    extract_canonical_turns,
    turn,
)

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name is written between ROLE and TEXT.
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *chain.from_iterable(ROLE_MARKERS.values()),
    ROLE,
    TEXT,
    END_ROLE,
)
TRAINED_ROLE = "assistant"


def format_chats(
    records: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    layouts: Sequence[ChatLayout] = CHAT_LAYOUTS,
) -> DataFrame:
    """Return the keys, ``layout``, formatted ``text`` and ``segments`` of each JSON ``record``.

    The segments form the loss mask: they cover the text in order, with ``loss`` true only for
    assistant content. Text is never truncated, and null text is treated as empty. Records that
    ``extract_canonical_turns`` cannot convert are kept with null outputs.
    """
    turns_df = extract_canonical_turns(records, keys, layouts)
    segments_df = turns_df.select(
        *keys, "layout", segments(F.col("turns")).alias("segments")
    )
    text = F.array_join("segments.text", "").alias("text")
    return segments_df.select(*keys, "layout", text, "segments")


def segments(turns: Column) -> Column:
    """Render canonical turns as an array of (``text``, ``loss``) segments."""

    def make_segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def render_turn(chat_turn: Column) -> Column:
        role = chat_turn["role"]
        start_marker = _map_lookup(
            role, {name: markers[0] for name, markers in ROLE_MARKERS.items()}
        )
        end_marker = _map_lookup(
            role, {name: markers[1] for name, markers in ROLE_MARKERS.items()}
        )
        return F.array(
            make_segment(
                F.coalesce(
                    start_marker, F.concat(F.lit(ROLE), escape(role), F.lit(TEXT))
                )
            ),
            make_segment(escape(chat_turn["text"]), role == TRAINED_ROLE),
            make_segment(F.coalesce(end_marker, F.lit(END_ROLE))),
        )

    return F.concat(
        F.array(make_segment(F.lit(BOS_TOKEN))),
        F.flatten(F.transform(turns, render_turn)),
    )


def parse_chat(text: Column) -> Column:
    """Parse formatted text back into canonical turns."""
    start_pattern, end_pattern = (
        "|".join(map(re.escape, markers)) for markers in zip(*ROLE_MARKERS.values())
    )
    custom_role_pattern = f"{re.escape(ROLE)}.*?{re.escape(TEXT)}"
    pattern = F.lit(
        f"(?s)({start_pattern}|{custom_role_pattern})(.*?)(?:{end_pattern}|{re.escape(END_ROLE)})"
    )

    def parse_turn(start_marker: Column, content: Column) -> Column:
        role = _map_lookup(
            start_marker, {markers[0]: name for name, markers in ROLE_MARKERS.items()}
        )
        custom_role = start_marker.substr(
            F.lit(len(ROLE) + 1), F.length(start_marker) - len(ROLE + TEXT)
        )
        return turn(F.coalesce(role, unescape(custom_role)), unescape(content))

    return F.zip_with(
        *(F.regexp_extract_all(text, pattern, group) for group in (1, 2)), parse_turn
    )


def extract_trained_text(chat_segments: Column) -> Column:
    """Concatenate the unescaped text of all segments where ``loss`` is true, with no separator."""
    loss_segments = F.filter(chat_segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(r"\\"), "$1")


def _control_prefix_pattern(trailing_pattern: str) -> str:
    """Build a regex that captures the first character of a control string at any escape depth."""
    first_chars = re.escape(
        "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    )
    suffixes = (
        rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
        for control in CONTROL_STRINGS
    )
    return f"([{first_chars}])(?={'|'.join(suffixes)}){trailing_pattern}"


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )
