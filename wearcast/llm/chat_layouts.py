"""Normalise chat records of different layouts to a canonical form using schema fingerprints.

The hash of a record's nested field paths selects a layout, which declares how fields map to
turns. Uses only built-in Spark expressions, in a single scan with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 1024


def turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


@dataclass(frozen=True)
class FieldTurn:
    """Maps fields to a single turn, joined by blank lines. Emits no turn if all are absent."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        values = F.array_compact(
            F.array(*(_get_string(record, path) for path in self.paths))
        )
        text = F.array_join(F.array_remove(values, ""), "\n\n")
        return F.array_repeat(
            turn(F.lit(self.role), text), F.least(F.size(values), F.lit(1))
        )


@dataclass(frozen=True)
class ListTurns:
    """Maps each element of an array to a turn.

    Attributes:
        path, role, text: the path of the array, and the role and text fields of its elements.
        part: the field to concatenate when the text is itself an array of parts.
        renames: maps layout-specific roles to canonical names; other roles are unchanged.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        return f"{self.path}[].{self.role}", f"{self.path}[].{text_path}"

    def turns(self, record: Column) -> Column:
        return F.transform(
            _get_array(record, self.path), lambda element: self._turn(element)
        )

    def _turn(self, element: Column) -> Column:
        role = _get_string(element, self.role)
        text = _get_string(element, self.text)
        if self.renames:
            role_map = F.create_map(
                *map(F.lit, chain.from_iterable(self.renames.items()))
            )
            role = F.coalesce(F.try_element_at(role_map, role), role)
        if self.part:
            parts = F.transform(
                _get_array(element, self.text),
                lambda part: _get_string(part, self.part),
            )
            text = F.coalesce(F.array_join(parts, ""), text)
        return turn(role, text)


@dataclass(frozen=True)
class ChatLayout:
    """A chat record layout, defined by its ordered turn sources and optional field paths."""

    name: str
    sources: tuple[FieldTurn | ListTurns, ...]
    optional: tuple[str, ...] = ()

    def schemas(self) -> list[tuple[str, ...]]:
        """Return every valid set of field paths for this layout, each as a sorted tuple."""
        required = {path for source in self.sources for path in source.paths} - set(
            self.optional
        )
        optional_subsets = (
            combinations(self.optional, size) for size in range(len(self.optional) + 1)
        )
        return [
            tuple(sorted(required.union(subset)))
            for subset in chain.from_iterable(optional_subsets)
        ]


_SYSTEM = FieldTurn("system", ("system",))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

CHAT_LAYOUTS = (
    ChatLayout(
        "messages", (_SYSTEM, ListTurns("messages", "role", "content")), ("system",)
    ),
    ChatLayout(
        "message_parts",
        (_SYSTEM, ListTurns("messages", "role", "content", part="text")),
        ("system", "messages[].content"),
    ),
    ChatLayout(
        "speakers",
        (_SYSTEM, ListTurns("conversations", "from", "value", renames=_ROLE_ALIASES)),
        ("system",),
    ),
    ChatLayout("turns", (ListTurns("turns", "role", "text"),)),
    ChatLayout(
        "prompt",
        (
            _SYSTEM,
            FieldTurn("user", ("prompt",)),
            FieldTurn("assistant", ("completion",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM,
            FieldTurn("user", ("instruction", "input")),
            FieldTurn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
)


def extract_canonical_turns(
    records: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    layouts: Sequence[ChatLayout] = CHAT_LAYOUTS,
) -> DataFrame:
    """Return the keys, schema ``fingerprint``, ``layout`` and ``turns`` of each JSON ``record``.

    Layout detection uses only the paths declared by some layout, so field order and metadata
    fields do not affect it. ``fingerprint`` covers all paths, for counting the schemas in a corpus.
    Null fields are treated as absent, except in array elements, where they are treated as empty.

    Records that are null, malformed, or match no layout or two at once are kept with null
    ``layout`` and ``turns``. Duplicate rows are preserved, and other columns are ignored.
    """
    schemas = [(paths, layout.name) for layout in layouts for paths in layout.schemas()]
    if len(dict(schemas)) < len(schemas):
        raise ValueError("Two layouts claim the same set of fields")
    declared_paths = sorted({path for paths, _ in schemas for path in paths})
    layout_by_fingerprint = F.create_map(
        *chain.from_iterable(
            (F.xxhash64(F.lit(list(p))), F.lit(name)) for p, name in schemas
        )
    )
    max_depth = 1 + max(path.count(".") for path in declared_paths)

    parsed_df = records.select(
        F.struct(*keys).alias("keys"), F.try_parse_json("record").alias("json")
    )
    paths_df = parsed_df.withColumn("paths", field_paths(F.col("json"), max_depth))
    known_paths = F.array_sort(F.array_intersect(F.lit(declared_paths), "paths"))
    classified_df = paths_df.withColumn(
        "layout", F.try_element_at(layout_by_fingerprint, F.xxhash64(known_paths))
    )
    conversions = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(source.turns(F.col("json")) for source in layout.sources)),
        )
        for layout in layouts
    ]
    return classified_df.select(
        "keys.*",
        F.xxhash64("paths").alias("fingerprint"),
        "layout",
        F.coalesce(*conversions).alias("turns"),
    )


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted paths, e.g. ``messages[].role``, up to ``max_depth`` objects deep."""

    def collect_paths(value: Column, prefix: Column, remaining_depth: int) -> Column:
        """Return an object's field paths, or null if the value is not an object."""

        # Extract the array in a separate step to avoid re-extracting it for every element.
        def with_array_field(entry: Column) -> Column:
            return entry.withField(
                "list", F.try_variant_get(entry["value"], "$", "array<variant>")
            )

        def get_entry_paths(entry: Column) -> Column:
            elements = entry["list"]
            path = F.concat(
                prefix, entry["key"], F.when(elements.isNull(), "").otherwise("[]")
            )
            if remaining_depth == 1:
                return F.array(path)
            nested_paths = F.transform(
                F.coalesce(elements, F.array(entry["value"])),
                lambda element: F.coalesce(
                    collect_paths(
                        element, F.concat(path, F.lit(".")), remaining_depth - 1
                    ),
                    F.array(path),
                ),
            )
            return F.array_distinct(F.flatten(nested_paths))

        entries = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
        present_entries = F.filter(
            entries,
            lambda entry: prefix.contains("[]") | ~F.is_variant_null(entry["value"]),
        )
        return F.flatten(
            F.transform(F.transform(present_entries, with_array_field), get_entry_paths)
        )

    return F.array_sort(collect_paths(record, F.lit(""), max_depth))


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate (``turn``, ``role``, ``text``) rows into ``turns`` per ``conv_id`` and ``part``.

    A new part starts every ``turns_per_part`` turn numbers, which spreads very long conversations
    across rows and tasks. Every row becomes a turn: null turn numbers sort first, and ties are
    broken by role and text. Rows with a null ``conv_id`` are treated as one conversation.
    """
    numbered_turn = F.struct(
        F.col("turn"), turn(F.col("role"), F.col("text")).alias("said")
    )
    return df.groupBy("conv_id", turn_part_index(turns_per_part).alias("part")).agg(
        F.sort_array(F.collect_list(numbered_turn))["said"].alias("turns")
    )


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains the row's ``turn``."""
    return F.floor(F.greatest(F.col("turn"), F.lit(0)) / turns_per_part)


def _get_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _get_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")
