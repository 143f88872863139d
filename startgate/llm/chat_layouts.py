"""Normalize chat records in different JSON layouts to canonical turns, using only column expressions.

A layout declares the field paths that hold its roles and texts. Each record's nested field paths
are extracted, and those used by any layout are hashed into a fingerprint. The fingerprint selects
the layout, so one table can mix layouts regardless of field order or extra fields.

Paths use dots for object fields and ``[]`` for all elements of a list, e.g. ``messages[].role``.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    map_entries,
    sha2,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
)

from startgate.llm.expressions import case_when, let
from startgate.llm.tables import or_empty

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_OBJECT = "map<string, variant>"
_LIST = "array<variant>"


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed role. Its text is the non-empty values at ``texts``, joined by blank lines.

    The first path is required unless the turn is ``optional``. Optional turns are omitted when empty.
    """

    role: str
    texts: tuple[str, ...]
    optional: bool = False

    def shapes(self) -> list[set[str]]:
        """Return the sets of field paths that this spec accepts."""
        return [
            paths
            for paths in _powerset(self.texts)
            if self.optional or self.texts[0] in paths
        ]

    def read(self, record: Column) -> Column:
        """Extract the turn as an array of zero or one elements."""
        text = array_join(array_remove(_strings_at(record, self.texts), ""), "\n\n")
        turns = array(_turn_struct(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per element of the list at ``path``. Its text is the concatenation of all values at ``texts``."""

    path: str
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> list[set[str]]:
        """Return the sets of field paths that this spec accepts."""
        return [
            {f"{self.path}[].{name}" for name in (self.role, *text_paths)}
            for text_paths in _powerset(self.texts)
            if text_paths
        ]

    def read(self, record: Column) -> Column:
        """Extract the turns, mapping roles through ``role_names``."""

        def normalize_role(role: Column) -> Column:
            cases = [
                (role == name, lit(canonical_name))
                for name, canonical_name in self.role_names.items()
            ]
            return case_when(cases, role) if cases else role

        def read_message(message: Column) -> Column:
            role = let(
                array_join(_strings_at(message, [self.role]), ""), normalize_role
            )
            return _turn_struct(role, array_join(_strings_at(message, self.texts), ""))

        return transform(_values_at(record, f"{self.path}[]"), read_message)


Layouts = Mapping[str, Sequence[TurnSpec | MessageListSpec]]

_SYSTEM_FIELD = TurnSpec(SYSTEM, ("system", "system_prompt"), optional=True)
# Common layouts of published chat and instruction datasets.
LAYOUTS: Layouts = {
    "messages": (
        _SYSTEM_FIELD,
        MessageListSpec("messages", "role", ("content", "content[].text")),
    ),
    "speakers": (
        _SYSTEM_FIELD,
        MessageListSpec(
            "conversations", "from", ("value",), {"human": USER, "gpt": ASSISTANT}
        ),
    ),
    "parts": (
        TurnSpec(SYSTEM, ("system_instruction.parts[].text",), optional=True),
        MessageListSpec("contents", "role", ("parts[].text",), {"model": ASSISTANT}),
    ),
    "instruction": (
        _SYSTEM_FIELD,
        TurnSpec(USER, ("instruction", "input")),
        TurnSpec(ASSISTANT, ("output",)),
    ),
    "context": (
        _SYSTEM_FIELD,
        TurnSpec(USER, ("instruction", "context")),
        TurnSpec(ASSISTANT, ("response",)),
    ),
    "prompt": (
        _SYSTEM_FIELD,
        TurnSpec(USER, ("prompt",)),
        TurnSpec(ASSISTANT, ("completion",)),
    ),
    "question": (
        _SYSTEM_FIELD,
        TurnSpec(USER, ("question",)),
        TurnSpec(ASSISTANT, ("answer",)),
    ),
}


def normalize_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS, column: str = "record"
) -> DataFrame:
    """Parse the JSON in ``column`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    Each turn has a ``role`` and ``text``; missing or null values become empty strings. Records that are
    null, are rejected by Spark's JSON parser, or match no single layout are kept with null ``layout``
    and ``turns``. Count these rows by fingerprint to find layouts that still need to be declared.
    Existing columns with the three output names are overwritten; all others are unchanged.
    """
    layout_by_paths = _layouts_by_path_set(layouts)
    known_paths = sorted({path for path_set in layout_by_paths for path in path_set})
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    fingerprints_by_layout = {
        name: [
            _fingerprint(paths)
            for paths in layout_by_paths
            if layout_by_paths[paths] == name
        ]
        for name in layouts
    }

    def extract_turns(record: Column, fingerprint: Column) -> Column:
        def build_result(name: str | None, turns: Column) -> Column:
            return struct(
                fingerprint.alias("fingerprint"),
                lit(name).alias("layout"),
                turns.alias("turns"),
            )

        cases = [
            (
                fingerprint.isin(fingerprints_by_layout[name]),
                build_result(name, concat(*(spec.read(record) for spec in specs))),
            )
            for name, specs in layouts.items()
        ]
        return case_when(cases, build_result(None, lit(None)))

    def normalize_record(record: Column) -> Column:
        paths = array_intersect(lit(known_paths), field_paths(record, max_depth))
        return let(
            sha2(array_join(paths, "\n"), 256),
            lambda fingerprint: extract_turns(record, fingerprint),
        )

    normalized = let(try_parse_json(records[column]), normalize_record)
    passthrough_columns = records.drop("fingerprint", "layout", "turns").columns
    return records.select(
        *(f"`{name}`" for name in passthrough_columns), inline(array(normalized))
    )


def field_paths(record: Column, max_depth: int) -> Column:
    """Return the distinct paths of a variant's scalars, including nulls, up to ``max_depth`` nested objects and lists."""

    def expand_node(node: Column) -> Column:
        path, value = node["path"], node["value"]
        entries = map_entries(value.try_cast(_OBJECT))
        fields = transform(
            entries,
            lambda entry: _node_struct(
                concat_ws(".", path, entry["key"]), entry["value"]
            ),
        )
        elements = transform(
            value.try_cast(_LIST),
            lambda item: _node_struct(concat_ws("", path, lit("[]")), item),
        )
        # Scalars are leaf nodes, so keep only the path and replace the value with null.
        return coalesce(
            fields, elements, array(_node_struct(path, lit(None).cast("variant")))
        )

    nodes = array(_node_struct(lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = flatten(transform(nodes, expand_node))
    return array_distinct(
        array_compact(F.filter(nodes, lambda node: _is_scalar(node["value"]))["path"])
    )


def _layouts_by_path_set(layouts: Layouts) -> dict[frozenset[str], str]:
    """Map each accepted set of field paths to its layout name."""
    layout_by_paths = {}
    for name, specs in layouts.items():
        for spec_path_sets in product(*(spec.shapes() for spec in specs)):
            path_set = frozenset(chain(*spec_path_sets))
            if layout_by_paths.setdefault(path_set, name) != name:
                raise ValueError(
                    f"Layouts {layout_by_paths[path_set]} and {name} both accept the fields {sorted(path_set)}"
                )
    return layout_by_paths


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _powerset(paths: Sequence[str]) -> list[set[str]]:
    return [
        set(subset)
        for size in range(len(paths) + 1)
        for subset in combinations(paths, size)
    ]


def _node_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(or_empty(role).alias("role"), or_empty(text).alias("text"))


def _is_scalar(value: Column) -> Column:
    return value.try_cast(_OBJECT).isNull() & value.try_cast(_LIST).isNull()


def _values_at(value: Column, path: str) -> Column:
    """Return all variant values at ``path``, in order."""
    head, list_marker, rest = path.partition("[]")
    json_path = f"$.{head.lstrip('.')}" if head else "$"
    if not list_marker:
        return array(try_variant_get(value, json_path, "variant"))
    elements = coalesce(try_variant_get(value, json_path, _LIST), array().cast(_LIST))
    return (
        flatten(transform(elements, lambda element: _values_at(element, rest)))
        if rest
        else elements
    )


def _strings_at(value: Column, paths: Sequence[str]) -> Column:
    """Return the non-null scalar values at ``paths``, cast to strings."""
    scalars = F.filter(concat(*(_values_at(value, path) for path in paths)), _is_scalar)
    return array_compact(transform(scalars, lambda scalar: scalar.try_cast("string")))
