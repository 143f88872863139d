"""Render canonical turns as training text with a loss mask, and parse both back.

Each turn is delimited by two control strings. Content is escaped by inserting a backslash after the
first character of any control string and before any existing backslash. This prevents content from
injecting a turn, and unescaping restores the original text exactly.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from startgate.llm.chat_layouts import (
    ASSISTANT,
    LAYOUTS,
    SYSTEM,
    USER,
    Layouts,
    normalize_turns,
)
from startgate.llm.expressions import case_when, let, exclusive_prefix_sums

# Opening and closing markers for each standard role.
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of each role. Any other role is written out: before its name, its text, and after."""

    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_roles: tuple[str, ...] = (ASSISTANT,)

    def __post_init__(self):
        controls = self._controls
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "A control string has two characters or more, no backslash, and no initial inside"
            )
        if any(
            sum(other.startswith(control) for other in controls) > 1
            for control in controls
        ):
            raise ValueError("No control string may begin another")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of the formatted ``text`` and its ``loss_spans``.

        Each turn with a trained role has one span, covering only its escaped text. ``start`` (zero-based)
        and ``length`` are in UTF-8 bytes, matching the offsets of a byte-level tokenizer.
        """

        def render_turn(turn: Column) -> Column:
            role_header = concat(
                lit(self.other_role[0]),
                self.escape(turn["role"]),
                lit(self.other_role[1]),
            )
            turn_markers = case_when(
                (
                    (turn["role"] == role, lit(list(pair)))
                    for role, pair in self.markers.items()
                ),
                array(role_header, lit(self.other_role[2])),
            )
            return let(
                turn_markers,
                lambda markers: struct(
                    concat(markers[0], self.escape(turn["text"]), markers[1]).alias(
                        "text"
                    ),
                    octet_length(markers[0]).alias("n_opening"),
                    octet_length(markers[1]).alias("n_closing"),
                    turn["role"].isin(*self.trained_roles).alias("is_trained"),
                ),
            )

        def build_loss_span(rendered: Column, offset: Column) -> Column:
            length = (
                octet_length(rendered["text"])
                - rendered["n_opening"]
                - rendered["n_closing"]
            )
            span = struct(
                (offset + rendered["n_opening"]).cast("int").alias("start"),
                length.alias("length"),
            )
            return when(rendered["is_trained"], span)

        def concat_turns(rendered_turns: Column) -> Column:
            offsets = exclusive_prefix_sums(
                transform(rendered_turns["text"], lambda text: octet_length(text))
            )
            spans = array_compact(zip_with(rendered_turns, offsets, build_loss_span))
            return struct(
                array_join(rendered_turns["text"], "").alias("text"),
                spans.alias("loss_spans"),
            )

        return let(transform(turns, render_turn), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse formatted text back into turns."""

        def parse_turn(segment: Column) -> Column:
            def build_turn(parts: Column) -> Column:
                known_role = case_when(
                    (segment.startswith(pair[0]), lit(role))
                    for role, pair in self.markers.items()
                )
                role = coalesce(known_role, self.unescape(get(parts, 1)))
                content = try_element_at(parts, lit(-2))
                return struct(role.alias("role"), self.unescape(content).alias("text"))

            return let(split(segment, _regex_alternation(self._controls)), build_turn)

        opening_markers = [
            self.other_role[0],
            *(pair[0] for pair in self.markers.values()),
        ]
        return transform(
            array_remove(split(text, f"(?={_regex_alternation(opening_markers)})"), ""),
            parse_turn,
        )

    def text_under_loss(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, concatenated and unescaped."""

        def extract_spans(text_bytes: Column) -> Column:
            parts = transform(
                loss_spans,
                lambda span: substring(text_bytes, span["start"] + 1, span["length"]),
            )
            return array_join(parts.cast("array<string>"), "")

        return self.unescape(let(text.cast("binary"), extract_spans))

    def escape(self, text: Column) -> Column:
        """A text in which no control string occurs."""
        first_char_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        )
        return regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    @property
    def _controls(self) -> list[str]:
        return [
            *self.other_role,
            *(control for pair in self.markers.values() for control in pair),
        ]


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
    column: str = "record",
) -> DataFrame:
    """Apply ``normalize_turns`` and replace ``turns`` with the formatted ``text`` and ``loss_spans``.

    Both columns are null for records with no matching layout, and overwrite existing columns of the same
    name. Rows are processed independently, so there is no shuffle and duplicates are preserved.
    """
    normalized = normalize_turns(records, layouts, column).drop("text", "loss_spans")
    return normalized.select("*", inline(array(template.render(col("turns"))))).drop(
        "turns"
    )


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
