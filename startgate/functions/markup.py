"""Extract elements from an HTML page. Spark's XML functions cannot parse real-world markup.

Parsing is lenient, so malformed pages never raise. Tag and attribute names are case-insensitive.
Comments, scripts and styles are ignored. Void and self-closing tags are empty. An end tag closes the
nearest open element with that name and its descendants; any other element stays open until the page ends.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from typing import Literal

# HTML void elements, which cannot have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""(<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]){_TAG_BODY}(?<!/)>.*?(?:</script(?=[\s/>])[^>]*+>?|\Z)
      | style(?=[\s/>]){_TAG_BODY}(?<!/)>.*?(?:</style(?=[\s/>])[^>]*+>?|\Z)
      | [a-z]{_TAG_BODY}>?
      | [/!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)(.*)>", re.ASCII | re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?\w+[;=]?)", re.ASCII)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_SPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")
_OPEN, _CLOSE, _EMPTY, _IGNORED = range(4)
_TAG_CACHE_SIZE = 20_000


@dataclass(frozen=True)
class Selector:
    """Specifies which elements to match and what to extract from them.

    A ``css_class`` containing spaces must equal the whole class attribute; a single class matches
    any of its tokens. ``match`` is a zero-based index in document order, and ``None`` returns all
    matches as a list. The value is a record of nested ``fields`` if set, otherwise the ``attribute``
    if set, otherwise the element's text. The ``text`` mode trims both ends (``stripped``), also
    collapses whitespace (``collapsed``), or trims each text node before concatenating (``pieces``).
    """

    tag: str | None = None
    css_class: str | None = None
    match: int | None = 0
    text: Literal["stripped", "collapsed", "pieces"] = "stripped"
    attribute: str | None = None
    fields: Mapping[str, "Selector"] | None = None


class FieldExtractor:
    """Applies a fixed set of selectors to HTML pages, in a single pass per page."""

    def __init__(self, selectors: Mapping[str, Selector]):
        self._selectors = selectors
        self._targets = set(_targets(selectors))
        # Pages from one site repeat the same few tags, so cache the parse result of each distinct tag string.
        self._known_tags: dict[str, tuple] = {}

    def read(self, html: str) -> dict:
        """Return the extracted value for each selector, with None where nothing matches."""
        parts = _MARKUP.split(html)
        texts, tags = parts[2::2], parts[1::2]
        starts, ends = self._locate(tags)

        def extract_value(selector: Selector, start: int):
            if selector.fields:
                return extract_record(selector.fields, start + 1, ends[start])
            if selector.attribute:
                return _parse_attributes(_TAG.fullmatch(tags[start])[3]).get(
                    selector.attribute.lower()
                )
            return _join_text(texts[start : ends[start]], selector.text)

        def extract_record(
            selectors: Mapping[str, Selector], first: int, end: int
        ) -> dict:
            values = {}
            for name, selector in selectors.items():
                matches = starts[selector.tag, selector.css_class]
                i = bisect_left(matches, first)
                if selector.match is None:
                    values[name] = [
                        extract_value(selector, start)
                        for start in matches[i : bisect_left(matches, end)]
                    ]
                else:
                    i += selector.match
                    values[name] = (
                        extract_value(selector, matches[i])
                        if i < len(matches) and matches[i] < end
                        else None
                    )
            return values

        return extract_record(self._selectors, 0, len(tags))

    def _locate(self, tags: list[str]) -> tuple[dict, list[int]]:
        """Return the start tag indices for each target, and the element's end index for each start tag."""
        starts = {target: [] for target in self._targets}
        ends = [len(tags)] * len(tags)
        stack = []
        depth = defaultdict(int)
        tag_cache = self._known_tags
        if len(tag_cache) > _TAG_CACHE_SIZE:
            tag_cache.clear()
        for i, source in enumerate(tags):
            tag_type, name, targets = tag_cache.get(source) or self._examine(source)
            for target in targets:
                starts[target].append(i)
            if tag_type == _OPEN:
                stack.append((name, i))
                depth[name] += 1
            elif tag_type == _CLOSE and depth[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start = stack.pop()
                    depth[closed_name] -= 1
                    ends[start] = i
            else:
                ends[i] = i
        return starts, ends

    def _examine(self, source: str) -> tuple:
        """Parse a tag and return its type, its name and the targets it matches."""
        tag = _TAG.fullmatch(source)
        if not tag or tag[2].lower() in ("script", "style"):
            return _IGNORED, "", ()
        name, attribute_text = tag[2].lower(), tag[3]
        if tag[1]:
            parsed_tag = _CLOSE, name, ()
        else:
            class_attribute = _parse_attributes(attribute_text).get("class", "")
            classes = {None, class_attribute, *_SPACE_RUN.split(class_attribute)}
            targets = [
                t
                for t in self._targets
                if (t[0] or name).lower() == name and t[1] in classes
            ]
            is_empty = name in VOID_TAGS or _ATTRIBUTE.sub(
                "=", attribute_text
            ).endswith("/")
            parsed_tag = _EMPTY if is_empty else _OPEN, name, targets
        self._known_tags[source] = parsed_tag
        return parsed_tag


def _targets(
    selectors: Mapping[str, Selector],
) -> Iterator[tuple[str | None, str | None]]:
    for selector in selectors.values():
        yield selector.tag, selector.css_class
        yield from _targets(selector.fields or {})


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse a tag's attributes. Only complete entities are decoded, so URLs like ``?a=1&region=2`` stay intact."""

    def decode_entity(entity: re.Match) -> str:
        return (
            _decode_entities(entity[0])
            if entity[1] in html5 or entity[1][0] == "#"
            else entity[0]
        )

    reversed_attributes = reversed(_ATTRIBUTE.findall(attribute_text))
    return {
        name.lower(): _ENTITY.sub(decode_entity, "".join(value))
        for name, *value in reversed_attributes
    }


def _join_text(text_nodes: list[str], mode: str) -> str:
    text_nodes = [
        _decode_entities(node) if "&" in node else node for node in text_nodes
    ]
    if mode == "pieces":
        return "".join(node.strip(WHITE_SPACE) for node in text_nodes)
    text = "".join(text_nodes).strip(WHITE_SPACE)
    return _SPACE_RUN.sub(" ", text) if mode == "collapsed" else text
