"""Single-pass parser that flattens HTML into text blocks and tolerates malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Inline elements, void elements (no end tag), and elements that render no body text.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Open elements implicitly closed by each start tag. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "li": {"p", "li"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Unterminated markup matches to the end of the page instead of failing, keeping the scan linear.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | ({"|".join(RAW_TEXT_TAGS)})(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}
              (?:(?<=/)>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[_-]\S+")
_LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element; ``names`` holds the lowercase tokens of its id, class and role.

    Modifiers such as ``has-sidebar`` refer to another element and are excluded from ``names``.
    """

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    names: frozenset[str] = frozenset()
    classes: str = ""
    unseen: bool = False


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text between two block-level tags, with its enclosing element."""

    text: str
    words: int
    link_density: float
    element: Element


def flatten(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and all of its elements, both in document order."""
    parser, offset = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > offset:
            parser.add_text(page[offset : match.start()])
        offset = match.end()
        _, slash, tag, attributes = match.groups()
        if tag:
            parser.add_tag(tag.lower(), attributes, is_end=bool(slash))
    parser.add_text(page[offset:])
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_parts: list[str] = []
        self._link_owner: Element | None = None

    def add_text(self, raw_text: str) -> None:
        if not self._current.unseen:
            text = _unescape_html(raw_text) if "&" in raw_text else raw_text
            self._parts.append(text)
            if self._link_owner:
                self._linked_parts.append(text)

    def add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            is_link = not is_end and "href" in attributes.lower()
            self._link_owner = self._current if is_link else None
        elif tag == "br":
            self.add_text(" ")
        elif tag not in INLINE_TAGS:
            self.end_block()
            if is_end:
                self._end(tag)
            elif tag not in VOID_TAGS and not (
                tag in NON_TEXT_TAGS and attributes.endswith("/")
            ):
                self._start(tag, attributes)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_chars = sum(map(len, "".join(self._linked_parts).split()))
            link_density = link_chars / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, len(words), link_density, self._current))
        self._parts, self._linked_parts = [], []

    def _start(self, tag: str, attributes: str) -> None:
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._leave()
        element = Element(
            tag, self._current, unseen=self._current.unseen or tag in NON_TEXT_TAGS
        )
        if attributes:
            attrs = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            raw_names = " ".join(
                attrs.get(name, "") for name in ("id", "class", "role")
            )
            element.names = frozenset(
                map(
                    str.lower,
                    _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", raw_names)),
                )
            )
            element.classes = attrs.get("class", "").strip("\"' ")
            hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
                attrs.get("style", "")
            )
            element.unseen |= bool(hidden) and tag not in ("html", "body")
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            self._leave()

    def _leave(self) -> None:
        if self._link_owner is self._current:
            self._link_owner = None
        self._open[self._current.tag] -= 1
        self._current = self._current.parent


def _unescape_html(raw_text: str) -> str:
    """Decode character references, truncating long numbers to avoid Python's int digit limit."""
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
        )
    )
