"""Parse possibly malformed HTML into text blocks with word and tag counts."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# HTML tag names, grouped by how the parser handles them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | set(
    "blockquote br caption dd dt figcaption li p pre th".split()
)
CONTAINERS = frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form head "
    "header hgroup hr html main menu nav ol section summary "
    "table tbody td tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ENDED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_CONTROLS = frozenset("button label select".split())
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"

# Each construct matches up to its terminator or the end of input, so no text is scanned twice.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    | (?:svg|iframe)\b[^<>]*/>
    | ({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | [!?][^>]*+(?:>|\Z))""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
# Truncate numeric character references: eight digits already exceed the maximum code point, and
# Python refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``names`` holds its ``.``-prefixed classes and roles and its ``#id``."""

    tag: str
    parent: "Element | None" = None
    names: tuple[str, ...] = ()
    in_link: bool = False
    is_unseen: bool = False
    block: "Element | None" = None

    def outwards(self) -> Iterator["Element"]:
        """Yield this element and then its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True, eq=False)
class Block:
    """A line of text, its enclosing ``element``, and the count of tags before and within it."""

    element: Element
    parts: list[str] = field(default_factory=list)
    n_words: int = 0
    n_linked: int = 0
    n_tags: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


@lru_cache(maxsize=4096)
def _parse_attributes(written: str) -> tuple[tuple[str, ...], bool]:
    """Parse a raw attribute string into the element's names and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(written)
    }
    prefixes = {"class": ".", "role": ".", "itemprop": ".", "id": "#"}
    names = (
        prefix + name
        for key, prefix in prefixes.items()
        for name in attrs.get(key, "").split()
    )
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden", "").lower() == "true"
    return tuple(names), is_hidden or bool(
        _NOT_DISPLAYED.search(attrs.get("style", ""))
    )


class Page:
    """A parsed page: ``elements`` and ``blocks`` in document order, with HTML entities decoded.

    Text in comments, scripts, styles, form controls and hidden elements is ignored.
    """

    def __init__(self, html: str | None) -> None:
        self._current = root = Element("body")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open = Counter()
        self._line = None
        self._tags = 0
        parts = _MARKUP.split(html or "")
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if tag:
                self._tag(tag.lower(), bool(slash), attributes)
            if text and not self._current.is_unseen:
                self._text(text)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if n_words := len(text.split()):
            if self._line is None:
                self._line = Block(self._current)
                self.blocks.append(self._line)
            elif self._line.element is not self._current:
                self._line.element = self._current.block
            self._line.n_words += n_words
            self._line.n_linked += n_words * self._current.in_link
            self._line.n_tags, self._tags = self._line.n_tags + self._tags, 0
        if self._line:
            self._line.parts.append(text)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        self._tags += 1
        if is_block := tag in TEXT_BLOCKS or tag in CONTAINERS:
            self._line = None
        if is_end_tag:
            self._close(tag)
        elif tag not in _VOID_TAGS:
            if is_block:
                self._close("p")
            if (
                tag == "a"
                or tag in _ENDED_BY_SIBLING
                and self._current.block.tag == tag
            ):
                self._close(tag)
            parent, (names, is_hidden) = self._current, _parse_attributes(attributes)
            skip_text = parent.is_unseen or is_hidden or tag in _CONTROLS
            self._current = Element(
                tag, parent, names, parent.in_link or tag == "a", skip_text
            )
            self._current.block = self._current if is_block else parent.block
            self.elements.append(self._current)
            self._open[tag] += 1
