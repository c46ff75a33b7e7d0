"""Parse a web page into an element tree and blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches overlong numeric character references, which can exceed Python's digit limit for integer conversion.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element, including state inherited from its ancestors."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = None
    # This element if it is block-level, otherwise its nearest block-level ancestor.
    block: "Element | None" = None
    is_hidden: bool = False
    in_link: bool = False


@dataclass
class Block:
    """Text that a browser renders as a separate block, stored as ``(element, text)`` parts."""

    owner: Element
    parts: list[tuple[Element, str]]


class Page(HTMLParser):
    """An HTML parser that tolerates malformed markup like a browser. ``elements`` and ``blocks`` are in document order."""

    def __init__(self, html: str):
        super().__init__()
        root = Element("body", {})
        root.block = root
        self.elements, self.blocks = [root], []
        self._current = root
        self._open = Counter()
        self._parts = []
        self._after_break = False
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._in_invisible():
            self._close("p")
            while self._current.block.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(self._current.block.tag)
            self._end_block()
        elif tag == "br":
            self._line_break()
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._close(
            self._current.block.tag
            if tag in HEADING_TAGS and self._current.block.tag in HEADING_TAGS
            else tag
        )

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden and (self._parts or not data.isspace()):
            self._parts.append((self._current, data))
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _in_invisible(self) -> bool:
        return self._current.is_hidden and any(
            self._open[tag] for tag in _INVISIBLE_TAGS
        )

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        element = Element(tag, attributes, parent)
        element.is_hidden = (
            parent.is_hidden
            or tag in _INVISIBLE_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        element.block = (
            element if tag in _BLOCK_TAGS and not self._in_invisible() else parent.block
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            if self._current.block is self._current:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._parts:
            self.blocks.append(Block(self._current.block, self._parts))
        self._parts, self._after_break = [], False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(style))
    )
