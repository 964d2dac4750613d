"""Parse HTML into leaf blocks: the runs of text between block-level tags, each with its position in the tree."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Element categories from the HTML standard: block-level, void (no end tag) and non-rendered.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup html label legend li main menu nav ol option p pre section "
    "select summary table tbody td textarea tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)

# Maps a start tag to the open tags it implicitly closes and the containers that limit the search scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, set()),
}
_CONTROL_TAGS = frozenset("button label option select textarea".split())

# Matches a comment, tag or declaration. If unterminated, it extends to the end of the page, as in a browser.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?ai)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
# Numeric character references with thousands of digits exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{1000,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds its class, id and role; ``n_chars`` counts its non-link characters."""

    tag: str
    names: str
    parent: "Element | None"
    n_chars: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    """A run of whitespace-normalised text, with its link character count and containing element."""

    text: str
    n_link_chars: int
    element: Element


@dataclass
class Page:
    """A parsed page: its title, its blocks in document order, and its elements with parents before children."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("", "", None)])


def parse_page(markup: str | None) -> Page:
    """Parse possibly malformed HTML in linear time. Character references are decoded, and a line break ends a block."""
    markup = markup or ""
    builder = _PageBuilder()
    position = 0
    while match := _MARKUP.search(markup, position):
        builder.add_text(markup[position : match.start()])
        tag = (match["tag"] or "").lower()
        position = match.end()
        if match["closing"]:
            builder.close({tag})
        elif tag:
            builder.open(tag, match["attributes"])
            if match["attributes"].endswith("/") and tag != "a":
                builder.close({tag})
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(markup, position).start()
                builder.add_text(markup[match.end() : position])
    builder.add_text(markup[position:])
    return builder.finish()


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    is_unseen: bool


class _PageBuilder:
    """Builds a ``Page`` using a stack of open tags, each paired with its own or its enclosing block-level element."""

    def __init__(self) -> None:
        self._page = Page()
        self._stack = [_OpenTag("", self._page.elements[0], False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._n_link_chars = 0

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].is_unseen:
                self._end_block()
            return
        if tag in BLOCK_TAGS and tag not in _CONTROL_TAGS:
            self.close({"p"}, INVISIBLE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        element = self._stack[-1].element
        is_invisible = self._stack[-1].is_unseen or tag in INVISIBLE_TAGS or is_hidden
        if tag in BLOCK_TAGS and not is_invisible:
            self._end_block()
            element = Element(
                tag,
                " ".join(filter(None, map(attributes.get, ("class", "id", "role")))),
                element,
            )
            self._page.elements.append(element)
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenTag(tag, element, is_invisible))

    def close(self, tags: Iterable[str], containers: Iterable[str] = ()) -> None:
        """Close the innermost of ``tags`` and its descendants, unless one of ``containers`` is open inside it."""
        depth = self._innermost(tags)
        if not depth or self._innermost(containers) > depth:
            return
        if self._stack[depth - 1].element is not self._stack[-1].element:
            self._end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def add_text(self, text: str) -> None:
        top = self._stack[-1]
        if text and not top.is_unseen:
            self._pieces.append(text := _unescape(text))
            self._n_link_chars += len(text.strip()) if self._depths["a"] else 0
        elif top.tag == "title" and not self._page.title:
            self._page.title = " ".join(_unescape(text).split())

    def finish(self) -> Page:
        self._end_block()
        for element in reversed(self._page.elements[1:]):
            element.parent.n_chars += element.n_chars
        return self._page

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )

    def _end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Block(
                text, min(self._n_link_chars, len(text)), self._stack[-1].element
            )
            block.element.n_chars += len(text) - block.n_link_chars
            self._page.blocks.append(block)
        self._pieces, self._n_link_chars = [], 0


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
