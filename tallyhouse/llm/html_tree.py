"""A lenient HTML parser that produces an element tree and a list of text blocks."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that begin and end a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    title tr ul""".split()
)

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(eq=False)
class Element:
    """An HTML element.

    ``chars`` and ``link_chars`` count the text in its subtree, and ``landmarks`` holds its descendants' landmark tags.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    chars: int = 0
    link_chars: int = 0
    landmarks: set[str] = field(default_factory=set)


@dataclass
class Fragment:
    """Text between two tags, with its innermost enclosing element."""

    text: str
    element: Element
    is_link: bool


@dataclass
class Block:
    """Text that a browser would render on its own lines, with its innermost enclosing block element."""

    element: Element
    fragments: list[Fragment]


def parse_html(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements and text blocks, both in document order. The first element is an unnamed root."""
    parser = _TreeBuilder()
    # The empty comment terminates any tag or comment left open by a truncated page.
    parser.feed(f"{html}<!---->")
    parser.close()
    return parser.elements, parser.blocks


class _TreeBuilder(HTMLParser):
    """Builds the tree in constant time per tag at any nesting depth by indexing open elements by tag name."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", {}, None)]
        self.blocks: list[Block] = []
        self._open = self.elements.copy()
        self._open_blocks = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._is_in_block = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in BLOCK_TAGS:
            self._is_in_block = False
            if tag != "br":
                self.handle_endtag("p")
        if tag not in _VOID_TAGS:
            self.elements.append(Element(tag, dict(attrs), self._open[-1]))
            self._depths[tag].append(len(self._open))
            self._open.append(self.elements[-1])
            if tag in BLOCK_TAGS:
                self._open_blocks.append(self.elements[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._is_in_block = False
        if depth := self._innermost(HEADINGS if tag in HEADINGS else (tag,)):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._is_in_block:
            self.blocks.append(Block(self._open_blocks[-1], []))
            self._is_in_block = True
        link = self._open[self._innermost(("a",))]
        self.blocks[-1].fragments.append(
            Fragment(data, self._open[-1], "href" in link.attributes)
        )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would fail on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._is_in_block = False
