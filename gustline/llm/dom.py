"""Build a DOM tree with the standard library's HTML parser.

Tolerates the missing and unmatched end tags found on real pages. Parsing and traversal are
iterative, so deeply nested pages cannot hit the recursion limit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr"
    " legend li menu ol p pre summary table tbody tfoot th thead tr ul".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea"
    " title video".split()
)

# Start tag -> (open tags it implicitly closes, tags that limit the scope of the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_WHITE_SPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")


def collapse_whitespace(text: str) -> str:
    """Trim ASCII whitespace and collapse each remaining run into a single space."""
    if "  " in text or not text.isprintable():
        text = _WHITE_SPACE.sub(" ", text)
    return text.strip(" ")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element with its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    content: list[Element | str] = field(default_factory=list)

    def children(self) -> list[Element]:
        """Return the child elements, excluding text nodes."""
        return [node for node in self.content if not isinstance(node, str)]

    def path(self) -> Iterator[Element]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent

    def blocks(self, skipped: Container[Element]) -> Iterator[str]:
        """Yield the subtree's text blocks in document order, excluding skipped elements."""
        stack: list[Element | str | None] = [None, self]
        parts: list[str] = []
        while stack:
            node = stack.pop()
            if node is None:
                if block := collapse_whitespace("".join(parts)):
                    yield block
                parts.clear()
            elif isinstance(node, str):
                parts.append(node)
            else:
                boundary = [None] if node.tag in BLOCK_TAGS else []
                stack += (
                    boundary
                    if node in skipped
                    else [*boundary, *reversed(node.content), *boundary]
                )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        depth = self._deepest(tags)
        if depth and depth > self._deepest(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._end(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._open[-1])
        self._open[-1].content.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,))

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base method raises on most of these."""
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> list[Element]:
    """Return all elements in document order, body first, with character references decoded."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    return builder.elements
