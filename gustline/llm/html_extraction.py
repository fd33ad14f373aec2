"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised by the proportion of links. Its density
sum is the total density of its children, which is highest where there are many sibling paragraphs.
The subtree with the highest sum is selected as the article. The minimum density on the path from
there to the body is the threshold for including sibling content and for removing link lists.

Semantic markup is trusted. Elements marked as boilerplate still lower the page's density, but are
excluded from density sums and from the output. An element marked as an article, or a container that
starts with the page title, is preferred to one with a similar sum, such as a long comment thread.
"""

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.llm import dom
from gustline.llm.batches import chunked_arrow_udf
from gustline.llm.dom import Element

# Tags and class, id or role keywords that mark menus, adverts, notices and reader comments.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog discussion footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup related replies reply share sidebar social subscribe toolbar widget".split()
)
# Tags and keywords that mark the article. A header inside such an element is part of the article.
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article entry post story".split())
# Within body text, only advert keywords mark boilerplate. Other classes are inline styling, such as
# a syntax-highlighted code comment.
BODY_TEXT_TAGS = dom.HEADING_TAGS | {"p", "pre"}

_PREFERENCE = 8
_NAME_WORDS = re.compile(r"\b(?:has|no|with)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class _Tally:
    """Text, tag and link statistics for an element's subtree."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    has_blocks: bool = False

    def add(self, other: "_Tally", tag: str) -> None:
        self.chars += other.chars
        self.tags += other.tags + 1
        self.link_chars += other.link_chars
        self.link_tags += other.link_tags + (tag == "a")


def composite_density(stats: _Tally, page_link_ratio: float) -> float:
    """Return characters per tag, penalised for links. Zero denominators are treated as one."""
    chars, tags = stats.chars, max(stats.tags, 1)
    if not chars:
        return 0.0
    link_penalty = chars * stats.link_chars / max(chars - stats.link_chars, 1)
    base = math.log(link_penalty + max(page_link_ratio * chars, 1) + math.e)
    inverse_link_ratio = (
        chars / max(stats.link_chars, 1) * tags / max(stats.link_tags, 1)
    )
    return chars / tags * math.log(inverse_link_ratio, base)


def _is_invisible(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in dom.NON_CONTENT_TAGS or bool(
        attributes
        and (
            "hidden" in attributes
            or _INVISIBLE_STYLE.search(attributes.get("style") or "")
        )
    )


def _name_words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    # Ignore heading ids, which are slugs of the heading text, such as ``related-work``.
    attribute_names = (
        ("class", "role")
        if element.tag in dom.HEADING_TAGS
        else ("class", "id", "role")
    )
    attribute_text = " ".join(
        element.attributes.get(name) or "" for name in attribute_names
    )
    return {word.lower() for word in _NAME_WORDS.findall(attribute_text)}


def _tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


class _Page:
    """A parsed page with the density and density sum of every visible element."""

    def __init__(self, html: str):
        self.skipped: set[Element] = set()
        self.declared: set[Element] = set()
        self.tallies: dict[Element, _Tally] = {}
        for element in dom.parse(html):
            if element.parent in self.skipped or _is_invisible(element):
                self.skipped.add(element)
            else:
                self.tallies[element] = _Tally()
        self.body = next(iter(self.tallies))
        inline_stats = self._count()
        self._skip_furniture()
        self._sum_densities(inline_stats)

    def _count(self) -> dict[Element, _Tally]:
        """Compute subtree statistics bottom-up and return those of each element's inline content."""
        inline_stats = {}
        for element, stats in reversed(self.tallies.items()):
            inline = inline_stats[element] = _Tally()
            for node in element.content:
                if isinstance(node, str):
                    chars = len(dom.collapse_whitespace(node))
                    stats.chars += chars
                    inline.chars += chars
                elif child_stats := self.tallies.get(node):
                    stats.add(child_stats, node.tag)
                    if self._is_block(node):
                        stats.has_blocks = True
                    elif node.tag != "br":
                        inline.add(child_stats, node.tag)
            if element.tag == "a" and "href" in element.attributes:
                stats.link_chars = stats.chars
        return inline_stats

    def _is_block(self, element: Element) -> bool:
        stats = self.tallies[element]
        return stats.has_blocks or (element.tag in dom.BLOCK_TAGS and stats.chars > 0)

    def _wrappers(self) -> set[Element]:
        """Return the article's wrapper elements, which may have classes like ``sidebar-layout``."""
        candidates: set[Element] = set()
        for element in reversed(self.tallies):
            if element.tag in ("h1", "main") or element in candidates:
                candidates.update((element, element.parent or element))
        half_page_chars = self.tallies[self.body].chars / 2
        return {
            e
            for e in candidates
            if e.tag in ARTICLE_TAGS or self.tallies[e].chars > half_page_chars
        }

    def _skip_furniture(self) -> None:
        wrappers = self._wrappers()
        body_text: set[Element] = set()
        for element in self.tallies:
            is_inline = (
                element.parent in body_text and element.tag not in dom.BLOCK_TAGS
            )
            if is_inline or element.tag in BODY_TEXT_TAGS:
                body_text.add(element)
            words = _name_words(element)
            if is_inline:
                words &= ADVERT_WORDS
            article_words = words & ARTICLE_WORDS
            if (
                element.parent in self.declared
                or element.tag in ARTICLE_TAGS
                or article_words
            ):
                self.declared.add(element)
            is_page_header = (
                "header" in {element.tag, *words} and element not in self.declared
            )
            likely_boilerplate = (
                is_page_header or element.tag == "form" or words & BOILERPLATE_WORDS
            )
            if (
                element.parent in self.skipped
                or element.tag in BOILERPLATE_TAGS
                or (
                    likely_boilerplate
                    and (element.tag == "header" or element not in wrappers)
                )
            ):
                self.skipped.add(element)

    def _sum_densities(self, inline_stats: dict[Element, _Tally]) -> None:
        """Compute densities and their sums. As in page layout, inline content is an extra child."""
        page_stats = self.tallies[self.body]
        link_ratio = page_stats.link_chars / max(page_stats.chars, 1)
        for element, stats in self.tallies.items():
            stats.density = composite_density(stats, link_ratio)
            if element not in self.skipped:
                stats.density_sum = composite_density(inline_stats[element], link_ratio)
                if element.parent and self._is_block(element):
                    self.tallies[element.parent].density_sum += stats.density

    def _block_tags(self, container: Element) -> list[str]:
        children = (
            child for child in container.children() if child not in self.skipped
        )
        return [child.tag for child in children if self._is_block(child)]

    def _claim(self, container: Element) -> float:
        """Score a container by density sum, boosted for article markup and a title above paragraphs."""
        tags = self._block_tags(container)
        n_hints = (container in self.declared) + ("p" in tags and tags[0] == "h1")
        return self.tallies[container].density_sum * _PREFERENCE**n_hints

    def _peak(self) -> Element:
        """Return the highest-scoring container. Ties go to the innermost or last one."""
        candidates = (
            element for element in reversed(self.tallies) if element not in self.skipped
        )
        best = max(
            (element for element in candidates if element.tag in dom.CONTAINER_TAGS),
            key=self._claim,
        )
        # A very short article can be outscored by its surrounding content, so descend into it.
        while best.tag != "article" and "p" not in self._block_tags(best):
            articles = [
                e
                for e in best.children()
                if e.tag in ARTICLE_TAGS and e not in self.skipped
            ]
            if len(articles) != 1:
                break
            (best,) = articles
        return best

    def _parts(self, best: Element, threshold: float) -> list[Element]:
        """Return the subtrees that make up the article: the best container and similar siblings."""
        article = next(
            (element for element in best.path() if element.tag == "article"), None
        )
        if article or best.tag == "main" or not best.parent:
            return [article or best]
        under_title = best.parent is not self.body and self._block_tags(best.parent)[
            :1
        ] == ["h1"]
        # Divs without a class all match each other, so also require a comparable density sum.
        min_density_sum = (
            self.tallies[best].density_sum / 2
            if _tag_and_class(best) == ("div", None)
            else 0
        )

        def is_article_part(sibling: Element) -> bool:
            if sibling.tag not in dom.CONTAINER_TAGS:
                return under_title or sibling.tag == "h1"
            stats = self.tallies[sibling]
            is_dense = (
                stats.density >= threshold and stats.density_sum > min_density_sum
            )
            is_similar = _tag_and_class(sibling) == _tag_and_class(
                best
            ) and "p" in self._block_tags(sibling)
            return sibling is best or (is_similar and (is_dense or under_title))

        return [
            e
            for e in best.parent.children()
            if e not in self.skipped and is_article_part(e)
        ]

    def main_text(self) -> str:
        best = self._peak()
        threshold = min(self.tallies[element].density for element in best.path())
        parts = self._parts(best, threshold)
        link_lists = {
            element
            for element, stats in self.tallies.items()
            if element.tag in dom.CONTAINER_TAGS or element.tag in ("ol", "table", "ul")
            if stats.density < threshold and 2 * stats.link_chars > stats.chars
        }
        skipped = self.skipped | link_lists
        return "\n".join(block for part in parts for block in part.blocks(skipped))


def main_text(html: str | None) -> str:
    """Extract the article text from a single page, with one line per block."""
    return _Page(html or "").main_text()


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``. Does not shuffle.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks
    are joined with newlines in document order. The text is empty if the HTML is null, empty or
    contains only boilerplate. Input without any markup is treated as a single block.
    """
    return pages.withColumn("text", chunked_arrow_udf(_main_texts, "string")("html"))
