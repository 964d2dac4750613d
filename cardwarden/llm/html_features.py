"""Extract features for a page's leaf blocks from their ancestors and their text."""

import re
import zlib
from bisect import bisect
from collections import Counter
from itertools import dropwhile
from typing import NamedTuple

import numpy as np

from cardwarden.llm.crf import N_SLOTS
from cardwarden.llm.html_blocks import Element, Page

# Tags and class, id or role keywords that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select textarea".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar signup social sponsor sponsored subscribe topbar widget".split()
)
# Tags (with confidence scores) and keywords that indicate the main content.
CONTENT_TAGS = {"article": 3, "main": 2}
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Phrases that are common in notices, ads and comment sections but rare in articles.
_NOTICE = re.compile(
    "©|cookie|rights reserved|privacy|subscribe|sign up|log in|advert|sponsor|comment|reply|read more"
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD_COUNT_BINS = (2, 4, 8, 16, 32, 64)
_RATIO_BINS = (0.01, 0.1, 0.3, 0.6, 0.9)
_NOTICE_CHARS = 300
_N_TEMPLATES = 20
_MAX_LEVEL = 4


class ElementContext(NamedTuple):
    """Context derived from an element and its ancestors.

    ``furniture`` is the innermost boilerplate marker, and ``content`` is the highest content score. ``below_densest``
    and ``below_headed`` are depths below the element with the most text and the headline's container, or -1 if outside.
    """

    path: tuple[str, str, str] = ("", "", "")
    furniture: str = ""
    content: int = 0
    below_densest: int = -1
    below_headed: int = -1


class PageLayout:
    """A page's likely ``headline``, per-block ``contexts``, and a ``marked`` mask of blocks marked up as article."""

    def __init__(self, page: Page) -> None:
        self.page = page
        self._names = {
            element: set(map(str.lower, _NAME_WORD.findall(element.names)))
            for element in page.elements
        }
        headings = [
            block
            for block in page.blocks
            if block.element.tag in ("h1", "h2") and block.element.n_chars
        ]
        headings = [
            block
            for block in headings
            if block.element.tag == "h1" or block.text in page.title
        ]
        self.headline = max(
            headings,
            key=lambda block: (block.text in page.title, len(block.text)),
            default=None,
        )
        self._densest, self._spine = self._find_densest(), self._find_spine()
        self._contexts = self._find_contexts()
        self.contexts = [self._contexts[block.element] for block in page.blocks]
        self.marked = self._find_marked()

    def feature_slots(self) -> np.ndarray:
        """Return hashed feature indices, with one row per feature template and one column per block."""
        page = self.page
        has_marked_blocks = any(self.marked)
        hashes = []
        prev_context = ElementContext()
        stage = "ahead" if self.headline else "unknown"
        for block, prev_block, context, is_marked in zip(
            page.blocks, [None, *page.blocks], self.contexts, self.marked
        ):
            tag = context.path[0]
            text = block.text
            parent = block.element.parent or block.element
            length_bin = bisect(_WORD_COUNT_BINS, text.count(" ") + 1)
            link_density_bin = bisect(_RATIO_BINS, block.n_link_chars / len(text))
            densest_depth = min(context.below_densest, _MAX_LEVEL)
            headline_depth = min(context.below_headed, _MAX_LEVEL)
            stage = (
                "headline"
                if block is self.headline
                else {"headline": "lead", "lead": "body"}.get(stage, stage)
            )
            features = (
                f"tag {tag}",
                f"parent {context.path[:2]}",
                f"path {context.path}",
                f"furniture {context.furniture} {stage == 'headline'}",
                f"zone {bool(context.furniture)} {context.content}",
                f"marked {is_marked} {has_marked_blocks}",
                f"marked text {is_marked} {context.content} {link_density_bin > 3}",
                f"densest {densest_depth} {tag} {has_marked_blocks}",
                f"headed {headline_depth} {tag} {has_marked_blocks} {stage == 'unknown'}",
                f"within {densest_depth >= 0} {headline_depth >= 0} {stage}",
                f"stage {stage} {bool(context.furniture)}",
                f"share {bisect(_RATIO_BINS, parent.n_chars / max(1, page.elements[0].n_chars))} {has_marked_blocks}",
                f"sibling {prev_block and parent is prev_block.element.parent} {tag == prev_context.path[0]}",
                f"likeness {context.path == prev_context.path} {context.below_headed == prev_context.below_headed}",
                f"follows {prev_context.path[0]} {tag} {prev_block and parent is prev_block.element}",
                f"bare {block.element.n_chars > len(text)} {densest_depth == 0} {length_bin > 1}",
                f"words {length_bin} {has_marked_blocks}",
                f"links {link_density_bin} {length_bin > 3}",
                f"sentence {text[-1] in '.!?'} {length_bin > 2}",
                f"notice {len(text) < _NOTICE_CHARS and bool(_NOTICE.search(text.lower()))}",
            )
            hashes += [zlib.crc32(feature.encode()) for feature in features]
            prev_context = context
        return (np.array(hashes, np.int64) % N_SLOTS).reshape(-1, _N_TEMPLATES).T

    def _sureness(self, element: Element) -> int:
        return CONTENT_TAGS.get(
            element.tag, int(not self._names[element].isdisjoint(CONTENT_NAMES))
        )

    def _find_densest(self) -> Element | None:
        """Return the element whose immediate paragraphs contain the most non-link text."""
        n_chars: Counter[Element] = Counter()
        for block in self.page.blocks:
            is_container = (
                block.element.n_chars > len(block.text) or not block.element.parent
            )
            n_chars[block.element if is_container else block.element.parent] += (
                len(block.text) - block.n_link_chars
            )
        return max(n_chars, key=n_chars.get, default=None)

    def _find_spine(self) -> list[Element]:
        """Return the innermost element containing both the headline and body text, followed by its ancestors."""

        def is_heading_only(element: Element) -> bool:
            is_plain_wrapper = (
                element.n_chars == self.headline.element.n_chars
                and element.tag not in CONTENT_TAGS
            )
            return (
                is_plain_wrapper
                or element.tag in ("header", "hgroup")
                or "header" in self._names[element]
            )

        return (
            list(dropwhile(is_heading_only, self.headline.element.lineage()))
            if self.headline
            else []
        )

    def _find_contexts(self) -> dict[Element | None, ElementContext]:
        """Build element contexts. Headline ancestors wrapping the article or most of the page are never boilerplate."""
        half_page_chars = self.page.elements[0].n_chars / 2
        wrappers = set(
            dropwhile(
                lambda ancestor: ancestor.n_chars <= half_page_chars
                and ancestor.tag not in CONTENT_TAGS,
                self._spine,
            )
        )
        contexts: dict[Element | None, ElementContext] = {None: ElementContext()}
        for element in self.page.elements:
            parent_context = contexts[element.parent]
            tag = element.tag
            marker = (
                tag
                if tag in BOILERPLATE_TAGS
                else min(self._names[element] & BOILERPLATE_NAMES, default="")
            )
            is_whole_page = (
                tag in ("html", "body")
                or tag == "form"
                and element.n_chars == 2 * half_page_chars
            )
            if (
                element in wrappers
                or is_whole_page
                or marker == "header"
                and parent_context.furniture
            ):
                marker = ""
            contexts[element] = ElementContext(
                (tag, *parent_context.path[:2]),
                marker or parent_context.furniture,
                max(parent_context.content, self._sureness(element)),
                (
                    0
                    if element is self._densest
                    else parent_context.below_densest
                    + (parent_context.below_densest >= 0)
                ),
                (
                    0
                    if element in self._spine[:1]
                    else parent_context.below_headed
                    + (parent_context.below_headed >= 0)
                ),
            )
        return contexts

    def _find_marked(self) -> list[bool]:
        """Return a mask selecting the article element's non-boilerplate blocks and its associated headline."""
        article = self._find_article()
        article_elements = {article} - {None}
        for element in self.page.elements:
            if element.parent in article_elements:
                article_elements.add(element)
        has_headline = article is not None and (
            article in self._spine or article.parent in self._spine[:1]
        )
        return [
            (
                has_headline
                if block is self.headline
                else block.element in article_elements and not context.furniture
            )
            for block, context in zip(self.page.blocks, self.contexts)
        ]

    def _find_article(self) -> Element | None:
        """Select the article from the elements with content markup and enough text.

        Prefer headline ancestors, then the highest content score. Ties go to the innermost headline ancestor, or
        otherwise to the largest element.
        """
        n_chars: Counter[Element | None] = Counter()
        for block, context in zip(self.page.blocks, self.contexts):
            n_chars[block.element] += (len(block.text) - block.n_link_chars) * (
                not context.furniture
            )
        for element in reversed(self.page.elements):
            n_chars[element.parent] += n_chars[element]
        candidates = [
            element
            for element in self.page.elements
            if n_chars[element] and self._sureness(element)
        ]
        min_chars = max(map(n_chars.get, candidates), default=0) / 3
        headline_ancestors = set(self._spine)

        def rank_candidate(element: Element) -> tuple:
            has_headline = element in headline_ancestors
            is_large = (
                n_chars[element] >= min_chars
                or has_headline
                and element.tag in CONTENT_TAGS
            )
            return (
                is_large,
                has_headline,
                self._sureness(element),
                -n_chars[element] if has_headline else n_chars[element],
            )

        return max(candidates, key=rank_candidate, default=None)
