"""Markup-based heuristics for locating the boilerplate and article regions of a page."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate, takewhile

from quotelake.llm.html_blocks import HEADINGS, Element, Page

# Tags, and keywords in class names, ids and roles, that sites commonly use to mark these regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "colophon comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer form gdpr legal login masthead menu menubar modal nav navbar navigation "
    "newsletter notice notification overlay pager pagination paywall popular popup promo promotion rail recommended "
    "related replies reply respond responses search share sharing side sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags teaser toolbar topbar trending widget widgets".split()
)
_HEADER_WORDS = frozenset(("head", "header"))
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_TEXT_WORDS = _CONTENT_WORDS | frozenset(
    "body chapter code highlight paragraph quote section table text".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "category-social" describe an element's state or topic, not its purpose.
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
# Captions that introduce comment sections and related-article lists.
_BOILERPLATE_CAPTION = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user )?(?:comments?|replies|responses)|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios|(?:related|popular|more|recent) (?:articles|posts|stories)|most read|you may also like)[\W\d]*",
    re.IGNORECASE,
)
_GROUPING_TAGS = ("div", "section")
_PAGE_TAGS = ("html", "body")

_CONTENT_MARKUP_BONUS = 4
_MAX_HEADLINE_DISTANCE = 3


class Regions:
    """Page regions: element sets ``furniture`` (boilerplate), ``article`` and ``inserts``; ``headline`` block index."""

    def __init__(self, page: Page):
        self._page = page
        self._prose = [
            len(block.text) * (1 - block.link_share) for block in page.blocks
        ]
        self._is_title = [block.element.box.tag == "h1" for block in page.blocks]
        self.furniture, self._marked_content = self._marked_parts()
        self._titles = {
            idx
            for idx, block in enumerate(page.blocks)
            if self._is_title[idx] and block.element not in self.furniture
        }
        self.article: set[Element] = set()
        self.inserts: set[Element] = set()
        self.headline: int | None = None
        if container := self._densest_container():
            self.headline = self._title_near(container)
            self.article = self._article_around(container)
            self.inserts = self._inserts_around(container)

    def _marked_parts(self) -> tuple[set[Element], set[Element]]:
        """Return the elements marked as boilerplate and those marked as content, including their descendants."""
        blocks = self._page.blocks
        elements = self._page.elements
        body_sizes = [
            0 if block.element.box.tag in HEADINGS else size
            for block, size in zip(blocks, self._prose)
        ]
        body_cumsum = [0, *accumulate(body_sizes)]
        title_cumsum = [0, *accumulate(self._is_title)]
        caption_indices = {
            idx
            for idx, block in enumerate(blocks)
            if _BOILERPLATE_CAPTION.fullmatch(block.text)
        }
        main_path = set(
            _get_ancestor_chain(
                next((element for element in elements if element.tag == "main"), None)
            )
        )

        def wraps_page(element: Element) -> bool:
            """Check for a page-wide wrapper, such as a form or layout class, whose markup does not describe its content."""
            has_title = title_cumsum[element.end] > title_cumsum[element.first]
            has_most_text = (
                body_cumsum[element.end] - body_cumsum[element.first]
                > body_cumsum[-1] / 2
            )
            return element in main_path or (
                has_title
                and has_most_text
                and element.end - element.first > len(blocks) / 2
            )

        boilerplate, content = set(), set()
        for element in elements:
            words = _extract_name_words(element)
            in_content = element.parent in content
            is_page_header = (
                element.tag == "header" or words & _HEADER_WORDS
            ) and not in_content
            has_caption = (
                element.tag in _GROUPING_TAGS and element.first in caption_indices
            )
            is_marked = (
                element.tag in _BOILERPLATE_TAGS
                or words & _BOILERPLATE_WORDS
                or has_caption
            )
            is_boilerplate = (is_marked and not wraps_page(element)) or (
                is_page_header and element not in main_path
            )
            if is_boilerplate or element.parent in boilerplate:
                boilerplate.add(element)
            elif (
                in_content
                or element.tag in ("article", "main")
                or words & _CONTENT_WORDS
            ):
                content.add(element)
        return boilerplate, content

    def _densest_container(self) -> Element | None:
        """Return the element with the most prose directly under it, boosted by content markup and a nearby title."""
        prose_scores = Counter()
        for block, size in zip(self._page.blocks, self._prose):
            if block.element not in self.furniture:
                box = block.element.box
                is_container = box.tag != "p" and box.end - box.first > 1
                container = (
                    box
                    if is_container or box.tag in ("article", "main") or not box.parent
                    else box.parent.box
                )
                prose_scores[container] += size
                if container.parent and container.parent.box.tag not in _PAGE_TAGS:
                    prose_scores[container.parent.box] += size / 2

        def score_container(element: Element) -> float:
            num_signals = (element in self._marked_content) + (
                self._title_near(element) is not None
            )
            return prose_scores[element] * _CONTENT_MARKUP_BONUS**num_signals

        return max(prose_scores, key=score_container, default=None)

    def _title_near(self, element: Element) -> int | None:
        """Return the index of a title in the element's first blocks, falling back to the blocks just before it."""
        leading = range(
            element.first, min(element.first + _MAX_HEADLINE_DISTANCE, element.end)
        )
        preceding = range(element.first - 1, element.first - _MAX_HEADLINE_DISTANCE, -1)
        return next(
            (idx for idx in (*leading, *preceding) if idx in self._titles), None
        )

    def _article_around(self, container: Element) -> set[Element]:
        """Return the subtrees of the article root and of any siblings with the same signature that continue it.

        The root is the nearest ``article`` enclosing ``container``, falling back to the nearest element that starts
        with a title or is marked as content.
        """
        ancestors = list(
            takewhile(
                lambda element: element.tag not in _PAGE_TAGS,
                _get_ancestor_chain(container),
            )
        )
        candidates = [element for element in ancestors if element.tag == "article"]
        candidates += [
            element for element in ancestors if element.first in self._titles
        ]
        candidates += [
            element
            for element in ancestors
            if element.tag == "main" or _extract_name_words(element) & _CONTENT_WORDS
        ]
        root = candidates[0] if candidates else container
        include_siblings = root.tag == "section" or (
            root.style and root.tag != "article"
        )
        article = {root}
        for element in self._page.elements:
            is_matching_sibling = include_siblings and (
                element.parent,
                element.make,
            ) == (root.parent, root.make)
            if is_matching_sibling or element.parent in article:
                article.add(element)
        return article

    def _inserts_around(self, container: Element) -> set[Element]:
        """Return article groups after the start of ``container`` whose signature differs from it and its paragraphs.

        This matches unmarked ads and comments, but also captions and callout boxes, so it is only a hint.
        """
        ancestors = set(_get_ancestor_chain(container))
        paragraph_sizes = Counter()
        group_sizes = Counter()
        for idx in range(container.first, container.end):
            box = self._page.blocks[idx].element.box
            paragraph_sizes[box.make] += self._prose[idx]
            group_sizes[(box.parent or box).box.make] += self._prose[idx]
        expected_signatures = {element.make for element in ancestors} | {
            max(sizes, key=sizes.get) for sizes in (paragraph_sizes, group_sizes)
        }
        inserts = set()
        for element in self._page.elements:
            is_group = (
                element.tag in _GROUPING_TAGS
                and element.style
                and element.first > container.first
            )
            is_outlier = (
                is_group
                and element.parent in ancestors
                and element.make not in expected_signatures
            )
            if element.parent in inserts or (
                is_outlier and not _extract_name_words(element) & _TEXT_WORDS
            ):
                inserts.add(element)
        return inserts & self.article


def _get_ancestor_chain(element: Element | None) -> list[Element]:
    ancestors = []
    while element:
        ancestors.append(element)
        element = element.parent
    return ancestors


def _extract_name_words(element: Element) -> frozenset[str]:
    # Classes on the body describe the whole page layout, and a heading's id just repeats its text.
    if not element.names or element.tag in _PAGE_TAGS or element.tag in HEADINGS:
        return frozenset()
    return frozenset(
        word.lower()
        for word in _NAME_WORD.findall(_IGNORED_NAME_PATTERN.sub("", element.names))
    )
