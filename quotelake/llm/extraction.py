"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A linear classifier gives each block its log-odds of being content, which set the capacity of its edge from the source
or to the sink. Blocks that are adjacent, or close in the DOM tree, are connected by smoothness edges. Maximum flow then
finds the labelling with the lowest combined cost: a bare link between two paragraphs is kept as content, and an
isolated sentence among menus is dropped as boilerplate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from quotelake.llm.html_blocks import HEADINGS, Block, Page
from quotelake.llm.min_cut import solve_min_cut
from quotelake.llm.page_regions import Regions
from quotelake.llm.texts import make_text_udf

_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}
_SENTENCE_ENDS = tuple('.!?:"”»。')
_LONG_BLOCK_LENGTH = 400
_BOILERPLATE_PATTERN = re.compile(
    r"©|^(?:advertisement|sponsored|share (?:this|on)|subscribe|sign up|skip to|read more)\b|\buses? cookies\b",
    re.IGNORECASE,
)
_CAPACITY_PER_LOG_ODDS = 100


class Weights(NamedTuple):
    """Classifier weights for block features and penalties for labelling related blocks differently, all in log-odds."""

    bias: float = -4.0
    in_article: float = 6.0
    in_furniture: float = -12.0
    in_insert: float = -6.0
    headline: float = 5.0
    prose_tag: float = 0.5
    ends_sentence: float = 0.5
    doubled_length: float = 0.3
    link_share: float = -5.0
    notice_wording: float = -8.0
    adjacent: float = 0.5
    same_parent: float = 0.6
    same_grandparent: float = 0.2


def main_text(html: Column | str, weights: Weights = Weights()) -> Column:
    """Extract a full page's article, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order; ``<br>`` ends a block. A null, empty or boilerplate-only page returns the empty string. There is no
    limit on page length or nesting depth. A block is dropped if both labels have the same cost. The result is
    deterministic for a given page.
    """

    def extract(pages: list[bytes]) -> pa.Array:
        return pa.array(
            [
                _extract_main_text(page.decode("utf-8-sig", errors="replace"), weights)
                for page in pages
            ],
            pa.string(),
        )

    return make_text_udf(extract, "string")(html)


def _extract_main_text(html: str, weights: Weights) -> str:
    page = Page(html)
    regions = Regions(page)
    log_odds = [
        _content_log_odds(block, index == regions.headline, regions, weights)
        for index, block in enumerate(page.blocks)
    ]
    edges = (
        (u, v, _to_capacity(cost))
        for u, v, cost in _smoothness_edges(page.blocks, weights)
    )
    is_content = solve_min_cut([_to_capacity(value) for value in log_odds], edges)
    return "\n".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def _to_capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_PER_LOG_ODDS)


def _content_log_odds(
    block: Block, is_headline: bool, regions: Regions, weights: Weights
) -> float:
    box = block.element.box
    is_prose = box.tag in _PROSE_TAGS
    is_standalone = (
        not is_prose
        and box.end - box.first == 1
        and len(block.text) < _LONG_BLOCK_LENGTH
    )
    return (
        weights.bias
        + weights.in_article * (block.element in regions.article)
        + weights.in_furniture * (block.element in regions.furniture)
        + weights.in_insert * (block.element in regions.inserts)
        + weights.headline * is_headline
        + weights.prose_tag * is_prose
        + weights.ends_sentence * block.text.endswith(_SENTENCE_ENDS)
        + weights.doubled_length
        * log2(1 + min(len(block.text), _LONG_BLOCK_LENGTH) / 8)
        + weights.link_share * block.link_share
        + weights.notice_wording
        * bool(is_standalone and _BOILERPLATE_PATTERN.search(block.text))
    )


def _smoothness_edges(
    blocks: list[Block], weights: Weights
) -> Iterator[tuple[int, int, float]]:
    """Yield edges from each block's predecessor and from the last earlier blocks sharing its parent and grandparent."""
    last_seen = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, weights.adjacent
        ancestor = block.element.box
        for level, cost in enumerate((weights.same_parent, weights.same_grandparent)):
            ancestor = ancestor.parent.box if ancestor.parent else ancestor
            if (ancestor, level) in last_seen:
                yield last_seen[ancestor, level], index, cost
            last_seen[ancestor, level] = index
