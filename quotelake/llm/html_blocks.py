"""Parse an HTML page into blocks of visible text, each with its position in the element tree.

Malformed markup is handled roughly as browsers handle it, and parsing takes linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by layout and parsing rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr", "tbody", "tfoot"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr", "tbody", "tfoot"}),
    **dict.fromkeys(HEADINGS, HEADINGS | {"p"}),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An element spanning blocks ``first`` to ``end - 1``. ``style`` is its class; ``names`` adds its id and role."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    style: str = ""
    names: str = ""
    is_hidden: bool = False
    is_link: bool = False
    # The nearest block-level ancestor, or the element itself if it is block-level.
    box: Element | None = None

    @property
    def make(self) -> tuple[str, str]:
        """The (tag, class) signature shared by elements with the same purpose in a page template."""
        return self.tag, self.style


class Block(NamedTuple):
    """A line of text, the element containing most of it, and its link density (fraction of text inside links)."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed page, with its ``blocks`` and ``elements`` in document order."""

    def __init__(self, html: str):
        root = Element("html", None, 0)
        root.box = root
        self.elements, self.blocks = [root], []
        self._current = root
        self._open = Counter()
        self._runs = []
        pos = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[pos : match.start()])
            pos = match.end()
            if match["closing"]:
                self._end_tag(match["tag"].lower())
            elif match["tag"]:
                self._start_tag(match["tag"].lower(), match["attributes"])
        self._add_text(html[pos:])
        self._end_block()
        self._close_up_to(None)

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            self._runs.append((_decode_entities(text), self._current))

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and not self._current.is_hidden:
            self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.box.tag, ()):
            self._end_block()
            self._close_up_to(self._current.box.parent)
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS
        ):
            return
        parent = self._current
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        names = " ".join(
            attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
        )
        element = Element(
            tag, parent, len(self.blocks), style=attrs.get("class", ""), names=names
        )
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        # Treat a hidden <html> or <body> as visible, since such pages reveal it with JavaScript.
        element.is_hidden = (
            parent.is_hidden
            or tag in _NON_TEXT_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attrs)
        element.box = element if tag in _BLOCK_TAGS else parent.box
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _end_tag(self, tag: str) -> None:
        if not self._open[tag]:
            if tag in ("p", "br"):
                self._end_block()
            return
        element = self._current
        ends_block = self._current.box is self._current
        while element.tag != tag:
            element = element.parent
            ends_block = ends_block or element.box is element
        if ends_block and not element.parent.is_hidden:
            self._end_block()
        self._close_up_to(element.parent)

    def _close_up_to(self, ancestor: Element | None) -> None:
        while self._current is not ancestor:
            self._current.end = len(self.blocks)
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(run for run, _ in runs).split())):
            lengths = [len(run.strip()) for run, _ in runs]
            link_chars = sum(
                length for length, (_, element) in zip(lengths, runs) if element.is_link
            )
            self.blocks.append(
                Block(
                    text,
                    runs[lengths.index(max(lengths))][1],
                    link_chars / sum(lengths),
                )
            )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects numeric character references with thousands of digits. They are outside Unicode anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
