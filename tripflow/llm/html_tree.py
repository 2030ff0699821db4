"""A lenient HTML parser that produces only the elements and text blocks needed for scoring."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Tags grouped by their parsing and rendering rules in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())
# Layout elements that may contain the main content.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Open elements implicitly closed by each start tag. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element.

    ``block`` and ``container`` are the nearest enclosing elements of each kind, possibly the
    element itself. ``in_link`` is true for links and their descendants.
    """

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(default=None, repr=False)

    def __post_init__(self):
        parent = self.parent
        self.block = self if parent is None or self.tag in BLOCK_TAGS else parent.block
        self.container = self if self.tag in CONTAINER_TAGS else parent.container
        self.in_link = parent is not None and (
            parent.in_link or (self.tag == "a" and "href" in self.attributes)
        )


class Page:
    """A parsed page with its ``elements`` in document order (root first) and its text ``blocks``.

    Each block is a list of ``(innermost element, text)`` runs, with character references decoded.
    Missing end tags are inferred and unmatched ones ignored. Parse time and call stack depth do not
    grow with nesting depth.
    """

    def __init__(self, source: str):
        self._current = Element("body", {})
        self._open: dict[str, list[Element]] = defaultdict(list)
        self.elements = [self._current]
        self.blocks: list[list[tuple[Element, str]]] = [[]]

        source = _OVERLONG_CHARREF_PATTERN.sub("�", source.removeprefix("﻿"))
        pos = 0
        while markup := _MARKUP_PATTERN.search(source, pos):
            self._text(source[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if not tag or tag in DOCUMENT_TAGS:
                continue
            if markup["slash"]:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, markup["attributes"])
            elif not markup["attributes"].endswith("/"):
                end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    source, pos
                )
                pos = end_tag.start() if end_tag else len(source)
        self._text(source[pos:])

    def _text(self, text: str) -> None:
        if text:
            self.blocks[-1].append((self._current, html.unescape(text)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.blocks.append([])
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        elif tag == "a":
            self._end(tag)
        elif tag == "br":
            self._text(" ")
        if tag not in VOID_TAGS and not (
            tag in ("math", "svg") and attributes.endswith("/")
        ):
            parsed_attributes = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            self._current = Element(tag, parsed_attributes, self._current)
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.blocks.append([])
        open_elements = self._open[tag]
        if open_elements and (
            tag in BLOCK_TAGS or open_elements[-1].block is self._current.block
        ):
            self._close(open_elements[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
