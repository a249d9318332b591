"""Parse HTML into visible text blocks, each with its position in the element tree.

Accepts any string. Unclosed elements are closed as in a browser and unmatched end tags are ignored.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tag names, grouped by layout and parsing behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS.union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Maps an open element's tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.I) for name in _RAW_TEXT_TAGS
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Truncate to eight digits: that is already outside the Unicode range, and Python raises an error
# when parsing an integer with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Class, id and role keywords that identify an advert.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Avoid false keyword matches: modifier classes such as `has-comments` or `tag-legal` don't identify
# an element's role, and generated names such as `css-1ad3` can contain keywords by chance.
_MISLEADING_NAME = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*|[0-9][a-z0-9]*"
)


class Element:
    """A node in the element tree. `box` is its nearest block-level element, possibly itself.

    `names` holds its class, id and role values, and `words` the keywords extracted from them.
    `in_advert` is true for an inline advert and for its descendants within the same `box`.
    """

    def __init__(self, tag: str, attribute_text: str, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.names = ""
        self.words = frozenset()
        self.box = self if tag in _BLOCK_TAGS else parent.box
        self.depth = parent.depth + (tag in _BLOCK_TAGS) if parent else 0
        self.hidden = tag in _NON_TEXT_TAGS or bool(parent and parent.hidden)
        self.linked = bool(parent and parent.linked)
        if attribute_text:
            attrs = {
                k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attribute_text)
            }
            self.names = " ".join(
                attrs[k] for k in ("class", "id", "role", "itemprop") if k in attrs
            )
            # A single-word aria-label names the element's role; a longer one describes its content.
            if attrs.get("aria-label", "").isalpha():
                self.names += f" {attrs['aria-label']}"
            self.hidden |= "hidden" in attrs or bool(
                _HIDING_STYLE.search(attrs.get("style", ""))
            )
            self.linked |= tag == "a" and "href" in attrs
        # Skip names on <html> and <body>, which describe the page layout, and in headings, where
        # they repeat the heading text.
        if self.names and tag not in ("html", "body") and self.box.tag not in HEADINGS:
            cleaned_names = _MISLEADING_NAME.sub(" ", self.names)
            self.words = frozenset(
                word.lower() for word in _NAME_WORD.findall(cleaned_names)
            )
        self.in_advert = tag not in _BLOCK_TAGS and bool(
            parent.in_advert or self.words & ADVERT_WORDS
        )


class Block(NamedTuple):
    """A block of visible text. `distance` is the tree distance from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int

    @property
    def is_heading(self) -> bool:
        """Whether the text is a heading of any level."""
        return self.element.box.tag in HEADINGS

    @property
    def prose_length(self) -> int:
        """The number of characters outside links, or 0 for a heading."""
        return 0 if self.is_heading else round(len(self.text) * (1 - self.link_share))


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements (parents first) and its text blocks in document order."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attribute_text = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            builder.add_text(" ")
        elif closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_END:
            position = _RAW_TEXT_END[tag].search(html, position).end()
        else:
            builder.open(tag, attribute_text)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


def _decode_references(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


class _PageBuilder:
    def __init__(self):
        self.current = Element("html", "", None)
        self.elements, self.blocks = [self.current], []
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._last_depth = self._shallowest = 0

    def add_text(self, text: str) -> None:
        if text and not (self.current.hidden or self.current.in_advert):
            self._runs.append((_decode_references(text), self.current))

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.current.box.tag, ()):
                self.close(self.current.box.tag)
        elif tag == "a":
            self.close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attribute_text.endswith("/")
        ):
            self.current = Element(tag, attribute_text, self.current)
            self.elements.append(self.current)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "p":
            self.end_block()
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            if self.current.box is self.current:
                self.end_block()
            self._open[self.current.tag] -= 1
            self.current = self.current.parent
            self._shallowest = min(self._shallowest, self.current.depth)

    def end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        if text := " ".join("".join(run for run, _ in runs).split()):
            run_sizes = [
                (len(run.strip()), element)
                for run, element in runs
                if not run.isspace()
            ]
            link_chars = sum(size for size, element in run_sizes if element.linked)
            # Text entirely within one inline element also picks up that element's names.
            element = run_sizes[0][1] if len(run_sizes) == 1 else self.current.box
            distance = self._last_depth + element.depth - 2 * self._shallowest
            self.blocks.append(
                Block(text, min(link_chars / len(text), 1.0), element, distance)
            )
            self._last_depth = self._shallowest = element.depth
