"""Lenient HTML parser that produces a list of text blocks, each linked to its node in the element tree."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories, in order: block-level elements, void elements (no end tag), raw text elements (content is not
# markup), elements that contribute no page text, and document-level tags that are left out of the tree.
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes. Any other block tag closes only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("p", *HEADING_TAGS), {"p", *HEADING_TAGS}),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python rejects integers with thousands of digits. Truncating is safe: eight significant digits exceed any code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_LABEL_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """A tree node. ``labels`` holds its tokenized class, id and role names; ``block`` is the nearest block element."""

    __slots__ = (
        "tag",
        "parent",
        "depth",
        "block",
        "classes",
        "labels",
        "is_hidden",
        "is_link",
        "is_code",
    )

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.classes = attributes.get("class", "")
        self.is_code = tag in ("pre", "code")
        self.is_link = tag == "a" and "href" in attributes
        self.is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self.depth, self.block = 0, self
        if parent:
            self.depth, self.block = parent.depth + 1, (
                self if tag in _BLOCK_TAGS else parent.block
            )
            self.is_link |= parent.is_link
            self.is_hidden |= parent.is_hidden
            self.is_code |= parent.is_code
        self.labels = self._region_labels(attributes) if attributes else set()

    def _region_labels(self, attributes: dict[str, str]) -> set[tuple[str, ...]]:
        """Tokenize the classes, id and role, skipping syntax highlighting, heading slugs and table header labels."""
        if self.is_code:
            return set()
        names = f"{self.classes} {attributes.get('role', '')}".split()
        if (
            self.block.tag not in HEADING_TAGS
            or len(_LABEL_PATTERN.findall(attributes.get("id", ""))) == 1
        ):
            names.append(attributes.get("id", ""))
        labels = {
            tuple(word.lower() for word in _LABEL_PATTERN.findall(name))
            for name in names
        } - {()}
        return labels - {("header",)} if self.tag in ("thead", "tr", "th") else labels


class Block(NamedTuple):
    """Text between two block boundaries. ``element`` is the node that contains its longest text fragment."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed page, with its visible text ``blocks`` in document order and its ``elements`` in pre-order."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body", {}, None)]
        self._current = self.elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._stretches: list[tuple[str, Element]] = []
        self._after_break = False

        html, pos = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html), 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, (is_end_tag, tag, raw_attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if raw_attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
                )
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, raw_attributes)
        self._add_text(html[pos:])
        self._finish_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            self._stretches.append((unescape(text), self._current))
            self._after_break &= text.isspace()

    def _start(self, tag: str, raw_attributes: str) -> None:
        """Handle a start tag. A single ``<br>`` counts as whitespace, while two in a row start a new block."""
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._finish_block()
        if tag == "br":
            self._add_text(" ")
            self._after_break = True
        while tag in _BLOCK_TAGS and self._current.block.tag in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._close(self._current.block)
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and raw_attributes.endswith("/")
        ):
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            self._current = Element(tag, attributes, self._current)
            self._open[tag].append(self._current)
            self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags, and inline tags that would close a block element, close nothing."""
        if tag in _BLOCK_TAGS:
            self._finish_block()
        for element in self._open[tag][-1:]:
            if (
                tag in _BLOCK_TAGS
                or tag in _NON_TEXT_TAGS
                or element.block is self._current.block
            ):
                self._close(element)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent

    def _finish_block(self) -> None:
        fragments, self._stretches = self._stretches, []
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            lengths = [len(fragment.strip()) for fragment, _ in fragments]
            link_chars = sum(
                length
                for length, (_, element) in zip(lengths, fragments)
                if element.is_link
            )
            self.blocks.append(
                Block(
                    text,
                    fragments[lengths.index(max(lengths))][1],
                    link_chars / sum(lengths),
                )
            )
