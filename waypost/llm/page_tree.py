"""Parse HTML, including malformed markup, into an element tree and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr legend main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
# Void elements and document-level wrappers (html, head, body).
_SKIPPED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither markup nor visible page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)


@dataclass(eq=False)
class Element:
    """An HTML element with statistics aggregated over its subtree."""

    tag: str
    attributes: str
    parent: "Element | None"
    in_link: bool = False
    in_article: bool = False
    in_header: bool = False
    in_code: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    holds_title: bool = False
    holds_main: bool = False


@dataclass
class TextBlock:
    """Text between block boundaries, stored as (innermost element, text) fragments."""

    element: Element
    pieces: list[tuple[Element, str]]


def parse_page(page: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements (root first) and text blocks, both in document order."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text:
            builder.add_text(html.unescape(text))
        if tag == "br":
            builder.add_text(" ")
        elif is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    for element in reversed(builder.elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.n_link_chars += element.n_link_chars
        element.parent.holds_title |= element.holds_title or element.tag in (
            "h1",
            "main",
        )
        element.holds_main |= element.tag == "main"
        element.parent.holds_main |= element.holds_main
    return builder.elements, builder.blocks


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and raw text elements get an empty name."""
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS and not slash and not attributes.endswith("/"):
            tag, position = "", _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        yield text, bool(slash), tag, attributes
    yield page[position:], False, "", ""


class _TreeBuilder:
    def __init__(self) -> None:
        root = Element("body", "", None)
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_blocks = [root]
        self._n_open = Counter()
        self._block_ended = True

    def add_text(self, text: str) -> None:
        if self._block_ended:
            self.blocks.append(TextBlock(self._open_blocks[-1], []))
            self._block_ended = False
        element = self._open[-1]
        n_chars = len(text.strip())
        self.blocks[-1].pieces.append((element, text))
        element.n_chars += n_chars
        element.n_link_chars += n_chars * element.in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block_ended = True
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        if (
            tag in _SKIPPED_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        parent = self._open[-1]
        in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        in_article = parent.in_article or tag in ("article", "main")
        in_header = parent.in_header or tag == "header"
        in_code = parent.in_code or tag in ("code", "pre")
        element = Element(
            tag, attributes, parent, in_link, in_article, in_header, in_code
        )
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        self._block_ended |= tag in _BLOCK_TAGS
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._open_blocks.pop()
                self._block_ended = True
