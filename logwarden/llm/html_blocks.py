"""Split an HTML page into text blocks annotated with features from their markup.

Crawled pages are often malformed. This parser accepts any input and runs in linear time, which the
standard library's parser does not guarantee.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote caption figcaption".split()
)

_CONTAINER_TAGS = frozenset(
    "html body main article section div header footer nav aside form".split()
)
_LAYOUT_TAGS = frozenset(
    "address center details dialog dl fieldset figure hr menu ol summary table td th tr ul".split()
)
_BLOCK_TAGS = TEXT_TAGS | _CONTAINER_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd td th".split())

# Tags, roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog
    discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo related replies reply respond share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Class or id keywords that indicate main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
_MODIFIERS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?
    """,
    re.IGNORECASE | re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Block(NamedTuple):
    """A paragraph-level block of text.

    ``container`` identifies the enclosing container element. ``mark`` is the strength of its
    main-content signal: 3 for ``<article>``, 2 for ``<main>``, 1 for a class name, 0 for none.
    """

    text: str
    link_density: float
    tag: str
    container: int
    mark: int


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_depth: int = 0
    container: int = 0
    mark: int = 0
    link: bool = False
    chrome: bool = False
    header: bool = False
    form: bool = False


def parse_blocks(page: str) -> list[Block]:
    """Return the blocks of ``page`` in document order, skipping those marked up as boilerplate."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        parser.text(page[position : match.start()])
        position = match.end()
        if match["tag"] and match["end"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"], position)
    parser.text(page[position:])
    parser.finish_block()
    return parser.blocks


def _unescape_html(text: str) -> str:
    """Unescape character references, including numeric ones too long for ``int`` to parse."""
    sanitized = _LONG_CHARREF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
    )
    return html.unescape(sanitized)


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    word_sets = (
        {part.lower() for part in _NAME_PART_PATTERN.findall(name)} for name in names
    )
    return set().union(*(words for words in word_sets if words.isdisjoint(_MODIFIERS)))


def _make_child_element(parent: _Element, tag: str, attribute_text: str) -> _Element:
    matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
    attributes = {name.lower(): value.strip("\"'") for name, value in matches}
    if tag in ("html", "body"):
        attributes = {}
    elif tag in HEADING_TAGS:
        attributes.pop("id", None)
    words = _extract_attribute_words(attributes)

    if tag == "article" or attributes.get("itemprop") == "articleBody":
        content_score = 3
    elif tag == "main" or attributes.get("role") == "main":
        content_score = 2
    else:
        content_score = int(
            tag in _CONTAINER_TAGS and not words.isdisjoint(_CONTENT_WORDS)
        )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    is_boilerplate = (
        parent.chrome
        or tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    # Main content can reset inherited flags: some pages are wrapped entirely in a form, or in a
    # div named after its sidebar.
    return parent._replace(
        tag=tag,
        mark=max(content_score, parent.mark),
        link=parent.link or (tag == "a" and "href" in attributes),
        chrome=is_hidden or (is_boilerplate and content_score != 2),
        header=(parent.header and content_score < 2)
        or tag == "header"
        or "header" in words,
        form=(parent.form and content_score < 2) or tag == "form",
    )


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._depths = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not raw_text or element.chrome or element.form:
            return
        is_title = element.mark and self._open[element.block_depth].tag in HEADING_TAGS
        if element.header and not is_title:
            return
        text = _unescape_html(raw_text)
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if element.link:
            self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, attribute_text: str, position: int) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.finish_block()
        if tag in _BLOCK_TAGS:
            self._close_unended(tag)
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and tag in _BOILERPLATE_TAGS
        ):
            return
        element = _make_child_element(self._open[-1], tag, attribute_text)
        if tag in _BLOCK_TAGS:
            container_id = position if tag in _CONTAINER_TAGS else element.container
            element = element._replace(
                block_depth=len(self._open), container=container_id
            )
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.finish_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        block_depth = self._open[-1].block_depth
        if depth < block_depth:
            self.finish_block()
        self._close(depth)

    def finish_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            tag = self._open[element.block_depth].tag
            link_density = self._link_chars / len(text)
            self.blocks.append(
                Block(text, link_density, tag, element.container, element.mark)
            )
        self._pieces, self._link_chars = [], 0

    def _close_unended(self, start_tag: str) -> None:
        """Implicitly close a paragraph at the next block, and a list item or cell at a sibling."""
        for tag in ("p", start_tag if start_tag in _CLOSED_BY_SIBLING else None):
            depth = self._open[-1].block_depth
            if self._open[depth].tag == tag:
                self._close(depth)

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
