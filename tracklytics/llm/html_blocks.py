"""A lenient, single-pass HTML parser that splits a page into leaf text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Inline elements, void elements, and raw-text elements whose content is not page text.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture
    q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# Tags and class/id/role keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright disqus foot footer
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" describe state or metadata, not the element's role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|is|no|tag|with)[_-][\w-]*"
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An open HTML element and the context inherited from its ancestors.

    ``number`` is the element's index in document order. ``furniture`` is the index of the nearest
    boilerplate element (itself or an ancestor), or 0 if there is none. ``containers`` holds the
    indices of its nearest ancestors, ending with the parent.
    """

    tag: str
    number: int
    containers: tuple[int, ...]
    path: tuple[str, ...]
    furniture: int
    article: bool


class Block(NamedTuple):
    """Text between block-level tags, with its enclosing element and link density."""

    text: str
    element: Element
    link_share: float


@lru_cache(maxsize=1 << 12)
def _parse_tag(tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the tag's tokens (name, class, id, role, itemprop) and whether it is boilerplate."""
    tokens, is_hidden = [], False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop") and tag not in ("html", "body"):
            tokens += map(
                str.lower, _WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", value))
            )
        is_hidden |= (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
    )
    return (tag, *dict.fromkeys(tokens)), is_boilerplate


class _ParserState:
    """Tracks the stack of open elements and the current text block during parsing."""

    # Maximum number of path tokens and ancestors stored per element; the nearest are kept.
    PATH_LENGTH, CONTAINERS = 16, 5

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [Element("", 0, (0,), (), 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._opened = 0
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False

    def add_text(self, raw_text: str) -> None:
        text = (
            html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        self._linked += len(text.strip()) if self._in_link else 0
        self._after_break &= text.isspace()

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, self._open[-1], min(1.0, self._linked / len(text)))
            )
        self._parts, self._linked = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
        else:
            self.end_block()
            while (open_tag := self._open[-1].tag) in (
                "p",
                "head",
            ) or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self._close()
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._enter(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            return
        self.end_block()
        if self._open_tags[tag]:
            # An unclosed link ends with its enclosing list item, paragraph, cell or nav.
            self._in_link &= tag not in ("li", "p", "td", "nav")
            while self._close() != tag:
                continue

    def _enter(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        tokens, is_boilerplate = _parse_tag(tag, attributes)
        in_article = parent.article or not _ARTICLE_KEYWORDS.isdisjoint(tokens)
        # A header inside an article contains its title; any other header is site boilerplate.
        is_boilerplate |= "header" in tokens and not in_article
        self._opened += 1
        boilerplate_idx = self._opened if is_boilerplate else parent.furniture
        path = (parent.path + tokens[::-1])[-self.PATH_LENGTH :]
        ancestors = (*parent.containers, parent.number)[-self.CONTAINERS :]
        self._open.append(
            Element(tag, self._opened, ancestors, path, boilerplate_idx, in_article)
        )
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def leaf_blocks(markup: str) -> list[Block]:
    """Parse HTML into non-empty text blocks in document order.

    Character references are decoded and whitespace is collapsed. Unclosed, unmatched and truncated
    tags are tolerated, and nesting depth is unlimited.
    """
    parser, position = _ParserState(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.end_tag(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.start_tag(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
    parser.add_text(markup[position:])
    parser.end_block()
    return _unmark_content_wrappers(parser.blocks)


def _unmark_content_wrappers(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate flag on a wrapper with a title and paragraphs, e.g. a page-wide form.

    Applies only when every block is boilerplate or mostly link text.
    """
    if all(block.element.furniture or block.link_share > 0.5 for block in blocks):
        title_wrappers, paragraph_wrappers = (
            {block.element.furniture for block in blocks if block.element.tag == tag}
            for tag in ("h1", "p")
        )
        wrapper_idx = min(title_wrappers & paragraph_wrappers, default=0)
        for block in blocks:
            if block.element.furniture == wrapper_idx:
                block.element.furniture = 0
    return blocks
