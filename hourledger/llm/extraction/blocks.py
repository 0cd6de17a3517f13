"""Parse HTML into a flat list of text blocks, each with its word counts and enclosing element."""

from __future__ import annotations

import re
import sys
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level tags: those that structure text, plus generic containers. Each marks a block
# boundary. Any other tag, known or not, is treated as inline.
TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li"
    " menu ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header html main nav search"
    " section".split()
)
# Void elements, and elements whose content is never rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_HEADING_WEIGHTS = {"h1": 6, "h2": 5, "h3": 4, "h4": 3, "h5": 2, "h6": 1}
# Elements whose end tag may be omitted before the next element with the same tag.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags and ARIA roles that are by definition outside a page's main content.
_ASIDE_TAGS = frozenset("aside dialog footer nav search".split())
_ASIDE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog navigation search".split()
)
# Class and id keywords that indicate the article, indicate boilerplate, or are ambiguous.
_ARTICLE_WORDS = frozenset("article articlebody entry main post story".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement adverts".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comment commentlist comments cookie cookies disqus footer gdpr login"
    " masthead nav navbar newsletter pager pagination popup promo replies sidebar signup sponsored"
    " toolbar topbar".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "alert aside banner consent copyright dialog form menu modal navigation notice recommended"
    " related reply respond search share sharing social sponsor subscribe teaser widget".split()
)
# Modifier classes such as "has-sidebar" describe an element's state or topic, so they are ignored.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)\S*\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_Attributes = dict[str, str | None]


class Element:
    """An HTML element, with its block index range ``[first, end)`` and inherited properties.

    ``named``, ``hinted`` and ``header`` are the nearest ancestors (or the element itself) that are
    marked as boilerplate, have an ambiguous class or id, and are a header, respectively. ``box`` is
    the nearest block-level one. ``article`` is 2 inside an article element, and 1 inside an element
    with an article-like name. ``path`` is a hash of the block-level tag path to ``box``.
    """

    __slots__ = (
        "parent tag first end box path unshown link heading article aside named hinted header"
    ).split()

    def __init__(self, parent: Element | None = None, tag: str = "", first: int = 0):
        self.parent = parent
        self.tag = tag
        self.first = first
        self.end = sys.maxsize
        if parent is None:
            self.box = self
            self.named = None
            self.hinted = None
            self.header = None
            self.path = self.heading = self.article = 0
            self.unshown = self.link = self.aside = False

    def child(
        self, tag: str, attributes: _Attributes, name_tokens: set[str], first: int
    ) -> Element:
        element = Element(self, tag, first)
        is_block = tag in _BLOCK_TAGS
        element.box, element.path = (
            (element, hash((self.path, tag))) if is_block else (self.box, self.path)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        # Treat inline adverts as hidden, since they have no block of their own to classify.
        is_hidden |= not is_block and bool(name_tokens & _ADVERT_WORDS)
        element.unshown = self.unshown or is_hidden or tag in _NON_RENDERED_TAGS
        element.link = self.link or (tag == "a" and "href" in attributes)
        element.heading = _HEADING_WEIGHTS.get(tag, self.heading)

        is_article = tag in _ARTICLE_WORDS or bool(name_tokens & _ARTICLE_WORDS)
        element.article = max(self.article, is_article + (tag == "article"))
        element.aside = (
            self.aside or tag in _ASIDE_TAGS or attributes.get("role") in _ASIDE_ROLES
        )
        element.named = (
            element if tag == "form" or name_tokens & _BOILERPLATE_WORDS else self.named
        )
        element.hinted = element if name_tokens & _AMBIGUOUS_WORDS else self.hinted
        element.header = (
            element if tag == "header" or "header" in name_tokens else self.header
        )
        return element


class Block(NamedTuple):
    """A text block and its word counts.

    ``element`` contains the block's longest text run, so markup on one word cannot reassign it.
    """

    text: str
    words: int
    link_words: int
    element: Element

    @property
    def plain_words(self) -> int:
        return self.words - self.link_words


def flatten(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's non-empty text blocks and its elements, with parents before children."""
    # HTMLParser rejects unknown marked sections and overlong numeric character references. Follow
    # browsers in treating the former as comments and the latter as the replacement character.
    html = re.sub(r"&#0*[1-9][0-9]{7,};?", "\ufffd", re.sub(r"&#0{2,}", "&#0", html))
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element()]
        self._open = self.elements[0]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_words = 0
        self._longest_run: tuple[int, Element | None] = 0, None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            open_block_tag = self._open.box.tag
            if open_block_tag == "p" or (
                open_block_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                if self._open.unshown == self._open.box.unshown:
                    self.handle_endtag(open_block_tag)
            self._end_block()
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            attributes = dict(attrs)
            name_tokens = self._names(tag, attributes)
            self._open = self._open.child(
                tag, attributes, name_tokens, len(self.blocks)
            )
            self.elements.append(self._open)
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._depths[tag]:
            self._end_block()
        while self._depths[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self._open.unshown:
            return
        self._parts.append(data)
        if data and not data.isspace():
            word_count, self._after_break = len(data.split()), False
            if word_count > self._longest_run[0]:
                self._longest_run = word_count, self._open
            self._link_words += word_count if self._open.link else 0

    def close(self) -> None:
        super().close()
        while self._open.parent:
            self._close_innermost()
        self._end_block()
        self._open.end = len(self.blocks)

    def _close_innermost(self) -> str:
        closed, self._open = self._open, self._open.parent
        self._depths[closed.tag] -= 1
        if closed.box is closed:
            self._end_block()
        closed.end = len(self.blocks)
        return closed.tag

    def _names(self, tag: str, attributes: _Attributes) -> set[str]:
        """Return the tokens of an element's class, itemprop and id, plus any article-like role.

        Elements inside code are skipped because their classes are for syntax highlighting. Heading
        ids are skipped because they repeat the heading text.
        """
        if (
            not attributes
            or tag in ("html", "body")
            or self._depths["pre"]
            or self._depths["code"]
        ):
            return set()
        name_attrs = ["class", "itemprop"] + ["id"] * (tag not in _HEADING_WEIGHTS)
        name_text = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(filter(None, map(attributes.get, name_attrs)))
        )
        tokens = {token.lower() for token in _NAME_WORD_PATTERN.findall(name_text)}
        return tokens | ({attributes.get("role")} & _ARTICLE_WORDS)

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._open.unshown:
            return
        if element := self._longest_run[1]:
            words = "".join(self._parts).split()
            link_word_count = min(self._link_words, len(words))
            self.blocks.append(
                Block(" ".join(words), len(words), link_word_count, element)
            )
        self._parts, self._link_words, self._longest_run = [], 0, (0, None)
