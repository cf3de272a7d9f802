"""Parse a web page into a sequence of tokens: block-level tags and the text between them.

A token is identified by its content and its role (a hash of its DOM path), so the same word or tag
produces different tokens in a menu and in an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag categories: block-level tags, block-level void tags, tags with no visible text, and the
# open elements that each start tag implicitly closes.
_BLOCK_TAGS = set("""
    address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = {"hr"}
_NON_CONTENT_TAGS = "script|style|title|textarea|noscript|template|iframe|select|svg"
_IMPLICITLY_CLOSED_TAGS = {
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    "li": {"p", "li"},
    "button": set(),
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "button", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_KEYWORDS = set("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disclaimer footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe toolbar widget
    """.split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_NON_CONTENT_TAGS})(?![\w-]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# A numeric character reference far outside Unicode, which may exceed Python's int digit limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``end`` (exclusive)."""

    name: str
    role: int
    parent: Element | None
    first: int
    end: int = 0


class Block(NamedTuple):
    text: str
    element: Element
    token: int
    is_link: bool


@dataclass
class Page:
    """A page's ordered token hashes and text blocks, and boilerplate elements (``furniture``)."""

    title: str = ""
    tokens: list[int] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    furniture: list[Element] = field(default_factory=list)


def is_tag(token: int) -> bool:
    return not token & 1


class PageParser:
    """A lenient HTML parser that, like a browser, accepts unclosed, unmatched or truncated tags."""

    def __init__(self):
        self._describe = lru_cache(4096)(_describe)

    def read(self, html: str | None) -> Page:
        builder = _PageBuilder(self._describe)
        parts = _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html or ""))
        for text, skipped_tag, content, tag, attributes in zip(
            *(parts[i::5] for i in range(5))
        ):
            if text:
                builder.add_text(unescape(text))
            if tag:
                builder.add_tag(tag.lower(), attributes)
            elif skipped_tag and skipped_tag.lower() == "title":
                builder.page.title = " ".join(unescape(content).split())
        builder.add_text(unescape(parts[-1]))
        return builder.finish()


class _PageBuilder:
    def __init__(self, describe: Callable[[int, str, str, bool], tuple[int, bool]]):
        self.page, self._describe = Page(), describe
        self._current = Element("", 0, None, 0)
        self._n_open = Counter()
        self._pieces = []
        self._in_link = False
        self._linked = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        self._pieces.append(text)
        self._linked += self._in_link * len(text)
        self._after_break &= text.isspace()

    def add_tag(self, tag: str, attributes: str) -> None:
        name = tag.lstrip("/")
        if name in _BLOCK_TAGS:
            self._end_block()
            if name == tag:
                self._open(name, attributes)
            elif self._n_open[name]:
                while self._close() != name:
                    pass
        elif name == "a":
            self._in_link = name == tag
        elif name == "br":
            # A single <br> is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True

    def finish(self) -> Page:
        self._end_block()
        while self._current.parent:
            self._close()
        self._current.end = len(self.page.blocks)
        return self.page

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            token = _hash(text, self._current.role) | 1
            is_link = 2 * self._linked > len(text)
            self.page.blocks.append(Block(text, self._current, token, is_link))
            self.page.tokens.append(token)
        self._pieces, self._linked = [], 0

    def _open(self, name: str, attributes: str) -> None:
        while self._current.name in _IMPLICITLY_CLOSED_TAGS.get(name, ("p",)):
            self._close()
        if name in _VOID_TAGS:
            return
        in_article = self._n_open["article"] + self._n_open["main"] > 0
        role, is_boilerplate = self._describe(
            self._current.role, name, attributes, in_article
        )
        self._current = Element(name, role, self._current, len(self.page.blocks))
        self._n_open[name] += 1
        self.page.tokens.append(role)
        if is_boilerplate:
            self.page.furniture.append(self._current)

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.page.blocks)
        self._n_open[closed.name] -= 1
        self.page.tokens.append(closed.role | 2)
        return closed.name


def _describe(
    parent_role: int, name: str, attributes: str, in_article: bool
) -> tuple[int, bool]:
    """Return an element's role hash and whether it is marked as boilerplate."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels)]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_site_header = not in_article and "header" in (name, *words)
    is_marked = (
        name in BOILERPLATE_TAGS
        or name == "form"
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    is_boilerplate = name not in ("body", "main") and (
        is_marked or is_hidden or is_site_header
    )
    return _hash(" ".join([name, *words]), parent_role), is_boilerplate


def _hash(content: str, role: int) -> int:
    """Hash to a non-negative bigint, reserving bit 0 to flag text and bit 1 to flag an end tag."""
    return xxh3_64_intdigest(content.encode(), role) >> 3 << 2
