"""Parse HTML into lines of text, one per block, with metadata derived from the markup."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML elements grouped by layout and closing rules.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}

# Signals that distinguish boilerplate from main content: tags, and keywords in a class, id or
# role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adbox adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disqus foot footer gdpr masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
MAIN_CONTENT_NAMES = re.compile(
    r"\b(?:main|(?:article|entry|post|story)[-_]?(?:body|content|text))\b"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>"
    r"(.*?)(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)"
    r"|(<?[^<]*+)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python's int() rejects thousands of digits. Such a number is not a valid code point anyway.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_QUALIFIED_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


class Line(NamedTuple):
    """A block's text and its DOM context.

    ``slot`` is a hash of the block's tag and class path. ``depth`` is the length of that path, and
    ``joint`` is the number of its elements shared with the previous line. ``article`` is the number
    of the enclosing article, if any. ``is_prose`` flags body text outside any nested container.
    """

    text: str
    slot: int
    depth: int
    joint: int
    article: int
    in_main: bool
    is_prose: bool
    is_headline: bool
    is_link: bool
    is_chrome: bool = False


@dataclass(slots=True)
class _Mark:
    """A boilerplate candidate. A ``doubtful`` element may instead be a wrapper for the whole page."""

    outer: "_Mark | None"
    doubtful: bool
    first_line: int
    stop_line: int = 0
    stands: bool = True


class _Element(NamedTuple):
    tag: str = ""
    slot: int = 0
    mark: _Mark | None = None
    article: int = 0
    in_main: bool = False
    is_prose: bool = False


def parse_page(html: str) -> tuple[str, list[Line]]:
    """Return the title and lines of a page. Accepts any string and runs in linear time."""
    parser, title = _PageParser(), ""
    for raw_tag, raw_text, closing, tag, attributes, text in _TOKEN.findall(html):
        if text:
            parser.add_text(text)
        elif closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_tag.lower() == "title":
            title = title or raw_text
    return title, parser.finish()


@dataclass
class _PageParser:
    """Incremental parser that tracks open elements and which of them are block containers."""

    stack: list[_Element] = field(default_factory=lambda: [_Element()])
    open_tags: Counter = field(default_factory=Counter)
    marks: list[_Mark] = field(default_factory=list)
    blocks: list[tuple[Line, _Mark | None]] = field(default_factory=list)
    holders: list[_Element] = field(default_factory=lambda: [_Element()])
    parts: list[str] = field(default_factory=list)
    unlinked: int = 0
    joint: int = 0
    articles: int = 0

    def add_text(self, text: str) -> None:
        if self.stack[-1].mark is self.holders[-1].mark:
            self.parts.append(unescape(_OVERLONG_CHAR_REF.sub("&#0", text)))
            self.unlinked += (
                0 if self.open_tags["a"] else len(text.strip(" \t\r\n|·•>/,"))
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            if tag in ("br", "hr"):
                self._end_line()
            return
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in CLOSED_BY.get(enclosing_tag := self.holders[-1].tag, ()):
                self.close(enclosing_tag)
        elif tag == "a" and self.stack[-1].tag == "a":
            self.close(tag)
        self.stack.append(self._element(tag, attributes))
        self.open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.holders.append(self.stack[-1])

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        # An inline element's end tag does not close a block that was opened within it.
        while self.open_tags[tag] and (
            tag in BLOCK_TAGS or self.stack[-1].tag not in BLOCK_TAGS
        ):
            if self._pop() == tag:
                break

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self.stack) > 1:
            self._pop()
        self._lift_wrappers()
        return [
            line._replace(is_chrome=bool(mark and mark.stands))
            for line, mark in self.blocks
        ]

    def _element(self, tag: str, attributes: str) -> _Element:
        parent = self.stack[-1]
        values = {}
        if attributes:
            values = {
                name.lower(): a or b or c
                for name, a, b, c in _ATTRIBUTE.findall(attributes)
            }
        names = " ".join(
            [values[n] for n in ("class", "id", "role", "itemprop") if n in values]
        )
        is_main = tag == "main" or bool(
            names and MAIN_CONTENT_NAMES.search(names.lower())
        )
        is_content = bool(parent.article or parent.in_main)

        mark = parent.mark
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        if tag in BOILERPLATE_TAGS or is_hidden or (tag == "header" and not is_content):
            mark = _Mark(mark, False, len(self.blocks))
        elif tag == "form" or (
            names
            and tag in BLOCK_TAGS
            and _has_boilerplate_name(tag, names, is_content)
        ):
            mark = _Mark(mark, True, len(self.blocks))
        if mark is not parent.mark:
            self.marks.append(mark)

        self.articles += tag == "article"
        article = parent.article or (self.articles if tag == "article" else 0)
        is_container = tag == "div" or ("class" in values and tag != "h1")
        is_prose = tag == "article" or is_main or (parent.is_prose and not is_container)
        path_hash = parent.slot
        if tag in BLOCK_TAGS:
            path_hash = zlib.crc32(f"/{tag}.{values.get('class')}".encode(), path_hash)
        return _Element(
            tag, path_hash, mark, article, parent.in_main or is_main, is_prose
        )

    def _pop(self) -> str:
        element = self.stack.pop()
        self.open_tags[element.tag] -= 1
        if element.mark is not self.stack[-1].mark:
            element.mark.stop_line = len(self.blocks)
        if element.tag in BLOCK_TAGS:
            self.holders.pop()
            self.joint = min(self.joint, len(self.holders))
        return element.tag

    def _end_line(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            block, depth = self.holders[-1], len(self.holders)
            context = block.article, block.in_main, block.is_prose, block.tag == "h1"
            is_link = 5 * self.unlinked < len(text) and any(map(str.isalnum, text))
            line = Line(text, block.slot, depth, self.joint, *context, is_link)
            self.blocks.append((line, block.mark))
            self.joint = depth
        self.parts, self.unlinked = [], 0

    def _lift_wrappers(self) -> None:
        """Clear ``doubtful`` marks that span a headline and more text than all unmarked lines."""
        cum_chars = [0, *accumulate(len(line.text) for line, _ in self.blocks)]
        cum_headlines = [0, *accumulate(line.is_headline for line, _ in self.blocks)]
        unmarked_chars = sum(len(line.text) for line, mark in self.blocks if not mark)
        for mark in self.marks:
            start, stop = mark.first_line, mark.stop_line
            is_wrapper = (
                cum_headlines[stop] > cum_headlines[start]
                and cum_chars[stop] - cum_chars[start] > unmarked_chars
            )
            mark.stands = not (mark.doubtful and is_wrapper) or bool(
                mark.outer and mark.outer.stands
            )


def _has_boilerplate_name(tag: str, names: str, is_content: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    words = {
        word.lower() for word in _NAME_WORD.findall(_QUALIFIED_NAME.sub("", names))
    }
    return not words.isdisjoint(BOILERPLATE_WORDS) or (
        "header" in words and not is_content
    )
