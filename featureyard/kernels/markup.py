"""Select HTML elements by tag and class using the standard library parser."""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter

# Python rejects integer strings with thousands of digits, and a number this long is not a valid code point anyway.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{1000,};?")
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
# Elements that never have an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content may be parsed as raw text, depending on the Python version.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
# Fast path for well-formed tags that need no decoding: lowercase, double-quoted, and no entities in class or href.
_PLAIN_START_TAG = re.compile(
    r"""<([a-z][a-z0-9]*)
    (?: [ \t\r\n]+ (?: class="([^"&]*)" | href="([^"&]*)" | (?!class=|href=)[a-z][-a-z0-9]*="[^"]*" ) )*
    >""",
    re.VERBOSE,
)
_PLAIN_END_TAG = re.compile(r"</([a-z][a-z0-9]*)>")
_START_KEY = attrgetter("start")


def _sanitize_html(source: str) -> str:
    """Replace markup that would crash the parser. As in a browser, ``<![`` is treated as the start of a comment."""
    return _OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", source).replace(
        "<![", "<! ["
    )


@dataclass(slots=True)
class Element:
    """An HTML element with its tag, href and the index range of the text nodes it contains."""

    tag: str
    href: str | None
    start: int
    end: int = sys.maxsize


class Page(HTMLParser):
    """A parsed HTML page with elements indexed by selector. Malformed markup never raises an error.

    An end tag also closes any unclosed descendants. Unmatched end tags are ignored.

    Lenient tag parsing dominates the base parser's run time, so simple tags take a single-regex fast path.
    """

    def __init__(self, source: str | None) -> None:
        super().__init__()
        self._texts: list[str] = []
        self._by_selector: dict[str, list[Element]] = defaultdict(list)
        self._open: list[Element] = []
        self._open_tags: dict[str, int] = defaultdict(int)
        self.feed(_sanitize_html(source or ""))
        # Flush the remaining input as text, unless it is an unterminated comment or tag.
        if not _TAG_START.match(self.rawdata):
            self.close()

    def select(self, selector: str, inside: Element | None = None) -> list[Element]:
        """Return matching elements in document order, optionally limited to descendants of ``inside``.

        ``tag`` matches by tag name, ``tag.a`` also requires class ``a``, and ``tag.a b`` requires exactly
        those classes in that order.
        """
        matches = self._by_selector[selector]
        if inside is None:
            return matches
        return matches[
            bisect_left(matches, inside.start + 1, key=_START_KEY) : bisect_left(
                matches, inside.end, key=_START_KEY
            )
        ]

    def text(self, element: Element) -> str:
        """Return the element's text content, with entities decoded and whitespace preserved."""
        return "".join(self._texts[element.start : element.end])

    def first_text(self, selector: str, inside: Element | None = None) -> str | None:
        matches = self.select(selector, inside)
        return self.text(matches[0]) if matches else None

    def parse_starttag(self, start: int) -> int:
        match = _PLAIN_START_TAG.match(self.rawdata, start)
        if not match or match[1] in _RAW_TEXT_TAGS:
            return super().parse_starttag(start)
        self._add_element(*match.groups())
        return match.end()

    def parse_endtag(self, start: int) -> int:
        match = _PLAIN_END_TAG.match(self.rawdata, start)
        if not match or self.cdata_elem:
            return super().parse_endtag(start)
        self.handle_endtag(match[1])
        return match.end()

    def updatepos(self, start: int, end: int) -> int:
        """Skip the base parser's line and column tracking, which is unused."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = dict(attrs)
        self._add_element(tag, attr_map.get("class"), attr_map.get("href"))

    def _add_element(self, tag: str, class_names: str | None, href: str | None) -> None:
        element = Element(tag, href, len(self._texts))
        classes = (class_names or "").split()
        self._texts.append("")
        self._by_selector[tag].append(element)
        for name in {*classes, " ".join(classes)}:
            self._by_selector[f"{tag}.{name}"].append(element)
        if tag in _VOID_TAGS:
            element.end = len(self._texts)
        else:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self._texts)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (self._open_tags["script"] or self._open_tags["style"]):
            self._texts.append(data)
