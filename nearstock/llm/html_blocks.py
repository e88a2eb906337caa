"""Parse possibly malformed HTML into blocks of visible text, each annotated with metadata from its markup."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# A block's zone according to the markup: unmarked, main content, or page chrome (navigation, ads, etc.).
UNMARKED, CONTENT, CHROME = 0, 1, 2

INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rb ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = set("dd dt li p td th tr".split())
SKIPPED_TAGS = "button iframe noscript object script select style svg template textarea title".split()

BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
CONTENT_TAGS = {"article", "main"}
# Keywords matched against the class, id, role and itemprop attributes.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
CONTENT_KEYWORDS = {"article", "articlebody", "entry", "post", "story"}
# A name such as has-sidebar describes the layout, not the element.
LAYOUT_KEYWORDS = {"has", "no", "with", "without"}

ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |[!?][^>]*>?
    |(?P<unseen>{"|".join(SKIPPED_TAGS)})(?=[\s/>]){ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</(?P=unseen)\s*>|\Z))
    |(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{ATTRIBUTE_LIST_PATTERN})>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """Unescaped, whitespace-normalised text with its ``zone``, a hash of its DOM path, and whether it is a link."""

    text: str
    zone: int
    path: int
    is_link: bool


class Element(NamedTuple):
    name: str
    zone: int
    path: int


def _describe(name: str, attributes: str, parent: Element) -> Element:
    attrs = {
        key: value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    label_tokens = (
        set(re.findall("[a-z]+", label))
        for label in labels
        if name not in ("html", "body")
    )
    keywords = set().union(
        *(tokens for tokens in label_tokens if not tokens & LAYOUT_KEYWORDS)
    )
    boilerplate_hints = {name} & BOILERPLATE_TAGS | keywords & BOILERPLATE_KEYWORDS
    if parent.zone == CONTENT or keywords & CONTENT_KEYWORDS:
        # An article's header contains its headline, so it is not boilerplate.
        boilerplate_hints.discard("header")
    if (
        parent.zone == CHROME
        or boilerplate_hints
        or "hidden" in attrs
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        zone = CHROME
    else:
        zone = (
            CONTENT
            if name in CONTENT_TAGS
            or keywords & CONTENT_KEYWORDS
            or attrs.get("role") == "main"
            else parent.zone
        )
    return Element(
        name,
        zone,
        zlib.crc32(" ".join([name, *sorted(keywords)]).encode(), parent.path),
    )


class BlockReader:
    """Parses pages into text blocks, caching element classifications across pages."""

    def __init__(self):
        self._describe = lru_cache(1 << 14)(_describe)

    def blocks(self, html: str) -> Iterator[Block]:
        """Yield text blocks in document order. Any non-inline tag, including ``<br>``, ends a block."""
        stack = [Element("", UNMARKED, 0)]
        open_counts = Counter()
        fragments = []
        link_chars = 0
        in_link = False
        cursor = 0
        for tag in (*MARKUP_PATTERN.finditer(html), None):
            if fragment := html[cursor : tag.start() if tag else None]:
                fragments.append(unescape(fragment))
                link_chars += len(fragments[-1].strip()) * in_link
            _, closing, name, attributes = tag.groups("") if tag else ("", "", "br", "")
            name, cursor = name.lower(), tag and tag.end()
            if name == "a":
                in_link = not closing and "href" in attributes.lower()
            if not name or name in INLINE_TAGS:
                continue
            if fragments and (text := " ".join("".join(fragments).split())):
                yield Block(
                    text, stack[-1].zone, stack[-1].path, 2 * link_chars > len(text)
                )
            fragments, link_chars = [], 0
            if closing or name == stack[-1].name and name in IMPLICITLY_CLOSED_TAGS:
                remaining = max(open_counts[name] - 1, 0)
                while open_counts[name] > remaining:
                    open_counts[stack.pop().name] -= 1
            if not closing and name not in VOID_TAGS:
                stack.append(self._describe(name, attributes, stack[-1]))
                open_counts[name] += 1
