"""Parse a web page into a sequence of leaf blocks: runs of text uninterrupted by block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is never rendered as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# End tag patterns for raw text elements, whose content is never parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
# Elements with optional end tags, keyed by the start tag that implicitly closes them. Any block also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "body": {"head"},
}

# Page zones and the tag names and class, id or role keywords that identify them, in order of precedence.
ZONE_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback reviews",
    "advert": "ad ads adv advert adverts advertisement advertising adslot adbox banner promo sponsor sponsored",
    "notice": "alert alertdialog announcement consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "links": "author bio more popular recommended related share sharing social tags teaser teasers trending",
    "form": "button fieldset form label login newsletter search select signup subscribe textarea",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar topnav",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "head header logo masthead top topbar",
    "content": "article body content entry main post story",
}
_ZONES = list(ZONE_WORDS)
_ZONE_RANKS = {
    word: rank
    for rank, words in enumerate(ZONE_WORDS.values())
    for word in words.split()
}

# Matches a comment, declaration or tag. Unlike the standard library parser, it takes linear time on malformed HTML.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![A-Za-z]))[^>]*+>?
      | <(?P<closes>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-sidebar or tag-social describe the page's state or topic, not the element's zone.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, so such character references are replaced with U+FFFD.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element, with the properties inherited from its ancestors and the range of blocks it contains."""

    tag: str = ""
    container: Element | None = field(default=None, repr=False)
    depth: int = 0
    tags: frozenset[str] = frozenset()
    zones: frozenset[str] = frozenset()
    zone: str = "none"
    is_seen: bool = True
    first_block: int = 0
    end_block: float = float("inf")

    @property
    def block_level(self) -> Element:
        """This element or, if it is inline, its nearest non-inline ancestor."""
        return self.container if self.tag in INLINE_TAGS else self

    def holds(self, block_index: int) -> bool:
        return self.first_block <= block_index < self.end_block


class Block(NamedTuple):
    """A leaf block's text, link density and innermost enclosing element."""

    text: str
    link_share: float
    element: Element


def _is_block_level(tag: str) -> bool:
    return tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS


def _classify_zone(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in ("html", "head", "body"):
        return None
    words = [tag]
    for name in ("class", "id", "role", "itemprop"):
        if value := attributes.get(name):
            words += map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", value)))
    ranks = [_ZONE_RANKS[word] for word in words if word in _ZONE_RANKS]
    return _ZONES[min(ranks)] if ranks else None


class _BlockBuilder:
    """Builds blocks from a page's tags and text while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_counts = Counter()
        self._runs: list[tuple[str, Element]] = []

    def start_tag(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            return self.add_text(" ")
        if _is_block_level(tag):
            while (
                open_tag := self._open[-1].block_level.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(open_tag)
            self._break_text()
        if tag in VOID_TAGS or tag in INVISIBLE_TAGS and attribute_text.endswith("/"):
            return
        parent = self._open[-1]
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        zone = _classify_zone(tag, attributes)
        container = parent.block_level
        is_hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDING_STYLE.search(attributes.get("style") or "")
        )
        element = Element(
            tag,
            container,
            depth=container.depth + 1,
            tags=parent.tags if tag in parent.tags else parent.tags | {tag},
            zones=parent.zones | {zone} if zone else parent.zones,
            zone=zone or parent.zone,
            is_seen=parent.is_seen and not is_hidden,
            first_block=len(self.blocks),
        )
        self._open.append(element)
        self._open_counts[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag == "br":
            return self.add_text(" ")
        if _is_block_level(tag):
            self._break_text()
        while self._open_counts[tag]:
            closed = self._open.pop()
            self._open_counts[closed.tag] -= 1
            closed.end_block = len(self.blocks)
            if closed.tag == tag:
                break

    def add_text(self, raw_text: str) -> None:
        if raw_text and self._open[-1].is_seen:
            self._runs.append((unescape(raw_text), self._open[-1]))

    def end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        if text := " ".join("".join(data for data, _ in runs).split()):
            non_blank_runs = [
                (len(data), element) for data, element in runs if not data.isspace()
            ]
            link_chars = sum(
                size for size, element in non_blank_runs if "a" in element.tags
            )
            first = non_blank_runs[0][1]
            last = non_blank_runs[-1][1]
            link_density = link_chars / sum(size for size, _ in non_blank_runs)
            self.blocks.append(
                Block(text, link_density, first if first is last else first.block_level)
            )

    def _break_text(self) -> None:
        if self._open[-1].is_seen:
            self.end_block()


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated, as in a browser.
    """
    html = _OVERLONG_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    builder, position = _BlockBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closes"]:
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_ENDS and not markup["attributes"].endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        elif tag:
            builder.start_tag(tag, markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.blocks
