"""Parse possibly malformed HTML into a tree of block elements whose leaves are visible text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements. Any other element, including an unknown one, starts a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math mi mn mo mrow nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content rather than page text.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "body": (("head",), ("body",)),
}
# Keywords in a tag, class, id or role that hint at an element's purpose. The model learns their weights.
CUES = {
    "article": r"article\w*|blog|body|content|entry|hentry|main\w*|post|prose|story|text",
    "menu": r"\w*menu\w*|\w*nav|nav(bar|i\w*)|\w*crumbs?|pager|pagination|skip|tabs|toc|toolbar",
    "header": r"banner|brand\w*|hdr|header|logo|masthead|topbar",
    "footer": r"bottom|colophon|copyright|foot|footer|ftr|contentinfo|imprint|legal",
    "sidebar": r"aside|complementary|more|popular|rail|recommend\w*|related\w*|secondary|side(bar)?|trending|widgets?",
    "notice": r"alert\w*|consent|cookies?|dialog|disclaimer|gdpr|modal|notices?|notification|overlay|paywall|popup",
    "advert": r"ad|ads\w*|adbox|adunit|adv|advert\w*|affiliate|cta|promo\w*|sponsor\w*",
    "form": r"form|fieldset|login|newsletter|search|signup|subscri\w*",
    "comment": r"comments?|comment(list|form|s\w+)|discuss\w*|feedback|repl(y|ies)|respon(d|ses?)|reviews|thread",
    "sharing": r"follow|shar(e|es|ing)|social|tags",
}

_CUE_PATTERNS = [re.compile(rf"\b(?:{pattern})\b") for pattern in CUES.values()]
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as has-sidebar or tag-cookies describe an element's contents or topic, not its purpose.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
# Python rejects integer strings with thousands of digits, and no number that long is a valid code point.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An element, or a ``text`` block with its parent element's tag. ``cues`` is a bitmask over ``CUES``."""

    parent: int
    depth: int
    tag: str
    classes: str = ""
    cues: int = 0
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unread: bool = False
    inline_cues: int = 0


class DomTreeParser(HTMLParser):
    """A reusable HTML parser that builds one tree per page."""

    def __init__(self) -> None:
        super().__init__()
        self._cues_of_names: dict[str, int] = {}

    def read(self, html: str) -> list[Node]:
        """Parse a page and return its nodes in document order, starting with a root that is its own parent.

        In text blocks, character references are decoded and whitespace, including line breaks, collapses to one space.
        """
        self.reset()
        self._nodes, self._stack = [Node(0, 0, "")], [_OpenElement("", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces, self._link_chars, self._text_cues, self._in_link = (
            [],
            0,
            -1,
            False,
        )
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
        self.close()
        self._end_block()
        return self._nodes

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        is_block = tag not in INLINE_TAGS and tag not in SKIPPED_TAGS
        if is_block:
            self._end_implied(tag)
        attr_map, (_, node, skip, inline_cues) = dict(attrs), self._stack[-1]
        skip = (
            skip
            or tag in SKIPPED_TAGS
            or bool(attr_map)
            and tag not in ("html", "body")
            and _is_hidden(attr_map)
        )
        cues = self._cues(tag, attr_map)
        if is_block and not skip:
            self._end_block()
            self._nodes.append(
                Node(
                    node,
                    self._nodes[node].depth + 1,
                    tag,
                    attr_map.get("class") or "",
                    cues,
                )
            )
            node = len(self._nodes) - 1
            inline_cues = 0
            cues = 0
        if tag == "a":
            self._in_link = "href" in attr_map
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, node, skip, inline_cues | cues))

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag == "a":
            self._in_link = False
        if tag in INLINE_TAGS and self._stack[depth].node != self._stack[-1].node:
            return
        if depth:
            self._close_from(depth)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._pieces.append(data)
            if not data.isspace():
                self._link_chars += len(data) if self._in_link else 0
                self._text_cues &= self._stack[-1].inline_cues

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The standard parser raises an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _cues(self, tag: str, attr_map: dict) -> int:
        names = (
            " ".join([tag, *(attr_map.get(name) or "" for name in _NAMING_ATTRIBUTES)])
            if attr_map
            else tag
        )
        if names not in self._cues_of_names:
            filtered_names = (
                "" if tag in ("html", "body") else _DESCRIPTIVE_NAME.sub("", names)
            )
            words = " ".join(_NAME_WORD.findall(filtered_names)).lower()
            self._cues_of_names[names] = sum(
                1 << bit for bit, cue in enumerate(_CUE_PATTERNS) if cue.search(words)
            )
        return self._cues_of_names[names]

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_implied(self, tag: str) -> None:
        enclosing_tag = (
            self._stack[-1].tag
            if self._stack[-1].unread
            else self._nodes[self._stack[-1].node].tag
        )
        if (
            enclosing_tag == "p"
            or enclosing_tag in HEADING_TAGS
            and (tag in HEADING_TAGS or tag == "p")
        ):
            self._close_from(self._innermost((enclosing_tag,)))
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _close_from(self, depth: int) -> None:
        if self._stack[depth - 1].node != self._stack[-1].node:
            self._end_block()
        while len(self._stack) > depth:
            tag = self._stack.pop().tag
            self._depths[tag].pop()
            self._in_link &= tag != "a"

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._stack[-1].node
            depth = self._nodes[parent].depth + 1
            tag = self._nodes[parent].tag
            self._nodes.append(
                Node(
                    parent,
                    depth,
                    tag,
                    "",
                    self._text_cues,
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars, self._text_cues = [], 0, -1


def _is_hidden(attr_map: dict) -> bool:
    is_hidden_by_style = (
        _INVISIBLE_STYLE.search(attr_map.get("style") or "") is not None
    )
    return (
        is_hidden_by_style
        or "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
    )
