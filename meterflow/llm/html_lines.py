"""Parse HTML into lines of text with their tag counts, using the standard library's HTML parser.

A line is the text between two block boundaries, so minified and pretty-printed pages give the same lines.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag names grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd figcaption caption".split()
)
GROUPING_TAGS = frozenset(
    "ul ol dl li dd blockquote figure table thead tbody tfoot tr hgroup header".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_LAYOUT_TAGS = frozenset(
    "html body main article section div center address details summary fieldset hr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | GROUPING_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# The parser raises on numeric character references with thousands of digits, which are invalid code points anyway.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_UNCLOSED_MARKUP_PATTERN = re.compile(r"<!--|<[a-zA-Z/!?][^>]*+\Z")

_FEED_CHUNK_SIZE = 1 << 20


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines ``first`` to ``end`` (exclusive). ``marked`` flags it as boilerplate."""

    tag: str
    parent: "Element | None" = None
    style_class: str = ""
    marked: bool = False
    unseen: bool = False
    linked: bool = False
    block_depth: int = 0
    first: int = 0
    end: int = 0


@dataclass
class Line:
    """A block's text, the tag count since the previous line, and its link density (including inline boilerplate)."""

    text: str
    tags: int
    link_share: float
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its block elements, with parents before children."""
    parser = _LineParser()
    html = _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html)
    for start in range(0, len(html), _FEED_CHUNK_SIZE):
        parser.feed(html[start : start + _FEED_CHUNK_SIZE])
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    """An HTML parser that tracks a stack of open elements and closes them implicitly, as a browser would."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("")]
        self._open = [self.blocks[0]]
        self._depths = defaultdict(list, {"": [0]})
        self._parts: list[str] = []
        self._link_parts: list[str] = []
        self._tags = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close_from(self._open[-1].block_depth)
        elif tag == "br":
            self._break_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent, depth = self._open[-1], len(self._open)
        element = Element(
            tag,
            self._open[parent.block_depth],
            marked=tag in _BOILERPLATE_TAGS,
            unseen=parent.unseen or tag in _INVISIBLE_TAGS,
            linked=parent.linked,
            block_depth=depth if is_block else parent.block_depth,
            first=len(self.lines),
        )
        if attrs:
            _apply_attributes(element, dict(attrs), is_block)
        if is_block:
            self.blocks.append(element)
        self._open.append(element)
        self._depths[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        depths = self._depths.get(tag)
        if tag in _BLOCK_TAGS:
            self._end_line()
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _INVISIBLE_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._after_break = self._after_break and data.isspace()
            self._parts.append(data)
            if element.linked:
                self._link_parts.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; some versions of the base class raise on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Drop an unterminated tag or comment, as browsers do; the base class retries it in quadratic time."""
        if _UNCLOSED_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        self._close_from(0)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.lines)
            self._depths[element.tag].pop()

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_line()
        self.handle_data(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if not self._parts:
            return
        words = "".join(self._parts).split()
        if words:
            text = " ".join(words)
            link_density = sum(map(len, "".join(self._link_parts).split())) / (
                len(text) - len(words) + 1
            )
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    link_density,
                    self._open[self._open[-1].block_depth],
                )
            )
            self._tags = 0
        self._parts, self._link_parts = [], []


def _apply_attributes(
    element: Element, attributes: dict[str, str | None], is_block: bool
) -> None:
    """Set the element's class and its boilerplate, hidden and link flags from its attributes.

    Inline boilerplate is counted as link text rather than removed, so no words are dropped from a sentence.
    """
    element.style_class = attributes.get("class") or ""
    names = f"{element.style_class} {attributes.get('id') or ''} {attributes.get('role') or ''}"
    if (
        not names.isspace()
        and element.tag not in HEADING_TAGS
        and element.tag not in ("html", "body", "main")
    ):
        tokens = _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
        element.marked |= not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, tokens))
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        element.unseen = True
    if not is_block and (element.marked or "href" in attributes):
        element.linked = True
