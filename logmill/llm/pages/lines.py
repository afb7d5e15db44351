"""Convert HTML parser events into lines: one per text block, with its tag count.

Lines are delimited by markup rather than source line breaks, so minified pages work as well.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from string import digits

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML tag categories: block-level elements, void elements, elements that contribute no page text,
# and boilerplate containers.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate. Ambiguous words are conclusive only on
# their own, since in a longer name they may describe the topic of a section.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal
    nav navbar newsletter pager pagination popup promo sidebar sponsored subscribe toolbar topbar
    widget""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner copyright dialog navigation notice related replies reply share
    sharing social sponsor""".split()
)
# Classes with these prefixes describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() rejects strings with thousands of digits. Eight digits already exceed every code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Marks: how strongly an element's tag, class, id or role suggests that it is boilerplate.
UNMARKED, DOUBTFUL, MARKED = range(3)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its enclosing ``article`` and its line range ``[first, stop)``."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    article: "Element | None" = None
    mark: int = UNMARKED
    holds_blocks: bool = False
    first: int = 0
    stop: int = 0


@dataclass(slots=True)
class Line:
    """A text block with its anchor text length (``linked``) and counts of ``links`` and ``tags``.

    ``tags`` counts non-link start tags outside ``pre``, plus the divs that wrap only this block.
    """

    text: str
    linked: int
    links: int
    tags: int
    element: Element


def parse_page_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and the elements marked as possible boilerplate."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, [element for element in parser.marked if element.mark]


class _LineParser(HTMLParser):
    """Streaming parser that keeps only open elements and completed lines. Tolerates any markup."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.marked: list[Element] = []
        self._block = Element("")
        # Stack of open elements as (tag, whether its text is skipped).
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._muted = self._linked = self._links = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._block.tag)
            self._end_line()
        elif tag == "a":
            self._close(tag)
            self._links += 1
        elif tag == "br":
            self.handle_data(" ")
        elif not self._open_tags["pre"]:
            self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        mark = _classify_by_name(tag, attributes)
        skip_text = tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes.get("class", ""), mark)
        elif not self._open_tags["pre"] and not self._open_tags["code"]:
            skip_text |= mark == MARKED
        self._open.append((tag, skip_text))
        self._open_tags[tag] += 1
        self._muted += skip_text

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close(self._open[-1][0])
        self._end_line()
        self._block.stop = len(self.lines)

    def _open_block(self, tag: str, classes: str, mark: int) -> None:
        parent = self._block
        parent.holds_blocks = True
        self._block = element = Element(
            tag, classes, parent, parent.article, first=len(self.lines)
        )
        # Treat a nested article as a comment on the outer article.
        is_comment = tag == "article" and parent.article
        element.mark = MARKED if tag in _BOILERPLATE_TAGS or is_comment else mark
        if tag == "article":
            element.article = element
        if element.mark:
            self.marked.append(element)
        while tag == "main" and (element := element.parent):
            element.mark = UNMARKED

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, skip_text = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._muted -= skip_text
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                element, self._block = self._block, self._block.parent
                element.stop = len(self.lines)
                if closed_tag == "div" and element.stop - element.first == 1:
                    self.lines[-1].tags += self.lines[-1].element is not element

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._linked, len(text))
            self.lines.append(
                Line(text, link_chars, self._links, self._tags, self._block)
            )
        self._pieces = []
        self._linked = self._links = self._tags = 0


def _classify_by_name(tag: str, attributes: dict[str, str]) -> int:
    def classify(name: str, may_be_title: bool = False) -> int:
        words = [word.lower().rstrip(digits) for word in _NAME_WORDS.findall(name)]
        boilerplate = _BOILERPLATE_WORDS & {*words}
        ambiguous = _AMBIGUOUS_WORDS & {*words}
        if not boilerplate and not ambiguous:
            return UNMARKED
        is_title = may_be_title and (
            len(words) > 3 or tag == "section" or tag in HEADINGS
        )
        is_certain = len(boilerplate | ambiguous) == len(words) or (
            boilerplate and not is_title
        )
        return MARKED if is_certain else DOUBTFUL

    if not attributes or tag in ("html", "body", "main"):
        return UNMARKED
    names = _MODIFIER_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('role', '')}"
    )
    # An id is often a slug generated from a heading.
    return max(
        [
            classify(attributes.get("id", ""), may_be_title=True),
            *map(classify, names.split()),
        ]
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
