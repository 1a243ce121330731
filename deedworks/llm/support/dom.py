"""A lenient HTML parser that builds an element tree in which every text node belongs to a paragraph."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction. All other tags are inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
CONTAINER_TAGS = frozenset(
    "article aside body center details div fieldset footer form header main nav section td".split()
)
_GROUPING_TAGS = frozenset("""
    address blockquote caption dd dl dt figcaption figure hgroup hr li menu ol summary table tbody tfoot th thead tr ul
""".split())
_HIDDEN_TAGS = frozenset("""
    audio button canvas dialog iframe noscript object script select style svg template textarea title video
""".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | _GROUPING_TAGS

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

_TAG_START = re.compile("<[a-zA-Z/!?]")
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with subtree counts set by ``parse_html``. An ``implied`` paragraph has no tag in the source."""

    tag: str
    parent: "Element | None" = None
    attributes: dict[str, str | None] = field(default_factory=dict)
    implied: bool = False
    unseen: bool = False
    children: list["Element"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


@dataclass(frozen=True)
class Page:
    """A page's ``elements`` in document order, body first, and their text ``pieces``, where ``None`` ends a block."""

    elements: list[Element]
    pieces: list[tuple[Element, str] | None]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Element("body")], [])
        self._open = list(self.page.elements)
        self._open_tags = Counter()
        self._link_depth, self._breaks = None, 0

    def _push(self, tag: str, attributes: dict, implied: bool = False) -> None:
        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            attributes,
            implied,
            unseen=parent.unseen or tag in _HIDDEN_TAGS,
        )
        if not element.unseen:
            parent.children.append(element)
            self.page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in PARAGRAPH_TAGS and not element.unseen:
            self.page.pieces.append(None)
        elif element.tag in _BLOCK_TAGS and len(self._open) < (self._link_depth or 0):
            self._link_depth = None
        return element.tag

    def _in_paragraph(self) -> bool:
        tag = self._open[-1].tag
        return tag in PARAGRAPH_TAGS or not (tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS)

    def _enter_paragraph(self) -> None:
        if not self._in_paragraph():
            self._push("p", {}, implied=True)

    def _leave_paragraph(self) -> None:
        while self._in_paragraph():
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self.handle_data(" ")
            self._breaks += 1
            if self._breaks > 1 and self._open[-1].implied:
                self._leave_paragraph()
        elif tag in _BLOCK_TAGS:
            self._leave_paragraph()
            self._link_depth = self._link_depth and min(
                self._link_depth, len(self._open)
            )
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif tag not in _HIDDEN_TAGS and tag not in _VOID_TAGS:
            self._enter_paragraph()
        self._push(tag, dict(attrs))
        if tag == "a":
            # A link may wrap block elements. It stays open until its end tag or the end of the enclosing block.
            self._link_depth = (
                len(self._open) if "href" in self._open[-1].attributes else None
            )
        if tag in _VOID_TAGS:
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        char_count = len(" ".join(data.split()))
        if self._open[-1].unseen or not (char_count or self._in_paragraph()):
            return
        self._enter_paragraph()
        element = self._open[-1]
        element.chars += char_count
        element.link_chars += char_count if self._link_depth else 0
        self._breaks = 0 if char_count else self._breaks
        self.page.pieces.append((element, data))


def _normalise_html(html: str) -> str:
    """Repair markup that ``HTMLParser`` would fail on or treat as text.

    Drops a truncated trailing tag, turns marked sections into comments, closes an unterminated comment at the end of
    the page, and shortens overlong numeric character references while keeping out-of-range values out of range.
    """
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    html = (
        html[: truncated_tag and truncated_tag.start()]
        .removeprefix("\ufeff")
        .replace("<![", "<!_")
    )
    return (
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
        + "<!-- -->"
    )


def parse_html(html: str) -> Page:
    """Parse any string into visible elements and decoded text. Tolerates missing or stray end tags and deep nesting."""
    builder = _TreeBuilder()
    builder.feed(_normalise_html(html))
    builder.close()
    for element in reversed(builder.page.elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + (not element.implied)
        parent.link_tags += element.link_tags + (element.tag == "a")
    return builder.page
