"""Parse a web page into blocks of visible text, each linked to its DOM element."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
} | dict.fromkeys({"p", *HEADING_TAGS}, HEADING_TAGS)

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    byline comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog
    discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination paywall popup promo recommended related replies reply respond search share sharing side sidebar
    signup social sponsor sponsored subscribe tags toolbar topbar trending widget""".split()
)
_CONTENT_TAGS = frozenset(("article", "main"))
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Class names that describe a topic or state, such as "tag-cookies" or "has-sidebar", rather than the element's role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|tag|has|no|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A DOM element with flags derived from its tag and attributes. `box` is itself or its nearest block ancestor."""

    def __init__(
        self,
        index: int,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
    ):
        self.number = index
        self.tag = tag
        self.parent = parent
        self.style_class = attributes.get("class") or ""
        self.is_furniture = tag in _BOILERPLATE_TAGS
        self.is_content = tag in _CONTENT_TAGS
        self.hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or (parent is not None and parent.hidden)
        )
        self.linked = (tag == "a" and "href" in attributes) or (
            parent is not None and parent.linked
        )
        if names := " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        ):
            words = set(
                map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)))
            )
            self.is_furniture |= tag not in ("html", "body") and not words.isdisjoint(
                _BOILERPLATE_WORDS
            )
            self.is_content |= not words.isdisjoint(_CONTENT_WORDS)
        if style := attributes.get("style"):
            self.hidden |= bool(_HIDDEN_STYLE.search(style))
        is_inline = tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS
        self.box = parent.box if is_inline else self
        self.inline_furniture = is_inline and (
            self.is_furniture or parent.inline_furniture
        )

    def forget_marks(self) -> None:
        """Clear the content and boilerplate hints to simulate a page without semantic markup."""
        if self.tag in _BOILERPLATE_TAGS or self.tag in _CONTENT_TAGS:
            self.tag = "div"
        self.is_furniture = self.is_content = False


class Block(NamedTuple):
    """Text between two block boundaries, with the fractions of it inside links and inline boilerplate elements."""

    text: str
    element: Element
    link_share: float
    furniture_share: float


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = Element(0, "", {}, None)
        self.elements, self.blocks = [self.current], []
        self._open, self._chunks = Counter(), []

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _VOID_TAGS:
            return
        if tag in ("br", "hr"):
            self.end_block()
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and self.current.hidden == self.current.box.hidden
        ):
            while (
                self.current.box.tag == "p"
                or self.current.box.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.handle_endtag(self.current.box.tag)
            self.end_block()
        self.current = Element(len(self.elements), tag, dict(attributes), self.current)
        self.elements.append(self.current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open.get(tag):
            return
        closed_tag = None
        while closed_tag != tag:
            if self.current.box is self.current:
                if tag in _INLINE_TAGS:
                    return
                self.end_block()
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.current.hidden:
            self._chunks.append((data, self.current))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if not self._chunks or self.current.hidden:
            return
        chunks, self._chunks = self._chunks, []
        if text := " ".join("".join([data for data, _ in chunks]).split()):
            total_chars = link_chars = boilerplate_chars = 0
            for data, element in chunks:
                length = len(data.strip())
                total_chars += length
                link_chars += length * element.linked
                boilerplate_chars += length * element.inline_furniture
            self.blocks.append(
                Block(
                    text,
                    chunks[0][1].box,
                    link_chars / total_chars,
                    boilerplate_chars / total_chars,
                )
            )


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks in document order and its elements in pre-order. Tolerates unclosed and stray tags."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.current = parser.elements[0]
    parser.end_block()
    return parser.blocks, parser.elements
