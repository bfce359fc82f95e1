"""Parse HTML into text blocks, each with its position in the element tree and the role inferred from its markup."""

import re
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

# Tags grouped by text layout behaviour.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Maps each element with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Tags, ARIA roles, and class/id keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
_BOILERPLATE_WORDS = set(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer gdpr login masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo promotion rail recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar "
    "trending widget".split()
)
_HEADER_WORDS = {"head", "header"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MAIN_WORDS = {"content", "main"}
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
# On these tags, "header" means a heading or table header within the content, not the page header.
_HEADER_LIKE_TAGS = {*HEADINGS, "th", "thead", "tr"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar", "tag-cookies" or "comments-open" describe an element's context, topic or state, not
# its role in the page. Generated names such as "c4ad21" contain a keyword only by accident.
_MISLEADING_NAME = re.compile(
    r"(?<![a-zA-Z0-9])(?:(?:category|has|no|tag|with)[-_]\S*"
    r"|(?:ads|comments)[-_](?:closed|enabled|open)"
    r"|[a-zA-Z]*[0-9]+[a-zA-Z][^\W_]*)"
)
_HOME_PAGE = re.compile(r"(?:(?:https?:)?//[^/]*)?/?(?:index\.\w+|#)?")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementRole(IntEnum):
    """An element's role, inferred from its tag and attributes. ``FURNITURE`` means boilerplate."""

    FURNITURE = -3
    HEADER = -2
    ARTICLE_HEADER = -1
    NONE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree. ``container`` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    parent: "Element | None" = None
    mark: ElementRole = ElementRole.NONE
    unread: bool = False
    in_link: bool = False
    classes: str = ""
    container: "Element | None" = None

    @property
    def outer(self) -> "Element":
        """The enclosing container, or the element itself for the root."""
        return self.parent.container if self.parent else self


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with whitespace collapsed to single spaces."""

    text: str
    link_share: float
    element: Element


@dataclass
class Page:
    """Elements and blocks in document order. The first element is the root, and parents precede their children."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


def parse_page(html: str) -> Page:
    """Parse any string into blocks. Infer missing end tags, ignore unmatched ones, and decode character references."""
    parser = _PageParser()
    # HTMLParser fails on some marked sections, which browsers treat as comments, and on overlong numeric references.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.replace("<![", "<!_")))
    parser.close()
    parser.end_block()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("")
        self.current.container = self.current
        self.page = Page([self.current])
        self.open_tags: dict[str, int] = {}
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_inline = tag in _INLINE_TAGS or tag in _SKIPPED_TAGS
        if tag == "a" and self.current.tag == "a":
            self.handle_endtag(tag)
        if not is_inline:
            if not self.current.unread:
                self.end_block()
            if self.current.container.tag == "p" and tag not in _VOID_TAGS:
                self.handle_endtag("p")
            while self.current.container.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self.current.container.tag)
        if tag not in _VOID_TAGS:
            parent, attributes = self.current, dict(attrs)
            role = _classify_element(
                tag,
                (
                    " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
                    if attributes
                    else ""
                ),
            )
            is_skipped = (
                parent.unread
                or tag in _SKIPPED_TAGS
                or _is_hidden(attributes)
                or (is_inline and role == ElementRole.FURNITURE)
            )
            in_link = parent.in_link or (
                tag == "a" and _is_navigation_link(attributes, parent)
            )
            self.current = Element(
                tag, parent, role, is_skipped, in_link, attributes.get("class") or ""
            )
            self.current.container = (
                parent.container if tag in _INLINE_TAGS else self.current
            )
            self.page.elements.append(self.current)
            self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self.current.unread:
            self.end_block()
        # Close everything up to the innermost element with this tag, except that an inline tag never closes a block.
        target_open_count = self.open_tags.get(tag, 0) - 1
        while 0 <= target_open_count < self.open_tags[tag]:
            if self.current.tag not in _INLINE_TAGS and not self.current.unread:
                if tag in _INLINE_TAGS:
                    return
                self.end_block()
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if self.current.tag == "title":
            self.page.title = self.page.title or " ".join(data.split())
        elif not self.current.unread:
            self.parts.append(data)
            if self.current.in_link:
                self.linked += len("".join(data.split()))

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            text = " ".join(words)
            self.page.blocks.append(
                Block(
                    text,
                    self.linked / (len(text) - len(words) + 1),
                    self.current.container,
                )
            )
        self.parts, self.linked = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _is_navigation_link(attributes: dict[str, str | None], parent: Element) -> bool:
    """Return whether an anchor is navigation. A link in an ``h1`` is a permalink unless it is the site's home link."""
    if "href" not in attributes:
        return False
    return parent.container.tag != "h1" or bool(
        _HOME_PAGE.fullmatch(attributes["href"] or "")
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> ElementRole:
    words = {tag, *map(str.lower, _NAME_WORD.findall(_MISLEADING_NAME.sub("", names)))}
    if tag in ("html", "head", "body"):
        return ElementRole.NONE
    if words & _ADVERT_WORDS:
        return ElementRole.FURNITURE
    if tag in _INLINE_TAGS:
        return ElementRole.NONE
    if tag in _BOILERPLATE_TAGS or tag == "form" or words & _BOILERPLATE_WORDS:
        return ElementRole.FURNITURE
    if words & _HEADER_WORDS:
        if tag in _HEADER_LIKE_TAGS and "site" not in words:
            return ElementRole.NONE
        return (
            ElementRole.ARTICLE_HEADER if words & _ARTICLE_WORDS else ElementRole.HEADER
        )
    if words & _ARTICLE_WORDS:
        return ElementRole.ARTICLE
    return ElementRole.MAIN if words & _MAIN_WORDS else ElementRole.NONE
