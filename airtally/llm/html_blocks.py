"""Split a web page into blocks of visible text, each with its position in the DOM tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

# Content levels implied by markup, from weakest to strongest: no marker, the page's main area, the article itself.
UNMARKED, MAIN, ARTICLE = range(3)

# HTML tags grouped by how the parser handles them. Unlisted tags are treated as inline and continue the current block.
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_HIDDEN_TAGS = {
    "template",
    "svg",
    "select",
    "button",
    "object",
    "video",
    "audio",
    "canvas",
}
_BLOCK_TAGS = _BOILERPLATE_TAGS | {
    "body",
    "main",
    "article",
    "header",
    "section",
    "div",
    "center",
    "p",
    "pre",
    "blockquote",
    "address",
    "hgroup",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "td",
    "th",
    "figure",
    "figcaption",
    "details",
    "summary",
    "fieldset",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tag names and class, id or role tokens that commonly identify page sections.
_CONTENT_NAMES = {"main": MAIN, "content": MAIN} | dict.fromkeys(
    ("article", "post", "entry", "story"), ARTICLE
)
_BOILERPLATE_NAMES = {
    "ad",
    "ads",
    "alert",
    "aside",
    "complementary",
    "contentinfo",
    "copyright",
    "dialog",
    "disclaimer",
    "discussion",
    "foot",
    "gdpr",
    "legal",
    "login",
    "masthead",
    "modal",
    "pagination",
    "popup",
    "promo",
    "rail",
    "related",
    "replies",
    "reply",
    "search",
    "share",
    "side",
    "signup",
    "social",
    "teaser",
}
# These also match as substrings, as in `cookiebar` or `topnav`.
_BOILERPLATE_STEMS = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|footer|menu|nav(?:bar|igation|$)|newsletter|notice|sidebar"
    "|sponsor|subscri|widget"
)

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncate long numeric character references: eight digits already exceed the Unicode range, and Python refuses to
# parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9][A-Za-z0-9]*")
# A class such as `has-sidebar` describes the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element that spans the page's blocks in the slice `[first_block:stop_block]`.

    `content` is the highest content level of the element and its ancestors. `boilerplate` counts how many of them are
    marked as boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    content: int = UNMARKED
    boilerplate: int = 0
    unseen: bool = False
    first_block: int = 0
    stop_block: int | None = None


@dataclass(slots=True)
class Block:
    """A run of `text` directly inside `element`. `link_share` is the fraction of the text inside links."""

    text: str
    link_share: float
    element: Element


def split_blocks(page: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded and whitespace collapsed.

    Malformed HTML is handled much as in browsers: unmatched end tags are ignored and missing ones are implied.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Builds text blocks while tracking open block-level and hidden elements."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._element = Element("")
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._element.unseen:
            if "&" in text:
                text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            if self._in_link:
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.add_text(" ")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._leave()
            self._enter(tag, attributes)
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if (
                self._element.unseen
                or tag in _HIDDEN_TAGS
                or _parse_attributes(attributes)[1]
            ):
                self._enter(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._leave() != tag:
                pass

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars / len(text), 1.0), self._element)
                )
            self._pieces, self._link_chars = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        names, hidden = _parse_attributes("" if tag == "body" else attributes)
        parent = self._element
        content, boilerplate = _classify_element(tag, names, parent.content)
        invisible = parent.unseen or hidden or tag in _HIDDEN_TAGS
        self._element = Element(
            tag,
            parent,
            content,
            parent.boilerplate + boilerplate,
            invisible,
            len(self.blocks),
        )
        self._open[tag] += 1

    def _leave(self) -> str:
        tag = self._element.tag
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._in_link = False
        self._open[tag] -= 1
        self._element.stop_block = len(self.blocks)
        self._element = self._element.parent
        return tag


@lru_cache(maxsize=1024)
def _classify_element(tag: str, names: frozenset[str], around: int) -> tuple[int, bool]:
    """Return an element's content level and whether the element itself is marked as boilerplate.

    `around` is the parent's content level. A header inside an article does not count as a boilerplate marker.
    """
    level = max(around, *(_CONTENT_NAMES.get(name, UNMARKED) for name in (tag, *names)))
    has_boilerplate_name = any(
        name in _BOILERPLATE_NAMES or _BOILERPLATE_STEMS.search(name) for name in names
    )
    return level, tag in _BOILERPLATE_TAGS or has_boilerplate_name or (
        "header" in (tag, *names) and level != ARTICLE
    )


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's normalized class, id and role tokens, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = _LAYOUT_CLASS.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return (
        frozenset(
            token.lower().rstrip("0123456789")
            for token in _NAME_WORD.findall(identifiers)
        ),
        hidden,
    )
