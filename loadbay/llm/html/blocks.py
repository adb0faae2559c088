"""Split an HTML page into text blocks, each with its position in the element tree.

Malformed HTML never raises: unmatched end tags are ignored, and unclosed elements are closed with
their parent.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache

# Elements whose content is not rendered as text.
NON_RENDERED_TAGS = "script style title template noscript textarea select svg iframe object canvas".split()
# Elements that delimit a text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"button"},
    "a": {"a"},
    "li": {"li"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(["dd", "dt"], {"dd", "dt"})
IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# A header with one of these words in its class or id is an article header, not a site header.
ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | ({"|".join(NON_RENDERED_TAGS)})(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as has-sidebar or tag-cookies describe the article, not boilerplate.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")


class ContentHint(Enum):
    """The role implied by the markup. ``SUSPECT`` is boilerplate unless it wraps the article."""

    NONE = auto()
    MAIN = auto()
    ARTICLE = auto()
    SUSPECT = auto()
    HEADER = auto()
    FURNITURE = auto()
    HIDDEN = auto()


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with the state inherited from its ancestors.

    Attributes:
        depth: The number of enclosing block elements, including this one.
        path: A hash of their tags and classes, shared by paragraphs of the same text.
        article: The outermost element, including this one, that is marked as an article.
        suspect: The innermost element, including this one, that is suspected boilerplate.
    """

    tag: str = ""
    depth: int = 0
    path: int = 0
    in_link: bool = False
    hidden: bool = False
    furniture: bool = False
    in_main: bool = False
    article: Element | None = None
    suspect: Element | None = None


@dataclass(slots=True)
class Block:
    """Text between two block tags.

    Attributes:
        element: The innermost block element containing the text.
        shared_depth: The depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_density: float
    element: Element
    shared_depth: int


def split_blocks(page: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    splitter, position = _BlockSplitter(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            splitter.add_text(_decode_entities(page[position : match.start()]))
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if tag and closing_slash:
            splitter.close(tag.lower())
        elif tag:
            splitter.open(tag.lower(), attributes)
    splitter.add_text(_decode_entities(page[position:]))
    splitter.end_block()
    return splitter.blocks


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references to avoid Python's int parsing limit.

    Truncation is safe because eight significant digits already exceed the Unicode range.
    """
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _BlockSplitter:
    """Tracks the current text block and a stack of (open element, nearest block element) pairs."""

    def __init__(self):
        root = Element()
        self.blocks: list[Block] = []
        self._open = [(root, root)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._holder = root
        self._shared_depth, self._after_break = 0, False

    def add_text(self, text: str) -> None:
        element, block_element = self._open[-1]
        if element.hidden:
            return
        self._pieces.append(text)
        if text and not text.isspace():
            self._holder, self._after_break = block_element, False
            if element.in_link:
                self._linked += len(" ".join(text.split()))

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = self._linked / len(text)
            self.blocks.append(
                Block(text, link_density, self._holder, self._shared_depth)
            )
            self._shared_depth = self._holder.depth
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        for pair_index in (0, 1):
            while tag in IMPLICITLY_CLOSED_BY.get(
                open_tag := self._open[-1][pair_index].tag, ()
            ):
                self.close(open_tag)
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or (
            attributes.endswith((" /", '"/')) and tag not in BLOCK_TAGS
        ):
            return
        parent, block_element = self._open[-1]
        element = _create_child_element(parent, tag, *_parse_start_tag(tag, attributes))
        self._open.append((element, element if tag in BLOCK_TAGS else block_element))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "p" or (tag in BLOCK_TAGS and self._open_tags[tag]):
            self.end_block()
        while self._open_tags[tag]:
            element, _ = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._shared_depth = min(self._shared_depth, element.depth - 1)
            if element.tag == tag:
                break


def _create_child_element(
    parent: Element, tag: str, hint: ContentHint, style_key: bytes
) -> Element:
    is_block = tag in BLOCK_TAGS
    element = Element(
        tag,
        parent.depth + is_block,
        zlib.crc32(style_key, parent.path) if is_block else parent.path,
        parent.in_link or tag == "a",
        parent.hidden or hint is ContentHint.HIDDEN,
        parent.furniture or hint is ContentHint.FURNITURE,
        parent.in_main or hint is ContentHint.MAIN,
        parent.article,
        parent.suspect,
    )
    if hint is ContentHint.ARTICLE and not parent.article:
        element.article = element
    # Inside an article, a header contains the title, whereas a nested article is a user comment.
    is_peripheral = tag == "article" if parent.article else hint is ContentHint.HEADER
    if hint is ContentHint.SUSPECT or is_peripheral:
        element.suspect = element
    return element


@lru_cache(maxsize=1024)
def _parse_start_tag(tag: str, attributes: str) -> tuple[ContentHint, bytes]:
    """Return a start tag's content hint and a style key built from its tag name and classes."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    return _classify_element(tag, attrs), f"<{tag} {attrs.get('class')}".encode()


def _classify_element(tag: str, attrs: dict[str, str]) -> ContentHint:
    names = _MODIFIER_CLASS.sub("", f"{attrs.get('class', '')} {attrs.get('id', '')}")
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    role = attrs.get("role")
    if tag in ("html", "body"):
        return ContentHint.NONE
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        return ContentHint.HIDDEN
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return ContentHint.FURNITURE
    if tag == "form" or (words & BOILERPLATE_WORDS and tag not in HEADINGS):
        return ContentHint.SUSPECT
    if (tag == "header" or "header" in words) and not words & ARTICLE_WORDS:
        return ContentHint.HEADER
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        return ContentHint.ARTICLE
    return ContentHint.MAIN if "main" in (tag, role) else ContentHint.NONE
