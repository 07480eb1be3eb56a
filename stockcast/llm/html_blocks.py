"""Parse an HTML page into a sequence of text blocks, each annotated with its DOM path features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul
""".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "datalist iframe noscript object script select style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords that identify page regions in tags, classes, ids and roles.
REGION_WORDS = {
    "article": "article articlebody story post entry prose".split(),
    "main": "main content body text primary".split(),
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar tags".split(),
    "header": "header masthead topbar logo brand".split(),
    "footer": "footer foot contentinfo copyright legal colophon".split(),
    "sidebar": "aside sidebar side complementary widget related recommended popular trending share social".split(),
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup overlay disclaimer".split(),
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo banner".split(),
    "form": "form search login signup subscribe newsletter".split(),
    "comments": "comment comments reply replies responses discussion feedback".split(),
}

# A path is an integer bitmask of these features: the enclosing tags, the enclosing named regions, and the block's
# own tag.
PATH_FEATURES = [
    *[
        f"in {tag}"
        for tag in (*BLOCK_TAGS, "a", "button", "cite", "label", "small", "time")
    ],
    *[f"region {region}" for region in REGION_WORDS],
    *[f"is {tag}" for tag in BLOCK_TAGS],
]
PATH_BITS = {feature: 1 << index for index, feature in enumerate(PATH_FEATURES)}
BOILERPLATE_MASK = sum(
    PATH_BITS[f"region {region}"]
    for region in REGION_WORDS
    if region not in ("article", "main")
)

_REGION_BITS = {
    word: PATH_BITS[f"region {region}"]
    for region, words in REGION_WORDS.items()
    for word in words
}
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-social do not identify the element's own region.
_MODIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Truncates numeric character references: int() rejects thousands of digits, and no code point has more than seven.
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    tag: str
    # The nearest block-level ancestor, and the number of block-level ancestors.
    parent: Element | None
    depth: int
    path: int
    unseen: bool
    # The innermost element (self or ancestor) whose own region matches ``BOILERPLATE_MASK``.
    region: Element | None = None
    # Aggregated over all contained blocks: the non-link character count, and whether any block is an h1.
    prose: int = 0
    has_title: bool = False


@dataclass(frozen=True)
class Block:
    """A leaf node in the page's tree of block-level elements."""

    text: str
    path: int
    link_share: float
    element: Element
    # The number of enclosing block-level elements shared with the previous block.
    shared_depth: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._container = Element("body", None, 0, 0, False)
        self._open = [self._container]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, int]] = []
        self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAG_SET or (tag == "br" and self._after_break):
            self._end_block()
        if tag in _BLOCK_TAG_SET:
            while (
                self._container.tag == "p"
                or self._container.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._container.tag)
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        # Classes on html and body describe the whole page rather than a region.
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        region_bits = _REGION_BITS.get(tag, 0)
        is_hidden = parent.unseen or tag in INVISIBLE_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                for word in _NAME_WORD.findall(_MODIFIER.sub("", value or "")):
                    region_bits |= _REGION_BITS.get(word.lower(), 0)
            elif name == "hidden" or (
                name == "style" and _NOT_DISPLAYED.search(value or "")
            ):
                is_hidden = True
        path = parent.path | PATH_BITS.get(f"in {tag}", 0) | region_bits
        element = Element(
            tag,
            self._container,
            self._container.depth + 1,
            path,
            is_hidden,
            has_title=tag == "h1",
        )
        element.region = element if region_bits & BOILERPLATE_MASK else parent.region
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAG_SET:
            self._container = element

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # An inline end tag never closes the enclosing block.
        while (
            tag in _BLOCK_TAG_SET
            or tag in INVISIBLE_TAGS
            or self._open[-1] is not self._container
        ):
            if self._pop() == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1].path))
            self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._container:
            self._end_block()
            self._container = element.parent
            self._container.prose += element.prose
            self._container.has_title |= element.has_title
            self._shared_depth = min(self._shared_depth, self._container.depth)
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        text = " ".join("".join(fragment for fragment, _ in fragments).split())
        if not text:
            return
        common_path = -1
        link_chars = 0
        total_chars = 0
        element = self._container
        for fragment, path in fragments:
            if size := len(fragment.strip()):
                common_path = common_path & path
                total_chars = total_chars + size
                link_chars += size if path & PATH_BITS["in a"] else 0
        path = common_path | PATH_BITS[f"is {element.tag}"]
        self.blocks.append(
            Block(text, path, link_chars / total_chars, element, self._shared_depth)
        )
        element.prose += total_chars - link_chars
        self._shared_depth = element.depth


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and hidden elements are skipped. A single ``<br>`` becomes a space, and two in a row
    end the block. Missing and unmatched end tags are tolerated.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some versions of html.parser raise on them.
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    return parser.blocks
