"""Flatten an HTML page into blocks of visible text, each linked to its enclosing elements."""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by layout behaviour.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_PERIPHERAL_TAGS = frozenset("aside dialog footer menu nav".split())
_LANDMARK_TAGS = _PERIPHERAL_TAGS | {"article", "form", "header", "main"}
# Tags that group blocks. Lists, tables and blockquotes are excluded because they only affect layout.
_CONTAINER_TAGS = _LANDMARK_TAGS | {"center", "div", "fieldset", "section"}

# Prefixes for name tokens from inline elements and headings. These are kept distinct because a name such as
# `comment` means something else in syntax-highlighted code.
_INLINE, _HEADED = "<", "#"
_NAMING_ATTRIBUTES = (
    "class",
    "id",
    "role",
    "itemprop",
    "data-component",
    "data-testid",
)

# Matches a comment, tag or declaration, any of which may be truncated at the end of the page.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(?P<is_end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_SELF_CLOSED = re.compile(r"""[\s"']?/""")
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python cannot parse integers with thousands of digits. Truncating to eight keeps the code point out of range.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

Name = tuple[str, ...]


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the context inherited from its ancestors. Its blocks are the slice `first:end`.

    `box` (container), `landmark`, `main` and `article` are the innermost enclosing elements of each type. `side` is the
    innermost element with a peripheral tag or a boilerplate name. `depth` is the container nesting depth.
    """

    tag: str = ""
    names: tuple[Name, ...] = ()
    parent: "Element | None" = None
    block_depth: int = 0
    is_hidden: bool = False
    main: "Element | None" = None
    box: "Element | None" = None
    landmark: "Element | None" = None
    article: "Element | None" = None
    depth: int = 0
    side: "Element | None" = None
    has_end_tag: bool = False
    first: int = 0
    end: int = 0


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: Element

    @property
    def heading(self) -> int:
        """Heading rank, from 6 for `h1` down to 1 for `h6`, or 0 if the block is not a heading."""
        return 7 - int(self.element.tag[1]) if self.element.tag in HEADING_TAGS else 0

    @property
    def in_side(self) -> bool:
        """Whether the block is inside a peripheral element.

        An unclosed element is assumed to end where an `article` or `main` element starts.
        """
        peripheral = self.element.side
        content = self.element.article or self.element.main
        return peripheral is not None and (
            peripheral.has_end_tag
            or content is None
            or content.depth <= peripheral.depth
        )


def text_blocks(
    html: str, is_boilerplate_name: Callable[[Name], bool] = lambda name: False
) -> list[Block]:
    """Return a page's non-empty text blocks in order, with character references decoded and whitespace collapsed.

    An inline element with a name that satisfies `is_boilerplate_name` becomes a separate block.
    """
    parser, pos = _BlockParser(is_boilerplate_name), 0
    html = _OVERLONG_CHAR_REFERENCE.sub(
        r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    while markup := _MARKUP.search(html, pos):
        parser.add_text(unescape(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["name"] or "").lower()
        if markup["is_end"]:
            parser.end_tag(tag)
        elif tag:
            parser.start_tag(
                tag,
                {
                    name.lower(): value
                    for name, value in _ATTRIBUTE.findall(markup["rest"])
                },
            )
            if _SELF_CLOSED.fullmatch(markup["rest"][-2:]):
                parser.end_tag(tag)
            elif tag in _END_OF_RAW_TEXT:
                pos = _END_OF_RAW_TEXT[tag].search(html, pos).start()
    parser.add_text(unescape(html[pos:]))
    parser.end_page()
    return parser.blocks


def _element_names(tag: str, attributes: dict[str, str]) -> tuple[Name, ...]:
    """Return an element's names (class, id, role, etc.), each split into lowercase tokens.

    Headings are skipped because their ids only repeat their text.
    """
    if (
        not (attributes or "-" in tag)
        or tag in HEADING_TAGS
        or tag in ("html", "body", "main")
    ):
        return ()
    names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES))).split()
    names += [
        name.removeprefix("data-") for name in attributes if name.startswith("data-")
    ]
    names += [attributes.get("aria-label", ""), tag if "-" in tag else ""]
    prefix = "" if tag in _BLOCK_TAGS or "-" in tag else _INLINE
    return tuple(
        tuple(prefix + word.lower() for word in words)
        for words in map(_NAME_PARTS.findall, names)
        if words
    )


class _BlockParser:
    """Streaming parser that tracks only open elements, so it runs in linear time even on badly nested HTML."""

    def __init__(self, is_boilerplate_name: Callable[[Name], bool]):
        self.blocks: list[Block] = []
        root = Element()
        root.box = root.landmark = root
        self._is_telling = is_boilerplate_name
        self._open = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_pieces: list[str] = []
        self._in_link = False

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and not self._in_hidden_inline():
            self.end_block()
            while (
                block := self._block()
            ).tag == "p" or block.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close_from(block.block_depth)
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS:
            element = self._element(tag, attributes)
            if element.block_depth == len(self._open):
                self.end_block()
            self._in_link = "href" in attributes if tag == "a" else self._in_link
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        self._open[depth].has_end_tag = True
        if depth > self._open[-1].block_depth:
            self._close_from(depth)
        elif tag in _BLOCK_TAGS or self._open[depth].block_depth == depth:
            self.end_block()
            self._close_from(depth)

    def add_text(self, data: str) -> None:
        if data and not self._open[-1].is_hidden:
            self._pieces.append(data)
            if self._in_link:
                self._link_pieces.append(data)

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text, element = " ".join(words), self._block()
            link_chars = len("".join("".join(self._link_pieces).split()))
            if element.tag in HEADING_TAGS and element.box.first == len(self.blocks):
                self._name_after(element, text)
            # Fall back to a length-based estimate for writing systems that have no spaces between words.
            word_count = max(len(words), len(text) // 12)
            self.blocks.append(
                Block(
                    text, word_count, link_chars / (len(text) - len(words) + 1), element
                )
            )
        self._pieces, self._link_pieces = [], []

    def end_page(self) -> None:
        self.end_block()
        self._close_from(1)
        self._open[0].end = len(self.blocks)

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        names = _element_names(tag, attributes)
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        has_boilerplate_name = any(map(self._is_telling, names))
        is_block = (
            tag in _BLOCK_TAGS or has_boilerplate_name
        ) and not self._in_hidden_inline()
        element = Element(
            tag,
            names,
            parent,
            block_depth=len(self._open) if is_block else parent.block_depth,
            is_hidden=bool(parent.is_hidden or is_hidden),
            main=parent.main,
            box=parent.box,
            landmark=parent.landmark,
            article=parent.article,
            depth=parent.depth,
            side=parent.side,
            first=len(self.blocks),
        )
        if tag in _CONTAINER_TAGS:
            element.box, element.depth = element, parent.depth + 1
        if tag in _LANDMARK_TAGS:
            element.landmark = element
        if tag in _PERIPHERAL_TAGS or has_boilerplate_name:
            element.side = element
        if tag == "article":
            element.article = element
        if tag == "main":
            element.main = element
        return element

    def _name_after(self, heading: Element, text: str) -> None:
        """Add the text of a container's leading heading to the container's names."""
        if normalized_text := " ".join(_NAME_PARTS.findall(text)).lower():
            heading.box.names += ((_HEADED + normalized_text,),)
            if self._is_telling(heading.box.names[-1]):
                heading.side = heading.box.side = heading.box

    def _block(self) -> Element:
        return self._open[self._open[-1].block_depth]

    def _in_hidden_inline(self) -> bool:
        """Check for an open hidden inline element, such as a button, whose blocks must not split the text around it."""
        return self._open[-1].is_hidden and not self._block().is_hidden

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.blocks)
            self._depths[element.tag].pop()
            self._in_link &= element.tag != "a"
