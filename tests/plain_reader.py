"""Slow but simple reference page parser, using a DOM tree built with the standard library's HTMLParser."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "meta", "source", "input", "hr"}
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {"li": {"li", "p"}, "option": {"option"}} | {
    name: {"p"} for name in ("p", "div", "table", "ul", "ol", "h2", "form")
}


@dataclass
class Node:
    name: str
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    def children(self, *names: str) -> list["Node"]:
        return [
            child
            for child in self.content
            if isinstance(child, Node) and (not names or child.name in names)
        ]

    def descendants(self) -> Iterator["Node"]:
        for child in self.children():
            yield child
            yield from child.descendants()

    def all(self, name: str | None, *classes: str, **attrs: str) -> list["Node"]:
        return [
            node
            for node in self.descendants()
            if name in (None, node.name)
            and set(classes) <= set(node.attributes.get("class", "").split())
            and all(
                node.attributes.get(key.replace("_", "-")) == value
                for key, value in attrs.items()
            )
        ]

    def first(self, name: str | None, *classes: str, **attrs: str) -> "Node":
        return nth(self.all(name, *classes, **attrs), 0)

    @property
    def text(self) -> str | None:
        return (
            next(
                (child for child in self.content if isinstance(child, str)), ""
            ).strip()
            or None
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("document")]

    def handle_starttag(self, tag, attrs):
        while self.open[-1].name in IMPLIED_END_TAGS.get(tag, ()):
            self.open.pop()
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].content.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.name == tag for node in self.open):
            while self.open.pop().name != tag:
                pass

    def handle_data(self, data):
        content = self.open[-1].content
        content.append(
            content.pop() + data if content and isinstance(content[-1], str) else data
        )

    def handle_comment(self, data):
        self.open[-1].content.append(Node("comment"))


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def nth(nodes: list[Node], index: int) -> Node:
    return nodes[index] if -len(nodes) <= index < len(nodes) else Node("missing")


def number(text: str | None, bits: int) -> int | None:
    return (
        int(text)
        if re.fullmatch("[0-9]+", text or "") and int(text) < 2 ** (bits - 1)
        else None
    )


def values(nodes: list[Node], attribute: str) -> list[str]:
    return [
        node.attributes[attribute] for node in nodes if attribute in node.attributes
    ]


def second_last_word(text: str | None) -> str:
    return ["", "", *(text or "").split()][-2]


def room_rows(document: Node) -> list[dict]:
    rows = [
        row
        for body in document.first(None, id="hprt-table").children("tbody")
        for row in body.children("tr")
    ]
    return [{"row_idx": index} | parse_room_row(row) for index, row in enumerate(rows)]


def parse_room_row(row: Node) -> dict:
    rowspan = next(filter(None, values(row.children("td"), "rowspan")), None)
    last_option = nth(row.first("select", "hprt-nos-select").all("option"), -1)
    return {
        "is_header": rowspan is not None,
        "rowspan": number(rowspan, 32),
        "room_id": number(
            row.first("a", "hprt-roomtype-link").attributes.get("data-room-id"), 64
        ),
        "room_type": row.first("span", "hprt-roomtype-icon-link").text,
        "price_text": row.first("span", "prco-valign-middle-helper").text,
        "persons_text": row.first("span", "bui-u-sr-only").text,
        "available": number(last_option.attributes.get("value"), 32) or 0,
    }


def state(document: Node) -> tuple[str, int | None]:
    if room_rows(document):
        return "rooms", None
    if document.all("p", "error", rel="this_hotel_is_not_bookable"):
        return "not_bookable", None
    alert = document.first(None, "bui-alert__title").text or ""
    if "is a minimum length of stay of" in alert:
        min_stay_text = second_last_word(alert)
    else:
        thead = nth(document.first(None, id="hprt-table").children("thead"), 0)
        heading = nth(
            [cell for row in thead.children("tr") for cell in row.children("th", "td")],
            2,
        ).text
        min_stay_text = next(iter(re.findall("[0-9]+", heading or "")), None)
    if 1 <= (number(min_stay_text, 32) or 0) <= 9999:
        return "min_stay", int(min_stay_text)
    return "other_alert" if alert else "empty", None


def gallery(document: Node) -> list[str]:
    links = document.all("a", "bh-photo-grid-item", "bh-photo-grid-thumb")
    thumbnail_urls = values(
        [image for link in links for image in link.children("img")], "src"
    )
    return [
        url.replace("max300", "max500")
        for url in values(document.all("a"), "data-thumb-url") + thumbnail_urls
    ]


def hotel_fields(document: Node) -> dict:
    image_urls = values(
        [
            image
            for picture in document.all("picture")
            for image in picture.children("img")
        ],
        "src",
    )
    review_count_text = nth(
        document.first(None, id="js--hp-gallery-scorecard").all("div"), -1
    ).text
    return {
        "title": document.first(None, "pp-header__title").text,
        "description": document.first(None, "a53cbfa6de", "b3efd73f69").text,
        "address": document.first("div", "a53cbfa6de", "f17adf7576").text,
        "score": document.first("div", "a3b8729ab1", "d86cee9b25").text,
        "breadcrumb": nth(document.all("a", "bui_breadcrumb__link"), 2).text,
        "star": len(
            document.first("span", data_testid="rating-stars").children("span")
        ),
        "coordinates": next(iter(values(document.all("a"), "data-atlas-latlng")), None),
        "images": [
            re.sub("max300|max1024x768", "max500", url)
            for url in image_urls
            if "//img.stays.example/photos/" in url
        ],
        "review_count": number(
            second_last_word(review_count_text).replace(",", ""), 32
        ),
    }
