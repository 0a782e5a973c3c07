"""Selectors and field extractors for the site's pages. Update this module when the site's layout changes.

All functions expect HTML that has been normalized by `markup.clean`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from roomtide.functions import markup as html
from roomtide.functions.binding import let
from roomtide.functions.hotels import resize_image_urls
from roomtide.functions.markup import start_tag
from roomtide.functions.numbers import (
    all_digits,
    decimal_price,
    first_number,
    max_persons,
    review_count,
    whole_number,
)
from roomtide.functions.text import all_matches, replace_each, second_last_word

# Search results.
RESULT_LINK = start_tag("a", data_testid="title-link")

# Room table and row fields.
ROOM_TABLE = start_tag("table", id="hprt-table")
SPANNING_CELL = html.start_tag_with_value("td", "rowspan")
ROOM_LINK = start_tag("a", "hprt-roomtype-link")
ROOM_NAME = start_tag("span", "hprt-roomtype-icon-link")
GUESTS = start_tag("span", "bui-u-sr-only")
PRICE = start_tag("span", "prco-valign-middle-helper")
ROOM_COUNT = start_tag("select", "hprt-nos-select")

# Pages without rooms.
NOT_BOOKABLE = "this_hotel_is_not_bookable"
CLOSED_NOTICE = start_tag("p", "error", rel=NOT_BOOKABLE)
ALERT = start_tag(None, "bui-alert__title")
MINIMUM_STAY_PHRASE = "is a minimum length of stay of"
MAX_MINIMUM_STAY = 9999

# Photo gallery.
LARGE_PHOTO = start_tag("a", having="data-thumb-url")
SMALL_PHOTO = start_tag("a", "bh-photo-grid-item", "bh-photo-grid-thumb")

# Hotel details.
TITLE = start_tag(None, "pp-header__title")
DESCRIPTION = start_tag(None, "a53cbfa6de", "b3efd73f69")
ADDRESS = start_tag("div", "a53cbfa6de", "f17adf7576")
SCORE = start_tag("div", "a3b8729ab1", "d86cee9b25")
STARS = start_tag("span", data_testid="rating-stars")
MAP_LINK = start_tag("a", having="data-atlas-latlng")
BREADCRUMB = start_tag("a", "bui_breadcrumb__link")
SCORECARD = start_tag(None, id="js--hp-gallery-scorecard")
PHOTO_HOST = "https://img.stays.example/photos/"

FieldExtractor = Callable[[Column], Column]


@dataclass(frozen=True)
class TextField:
    """A field parsed from an element's direct text. `source` is a start tag pattern or an element lookup function."""

    source: str | FieldExtractor
    parse: FieldExtractor = lambda text: text

    def element(self, markup: Column) -> Column:
        return (
            html.text_element(markup, self.source)
            if isinstance(self.source, str)
            else self.source(markup)
        )


def extract_fields(
    markup: Column, fields: dict[str, TextField | FieldExtractor]
) -> Column:
    """Extract the fields into a struct. Text fields share one large `own_text` expression to keep query plans small."""
    text_fields = [
        name for name, field in fields.items() if isinstance(field, TextField)
    ]
    elements = array(*(fields[name].element(markup) for name in text_fields))

    def build_struct(texts: Column | None) -> Column:
        def extract_value(name: str) -> Column:
            return (
                fields[name].parse(texts[text_fields.index(name)])
                if name in text_fields
                else fields[name](markup)
            )

        return struct(*(extract_value(name).alias(name) for name in fields))

    return (
        let(transform(elements, html.own_text), build_struct)
        if text_fields
        else build_struct(None)
    )


def result_links(page: Column) -> Column:
    return html.attributes(all_matches(page, RESULT_LINK), "href")


def room_table(page: Column) -> Column:
    return html.extract_flat_table(page, ROOM_TABLE)


def body_rows(table: Column) -> Column:
    """Return the HTML of each body row in the room table. Each row is one offer."""

    def extract_rows(body: Column) -> Column:
        return html.elements(
            html.substring_before(html.substring_before(body, "</tbody>"), "<tfoot"),
            "tr",
        )

    return flatten(transform(html.elements(table, "tbody"), extract_rows))


def has_body_rows(table: Column) -> Column:
    """Check whether `body_rows` would return any rows, stopping at the first match."""
    return table.rlike(
        f"{start_tag('tbody')}[^<]*(?:(?!{start_tag('tr')}|</tbody>|<tfoot)<[^<]*)*+{start_tag('tr')}"
    )


def is_header(row: Column) -> Column:
    """Check whether this is a room's first row, identified by a cell that spans the room's offers."""
    return row.rlike(SPANNING_CELL)


def rooms_on_offer(row: Column) -> Column:
    """Return the number of available rooms from the room-count dropdown's last option; 0 if missing or invalid."""
    dropdown = html.substring_before(html.element(row, ROOM_COUNT), "</select>")
    return coalesce(
        whole_number(
            html.attribute(html.last_element(dropdown, "option"), "value"), "int"
        ),
        lit(0),
    )


ROW_FIELDS = {
    "is_header": is_header,
    "rowspan": lambda row: whole_number(
        html.attribute(html.first_tag(row, SPANNING_CELL), "rowspan"), "int"
    ),
    "room_id": lambda row: whole_number(
        html.attribute(html.first_tag(row, ROOM_LINK), "data-room-id")
    ),
    "room_type": TextField(ROOM_NAME),
    "price_text": TextField(PRICE),
    "persons_text": TextField(GUESTS),
    "price": TextField(PRICE, all_digits),
    "exact_price": TextField(PRICE, decimal_price),
    "max_people": TextField(GUESTS, max_persons),
    "available": rooms_on_offer,
}


def rooms(
    table: Column, fields: dict[str, TextField | FieldExtractor], headers_only: bool
) -> Column:
    """Parse the room table into an array of structs of `row_idx` and `fields`, one per row or per header row."""

    def parse_row(row: Column, row_idx: Column) -> Column:
        room = extract_fields(row, {"row_idx": lambda _: row_idx} | fields)
        return when(is_header(row), room) if headers_only else room

    return F.filter(
        transform(body_rows(table), parse_row), lambda room: room.isNotNull()
    )


def notice(page: Column, table: Column) -> Column:
    """Classify why a complete page lists no rooms, returning a struct of `state` and `min_nights`."""

    def classify_notice(texts: Column) -> Column:
        alert = texts["alert"]
        alert_nights = whole_number(second_last_word(alert), "int")
        nights = when(alert.contains(MINIMUM_STAY_PHRASE), alert_nights).otherwise(
            texts["nights_priced"]
        )
        return (
            when(nights.between(1, MAX_MINIMUM_STAY), page_state("min_stay", nights))
            .when(alert.isNotNull(), page_state("other_alert"))
            .otherwise(page_state("empty"))
        )

    fields = {
        "alert": TextField(ALERT),
        "nights_priced": TextField(lambda _: _price_heading(table), first_number),
    }
    bookable_state = let(extract_fields(page, fields), classify_notice)
    return when(page.rlike(CLOSED_NOTICE), page_state("not_bookable")).otherwise(
        bookable_state
    )


def page_state(name: str, min_nights: Column | None = None) -> Column:
    return struct(
        lit(name).alias("state"), lit(min_nights).cast("int").alias("min_nights")
    )


def large_photos(page: Column) -> Column:
    return html.attributes(all_matches(page, LARGE_PHOTO), "data-thumb-url")


def gallery(page: Column) -> Column:
    """Return the large photo URLs followed by the thumbnail URLs, normalized to the stored size."""
    return resize_image_urls(
        concat(
            large_photos(page), _extract_image_urls(_links(page, SMALL_PHOTO), "</a>")
        ),
        "max300",
    )


def hotel_photos(page: Column) -> Column:
    """Return the URLs of photos hosted by the site, which excludes ads, normalized to the stored size."""
    urls = _extract_image_urls(html.elements(page, "picture"), "</picture>")
    return resize_image_urls(
        F.filter(urls, lambda url: url.contains(PHOTO_HOST)), "max300", "max1024x768"
    )


def review_line(page: Column) -> Column:
    return html.last_element(html.trim_to_element(html.element(page, SCORECARD)), "div")


HOTEL_FIELDS = {
    "title": TextField(TITLE),
    "description": TextField(DESCRIPTION),
    "address": TextField(ADDRESS),
    "score": TextField(SCORE),
    "breadcrumb": TextField(lambda page: get(_links(page, BREADCRUMB), 2)),
    "star": lambda page: size(html.child_tags(html.element(page, STARS), "span")),
    "coordinates": lambda page: html.attribute(
        html.first_tag(page, MAP_LINK), "data-atlas-latlng"
    ),
    "images": hotel_photos,
    "review_count": TextField(review_line, review_count),
}


def _price_heading(table: Column) -> Column:
    """Return the third header cell, which reads like "Price for 3 nights" when a minimum stay applies."""
    thead = html.substring_before(
        html.substring_before(html.element(table, start_tag("thead")), "</thead>"),
        "<tbody",
    )
    return get(html.elements(replace_each(thead, {"<td": "<th"}), "th"), 2)


def _links(page: Column, tag_pattern: str) -> Column:
    return F.filter(
        html.elements(page, "a"), lambda link: link.rlike(rf"\A{tag_pattern}")
    )


def _extract_image_urls(parents: Column, end_tag: str) -> Column:
    tags = flatten(
        transform(
            parents,
            lambda parent: html.child_tags(
                html.substring_before(parent, end_tag), "img"
            ),
        )
    )
    return html.attributes(tags, "src")
