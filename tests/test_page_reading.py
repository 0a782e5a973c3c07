"""Test that parsing pages with built-in Spark expressions exactly matches a reference HTML parser."""

import html
import random
import time
from html.entities import html5

import pytest
from pyspark.sql.functions import col, lit

from roomtide.functions import layout
from roomtide.functions.entities import decode_entities
from roomtide.operators import pages
from roomtide.schemas import HOTEL_PAGES
from tests import plain_reader
from tests.odd_pages import FuzzPageGenerator
from tests.support import page, read_rows, room_row, room_table, rooms_page

ROW_FIELDS = (
    "is_header",
    "rowspan",
    "room_id",
    "room_type",
    "price_text",
    "persons_text",
    "available",
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def texts(request, sample_data) -> list[str]:
    if request.param == "odd":
        return [str(FuzzPageGenerator(seed)) for seed in range(1500)]
    return [
        row["html"]
        for row in read_rows(sample_data / "sf0.01", HOTEL_PAGES)
        if "</html>" in (row["html"] or "")
    ]


def create_pages_df(spark, texts):
    rows = [(page_id, "ok", text) for page_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id int, status string, html string")


def assert_pages_match_reference(parsed_df, texts, get_actual, get_expected):
    rows = parsed_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert get_actual(row) == get_expected(
            plain_reader.parse(texts[row.page_id])
        ), texts[row.page_id]


def test_room_rows_match_reference(spark, texts):
    parsed_df = pages.with_rooms(
        create_pages_df(spark, texts), *ROW_FIELDS, headers_only=False
    )
    assert_pages_match_reference(
        parsed_df,
        texts,
        lambda row: [room.asDict() for room in row.rooms],
        plain_reader.room_rows,
    )


def test_page_states_match_reference(spark, texts):
    parsed_df = pages.with_state(create_pages_df(spark, texts))
    assert_pages_match_reference(
        parsed_df, texts, lambda row: (row.state, row.min_nights), plain_reader.state
    )
    assert parsed_df.select("state").distinct().count() == 5


def test_hotel_fields_match_reference(spark, texts):
    parsed_df = pages.parse_hotel_fields(create_pages_df(spark, texts))
    assert_pages_match_reference(
        parsed_df,
        texts,
        lambda row: {name: row[name] for name in layout.HOTEL_FIELDS},
        plain_reader.hotel_fields,
    )


def test_galleries_match_reference(spark, texts):
    parsed_df = pages.extract(create_pages_df(spark, texts), photos=layout.gallery)
    assert_pages_match_reference(
        parsed_df, texts, lambda row: row.photos, plain_reader.gallery
    )


def test_decode_entities_matches_html_unescape(spark):
    numeric_entities = [
        "&#39;",
        "&#x27",
        "&#X1f600;",
        "&#150;",
        "&#129;",
        "&#0;",
        "&#xD800;",
        "&#1114112;",
        "&#99999999999;",
        "&#xFEFF;",
    ]
    texts = (
        [f"a&{name} b" for name in html5]
        + numeric_entities
        + ["&amp;amp;", "&", "&;", "&#;", "&unknown;", "a & b", ""]
    )
    decoded_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", decode_entities(col("text")))
    assert dict(decoded_df.collect()) == {text: html.unescape(text) for text in texts}


def test_query_params_in_attributes_are_not_decoded_as_entities(spark):
    decoded = decode_entities(lit("?a=1&copy=2&region=3&amp;b=4"), in_attribute=True)
    assert spark.range(1).select(decoded).first()[0] == "?a=1&copy=2&region=3&b=4"


def test_parses_rows_and_cells_without_end_tags(spark):
    text = (
        rooms_page(room_row(1, "A", 2), room_row(2, "B", 3))
        .replace("</td>", "")
        .replace("</tr>", "")
    )
    rooms = (
        pages.with_rooms(
            create_pages_df(spark, [text.replace("</tbody>", "")]),
            "room_id",
            "available",
        )
        .first()
        .rooms
    )
    assert [tuple(room) for room in rooms] == [(0, 1, 2), (1, 2, 3)]


def test_detects_rooms_after_self_closing_svg_title(spark):
    text = page("<svg><title/></svg>", room_table(room_row(1, "A", 2)))
    assert pages.with_state(create_pages_df(spark, [text])).first().state == "rooms"


def test_unmatched_end_tags_do_not_close_an_element(spark):
    title = '<h2 class="pp-header__title"><b>x</b></i>Inn</h2>'
    scorecard = '<div id="js--hp-gallery-scorecard"><p>Good<div>8.1</div></p><div>1,204 reviews</div></div>'
    hotel = pages.parse_hotel_fields(
        create_pages_df(spark, [page(title, scorecard)]), "title", "review_count"
    ).first()
    assert (hotel.title, hotel.review_count) == ("Inn", 1204)


def test_parse_time_scales_linearly_with_child_count(spark):
    def measure_parse_seconds(child_count: int) -> float:
        children = '<span class="one of many"></span>' * child_count
        text = page(
            f'<h2 class="pp-header__title">{children}Inn</h2><span data-testid="rating-stars">{children}</span>'
        )
        parsed_df = pages.parse_hotel_fields(
            create_pages_df(spark, [text]), "title", "star"
        )
        start_time = time.monotonic()
        assert [(hotel.title, hotel.star) for hotel in parsed_df.collect()] == [
            ("Inn", child_count)
        ]
        return time.monotonic() - start_time

    assert measure_parse_seconds(10_000) * 16 > measure_parse_seconds(80_000)


def test_large_pages_are_parsed_completely(spark):
    nested_tables = (
        "<table><tbody><tr><td rowspan=1>" * 200 + "</td></tr></tbody></table>" * 200
    )
    padding = [
        f"<script>{'if (a<b) c--;' * 50_000}</script>",
        f"<!--{'-> - ' * 50_000}-->",
        "<div><b>x</b></div>" * 50_000,
        "<div " + "a='b' " * 20_000 + ">",
    ]
    rows = [room_row(room_id, f"Room {room_id}", 3) for room_id in range(3000)]
    text = page(*padding, room_table(f"<tr><td>{nested_tables}</td></tr>", *rows))
    rooms = (
        pages.with_rooms(
            create_pages_df(spark, [text]), "room_id", "room_type", "available"
        )
        .first()
        .rooms
    )
    assert [tuple(room) for room in rooms] == [
        (room_id + 1, room_id, f"Room {room_id}", 3) for room_id in range(3000)
    ]


def test_malformed_html_does_not_crash_or_hang_the_parser(spark):
    # Deliberately corrupt input: valid pages with random bytes overwritten, and pages that repeat one fragment.
    rng, corrupt_pages = random.Random(0), []
    for seed in range(500):
        content = bytearray(str(FuzzPageGenerator(seed)).encode())
        for offset in rng.choices(range(len(content)), k=rng.choice([3, 100])):
            content[offset] = rng.choice(b"<>\"'&#/=! \xff\xe2\0")
        corrupt_pages.append(bytes(content))
    prefix = '<table id="hprt-table"><tbody><tr><td rowspan=1><span class="hprt-roomtype-icon-link pp-header__title">'
    fragments = (
        "<a ",
        "<",
        "&x;",
        " ",
        "<div>",
        "<b></b>",
        "<table>",
        '<a class="',
        "<!--",
        "<picture>",
        "<p>",
        "9",
    )
    corrupt_pages += [(prefix + fragment * 20_000).encode() for fragment in fragments]
    df = spark.createDataFrame(
        [("ok", content + b"</html>") for content in corrupt_pages],
        "status string, html binary",
    )
    df = df.withColumn("html", col("html").cast("string"))

    start_time = time.monotonic()
    for parsed_df in (
        pages.with_state(df, *layout.ROW_FIELDS),
        pages.parse_hotel_fields(df),
    ):
        parsed_df.write.format("noop").mode("append").save()
    assert time.monotonic() - start_time < 180
