"""Test that values salvaged from a truncated page match the complete page, at every truncation offset."""

from roomtide.reports.crawls import salvage_broken_pages
from roomtide.schemas import HOTEL_PAGES
from tests import plain_reader
from tests.support import page, room_row, room_table

COMPLETE_PAGE = page(
    '<h2 class="pp-header__title">Sea &amp; Sand Villas</h2><!-- <div class="a53cbfa6de f17adf7576">old</div> -->',
    '<span data-testid="rating-stars"><span>*</span><span>*</span><span>*</span></span>',
    '<div class="a53cbfa6de f17adf7576">1 Quay, Kelmar, Ostrelle</div><a data-atlas-latlng="1.25,2.75">map</a>',
    '<div id="js--hp-gallery-scorecard"><div>Top 5 pick</div><div>1,234 reviews</div></div>',
    '<picture><img src="https://img.stays.example/photos/max300/1.jpg"></picture>',
    room_table(
        room_row(11, "Twin", 12, "US$237", rowspan=2),
        room_row(price="US$9", rowspan=None),
        room_row(12, "Suite"),
    ),
)
ROOMS = {0: (11, "Twin", 237, 12), 2: (12, "Suite", None, 0)}


def test_salvaged_values_match_complete_page_at_every_truncation_offset(collector):
    # Deliberately truncated input: page_id is the length of the truncated HTML.
    truncated_pages = [
        {"page_id": length, "html": COMPLETE_PAGE[:length]}
        for length in range(len(COMPLETE_PAGE) + 1)
    ]
    collector.add(
        HOTEL_PAGES,
        *truncated_pages,
        *truncated_pages,
        {"page_id": -1},
        {"page_id": -2, "status": "http_503", "html": page()}
    )
    salvaged = collector.run(salvage_broken_pages).collect()
    expected_hotel = plain_reader.hotel_fields(plain_reader.parse(COMPLETE_PAGE))

    def get_room_fields(row) -> tuple:
        return row.room_id, row.room_type, row.price, row.available

    for row in salvaged:
        assert all(
            row[name] in (None, [], value) for name, value in expected_hotel.items()
        )
        assert row.row_idx is None or all(
            actual in (None, expected)
            for actual, expected in zip(get_room_fields(row), ROOMS[row.row_idx])
        )
        assert row.all_rooms_read == ("</tbody>" in COMPLETE_PAGE[: row.page_id])

    assert len({(row.page_id, row.row_idx) for row in salvaged}) == len(salvaged)
    assert {row.page_id for row in salvaged} == set(
        range(COMPLETE_PAGE.index("</h2>") + 3, len(COMPLETE_PAGE))
    )
    least_truncated_rows = [
        row for row in salvaged if row.page_id == len(COMPLETE_PAGE) - 1
    ]
    assert {row.row_idx: get_room_fields(row) for row in least_truncated_rows} == ROOMS
    assert {
        name: least_truncated_rows[0][name] for name in expected_hotel
    } == expected_hotel
