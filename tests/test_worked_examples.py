"""Check job output against hand-computed results for inputs covering ties, boundary values and nulls."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest

from roomtide.cli import find_jobs
from roomtide.schemas import (
    DAILY_SNAPSHOTS,
    FACILITIES,
    HOTEL_FACILITIES,
    HOTEL_LINKS,
    HOTEL_PAGES,
    HOTELS,
    MONTH_SNAPSHOTS,
    ROOM_MASTER,
)
from tests.support import (
    CLOSED_PAGE,
    Collector,
    assert_same_rows,
    at,
    day,
    in_order,
    min_stay_page,
    page,
    room_row,
    rooms_page,
    collect_sorted_rows,
)

JOBS = find_jobs()
EXAMPLES: dict[str, Callable[[Collector], list[tuple]]] = {}


def example(deliver: Callable[[Collector], list[tuple]]):
    """Register a test case: a function, named after its job, that adds input rows and returns the expected output."""
    return EXAMPLES.setdefault(deliver.__name__, deliver)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(job_name: str) -> tuple[list[tuple], list[tuple]]:
        tables = Collector(spark, base_dir / job_name)
        expected = EXAMPLES[job_name](tables)
        return collect_sorted_rows(tables.run(JOBS[job_name])), in_order(expected)

    return side_by_side(test_worked_example, run_example)


def read(
    night: int | date, available: int | None, room_id: int | None = 11, **overrides
) -> dict:
    checkin = night if isinstance(night, date) else day(night)
    return {
        "checkin": checkin,
        "available_rooms": available,
        "room_id": room_id,
    } | overrides


def room(capacity: int | None, room_id: int = 11, **overrides) -> dict:
    return {
        "room_id": room_id,
        "max_available": capacity,
        "room_type": "Twin",
        "active": True,
    } | overrides


def count(
    run: int, night: int, available: int | None, name: str = "Twin", **extra
) -> dict:
    return dict(
        created_at=at(run * 86_400),
        checkin=day(night),
        max_available_rooms=available,
        room_type=name,
        **extra,
    )


def url(checkin: int, checkout: int) -> str:
    dates = f"checkin={day(checkin)}&checkout={day(checkout)}"
    return f"https://stays.example/a.html?group_adults=1&no_rooms=1&group_children=0&{dates}&selected_currency=USD"


def october_date(day_of_month: int) -> date:
    return date(2024, 10, day_of_month)


@example
def room_stats(tables):
    tables.add(ROOM_MASTER, room(None, active=False), room(1, 0))
    included = (
        read(date(2024, 9, 28), -1),
        read(october_date(27), 4),
        read(october_date(27), 3),
        read(october_date(5), None),
    )
    excluded = (
        read(date(2024, 9, 27), 9),
        read(october_date(28), 9),
        read(october_date(5), 9, 0),
        read(october_date(5), 9, 12),
    )
    tables.add(DAILY_SNAPSHOTS, *included, *excluded)
    return [(1, 11, "Twin", 3, 2.0, 2.5, None, None)]


@example
def room_occupancy_cache(tables):
    tables.add(
        ROOM_MASTER,
        room(4),
        room(2, 12, active=False),
        room(9, 13),
        room(0, 14),
        room(5, 15, room_type=None),
    )
    duplicates = (
        read(0, 0, id=1),
        read(0, 1, id=2),
        read(0, -1, id=3),
        read(0, 4, id=4, created_at=at(-1)),
    )
    tables.add(
        DAILY_SNAPSHOTS,
        *duplicates,
        read(1, 6),
        read(0, 0, 12),
        read(0, 0, 14),
        read(0, 0, 15),
    )
    return [(1, "Twin", 6, 3, 0.5)]


@example
def recoverable_room_keys(tables):
    tables.add(
        ROOM_MASTER,
        room(1),
        room(1, 12),
        room(1, 13, room_type="Loft"),
        room(1, 14, room_type=None),
    )
    twin_rows = [
        read(october_date(10), 1, None),
        read(0, 1, None),
        read(0, 1, 0),
        read(0, 1, 11),
        read(0, 1, 12),
    ]
    loft_rows = [
        read(night, 1, None, room_type="Loft")
        for night in (date(2024, 7, 31), october_date(11))
    ]
    unmatched_rows = read(october_date(1), 1, None, room_type="twin"), read(
        october_date(1), 1, None
    )
    tables.add(
        DAILY_SNAPSHOTS,
        *(row | {"room_type": "Twin"} for row in twin_rows),
        *loft_rows,
        *unmatched_rows,
    )
    return [(1, "Twin", 12, 2, 2, 2)]


@example
def follow_retry_chains(tables):
    chain = [
        (1, 1, min_stay_page(2)),
        (2, 2, page()),
        (3, 2, min_stay_page(4)),
        (4, 3, page()),
        (5, 4, None),
    ]
    tables.add(
        HOTEL_PAGES,
        *({"page_id": n, "nights": nights, "html": html} for n, nights, html in chain),
    )
    stalled = [(6, 1, min_stay_page(3)), (7, 3, min_stay_page(2)), (8, 2, page())]
    tables.add(
        HOTEL_PAGES,
        *(
            {"page_id": n, "hotel_id": 2, "nights": stay, "html": html}
            for n, stay, html in stalled
        ),
    )
    tables.add(
        HOTEL_PAGES, {"hotel_id": 3, "nights": 2}, {"hotel_id": 4, "crawl": "month"}
    )
    return [
        (1, "daily", day(0), day(0), 2, 5, 4, "broken"),
        (2, "daily", day(0), day(0), 1, 7, 3, "min_stay"),
    ]


@example
def missing_probes(tables):
    failures = [(1, "timeout"), (2, "http_429"), (2, "http_429")]
    fetches = [
        {"page_id": page_id, "checkin": day(14), "status": status}
        for page_id, status in failures
    ]
    fetches += [
        {"checkin": day(7), "nights": 3, "html": page()},
        {"checkin": day(8), "status": "timeout"},
    ]
    fetches += [{"checkin": day(21), "html": "<html>"}] * 3
    tables.add(HOTEL_PAGES, *(fetch | {"crawl": "weekly"} for fetch in fetches))
    expected = [(14, 2, "http_429"), (21, 3, "ok"), (28, 0, None)]
    return [
        (1, "weekly", day(0), day(night), attempts, status)
        for night, attempts, status in expected
    ]


@example
def plan_refetches(tables):
    missing_probes(tables)
    tables.add(HOTELS, {"hotel_id": 1}, {"hotel_id": 2, "link": None})
    tables.add(
        HOTEL_PAGES, {"hotel_id": 2, "crawl": "far"}, {"hotel_id": 3, "crawl": "far"}
    )
    return [
        (1, "weekly", day(0), day(n), day(n + 1), attempts, url(n, n + 1))
        for n, attempts in [(14, 2), (28, 0)]
    ]


@example
def plan_min_stay_retries(tables):
    pending = {"page_id": 2, "html": min_stay_page(3)}, {
        "page_id": 1,
        "fetched_at": at(9),
        "html": min_stay_page(3),
    }
    retried = (
        {"html": min_stay_page(2)},
        {"nights": 2, "status": "timeout"},
        {"nights": 3, "run_date": day(1)},
    )
    tables.add(
        HOTEL_PAGES, *pending, *retried, {"crawl": "month", "html": min_stay_page(5)}
    )
    return [(1, "daily", day(0), day(0), day(3), 1, url(0, 3))]


@example
def approx_frequent_room_types(tables):
    room_types = (
        ["Twin"] * 395
        + ["Sea  View", " sea\xa0view", "SEA VIEW", "sea view", "Loft"]
        + [None, " "] * 50
    )
    tables.add(DAILY_SNAPSHOTS, *({"room_type": room_type} for room_type in room_types))
    return [("twin", 395, 400), ("sea view", 4, 400)]


@example
def crawl_health(tables):
    rows = (
        room_row(11, "Twin", 1, "US$5"),
        room_row("n/a", "Loft"),
        room_row(12, " "),
        room_row(rowspan=None),
    )
    ok_fetch = {"page_id": 1, "html": rooms_page(*rows)}
    others = (
        {"status": "http_403", "html": ok_fetch["html"]},
        {"html": None},
        {"hotel_id": 2, "html": min_stay_page(2)},
    )
    tables.add(
        HOTEL_PAGES, ok_fetch, ok_fetch, *others, {"crawl": "far", "html": page()}
    )
    return [
        (day(0), "daily", 5, 4, 2, 1, 1, 1, 1, 3, 1, 1, 2),
        (day(0), "far", 1, 1, 1, *[0] * 8),
    ]


@example
def forward_vs_actual(tables):
    tables.add(
        DAILY_SNAPSHOTS, read(0, 4), read(0, 3, 12), read(0, 9, None), read(1, 2)
    )
    week_before = (
        count(-7, 0, 1),
        count(-7, 0, 2),
        count(-7, 0, None),
        count(-7, 0, 3, "Loft"),
    )
    tables.add(
        MONTH_SNAPSHOTS,
        *week_before,
        count(-8, 0, 9),
        count(-6, 0, 9),
        count(-5, 1, 9),
        count(-7, 2, 9),
    )
    return [(1, day(0), 7, day(-7), 5, -2), (1, day(1), 2, None, None, None)]


@example
def multi_night_availability(tables):
    twin_rows = (
        count(0, night, available)
        for night, available in enumerate([5, 4, 6, 6, 6, 2, 7, 0, 3, 3])
    )
    loft_rows = (count(0, night, 1, "Loft") for night in (0, 1, 3))
    tables.add(
        MONTH_SNAPSHOTS,
        *twin_rows,
        *loft_rows,
        count(-1, 2, 1, "Loft"),
        count(1, 1, None),
    )
    expected = [(0, 3, 4), (1, 3, 4), (2, 3, 6), (3, 3, 2), (4, 3, 2), (0, 7, 2)]
    return [
        (1, "Twin", day(night), nights, day(0), available)
        for night, nights, available in expected
    ]


@example
def pickup_between_runs(tables):
    snapshots = (
        count(0, 9, 5),
        count(0, 9, 2, "Loft"),
        count(2, 9, None),
        count(4, 9, 1),
        count(5, 9, 3),
    )
    tables.add(MONTH_SNAPSHOTS, *snapshots, count(5, 10, 1))
    return [
        (1, day(9), day(4), 1, day(0), 7, 6, 1.5),
        (1, day(9), day(5), 3, day(4), 1, -2, -2.0),
    ]


@example
def forward_occupancy(tables):
    other_rooms = (
        room(5, 13, room_type="Loft"),
        room(9, 14, active=None),
        room(9, 15, room_type=None),
        room(-1, 16),
    )
    tables.add(ROOM_MASTER, room(2), room(1, 12), *other_rooms)
    snapshots = (
        count(0, 0, 9),
        count(0, 0, 4, "twin"),
        count(0, 1, 1),
        count(0, 1, 1, "Loft"),
        count(0, 2, None),
    )
    tables.add(MONTH_SNAPSHOTS, *snapshots, count(0, 0, 2, hotel_id=2))
    expected = [(1, 0, 8, 5, 4, 0.625), (1, 1, 8, 6, 0, 0.75), (2, 0, 0, 0, 2, None)]
    return [
        (hotel, day(0), day(night), *metrics) for hotel, night, *metrics in expected
    ]


@example
def hotel_facility_lists(tables):
    titles = ["pool", "Pool\xa0", " Pool", "Éclair", " ", None]
    tables.add(
        FACILITIES,
        *({"facility_id": index, "title": title} for index, title in enumerate(titles)),
    )
    tables.add(HOTELS, {"hotel_id": 1}, {"hotel_id": 2})
    id_pairs = [(1, facility) for facility in (*range(7), 0, None)] + [
        (2, 4),
        (3, 0),
        (None, 0),
    ]
    tables.add(
        HOTEL_FACILITIES,
        *({"hotel_id": hotel, "facility_id": facility} for hotel, facility in id_pairs),
    )
    return [(1, ["Pool", "pool", "Éclair"], 3), (2, [], 0)]


@example
def uncatalogued_links(tables):
    links = [
        "a.html?x",
        "b.en-gb.html#top",
        "b.html?y=.en-gb.html",
        "A.html",
        "a.en-gb.html/more",
    ]
    tables.add(
        HOTEL_LINKS,
        *({"id": link_id, "link": link} for link_id, link in enumerate(links)),
    )
    tables.add(HOTELS, {"link": "a.en-gb.html#z"}, {"hotel_id": 2, "link": None})
    return [
        ("b.html", 1, links[1], 2),
        ("A.html", 3, "A.html", 1),
        (links[4], 4, links[4], 1),
    ]


@example
def facility_occupancy(tables):
    hotel_facility_lists(tables)
    tables.add(ROOM_MASTER, room(4), room(6, hotel_id=3), room(None, hotel_id=2))
    tables.add(
        DAILY_SNAPSHOTS, read(0, 1), read(0, 3, hotel_id=3), read(0, 0, hotel_id=2)
    )
    return [("pool", 2, 0, 0.6, None), ("éclair", 1, 1, 0.75, 0.5)]


@example
def hotel_daily_occupancy(tables):
    tables.add(ROOM_MASTER, room(4), room(2, 12), room(None, 13))
    first_night = read(0, 3), read(0, 0), read(0, 5, 12), read(0, 0, 13)
    tables.add(
        DAILY_SNAPSHOTS, *first_night, read(6, 3), read(7, 2), read(27, 4), read(28, 0)
    )
    return [
        (1, day(0), 2, 6, 4, 4 / 6, 4 / 6, 4 / 6),
        (1, day(6), 1, 4, 1, 0.25, 5 / 10, 5 / 10),
        (1, day(7), 1, 4, 2, 0.5, 3 / 8, 7 / 14),
        (1, day(27), 1, 4, 0, 0.0, 0.0, 7 / 18),
        (1, day(28), 1, 4, 4, 1.0, 4 / 8, 7 / 16),
    ]


@example
def hotel_monthly_revenue(tables):
    tables.add(ROOM_MASTER, room(2, price=50), room(3, hotel_id=2, price=0))
    october_rows = read(october_date(30), 1, price=999, nights=0), read(
        october_date(31), 1, price=90, nights=3
    )
    tables.add(
        DAILY_SNAPSHOTS,
        *october_rows,
        read(date(2024, 11, 1), 0),
        read(0, 1, hotel_id=2, price=0),
    )
    return [
        (1, october_date(1), 4, 2, 2, 80.0, 40.0, 20.0),
        (1, date(2024, 11, 1), 2, 2, 2, 60.0, 30.0, 30.0),
        (2, date(2024, 11, 1), 3, 2, 0, 0.0, None, 0.0),
    ]


@example
def market_occupancy_rollup(tables):
    locations = [(1, "Ost", " Kel"), (2, "ost ", "KEL"), (3, "Ost", " ")]
    tables.add(
        HOTELS,
        *(
            {"hotel_id": hotel, "country": country, "city": city}
            for hotel, country, city in locations
        ),
    )
    tables.add(ROOM_MASTER, *(room(4, hotel_id=hotel) for hotel in range(1, 5)))
    tables.add(
        DAILY_SNAPSHOTS,
        read(1, 0),
        *(read(0, hotel, hotel_id=hotel) for hotel in range(1, 5)),
    )
    expected = [
        ("city", "ost", "kel", 2, 12, 9, 0.75),
        ("city", "ost", "unknown", 1, 4, 1, 0.25),
        ("city", "unknown", "unknown", 1, 4, 0, 0.0),
        ("country", "ost", "all", 3, 16, 10, 0.625),
        ("country", "unknown", "all", 1, 4, 0, 0.0),
        ("total", "all", "all", 4, 20, 10, 0.5),
    ]
    return [(date(2024, 11, 1), *row) for row in expected]


@example
def top_hotels_by_city(tables):
    # (hotel ID, capacity, available rooms, nights observed). Hotel 7 is one night below the minimum; 8 has no city.
    hotels = [
        (1, 2, 1, 14),
        (2, 2, 1, 14),
        (3, 4, 2, 14),
        (4, 1, 0, 14),
        (5, 2, 1, 14),
        (6, 2, 1, 14),
        (7, 9, 0, 13),
    ]
    for hotel, capacity, available, nights in [*hotels, (8, 9, 0, 14)]:
        tables.add(
            HOTELS,
            {
                "hotel_id": hotel,
                "country": "Ost",
                "city": " " if hotel == 8 else "Kel ",
            },
        )
        tables.add(ROOM_MASTER, room(capacity, hotel_id=hotel))
        tables.add(
            DAILY_SNAPSHOTS,
            *(read(night, available, hotel_id=hotel) for night in [*range(nights), 0]),
        )
    expected = [
        (4, 14, 14, 1.0),
        (3, 56, 28, 0.5),
        (1, 28, 14, 0.5),
        (2, 28, 14, 0.5),
        (5, 28, 14, 0.5),
    ]
    return [("ost", "kel", rank, *row) for rank, row in enumerate(expected, start=1)]


@example
def price_history(tables):
    snapshots = (
        read(night, 1, price=price)
        for night, price in enumerate([80, None, 0, 80, 95, 80])
    )
    tables.add(
        DAILY_SNAPSHOTS,
        *snapshots,
        read(6, 1, price=70),
        read(6, 1, price=160, nights=2),
        read(9, 1, price=80),
    )
    expected = [
        (day(0), day(4), 80, 2, None),
        (day(4), day(5), 95, 1, 15),
        (day(5), None, 80, 2, -15),
    ]
    return [(1, 11, *period) for period in expected]


@example
def misread_prices(tables):
    # In hotel 1, half of room 11's prices are misparsed, as are all snapshot prices for rooms 12 and 13 and
    # room 13's master price. Hotel 3 has only misparsed prices.
    prices = {
        (1, 11): [120, 12050, 121, 12150],
        (1, 12): [9950],
        (1, 13): [20025],
        (2, 11): [100, 2999, 3000],
    }
    for (hotel, room_id), nightly_prices in (prices | {(3, 11): [8075]}).items():
        rows = (
            read(night, 1, room_id, hotel_id=hotel, price=price)
            for night, price in enumerate(nightly_prices)
        )
        tables.add(DAILY_SNAPSHOTS, *rows)
    tables.add(ROOM_MASTER, room(1, 12, price=95), room(1, 13, price=20025))
    return [
        (1, 11, day(1), 12050, 120.0, Decimal("120.50")),
        (1, 11, day(3), 12150, 120.0, Decimal("121.50")),
        (1, 12, day(0), 9950, 95.0, Decimal("99.50")),
        (1, 13, day(0), 20025, 120.0, Decimal("200.25")),
        (2, 11, day(2), 3000, 100.0, Decimal("30.00")),
        (3, 11, day(0), 8075, 120.0, Decimal("80.75")),
    ]


@example
def backfill_backtest(tables):
    tables.add(ROOM_MASTER, room(9), room(None, 12), room(9, 13))
    history = (
        read(date(2024, 9, 14), 9),
        read(date(2024, 9, 15), 1),
        read(october_date(14), 4),
        read(october_date(1), 5, 12),
    )
    holdout = (
        read(october_date(15), 2),
        read(october_date(26), 0),
        read(october_date(27), 9),
        read(october_date(20), 5, 12),
    )
    tables.add(DAILY_SNAPSHOTS, *history, *holdout, read(october_date(20), 1, 13))
    return [(1, 3, 1, -1.0, 7 / 3)]


@example
def capacity_drift(tables):
    tables.add(ROOM_MASTER, room(3, active=False), room(None, 12), room(2, 13))
    drift_rows = (
        read(0, 5),
        read(1, 4),
        read(2, 9),
        read(2, 3),
        read(0, 1, 12),
        read(1, 0, 12),
    )
    tables.add(DAILY_SNAPSHOTS, *drift_rows, read(0, 2, 13), read(0, 9, 14))
    return [(1, 11, 3, 5, 3, 2, day(1)), (1, 12, None, 1, 2, 1, day(0))]


@example
def snapshot_gaps(tables):
    tables.add(ROOM_MASTER, room(1), room(1, 12, active=False), room(1, 13))
    tables.add(
        DAILY_SNAPSHOTS,
        read(1, 1),
        read(2, -1),
        read(4, 0),
        read(5, 1),
        read(0, 1, 12),
        read(6, None, None),
    )
    return [(1, 11, day(2), day(3), 2, False), (1, 11, day(6), day(6), 1, True)]


@example
def sold_out_streaks(tables):
    tables.add(
        DAILY_SNAPSHOTS,
        *(
            read(night, available)
            for night, available in enumerate([0, 0, 2, 0, None, 0])
        ),
        read(0, 0, 0),
    )
    return [
        (1, 11, day(0), day(1), 2, True),
        (1, 11, day(3), day(3), 1, False),
        (1, 11, day(5), day(5), 1, False),
    ]


@example
def extract_offers(tables):
    rows = [
        room_row(price="US$1", rowspan=None),
        room_row(11, "Twin", 2, "US$1,234.505", rowspan=2, guests="Rate 7: 2 or 3"),
        room_row(available=1, price="approx. US$9.5", rowspan=None, guests="4 guests"),
        room_row(price="US$2", rowspan=None),
        room_row("n/a", None, None, "Ask"),
        room_row(12, "Loft", 1, "US$3", rowspan="x"),
    ]
    tables.add(HOTEL_PAGES, *[{"page_id": 1, "html": rooms_page(*rows)}] * 2)
    twin_offers = [
        (1, 1, 1, 11, "Twin", 3, Decimal("1234.51"), 2),
        (1, 2, 1, 11, "Twin", 4, None, 1),
    ]
    return [*twin_offers, (1, 4, 1, None, None, None, None, 0)]


@example
def room_type_peaks(tables):
    first = {
        "page_id": 1,
        "html": rooms_page(
            room_row(11, "Twin", 2), room_row(12, "Twin", 2), room_row(13, None, 9)
        ),
    }
    second = {
        "page_id": 2,
        "html": rooms_page(room_row(11, "Twin", 3), room_row(14, "twin")),
    }
    tables.add(
        HOTEL_PAGES,
        *(fetch | {"crawl": "weekly"} for fetch in (first, first, second)),
        second | {"page_id": 3},
    )
    return [(1, "Twin", 4, 2), (1, "twin", 0, 1)]


@example
def running_type_counts(tables):
    rows = (
        room_row(11, "Twin", 2),
        room_row(12, None, 9),
        room_row(13, "twin", 1),
        room_row(14, "Twin", 3),
    )
    tables.add(
        HOTEL_PAGES, *[{"page_id": 1, "crawl": "month", "html": rooms_page(*rows)}] * 2
    )
    return [(1, 0, "Twin", 2, 2, 1), (1, 2, "twin", 1, 1, 2), (1, 3, "Twin", 3, 5, 2)]


@example
def stream_fetch_windows(tables):
    throttled = {"page_id": 1, "fetched_at": at(0), "status": "http_403"}
    boundary_fetches = {"fetched_at": at(899.5), "status": "timeout"}, {
        "fetched_at": at(900)
    }
    tables.add(HOTEL_PAGES, throttled, throttled, *boundary_fetches)
    windows = [
        (11, 15, 2, 2, 1, 1.0),
        (11, 30, 3, 2, 1, 2 / 3),
        (11, 45, 3, 2, 1, 2 / 3),
        (12, 0, 3, 2, 1, 2 / 3),
    ]
    windows.append((12, 15, 1, 0, 0, 0.0))
    return [
        (datetime(2024, 11, 11, hour, minute), "daily", *metrics)
        for hour, minute, *metrics in windows
    ]


@example
def audit_sellouts(tables):
    def make_fetch(hotel: int, page_id: int, seconds: float, *room_counts: int) -> dict:
        html = rooms_page(
            *(room_row(11, "Twin", available) for available in room_counts)
        )
        return {
            "hotel_id": hotel,
            "page_id": page_id,
            "crawl": "month",
            "fetched_at": at(seconds),
            "html": html,
        }

    titled_page = page('<h2 class="pp-header__title">Inn</h2>')
    audited_pages = enumerate([titled_page, titled_page, page(), CLOSED_PAGE], start=1)
    tables.add(
        HOTEL_PAGES,
        *(
            {"hotel_id": hotel, "page_id": hotel, "html": html}
            for hotel, html in audited_pages
        ),
    )
    tables.add(
        HOTEL_PAGES,
        make_fetch(1, 11, 60, 1),
        make_fetch(1, 12, -60, 2, 3),
        make_fetch(1, 13, 61, 1),
        make_fetch(1, 14, 0, 0),
    )
    tables.add(
        HOTEL_PAGES,
        make_fetch(2, 21, 86_400.5, 1),
        make_fetch(3, 31, -86_400, 1) | {"nights": 2},
    )
    expected = [
        ("disputed", 12, 5),
        ("plausible", None, None),
        ("blank", 31, 1),
        ("closed", None, None),
    ]
    return [(hotel, hotel, day(0), *row) for hotel, row in enumerate(expected, start=1)]


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(*results[name].result())


@example
def lead_time_curve(collector):
    collector.add(HOTELS, *({"hotel_id": hotel, "star": 3} for hotel in (1, 2, 3, 4)))
    snapshots = [
        (1, "Twin", 0, 9),
        (1, "Twin", 0, 1),
        (1, "Twin", 1, 3),
        (1, "Loft", 1, 1),
        (1, "Loft", 1, -1),
    ]
    snapshots += [
        (2, "Twin", 0, 2),
        (3, "Twin", 0, 5),
        (4, "Twin", 0, 0),
        (9, "Twin", -1, 7),
    ]
    for hotel, room_type, lead_days, available in snapshots:
        row = {
            "hotel_id": hotel,
            "room_type": room_type,
            "checkin": day(lead_days),
            "max_available_rooms": available,
        }
        collector.add(MONTH_SNAPSHOTS, row)
    return [(3, 0, 3, 0.75, 1.0), (3, 1, 1, 1.0, 1.0), (-1, -1, 1, 1.0, 1.0)]


@example
def link_parameters(collector):
    links = ["a?q=&q=x+y%21&%71=z&Q=1=2&flag&p=100%&b=%FF#r=1", "a#?q=1", None]
    collector.add(
        HOTELS, *({"hotel_id": hotel, "link": link} for hotel, link in enumerate(links))
    )
    return [
        (0, "q", "x y!", 2),
        (0, "Q", "1=2", 1),
        (0, "p", "100%", 1),
        (0, "b", "\N{REPLACEMENT CHARACTER}", 1),
    ]


@example
def normalize_hotels(collector):
    collector.add(
        HOTELS,
        {
            "hotel_id": 1,
            "coordinates": " -90 ,180.0",
            "score": " 8,5",
            "images": "['a,b', ' ', 'c', 'c']",
        },
        {"hotel_id": 2, "coordinates": "0,0", "score": "10.1", "images": "b, a,,"},
        {"hotel_id": 3, "coordinates": "90.1,5", "score": "10"},
    )
    return [
        (1, -90.0, 180.0, 8.5, ["a,b", "c", "c"]),
        (2, None, None, None, ["b", "a"]),
        (3, None, None, 10.0, []),
    ]


@example
def unique_key_violations(collector):
    collector.add(
        HOTEL_LINKS,
        *({"link": "x" * length + suffix} for length in (254, 255) for suffix in "ab"),
    )
    collector.add(
        DAILY_SNAPSHOTS,
        *({"room_id": room_id} for room_id in (0, 0, 0, None, None)),
        {"room_id": 0, "nights": 2},
    )
    collector.add(
        MONTH_SNAPSHOTS,
        *({"room_type": "Twin", "created_at": at(hour * 3600)} for hour in (0, 11, 12)),
    )
    collector.add(FACILITIES, *({"title": title} for title in ("", "", "Pool", "pool")))
    return [
        ("hotel_links", "x" * 255, 2),
        ("daily_snapshots", "1|0|2024-11-11|2024-11-12", 3),
        ("month_snapshots", "1|Twin|2024-11-11|2024-11-12|2024-11-11", 2),
        ("facilities", "", 2),
    ]


@example
def suggest_room_matches(collector):
    collector.add(
        ROOM_MASTER,
        {"room_id": 12, "room_type": "Twin A"},
        {"room_id": 11, "room_type": "Twin B"},
    )
    names = ["Twin A", " TWIN\xa0 a", "Twin C", "Twin C", "Twin Axxx", "Twin Axxxx"]
    collector.add(
        DAILY_SNAPSHOTS,
        *({"room_type": name} for name in names),
        {"room_type": "Twin D", "room_id": 5},
    )
    return [
        (1, " TWIN\xa0 a", 1, 12, "Twin A", 0),
        (1, "Twin C", 2, 11, "Twin B", 1),
        (1, "Twin Axxx", 1, 12, "Twin A", 3),
        (1, "Twin Axxxx", 1, None, None, None),
    ]
