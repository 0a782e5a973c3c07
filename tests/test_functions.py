import calendar
from datetime import date, datetime, timedelta
from decimal import Decimal
from urllib.parse import quote, unquote_plus

import pytest
from pyspark.sql.functions import col, lit

from roomtide.functions import dates, hotels, numbers, text, urls

EXPECTED_QUERY_STRING = "group_adults=1&no_rooms=1&group_children=0&checkin=2024-12-11&checkout=2024-12-12&selected_currency=USD"


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected: dict, data_type: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect())
            == expected
        )

    return assert_mapping


def test_text_functions_handle_unicode_whitespace(check):
    check(
        text.trim_to_null,
        {"\xa0\n a  b　": "a  b", " \t": None, "": None, None: None, "​a": "​a"},
    )
    check(text.plain_name, {" Deluxe\xa0\n CABAÑA ": "deluxe cabaña", "": ""})
    check(text.second_last_word, {"of 3\xa0nights ": "3", "alone": None, "": None})


def test_price_parsers(check):
    overflow = "9" * 19
    check(
        numbers.all_digits,
        {"US$1,234.50": 123450, "free": None, overflow: None, "٣": None, None: None},
    )
    check(
        numbers.first_number, {"US$1,234.50": 1, "free": None, f"{overflow} or 5": None}
    )
    valid = {
        "US$1,234.50": "1234.50",
        "0.005": "0.01",
        "12.": "12",
        ".5": "0.5",
        "9999999999.994": "9999999999.99",
    }
    invalid = dict.fromkeys(
        ["approx. US$9.5", ".", "free", "9999999999.995", "9" * 60, None]
    )
    check(
        numbers.decimal_price,
        {raw: Decimal(price) for raw, price in valid.items()} | invalid,
    )


def test_whole_number_accepts_only_digits(check):
    check(
        numbers.whole_number,
        {"007": 7, "0" * 30 + "5": 5}
        | dict.fromkeys(["", " 7", "7\n", "-7", "12.0", "9" * 19]),
    )


def test_parses_guest_and_review_counts(check):
    guest_cases = {
        "Max persons: 2 or 13": 13,
        "Rate 70: guests: 1 - 3": 3,
        "for 1 guest": 1,
        "4: none": None,
    }
    check(numbers.max_persons, guest_cases | {"2 or 99999999999": None, None: None})
    check(
        numbers.review_count,
        {"\xa0·\xa01,234 reviews ": 1234, "No recent reviews": None, "12": None},
    )


def test_room_counts_round_half_to_even_and_clamp_to_capacity(check):
    check(
        lambda value: numbers.clamp_room_count(value, lit(4)),
        {2.5: 2, 3.5: 4, 9.9: 4, -3.0: 0, 0.5: 0},
        "double",
    )
    check(
        lambda value: numbers.clamp_room_count(value, lit(None).cast("int")),
        {3.0: 0},
        "double",
    )


def test_random_values_are_uniform_and_independent_of_partitioning(spark):
    def generate_values(num_partitions: int, seed: int) -> dict:
        return dict(
            spark.range(0, 20_000, 1, num_partitions)
            .select("id", numbers.deterministic_uniform("id", seed=seed))
            .collect()
        )

    baseline = generate_values(1, 0)
    assert baseline == generate_values(7, 0) != generate_values(1, 1)
    for bucket in range(10):
        assert (
            1800 < sum(int(value * 10) == bucket for value in baseline.values()) < 2200
        )


def test_probe_url_preserves_existing_query_params(check):
    def build_probe_url(link):
        return urls.probe_url(link, lit(date(2024, 12, 11)), lit(date(2024, 12, 12)))

    other_params = "group_adults=1&no_rooms=1&group_children=0&checkout=2024-12-12&selected_currency=USD"
    expected = {
        "h.html": f"h.html?{EXPECTED_QUERY_STRING}",
        "h.html?#": f"h.html?{EXPECTED_QUERY_STRING}",
        "h.html#a?b=1#checkin": f"h.html?{EXPECTED_QUERY_STRING}#a?b=1#checkin",
        "h?a=1&blank=&flag&a=1&q=x?y=%20&=v": f"h?a=1&a=1&q=x?y=%20&=v&{EXPECTED_QUERY_STRING}",
        "h?no_rooms=&checkin=old&Checkin=x&checkin=older": f"h?checkin=2024-12-11&Checkin=x&{other_params}",
        None: None,
    }
    check(build_probe_url, expected)


def test_percent_encoding_and_decoding_match_urllib(check):
    raw_values = ["uf=-5;class=3", "old town/~2*+", "São 和 \U0001f3e8", "%7E%2F"]
    check(urls.percent_encode, {value: quote(value) for value in raw_values})
    encoded_values = [
        "sea+view%2B",
        "caf%C3%a9",
        "100%",
        "%zz%4",
        "%FF%C3",
        "%E2%82x",
        "%ED%A0%80",
        "%F0%9F%8F",
        "%C0%AF",
        "é%-1",
    ]
    check(urls.percent_decode, {value: unquote_plus(value) for value in encoded_values})


def test_url_parsing_and_localisation(check):
    check(
        urls.listing,
        {
            "a.en-gb.html?x#y": "a.html",
            "a.html#x?y": "a.html",
            "a.en-gb.html/b": "a.en-gb.html/b",
        },
    )
    check(
        urls.localise_link,
        {
            "a.html?b=c.html": "a.en-gb.html?b=c.en-gb.html",
            "a.en-gb.html": "a.en-gb.en-gb.html",
        },
    )
    check(urls.photo_name, {"https://x/max300/7.jpg?v=a/b": "7.jpg", "https://x/": ""})
    check(
        lambda link: urls.query_param(link, "q"),
        {"h?q=&q=a+b&q=c": "a b", "h#?q=1": None, None: None},
    )


def test_splits_addresses(check):
    expected = {
        "Jl. Raya 1, Kuta, 80361 Badung, Indonesia": (
            "Jl. Raya 1, Kuta",
            "80361",
            "Badung",
            "Indonesia",
        ),
        "1 Quay, Port Kelmar, Ostrelle": ("1 Quay", "", "Port Kelmar", "Ostrelle"),
        "1 Quay, 80361, Ostrelle": ("1 Quay", "", "80361", "Ostrelle"),
        "A, B,C": ("", "", "", ""),
    }
    check(hotels.split_address, expected)
    check(
        lambda address: hotels.split_address(address, always_postcode=True)["city"],
        {"1, Port Kelmar, O": "Kelmar"},
    )


def test_infers_property_type_from_title_or_breadcrumb(check):
    title_cases = {
        "Sea Villas": "Villas",
        "Resort Villa": "Resort",
        "Old Village": "Villa",
        "a villa": "Hotel",
    }
    check(
        lambda title: hotels.property_type(title, lit(None).cast("string"))[
            "property_type"
        ],
        title_cases,
    )
    breadcrumb_cases = {
        "All guest Houses": ("Guest houses", "breadcrumb"),
        "Allee: All\xa0 éco LODGES\nnearby": ("Éco lodges", "breadcrumb"),
        "All": ("Hotel", "default"),
    }
    check(
        lambda breadcrumb: hotels.property_type(lit("Inn"), breadcrumb),
        breadcrumb_cases,
    )


def test_parses_coordinates_scores_and_image_lists(check):
    invalid = dict.fromkeys(
        ["0,0", "-0.0,0", "91,0", "1,181", "1,5,2,5", "1.,2", "1e1,2", "n/a", "", None]
    )
    check(
        hotels.position,
        {" -90 ,\xa0180.0": (-90.0, 180.0), "0,1.5": (0.0, 1.5)} | invalid,
    )
    check(
        hotels.guest_score,
        {" 8,5 ": 8.5, "10": 10.0, "10.1": None, "-1": None, "8.": None, None: None},
    )
    check(
        hotels.image_list,
        {
            "['a,b', ' c', '']": ["a,b", "c"],
            "a, ,a": ["a", "a"],
            "[]": [],
            "": [],
            None: [],
        },
    )
    check(
        lambda images: hotels.format_list_string(hotels.image_list(images)),
        {"a,b": "['a', 'b']", "": "[]"},
    )


def test_last_month_window_start_rounds_up_to_midnight(check):
    expected = {
        date(2024, 9, 27): False,
        date(2024, 9, 28): True,
        date(2024, 10, 27): True,
        date(2024, 10, 28): False,
    }
    check(
        lambda day: dates.in_last_month(day, datetime(2024, 10, 27, 10)),
        expected,
        "date",
    )
    check(
        lambda day: dates.in_last_month(day, datetime(2024, 10, 27)),
        expected | {date(2024, 9, 27): True},
        "date",
    )


def test_all_schedules_match_reference_over_three_years(spark):
    def add_months(day: date, months: int) -> date:
        year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
        return date(
            year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
        )

    def offset_dates(day: date, offsets) -> list[date]:
        return [day + timedelta(offset) for offset in offsets]

    def get_sampled_week(day: date, months: int) -> list[date]:
        month_start = add_months(day.replace(day=1), months)
        target = [
            start
            for start in offset_dates(month_start, range(0, day.day, 7))
            if start.month == month_start.month
        ][-1]
        return offset_dates(target - timedelta(target.weekday()), range(7))

    days_df = spark.range(1096).select(
        (lit(date(2024, 1, 1)) + col("id").cast("int")).alias("day")
    )
    for day, nights in days_df.select(
        "day", dates.scheduled_nights(col("day"), tuple(dates.SCHEDULES))
    ).collect():
        assert nights == {
            "details": [add_months(day, 1)],
            "offers": [add_months(day, 3)],
            "daily": [day],
            "month": offset_dates(day, range(30)),
            "weekly": offset_dates(day, (7, 14, 21, 28)),
            "week": offset_dates(day, range(22, 29)),
            "far": offset_dates(day, (60, 61)),
            "first_week": offset_dates(add_months(day.replace(day=1), 5), range(7)),
            "master": [
                night for months in (1, 2, 3) for night in get_sampled_week(day, months)
            ],
        }
