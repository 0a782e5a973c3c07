"""Generate small, low-cardinality tables for fuzz tests, so ties, nulls, duplicates and boundary values are common."""

import json
import random
from datetime import date, datetime, timedelta

from roomtide import schemas
from roomtide.schemas import Table
from tests.support import (
    CLOSED_PAGE,
    alert_page,
    at,
    day,
    min_stay_page,
    page,
    room_row,
    room_table,
)

STORED_HOTEL_IDS = [-3, 1, 2, 5, 6, 7, 8, 9, 10, 2**40 + 1]
# Hotel 1 is a skewed key with a third of all rows; hotel 404 has no match in the hotels table.
HOTEL_IDS = [*STORED_HOTEL_IDS, 1, 1, 1, 1, 404]
ROOM_IDS = [11, 12, 2**35]
NAMES = ["Twin", "twin", " Twin\xa0", "Twin  Room", "Cabaña", "Two-Bedroom Villa", ""]
LONG_LINK = "https://stays.example/" + "x" * 240
LINKS = [
    f"{LONG_LINK}a.html",
    f"{LONG_LINK}b.html",
    *(f"https://stays.example/{name}.html" for name in "aAbcdefgh"),
]
CRAWLS = [
    "daily",
    "daily",
    "daily",
    "details",
    "images",
    "tonight",
    "month",
    "master",
    "week",
    "weekly",
    "far",
    "offers",
]


class FuzzTableGenerator:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)

    def all(self) -> list[tuple[Table, list[dict]]]:
        room_type_keys = [
            {"hotel_id": hotel_id, "room_type": name}
            for hotel_id in sorted(set(HOTEL_IDS))
            for name in NAMES
        ]
        room_id_keys = [
            {"hotel_id": hotel_id, "room_id": room_id}
            for hotel_id in sorted(set(HOTEL_IDS))
            for room_id in (0, *ROOM_IDS)
        ]
        lines = ["007", " 7\xa0", "12.0", "", "9" * 20, "a b*/é", "A b*/é"]
        titles = ["Pool", " pool", "Pool\xa0", "Éclair", "", None]
        return [
            (schemas.HOTEL_PAGES, self.deliveries(self.hotel_page, "page_id", 1500)),
            (schemas.SEARCH_PAGES, self.deliveries(self.search_page, "page_id", 12)),
            (schemas.API_PAYLOADS, self.deliveries(self.payload, "payload_id", 30)),
            (
                schemas.LIST_LINES,
                [
                    {"list_name": name, "line_text": line}
                    for name in ("filters", "regions")
                    for line in lines
                ],
            ),
            (
                schemas.HOTEL_LINKS,
                [
                    {"id": row_id, "link": link}
                    for row_id, link in enumerate(LINKS[3:9])
                ],
            ),
            (
                schemas.HOTELS,
                [
                    self.hotel() | {"hotel_id": hotel_id}
                    for hotel_id in STORED_HOTEL_IDS
                ],
            ),
            (
                schemas.ROOM_MASTER,
                [self.room() | key for key in self.dice.sample(room_id_keys, 38)],
            ),
            (
                schemas.ROOMS,
                [self.room() | key for key in self.dice.sample(room_type_keys, 30)],
            ),
            (
                schemas.DAILY_SNAPSHOTS,
                [self.daily_row() | {"id": row_id} for row_id in range(6000)],
            ),
            (
                schemas.MONTH_SNAPSHOTS,
                [self.month_row() | {"id": row_id} for row_id in range(4000)],
            ),
            (
                schemas.FACILITIES,
                [
                    {"facility_id": row_id, "title": title}
                    for row_id, title in enumerate(titles)
                ],
            ),
            (schemas.HOTEL_FACILITIES, [self.amenity() for _ in range(60)]),
        ]

    def pick(self, *values):
        return self.dice.choice(values)

    def deliveries(self, row_factory, id_column: str, count: int) -> list[dict]:
        offset_seconds = (
            0,
            0,
            1,
            600,
            1200,
            1800.5,
            3600,
            3601,
            5400.5,
            5400.75,
            4 * 3600,
            13 * 3600,
        )
        rows = [
            row_factory()
            | {id_column: row_id, "fetched_at": at(self.pick(*offset_seconds))}
            for row_id in range(count)
        ]
        rows += self.dice.choices(rows, k=count // 3)
        self.dice.shuffle(rows)
        return rows

    def fetched(self, html: str) -> dict:
        status = self.pick(*["ok"] * 12, "timeout", "http_429", "http_403")
        return {"status": status, "html": self.pick(*[html] * 12, None, "", html[:-20])}

    def hotel_page(self) -> dict:
        rows = [self.offer() for _ in range(self.dice.randint(0, 5))]
        photo = self.pick(
            "",
            f'<a data-thumb-url="https://img/max300/{self.dice.randrange(99)}.jpg?a&amp;b"></a>',
        )
        address = self.pick("1 Quay, Port Kelmar, O", "2, Rise, 803 Ba Dung, V", "A, B")
        details = (
            f'<h2 class="pp-header__title">{self.pick("Sea Villas", "Inn", " ")}</h2>'
            f'<p class="a53cbfa6de b3efd73f69">Nice</p><div class="a53cbfa6de f17adf7576">{address}</div>'
        )
        html = self.pick(
            *[
                page(
                    photo,
                    details,
                    room_table(*rows, heading=self.pick("Price", "Price for 2 nights")),
                )
            ]
            * 4,
            *[min_stay_page(self.pick(0, 1, 2, 2, 3, 3, 4))] * 4,
            alert_page("Pool closed for 2 days"),
            CLOSED_PAGE,
        )
        return self.fetched(html) | {
            "hotel_id": self.pick(*HOTEL_IDS),
            "crawl": self.pick(*CRAWLS),
            "run_date": day(self.pick(0, 0, 0, 1)),
            "checkin": day(self.pick(28, 28, 60)),
            "nights": self.pick(1, 1, 1, 2, 2, 3, 0),
        }

    def offer(self) -> str:
        return room_row(
            self.pick(*ROOM_IDS, 13, 0, None, "n/a"),
            self.pick(*NAMES, None),
            self.pick(0, 1, 2, 2, None),
            self.pick("US$80", "US$1,234.505", "approx. US$9.5", "Ask", None),
            self.pick(1, 1, 2, 3, 0, "x", None, None),
            self.pick("Max persons: 2 or 3", "Rate 7: none", None),
        )

    def search_page(self) -> dict:
        hrefs = self.dice.choices([*LINKS, ""], k=6)
        return self.fetched(
            page(
                *(
                    f'<a data-testid="title-link" href="{href}?rank=1">x</a>'
                    for href in hrefs
                )
            )
        )

    def payload(self) -> dict:
        def make_result_item():
            record = {
                "region_id": self.pick(
                    7, -7, "007", "-7", 12.0, 2**63, True, None, "x"
                ),
                "url": self.pick(*LINKS, None, 5),
                "hotel_name_trans": self.pick(" Inn ", None, 5, {"en": "Inn"}),
            }
            return self.pick(record, record, record, None, 3, "junk", [record])

        body = json.dumps(
            {"result": [make_result_item() for _ in range(5)]},
            indent=self.pick(None, 1),
        )
        malformed_bodies = (
            None,
            body[:-1],
            f"{body} trailing",
            f"[{body}]",
            body.replace('"', "'"),
            '{"result": {"url": "a"}}',
        )
        return {
            "endpoint": self.pick("hotels", "regions"),
            "body": self.pick(*[body] * 6, *malformed_bodies),
        }

    def hotel(self) -> dict:
        link = self.pick(*LINKS[2:]).replace(".html", self.pick(".html", ".en-gb.html"))
        photos = [
            f"https://img/max{self.pick(300, 500)}/{self.dice.randrange(25)}.jpg?v=1"
            for _ in range(2)
        ]
        return {
            "link": self.pick(link, link, f"{link}?checkin=x&q=a+b&q=c&e=#top", None),
            "description": self.pick('say "hi",\r\nthen \\N\n', "", None),
            "star": self.pick(0, 3, None),
            "city": self.pick("Kelmar", "Kelmar", " KELMAR\xa0", "all", "", None),
            "country": self.pick("Ostrelle", "Ostrelle", "ostrelle ", None),
            "coordinates": self.pick(
                "1.5,2.5", "1.5, 2.5", "1.505,2.5", "1.512,2.5", "0,0", None
            ),
            "score": self.pick("8,5", "11", None),
            "images": self.pick(",".join(photos), str(photos), "[]", "[]", "", None),
            "priority": self.pick(0, 2, None),
            "processed": self.pick(True, False, None),
            "created_at": self.pick(
                datetime(2024, 1, 31, 23, 59),
                datetime(2023, 11, 30),
                datetime(2024, 3, 10, 2, 30),
            ),
        }

    def room(self) -> dict:
        return {
            "room_type": self.pick(*NAMES, None),
            "max_available": self.pick(1, 2, 2, 3, 3, 0, None),
            "active": self.pick(True, True, True, False, None),
            "price": self.pick(80, 95, 120, 0, None),
            "max_people": self.pick(1, 4, None),
        }

    def daily_row(self) -> dict:
        checkin = date(2024, 11, 10) - timedelta(self.dice.randrange(60))
        successor_room_id = 100 + checkin.toordinal() // 9
        return {
            "hotel_id": self.pick(*HOTEL_IDS),
            "room_id": self.pick(*ROOM_IDS, *ROOM_IDS, successor_room_id, 0, None),
            "room_type": self.pick(*NAMES, None),
            "available_rooms": self.pick(0, 0, 0, 1, 2, 4, -1, None),
            "price": self.pick(80, 80, 80, 95, 8050, 0, None),
            "checkin": checkin,
            "nights": self.pick(1, 1, 1, 1, 3, 0),
            "created_at": datetime.fromordinal(checkin.toordinal())
            + timedelta(microseconds=self.pick(0, 0, 1, -1)),
        }

    def month_row(self) -> dict:
        return {
            "hotel_id": self.pick(*HOTEL_IDS[3:]),
            "room_type": self.pick("Twin", "twin"),
            "max_available_rooms": self.pick(1, 2, 3, 5, 7, 0, -1, None),
            "checkin": date(2024, 11, self.dice.randint(1, 12)),
            "nights": self.pick(1, 1, 1, 2),
            "created_at": datetime(2024, 11, 10, self.pick(0, 23))
            - timedelta(self.pick(0, 9, 12, 21)),
        }

    def amenity(self) -> dict:
        return {
            "hotel_id": self.pick(*HOTEL_IDS, None),
            "facility_id": self.pick(*range(7), None),
        }
