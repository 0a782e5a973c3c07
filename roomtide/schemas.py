"""Schemas of the collector's tables. Derived tables are declared alongside the job that produces them.

Timestamps are timezone-naive UTC; prices are in US dollars.
"""

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    `provenance` holds columns populated only by jobs; they are null when read from the collector's own files.
    Those in `generated` are instead computed from other columns by a SQL expression, for use as partition columns.
    `upsert_key` lists the key columns; an upsert replaces all rows that share a key.
    """

    name: str
    columns: dict[str, str]
    provenance: dict[str, str] = field(default_factory=dict)
    generated: dict[str, str] = field(default_factory=dict)
    upsert_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def types(self) -> dict[str, str]:
        return self.columns | self.provenance

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def pick(self, *names: str) -> dict[str, str]:
        """Return the given columns with their types, for declaring a derived table."""
        return {name: self.types[name] for name in names}


def partition_by_hotel_block(table: Table) -> Table:
    """Partition a table with no date column by hotel id (at most 256 partitions) to avoid full rewrites.

    Crawls visit hotels in id order, so keeping adjacent ids together means a batch of pages touches few partitions.
    """
    return replace(
        table,
        provenance=table.provenance | {"hotel_block": "int"},
        generated={"hotel_block": "int(pmod(shiftright(hotel_id, 10), 256))"},
        partition_by=("hotel_block",),
    )


HOTEL_PAGES = Table(
    "hotel_pages",
    {
        "page_id": "bigint",
        "hotel_id": "bigint",
        "crawl": "string",
        "run_date": "date",
        "link": "string",
        "checkin": "date",
        "checkout": "date",
        "fetched_at": "timestamp_ntz",
        "status": "string",
        "html": "string",
    },
    partition_by=("run_date", "crawl"),
)

SEARCH_PAGES = Table(
    "search_pages",
    {
        "page_id": "bigint",
        "search_filter": "string",
        "result_offset": "int",
        "fetched_at": "timestamp_ntz",
        "status": "string",
        "html": "string",
    },
)

API_PAYLOADS = Table(
    "api_payloads",
    {
        "payload_id": "bigint",
        "endpoint": "string",
        "region_id": "bigint",
        "page_number": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)

LIST_LINES = Table("list_lines", {"list_name": "string", "line_text": "string"})

HOTEL_LINKS = Table("hotel_links", {"id": "bigint", "link": "string"})

HOTELS = Table(
    "hotels",
    {
        "hotel_id": "bigint",
        "title": "string",
        "description": "string",
        "star": "int",
        "link": "string",
        "address": "string",
        "city": "string",
        "country": "string",
        "coordinates": "string",
        "score": "string",
        "images": "string",
        "property_type": "string",
        "review_count": "int",
        "priority": "int",
        "processed": "boolean",
        "created_at": "timestamp_ntz",
    },
    # The source payload or collected link from which a job created the hotel.
    provenance={"payload_id": "bigint", "link_id": "bigint"},
)

ROOM_MASTER = partition_by_hotel_block(
    Table(
        "room_master",
        {
            "room_id": "bigint",
            "hotel_id": "bigint",
            "room_type": "string",
            "max_available": "int",
            "active": "boolean",
            "price": "bigint",
        },
        upsert_key=("hotel_id", "room_id"),
    )
)

ROOMS = Table(
    "rooms",
    {
        "id": "bigint",
        "hotel_id": "bigint",
        "room_type": "string",
        "max_available": "int",
        "active": "boolean",
        "price": "bigint",
        "max_people": "int",
        "created_at": "timestamp_ntz",
    },
)

DAILY_SNAPSHOTS = Table(
    "daily_snapshots",
    {
        "id": "bigint",
        "hotel_id": "bigint",
        "room_id": "bigint",
        "room_type": "string",
        "available_rooms": "int",
        "price": "bigint",
        "checkin": "date",
        "checkout": "date",
        "created_at": "timestamp_ntz",
    },
    # The source page, how the row was produced, and the original count if a backfill overwrote it.
    provenance={"page_id": "bigint", "origin": "string", "observed_rooms": "int"},
    partition_by=("checkin",),
)

MONTH_SNAPSHOTS = Table(
    "month_snapshots",
    {
        "id": "bigint",
        "hotel_id": "bigint",
        "room_type": "string",
        "max_available_rooms": "int",
        "checkin": "date",
        "checkout": "date",
        "created_at": "timestamp_ntz",
    },
    provenance={"page_id": "bigint", "run_date": "date"},
    generated={"run_date": "date(created_at)"},
    partition_by=("run_date",),
)

FACILITIES = Table("facilities", {"facility_id": "bigint", "title": "string"})

HOTEL_FACILITIES = Table(
    "hotel_facilities", {"hotel_id": "bigint", "facility_id": "bigint"}
)

COLLECTED_TABLES = (
    HOTEL_PAGES,
    SEARCH_PAGES,
    API_PAYLOADS,
    LIST_LINES,
    HOTEL_LINKS,
    HOTELS,
    ROOM_MASTER,
    ROOMS,
    DAILY_SNAPSHOTS,
    MONTH_SNAPSHOTS,
    FACILITIES,
    HOTEL_FACILITIES,
)

# Composite keys for a room, a room name and a requested hotel stay.
ROOM_KEYS = ["hotel_id", "room_id"]
ROOM_NAME_KEYS = ["hotel_id", "room_type"]
STAY_KEYS = ["hotel_id", "checkin", "checkout"]

# Keys for a chain (one crawl's requests to one hotel in one run) and a probe (a single request in a chain).
CHAIN_KEYS = ["hotel_id", "crawl", "run_date"]
PROBE_KEYS = [*CHAIN_KEYS, "checkin", "checkout"]

# Sort keys that determine the latest captured page and the latest stored row.
FETCH_ORDER = ["fetched_at", "page_id"]
INSERT_ORDER = ["created_at", "id"]

# SQL predicate that matches every row.
ALL_ROWS = "true"
