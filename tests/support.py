"""Helpers for building test tables and pages and comparing results. All test hotels, rooms and pages are synthetic."""

import itertools
import json
import math
import random
import threading
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roomtide.expected_sql import expected_sql
from roomtide.schemas import COLLECTED_TABLES, Table
from roomtide.sources import files
from roomtide.sources.store import TableStore

DEFAULT_DATE = date(2024, 11, 11)
DEFAULT_TIMESTAMP = datetime(2024, 11, 11, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULTS = {
    "hotel_id": 1,
    "crawl": "daily",
    "run_date": DEFAULT_DATE,
    "checkin": DEFAULT_DATE,
    "fetched_at": DEFAULT_TIMESTAMP,
    "created_at": DEFAULT_TIMESTAMP,
    "status": "ok",
    "search_filter": "any",
    "result_offset": 1,
    "link": "https://stays.example/a.html",
}


class Collector:
    """Input and store directories for a test. Input tables start empty, and each `add` appends a Parquet file."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.data_dir = base_dir / "data"
        self.store_dir = base_dir / "store"
        self._ids = itertools.count(1000)
        self._files = itertools.count()
        for table in COLLECTED_TABLES:
            (self.data_dir / f"{table.name}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: Table, *rows: dict) -> Path:
        """Write rows to a new Parquet file and return its path.

        Missing required columns get defaults. `checkout` defaults to `nights` days after `checkin`, or one day
        if `nights` is omitted.
        """
        schema = pa.schema(
            (name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()
        )
        records = [
            _DEFAULTS
            | dict.fromkeys(("id", "page_id", "payload_id"), next(self._ids))
            | row
            for row in rows
        ]
        records = [
            {"checkout": row["checkin"] + timedelta(row.get("nights", 1))} | row
            for row in records
        ]
        path = (
            self.data_dir
            / f"{table.name}.parquet"
            / f"part-{next(self._files)}.parquet"
        )
        temp_path = path.with_name(f"_{path.name}")
        pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
        return temp_path.rename(path)

    def run(self, job, **options) -> DataFrame:
        return job(self.spark, str(self.data_dir), str(self.store_dir), **options)

    def store(self, run_id: str | None = None) -> TableStore:
        return TableStore(self.spark, str(self.data_dir), str(self.store_dir), run_id)

    def stored(self, table: Table, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.store().read(table), *columns)


@contextmanager
def losing_shuffle_output(spark: SparkSession):
    """Simulate shuffle output loss by reporting this host's worker as removed to the scheduler at random intervals."""
    jvm_context = spark.sparkContext._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    rng = random.Random(0)

    def inject_worker_loss() -> None:
        while not stop_event.wait(rng.uniform(0.1, 1.2)):
            jvm_context.dagScheduler().workerRemoved(
                "worker", host, "lost for the test"
            )

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def inject_commit_failure(monkeypatch, table) -> None:
    def failing_create_file(spark, path, content, create_file=files.create_file):
        if f"/{table.name}/" in path:
            raise RuntimeError("power cut")
        create_file(spark, path, content)

    monkeypatch.setattr(files, "create_file", failing_create_file)


def day(offset: int) -> date:
    return DEFAULT_DATE + timedelta(days=offset)


def at(seconds: float) -> datetime:
    return DEFAULT_TIMESTAMP + timedelta(seconds=seconds)


def link(name: str) -> str:
    return f"https://stays.example/{name}.en-gb.html"


def listing(*names: str, **request_fields: int) -> dict:
    """Build a listing API response row with one hotel per name. Each hotel's URL normalizes to `link(name)`."""
    body = json.dumps(
        {"result": [{"url": f"https://stays.example/{name}.html"} for name in names]}
    )
    return {"endpoint": "hotels", "body": body} | request_fields


def page(*body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Inn</title></head><body>{''.join(body)}</body></html>"


def room_row(
    room_id=None, name=None, available=None, price=None, rowspan=1, guests=None
) -> str:
    """Render a room table row, omitting fields that are None. Pass `rowspan=None` for a non-header row."""
    id_attribute = "" if room_id is None else f' data-room-id="{room_id}"'
    title = (
        ""
        if name is None
        else f'<span class="hprt-roomtype-icon-link">\n{name}\n</span>'
    )
    link = f'<a class="hprt-roomtype-link"{id_attribute}>{title}</a>'
    cells = ["" if rowspan is None else f'<td rowspan="{rowspan}">{link}</td>']
    if guests is not None:
        cells.append(f'<td><span class="bui-u-sr-only">{guests}</span></td>')
    if price is not None:
        cells.append(
            f'<td><div><span class="prco-valign-middle-helper">{price}</span></div></td>'
        )
    if available is not None:
        options = "".join(
            f'<option value="{count}">{count}' for count in range(available + 1)
        )
        cells.append(f'<td><select class="hprt-nos-select">{options}</select></td>')
    return f"<tr>{''.join(cells)}</tr>"


def room_table(*rows: str, heading: str = "Price") -> str:
    thead = f"<thead><tr><th>Room</th><th>Guests</th><th>{heading}</th></tr></thead>"
    return f'<table id="hprt-table">{thead}<tbody>{"".join(rows)}</tbody></table>'


def rooms_page(*rows: str) -> str:
    return page(room_table(*rows))


def alert_page(text: str) -> str:
    return page(
        f'<div class="bui-alert"><span class="bui-alert__title">{text}</span></div>'
    )


def min_stay_page(nights: int) -> str:
    return alert_page(f"There is a minimum length of stay of {nights} nights")


CLOSED_PAGE = page('<p class="error" rel="this_hotel_is_not_bookable">Closed')


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return in_order(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def in_order(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def read_rows(data_dir: Path, table: Table) -> list[dict]:
    return pq.read_table(data_dir / f"{table.name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], in_order(cursor.fetchall())


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: Path) -> None:
    columns, expected = run_sql(expected_sql(query_name), data_dir)
    assert expected, "an empty result would prove nothing"
    assert result_df.columns == columns
    assert_same_rows(collect_sorted_rows(result_df), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, allowing for rounding error in floating-point sums."""

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first, actual and expected: {mismatches[0]}"
    assert len(actual) == len(expected)
