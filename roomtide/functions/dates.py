"""Crawl schedules and date arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    dayofmonth,
    expr,
    floor,
    last_day,
    lit,
    map_from_arrays,
    sequence,
    trunc,
    when,
)

HOTEL_UTC_OFFSET_HOURS = 8


def add_seconds(timestamp: Column, seconds: int) -> Column:
    return timestamp + expr(f"INTERVAL {seconds} SECONDS")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(
        seconds_between(lit(datetime.min.isoformat()).cast("timestamp_ntz"), timestamp)
        / seconds
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def local_date(
    timestamp: Column, utc_offset_hours: int = HOTEL_UTC_OFFSET_HOURS
) -> Column:
    """Convert a UTC timestamp to a date in the hotels' local time zone."""
    return add_seconds(timestamp, utc_offset_hours * 3600).cast("date")


def in_last_month(day: Column, as_of: datetime) -> Column:
    """Check whether `day` starts within one month up to `as_of`. The bounds constant-fold for predicate pushdown."""
    earliest = add_months(lit(as_of.date()), -1)
    return day.between(
        earliest if as_of.time() == datetime.min.time() else earliest + 1,
        lit(as_of.date()),
    )


def week_start(day: Column) -> Column:
    return trunc(day, "week")


def month_start(day: Column | str, months_ahead: int = 0) -> Column:
    first_day = trunc(day, "month")
    return add_months(first_day, months_ahead) if months_ahead else first_day


def day_range_after(day: Column, start_offset: int, end_offset: int) -> Column:
    """Return the dates from `start_offset` to `end_offset` days after `day`, inclusive."""
    return sequence(day + start_offset, day + end_offset)


def monthly_weeks(run_date: Column, months: int = 3) -> Column:
    """Return Monday to Sunday of the same week of the month as `run_date`, for each of the next `months` months.

    A month with no fifth week falls back to its fourth. The Monday may fall in the previous month.
    """
    offset = (floor((dayofmonth(run_date) - 1) / 7) * 7).cast("int")

    def get_week_dates(first_day: Column) -> Column:
        day = first_day + when(
            first_day + offset > last_day(first_day), offset - 7
        ).otherwise(offset)
        return day_range_after(week_start(day), 0, 6)

    return concat(
        *(
            get_week_dates(month_start(run_date, months_ahead))
            for months_ahead in range(1, months + 1)
        )
    )


# Each schedule maps a run date to the nights to crawl, in ascending order.
SCHEDULES = {
    "details": lambda day: array(add_months(day, 1)),
    "offers": lambda day: array(add_months(day, 3)),
    "daily": lambda day: array(day),
    "month": lambda day: day_range_after(day, 0, 29),
    "weekly": lambda day: array(day + 7, day + 14, day + 21, day + 28),
    "week": lambda day: day_range_after(day, 22, 28),
    "far": lambda day: day_range_after(day, 60, 61),
    "first_week": lambda day: day_range_after(month_start(day, 5), 0, 6),
    "master": monthly_weeks,
}


def scheduled_nights(run_date: Column, schedules: tuple[str, ...]) -> Column:
    """Return a map from schedule name to the nights to crawl for `run_date`."""
    return map_from_arrays(
        lit(list(schedules)), array(*(SCHEDULES[name](run_date) for name in schedules))
    )
