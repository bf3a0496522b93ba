"""Expressions for dates, times of day and timestamps.

Everything is computed in UTC from epoch offsets, so results don't depend on the session time zone.
"""

import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    replace,
    substring,
    timestamp_millis,
    timestamp_seconds,
    try_make_timestamp_ntz,
    unix_date,
    unix_seconds,
    when,
)

from waypost.functions.columns import ColumnOrName, as_column
from waypost.functions.parsing import parse_integer

ClockMode = Literal["clock", "overlap"]
DateLike = datetime.date | str

MINUTES_PER_DAY = 1440
SECONDS_PER_UNIT = {"minute": 60, "hour": 3600, "day": 86400}

# Inclusive epoch millisecond bounds for the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_HOUR_MINUTE_PATTERN = r"\A *(?:[01]?[0-9]|2[0-3]):[0-5][0-9] *\z"


def is_weekend(iso_day: ColumnOrName) -> Column:
    """Return whether an ISO weekday (Monday = 1) is greater than 5, or false if it is null."""
    return coalesce(as_column(iso_day) > 5, lit(False))


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date from three integers; null unless it is a valid date in the years 1 to 9999."""
    year, zero = as_column(year), lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(year.between(1, 9999), midnight.cast("date"))


def epoch_seconds(date: ColumnOrName) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date).cast("bigint") * SECONDS_PER_UNIT["day"]


def epoch_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Convert date parts to epoch seconds at midnight UTC; null if the date is invalid."""
    return epoch_seconds(date_from_parts(year, month, day))


def hhmm_to_minutes(col: ColumnOrName, mode: ClockMode = "clock") -> Column:
    """Convert an ``hhmm`` value, with or without zero padding, to minutes after midnight.

    Mode ``"clock"`` returns the correct value for 0 to 2400 with minutes below 60, otherwise null.
    Mode ``"overlap"`` reproduces a legacy parsing bug that takes characters 1-2 as the hour and
    2-3 as the minute (``1345`` gives 814, not 825), for comparison with features built that way.
    """
    if mode == "overlap":
        return parse_integer(substring(col, 1, 2)) * 60 + parse_integer(
            substring(col, 2, 2)
        )
    if mode != "clock":
        raise ValueError(f"mode must be 'clock' or 'overlap', not {mode!r}")
    hhmm = parse_integer(col)
    return when(
        hhmm.between(0, 2400) & (hhmm % 100 < 60), _minutes_after_midnight(hhmm)
    )


def combine_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine a date and an ``H:mm`` string (0:00 to 23:59) into a UTC timestamp; null if invalid."""
    minutes = _minutes_after_midnight(replace(time, lit(":")).try_cast("int"))
    return when(
        as_column(time).rlike(_HOUR_MINUTE_PATTERN),
        timestamp_seconds(epoch_seconds(date) + minutes * 60),
    )


def from_epoch_millis(col: ColumnOrName) -> Column:
    """Parse epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    millis = parse_integer(col, "bigint")
    return when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp_millis(millis))


def floor_time(
    timestamp: ColumnOrName, unit: Literal["minute", "hour", "day"]
) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or day."""
    return timestamp_seconds(
        _units_since_epoch(timestamp, unit) * SECONDS_PER_UNIT[unit]
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_units_since_epoch(timestamp, "day").cast("int"))


def is_in_date_range(
    date: ColumnOrName, start: DateLike | None, end: DateLike | None
) -> Column:
    """Return whether a date is in an inclusive range. Pass None to leave either side unbounded."""
    date = as_column(date)
    condition = date.isNotNull()
    if start is not None:
        condition &= date >= lit(start).cast("date")
    if end is not None:
        condition &= date <= lit(end).cast("date")
    return condition


def _units_since_epoch(timestamp: ColumnOrName, unit: str) -> Column:
    return floor(unix_seconds(timestamp) / SECONDS_PER_UNIT[unit])


def _minutes_after_midnight(hhmm: Column) -> Column:
    return (hhmm / 100).cast("int") * 60 + hhmm % 100
