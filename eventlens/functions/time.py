"""Time parsing and window labels that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def parse_in_zone(text: Column, pattern: str, zone: str = "UTC") -> Column:
    """Parse wall-clock text in ``zone`` (an ID such as ``UTC`` or ``+08:00``); null if unreadable.

    The zone is appended to the text and parsed with it, so the session zone plays no part.
    Impossible dates such as day 32 give null.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(pattern + " VV"))


# Seconds of the years 1 to 9999, the range of a timestamp.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def from_epoch(value: Column, per_second: int = 1) -> Column:
    """The instant of an epoch count with ``per_second`` units a second; null outside the years 1 to 9999."""
    inside = value.between(FIRST_SECOND * per_second, LAST_SECOND * per_second)
    return F.when(inside, F.timestamp_micros(value * (1_000_000 // per_second)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def bucket_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned, half-open bucket of ``seconds`` holding ``ts``."""
    micros = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / micros) + 1) * micros)


def interval_seconds(text: str) -> int:
    """Seconds of a duration written as ``"30 seconds"``, ``"1 hour"``, ``"1 day"`` or a number."""
    if isinstance(text, (int, float)):
        return int(text)
    amount, _, unit = text.strip().partition(" ")
    unit = unit.rstrip("s").lower() or "second"
    scale = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(amount) * scale)
