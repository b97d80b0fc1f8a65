"""Date and time column functions.  Anything reading a clock takes ``as_of`` explicitly."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_SECONDS = r"^[0-9]{10}$"
_EPOCH_MILLIS = r"^[0-9]{13}$"
_MICROS_PER_DAY = 86_400_000_000


def epoch_text_to_timestamp(text: Column) -> Column:
    """Epoch text to an instant: 10 digits are seconds, 13 are milliseconds, else null."""
    return F.when(text.rlike(_EPOCH_SECONDS), F.timestamp_seconds(text.cast("long"))).when(
        text.rlike(_EPOCH_MILLIS), F.timestamp_millis(text.cast("long"))
    )


# Instant text as written by most producers: a date, then optionally 'T' or a space, a
# clock time with an optional fraction, and an optional 'Z' or numeric offset.
_INSTANT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def parse_instant(text: Column) -> Column:
    """RFC 3339-like text (``T`` or space, optional fraction and zone; no zone means UTC)
    or a bare date (midnight UTC) to an instant, keeping microseconds; else null."""
    date = F.regexp_extract(text, _INSTANT, 1)
    clock = F.regexp_extract(text, _INSTANT, 2)
    given = F.regexp_extract(text, _INSTANT, 3)
    fraction = F.when(given == "", F.lit(".000000")).otherwise(F.substring(F.concat(given, F.lit("000000")), 1, 7))
    zone = F.regexp_extract(text, _INSTANT, 4)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(
        F.regexp_replace(zone, r"^([+-][0-9]{2}):?([0-9]{2})$", "$1:$2")
    )
    iso = F.concat(
        date,
        F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        fraction,
        offset,
    )
    return F.when(text.rlike(_INSTANT), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


_WALL_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"


def parse_wall_time(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real wall time, as timestamp_ntz;
    anything else (including impossible dates such as February 30) is null."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, _WALL_TIME, i)

    def clock(i: int) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")), F.lit("0")).cast("int")

    return F.when(
        text.rlike(_WALL_TIME),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), clock(4), clock(5), clock(6)
        ),
    )


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole seconds since the epoch, fractions dropped toward the past."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def whole_days_between(first: Column, last: Column) -> Column:
    """Whole 24-hour periods from ``first`` to ``last``, rounded down (negative when reversed)."""
    diff = F.timestamp_diff("MICROSECOND", first, last)
    return F.floor(diff / F.lit(_MICROS_PER_DAY)).cast("int")


def day_spine(first: Column, last: Column) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive; empty when reversed."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def lookback_bounds(as_of: _dt.date, days_to_start: int = -1, rollback: int = 6) -> tuple[Column, Column]:
    """``(first_date, last_date)`` with ``last = as_of + days_to_start`` and ``first = last - rollback``."""
    last = F.date_add(F.lit(as_of), days_to_start)
    return F.date_sub(last, rollback), last


def relative_date(as_of: _dt.date, days: int, fmt: str | None = None) -> Column:
    """``as_of + days`` as a date, or as text in ``fmt`` when given."""
    day = F.date_add(F.lit(as_of), days)
    return F.date_format(day, fmt) if fmt else day


def wall_time_in_zone(ts: Column, zone: Column) -> Column:
    """Local wall time (timestamp_ntz) in ``zone`` at instant ``ts``; the zone must be valid."""
    return F.from_utc_timestamp(ts, zone).cast("timestamp_ntz")


def convert_wall_time(value: Column, from_zone: str, to_zone: str) -> Column:
    """A wall time of ``from_zone``, as text or timestamp_ntz, as the wall time of ``to_zone``.

    Text that is no timestamp gives null.
    """
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), value.try_cast("timestamp_ntz"))
