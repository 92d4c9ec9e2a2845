"""Arithmetic on UTC timestamps stored as `TIMESTAMP_NTZ`.

Spark's `date_trunc`, `timestamp_diff` and `date_format` interpret naive timestamps in the session
time zone, which shifts values in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    regexp_replace,
    substring,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

DEFAULT_ZONE = "America/Los_Angeles"

_EPOCH = datetime(1970, 1, 1)
_ISO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"
_PULL_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime; naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def time_literal(dt: datetime) -> Column:
    """Return `dt` as a `TIMESTAMP_NTZ` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'")


def period_number(time: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from 0001-01-01."""
    return call_function("div", time - time_literal(datetime.min), lit(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a period index produced by `period_number`."""
    return time_literal(datetime.min) + index * lit(duration)


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the signed, fractional number of `unit`s from `start` to `end`."""
    return call_function("div", end - start, lit(MICROSECOND)) / (unit / MICROSECOND)


def hour_floor(time: Column) -> Column:
    """Truncate `time` to the hour, e.g. 11:56 becomes 11:00."""
    return time.cast("date").cast("timestamp_ntz") + F.hour(time) * lit(HOUR)


def month_start(time: Column) -> Column:
    """Return the first date of the month containing `time`."""
    return trunc(time.cast("date"), "month")


def lead_hours(issued: Column, valid: Column) -> Column:
    """Count hour boundaries from issue to valid time: from 10:45, 11:00 is 1 and 09:00 is -1."""
    return period_number(valid, HOUR) - period_number(issued, HOUR)


def lead_day(hours: Column) -> Column:
    """Convert lead hours to whole days, rounding down: hours 0 to 23 are day 0."""
    return floor(hours / 24)


def utc_wall_time(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a `TIMESTAMP_NTZ` in UTC."""
    return time_literal(_EPOCH) + unix_micros(instant) * lit(MICROSECOND)


def to_local(time: Column, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Convert UTC to an IANA `zone`. Never use local times as keys: they repeat when DST ends."""
    # `convert_timezone` is equivalent but five times slower, as it looks up both zones per row.
    micros = call_function("div", time - time_literal(_EPOCH), lit(MICROSECOND))
    return utc_wall_time(from_utc_timestamp(timestamp_micros(micros), lit(zone)))


def time_from_parts(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    """Build a timestamp from digit strings with a four-digit year; return null if invalid."""
    text = concat(
        year, lit("-"), month, lit("-"), day, lit("T"), hour, lit(":"), minute
    )
    return _try_parse_timestamp(text, r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?\z")


def parse_iso_minute(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm` timestamp; return null for other formats or invalid times."""
    return _try_parse_timestamp(text, _ISO_MINUTE_PATTERN)


def pull_stamp(time: Column) -> Column:
    """Format `time` as `yyyyMMddTHHmmssZ`, the stamp that identifies a pull."""
    truncated_text = substring(time.cast("string"), 1, 19)
    return concat(translate(truncated_text, " -:", "T"), lit("Z"))


def run_id(time: Column) -> Column:
    """Return the numeric `yyyyMMddHHmmss` ID of the fetch run that starts at `time`."""
    return translate(pull_stamp(time), "TZ", "").cast("long")


def parse_pull_stamp(text: Column) -> Column:
    """Parse a `yyyyMMddTHHmmssZ` pull stamp; return null for other formats or invalid times."""
    iso = regexp_replace(text, _PULL_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6")
    return when(text.rlike(_PULL_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))


def _try_parse_timestamp(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
