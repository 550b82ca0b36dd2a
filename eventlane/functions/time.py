"""Time helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

# Calendar text 'yyyy-MM-dd HH:mm:ss', the format the sensors and reports use.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATETIME_RE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def from_micros(us) -> Column:
    return F.timestamp_micros(_col(us))


def floor_time(ts, width_us: int, offset_us: int = 0) -> Column:
    """Start of the epoch-aligned interval of ``width_us`` holding ``ts``."""
    us = micros(ts)
    return from_micros(us - F.pmod(us - offset_us, F.lit(width_us)))


def format_in_zone(ts, zone: str = "UTC", fmt: str = DATETIME_FORMAT) -> Column:
    """Wall-clock text of an instant in ``zone``, independent of the session zone."""
    seconds = micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    utc = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.date_format(wall, fmt)


def format_utc(ts, fmt: str = DATETIME_FORMAT) -> Column:
    """UTC calendar text of an instant.

    The default format is assembled from integer arithmetic, a DATE cast and a
    list of two-digit texts, which stay inside generated code and are many times
    cheaper per row than a zone conversion followed by ``date_format``.
    """
    if fmt != DATETIME_FORMAT:
        return format_in_zone(ts, "UTC", fmt)
    return F.concat(utc_day(ts), F.lit(" "), _utc_time(ts))


def _day_number(ts) -> Column:
    return F.floor(micros(ts) / F.lit(86_400 * SECOND_US)).cast("int")


def utc_day(ts) -> Column:
    """``yyyy-MM-dd`` in UTC."""
    return F.date_from_unix_date(_day_number(ts)).cast("string")


def _utc_time(ts) -> Column:
    second = F.pmod(F.floor(micros(ts) / F.lit(SECOND_US)).cast("bigint"), F.lit(86_400)).cast("int")
    digits = F.array(*(F.lit(f"{n:02d}") for n in range(60)))
    return F.concat(digits[F.floor(second / 3600).cast("int")], F.lit(":"), digits[F.floor(second % 3600 / 60).cast("int")],
                    F.lit(":"), digits[second % 60])


def window_label(start, end, day: Column | None = None) -> Column:
    """``start --- end``, both as UTC calendar text.  The text of a day costs more
    than the rest; a column ``day`` that holds utc_day() of ``start`` saves doing it twice."""
    if day is None:
        return F.concat(format_utc(start), F.lit(" --- "), format_utc(end))
    last_day = F.when(_day_number(end) == _day_number(start), day).otherwise(utc_day(end))
    return F.concat(day, F.lit(" "), _utc_time(start), F.lit(" --- "), last_day, F.lit(" "), _utc_time(end))


def parse_utc_datetime(text) -> Column:
    """Strict 'yyyy-MM-dd HH:mm:ss' read as UTC; null for any other text or an
    impossible calendar time (month 13, Feb 30, hour 25, second 60)."""
    text = _col(text)
    parts = [F.regexp_extract(text, _DATETIME_RE, i).cast("int") for i in range(1, 7)]
    ok = text.rlike(_DATETIME_RE) & (parts[3] < 24) & (parts[4] < 60) & (parts[5] < 60)
    return F.when(ok, F.try_make_timestamp(*parts, F.lit("UTC")))
