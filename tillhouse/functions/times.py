"""POS timestamp parsing and UTC date helpers."""

from datetime import datetime, timedelta, timezone

SECONDS_PER_DAY = 86_400

# Timestamp format used by POS terminals, e.g. 05-Jan-2026 01.30.00 PM.
_POS_TIMESTAMP_FORMAT = "dd-MMM-yyyy hh.mm.ss a"
_POS_TIMESTAMP_LENGTH = 23

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_pos_timestamp(text: str) -> str:
    """The UTC instant written as ``05-Jan-2026 01.30.00 PM``, in any letter case; else null.

    The pattern alone would also accept signed years and the year 0.
    """
    precheck = f"octet_length({text}) = {_POS_TIMESTAMP_LENGTH} AND NOT contains({text}, '-0000 ')"
    return f"IF({precheck}, try_to_timestamp(concat({text}, 'Z'), '{_POS_TIMESTAMP_FORMAT}X'), NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_midnight(date: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L)"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour in UTC."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def days_between(start: str, end: str) -> str:
    """Return the elapsed time between two timestamps in fractional days, unaffected by DST transitions."""
    return f"(unix_micros({end}) - unix_micros({start})) / {SECONDS_PER_DAY}e6"


def month_label(date: str) -> str:
    """Format a date as year and month, e.g. ``2025-01``."""
    return f"date_format({date}, 'yyyy-MM')"


def instant_from_micros(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a timezone-aware datetime without losing precision."""
    return _EPOCH + timedelta(microseconds=micros)
