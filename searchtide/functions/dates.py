"""Date and time SQL expressions, all independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

EPOCH = datetime(1970, 1, 1)


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE'{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a naive UTC datetime as a SQL `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ'{timestamp.isoformat()}'"


def interval_literal(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def local_date(timestamp: str, zone: str) -> str:
    """Return SQL for the date of a UTC timestamp in `zone`, accounting for daylight saving time.

    `convert_timezone` would be more concise, but it repeats the time zone lookup for every row.
    """
    if zone == "UTC":
        return f"CAST({timestamp} AS date)"
    instant = f"timestamp_seconds({time_bucket(timestamp, timedelta(seconds=1))})"
    local_seconds = f"unix_seconds(from_utc_timestamp({instant}, '{zone}'))"
    return f"date_from_unix_date(CAST(floor({local_seconds} / 86400) AS int))"


def on_or_after(timestamp: str, zone: str, day: date) -> str:
    """Return a SQL predicate that checks whether a UTC timestamp is on or after `day` in `zone`.

    Converts the start of the day instead of the timestamp column to allow predicate pushdown.
    """
    midnight = timestamp_literal(datetime.combine(day, time()))
    return f"{timestamp} >= convert_timezone('{zone}', 'UTC', {midnight})"


def in_time_range(
    timestamp: str, since: datetime | None, before: datetime | None
) -> str:
    """Return a SQL predicate for `since <= timestamp < before`; None means unbounded."""
    lower = f"{timestamp} >= {timestamp_literal(since)}" if since else "true"
    upper = f"{timestamp} < {timestamp_literal(before)}" if before else "true"
    return f"({lower} AND {upper})"


def in_dates(day: str, days: Collection[date]) -> str:
    """Return a SQL `IN` predicate for `days`, with explicit min/max bounds for data skipping."""
    if not days:
        return "false"
    literals = [date_literal(d) for d in sorted(days)]
    return f"({day} >= {literals[0]} AND {day} <= {literals[-1]} AND {day} IN ({', '.join(literals)}))"


def week_start(day: str) -> str:
    """Return SQL that truncates a date to the start of its week (Monday)."""
    return f"trunc({day}, 'week')"


def month_start(day: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return SQL for the number of whole `width` intervals from the Unix epoch to a timestamp."""
    return f"(({timestamp} - {timestamp_literal(EPOCH)}) div {interval_literal(width)})"
