"""Run-date parameters and publication timestamps."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PARAM = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
# Publication times are accepted only in this exact form, read as UTC.
PUBLISHED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# 'X' reads the trailing Z as a zero offset, so parsing does not depend on the
# session time zone.
PUBLISHED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
MICROS_PER_DAY = 86_400_000_000
RUN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_run_date(value: str) -> dt.date:
    """Validate a ``yyyy-MM-dd`` parameter; raise before any Spark work."""
    if not isinstance(value, str) or not DATE_PARAM.match(value):
        raise ValueError(f"run date {value!r} is not yyyy-MM-dd")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"run date {value!r} is not a calendar date") from exc


def parse_date_range(start: str, end: str | None = None) -> tuple[dt.date, dt.date]:
    """Both bounds validated; ``end`` defaults to ``start`` and may not precede it."""
    first = parse_run_date(start)
    last = parse_run_date(end) if end is not None else first
    if last < first:
        raise ValueError(f"range end {end} is before start {start}")
    return first, last


def published_ts(c: Column | str) -> Column:
    """``published_at`` as a UTC timestamp; null for any other text form."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(PUBLISHED_PATTERN),
                  F.try_to_timestamp(col, F.lit(PUBLISHED_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(d: Column | str, days_after: int = 0) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date (plus whole days)."""
    col = F.col(d) if isinstance(d, str) else d
    return (F.unix_date(col).cast("long") + F.lit(days_after)) * F.lit(MICROS_PER_DAY)


def run_date_of_text(c: Column | str) -> Column:
    """A text run date as a date when it is ``yyyy-MM-dd`` and real, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(RUN_DATE_PATTERN),
                  F.try_to_date(col, "yyyy-MM-dd"))
