"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


LOG_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}) UTC\z"


def parse_log_time(text: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS UTC' as a UTC timestamp; null when not in that form."""
    t = _col(text)
    parts = [F.regexp_extract(t, LOG_TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(
        t.rlike(LOG_TIME_PATTERN),
        F.try_make_timestamp(*parts, F.lit("UTC")),
    )
