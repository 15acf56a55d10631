"""Time, label and ratio expressions.

Calendar days and hours are derived from microseconds since the epoch, so they
are UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmetrics.schemas import UNKNOWN

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def day_start(day: str | Column) -> Column:
    """Midnight UTC of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(col(day)).cast("long") * MICROS_PER_DAY)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in fractional hours, microsecond precision."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / float(MICROS_PER_HOUR)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / 1_000_000.0


def nullif_empty(c: str | Column) -> Column:
    c = col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def arm_label(variant: str | Column = "variant") -> Column:
    """Arm label used by the marts: NULL becomes 'unknown', other text is kept."""
    return F.coalesce(col(variant), F.lit(UNKNOWN))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(col(den) != 0, col(num).cast("double") / col(den).cast("double"))


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO instant ('Z' or offset; none means UTC) into an aware datetime."""
    if isinstance(value, dt.datetime):
        out = value
    else:
        out = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if out.tzinfo is None:
        out = out.replace(tzinfo=dt.timezone.utc)
    return out.astimezone(dt.timezone.utc)


def instant_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    t = parse_instant(value)
    micros = int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def first_day_on_or_after(value: str | dt.datetime) -> dt.date:
    """Smallest date whose midnight UTC is at or after the instant."""
    t = parse_instant(value)
    d = t.date()
    if t.time() != dt.time(0, 0):
        d += dt.timedelta(days=1)
    return d


def utc_date_of(value: str | dt.datetime) -> dt.date:
    return parse_instant(value).date()
