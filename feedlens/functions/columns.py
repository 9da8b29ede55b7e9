"""Calendar, bucketing, labelling and hashing expressions.

Days and buckets are computed from the instant itself, so they are UTC whatever the session
time zone. Range predicates on ``time`` use timestamp literals so that they reach the parquet
scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
UTC = dt.timezone.utc


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a date, naive datetime (read as UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def utc_date(col: str | Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def floor_time(col: str | Column, minutes: int = 15) -> Column:
    """Start of the ``minutes``-long interval holding a timestamp (epoch aligned)."""
    c = F.col(col) if isinstance(col, str) else col
    step = minutes * 60_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / step) * step)


def floor_instant(value, minutes: int = 15) -> dt.datetime:
    t = as_instant(value)
    step = minutes * 60
    return dt.datetime.fromtimestamp(int(t.timestamp() // step) * step, UTC)


def time_in_days(col: str, start, end_exclusive) -> Column:
    """``start <= day(col) < end_exclusive`` as a timestamp range; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(as_instant(as_date(start))))
    if end_exclusive is not None:
        cond = cond & (F.col(col) < F.lit(as_instant(as_date(end_exclusive))))
    return cond


def time_between(col: str, start=None, end_exclusive=None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(as_instant(start)))
    if end_exclusive is not None:
        cond = cond & (F.col(col) < F.lit(as_instant(end_exclusive)))
    return cond


def monday(col: str | Column) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "week")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def count_action(name: str, col: str = "action") -> Column:
    return F.count_if(F.col(col) == F.lit(name))


def gender_label(col: str = "gender") -> Column:
    """'Male' for 0, 'Female' for any other value, 'unknown' when missing."""
    g = F.col(col)
    return F.when(g.isNull(), "unknown").when(g == 0, "Male").otherwise("Female")


# Right-closed age bands over (0, 200]: upper bound of each band and its label.
AGE_BANDS = [(18, "0-18"), (25, "18-25"), (35, "25-35"), (50, "35-50"), (200, "50+")]


def age_band(col: str = "age", bands=AGE_BANDS) -> Column:
    """Right-closed band of an age; 0 or less, above the last bound, or NULL is 'unknown'."""
    a = F.col(col)
    expr = F.when(a.isNull() | (a <= 0), "unknown")
    for upper, label in bands:
        expr = expr.when(a <= upper, label)
    return expr.otherwise("unknown")


def md5_u32(*parts: Column) -> Column:
    """The first 8 hex digits of MD5 over the parts joined by ':', as an unsigned integer."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform_from_hash(h: Column) -> Column:
    """A uniform draw in (0, 1) from a 32-bit unsigned hash."""
    return (h.cast("double") + 0.5) / 4294967296.0
