"""Time expressions: bound text, export text and whole-second arithmetic.

Two text forms are used throughout:

- *bound text*, ``yyyy-MM-dd'T'HH:mm:ss``: query window bounds and saved
  progress, whole seconds with no zone (always UTC here);
- *export text*, ``yyyy-MM-dd HH:mm:ss.SSS +hh:mm``: event times in export
  responses, milliseconds and an explicit offset.

All expressions are built-in Spark functions, so they stay inside
whole-stage code generation.  They assume a UTC session (see
``eventfeed.session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bound text as saved in progress and sent as window bounds.
BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Export text: milliseconds, a space and a +hh:mm offset.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS xxx"
# Shape check for bound text: exactly 19 characters, no padding, fraction or zone.
BOUND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal; text is read in the (UTC) session zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def format_bound(c: Column | str) -> Column:
    """Timestamp as bound text; any fraction is truncated."""
    return F.date_format(_col(c), BOUND_FORMAT)


def parse_bound(c: Column | str) -> Column:
    """Bound text to a timestamp, or null unless the text is exactly a real
    ``yyyy-MM-dd'T'HH:mm:ss`` date-time (no padding, fraction or zone)."""
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit(BOUND_FORMAT))
    exact = text.rlike(BOUND_SHAPE) & (F.date_format(parsed, BOUND_FORMAT) == text)
    return F.when(exact, parsed)


def format_event_time(c: Column | str) -> Column:
    """Timestamp as export text; milliseconds truncated, offset ``+00:00``."""
    return F.date_format(_col(c), EVENT_TIME_FORMAT)


def parse_event_time(c: Column | str) -> Column:
    """Export text back to a timestamp, honouring its offset; null if unreadable."""
    return F.try_to_timestamp(_col(c), F.lit(EVENT_TIME_FORMAT))


def epoch_seconds_text_to_ts(c: Column | str) -> Column:
    """Whole epoch seconds held as text (``_indextime``) to a timestamp."""
    return F.timestamp_seconds(_col(c).try_cast("bigint"))


def epoch_micros(c: Column | str) -> Column:
    return F.unix_micros(_col(c))


def epoch_ms(c: Column | str) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(_col(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return trunc_div(epoch_micros(end) - epoch_micros(start), MICROS_PER_SECOND)


def trunc_div(numerator: Column, divisor: int) -> Column:
    """Exact integer division truncating toward zero (``%`` keeps the dividend's sign)."""
    d = F.lit(divisor)
    return ((numerator - numerator % d) / d).cast("bigint")


def floor_div(numerator: Column, divisor: int) -> Column:
    """Exact integer division rounding toward negative infinity."""
    d = F.lit(divisor)
    return ((numerator - F.pmod(numerator, d)) / d).cast("bigint")


def add_seconds(c: Column | str, seconds: Column | int) -> Column:
    """Timestamp plus a number of seconds."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(epoch_micros(c) + secs.cast("bigint") * F.lit(MICROS_PER_SECOND))


def floor_to_window(c: Column | str, origin: str | dt.datetime, width_seconds: int) -> Column:
    """Start of the fixed window ``[origin + k*width, origin + (k+1)*width)`` holding ``c``.

    Exact at microsecond precision; times before ``origin`` get earlier windows.
    """
    width = F.lit(width_seconds * MICROS_PER_SECOND)
    origin_us = epoch_micros(ts_lit(origin))
    offset = epoch_micros(c) - origin_us
    return F.timestamp_micros(origin_us + offset - F.pmod(offset, width))
