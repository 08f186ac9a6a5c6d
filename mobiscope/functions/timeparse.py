"""Strict parsing of local wall-clock times, as Column expressions.

Raw times are text ``yyyy-MM-dd HH:mm:ss`` in local time without a zone. A
value is accepted only when, after removing surrounding white space, it has
exactly that layout (four-digit year, two-digit other fields) and names a real
calendar date and a time from 00:00:00 to 23:59:59. Everything is built from
``timestamp_ntz`` arithmetic, which never consults the session time zone, so
results are the same whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobiscope.config import UTC_OFFSET_HOURS

# White space removed around a raw time: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# Exact layout of a raw local time: four-digit year, two-digit other fields.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(text, F.lit(WHITESPACE))


def parse_local_time(text: Column) -> Column:
    """Local time as ``timestamp_ntz``, or NULL when ``text`` is not a valid local time.

    The pattern fixes the layout (so fractions, a ``T``, unpadded fields or
    extra text are rejected); the cast then rejects impossible values such as
    February 30, hour 24 or second 60, and never consults the session zone.
    """
    s = strip_spaces(text)
    return F.when(F.regexp_like(s, F.lit(LOCAL_TIME_PATTERN)), s.try_cast("timestamp_ntz"))


def hour_start(ts: Column) -> Column:
    """The local clock hour holding ``ts`` (a ``timestamp_ntz``)."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def second_of_hour(ts: Column) -> Column:
    """Seconds since the start of the clock hour, 0..3599."""
    return F.minute(ts) * 60 + F.second(ts)


def local_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to the wall time ``ts``, without any zone."""
    return F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600 + second_of_hour(ts)


def utc_epoch_seconds(local_ts: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Epoch seconds of the instant at local wall time ``local_ts`` (local = UTC + offset)."""
    return local_seconds(local_ts) - offset_hours * 3600


def instant_seconds(instant: Column) -> Column:
    """Epoch seconds, with fractions, of a ``timestamp`` instant."""
    return F.unix_micros(instant) / 1e6
