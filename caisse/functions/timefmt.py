"""Time text: strict ISO parsing, ISO formatting and epoch seconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local ISO time: date, 'T', time, optional 1 to 6 fraction digits, no zone.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Same, with an optional trailing 'Z'.
ISO_LOCAL_OR_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"


def parse_iso_utc(text: Column, allow_z: bool = False) -> Column:
    """Strict ISO text read as a UTC timestamp; NULL when the text is not allowed or not a real time.

    The text must match the ISO shape exactly (no space separator, no offset,
    no day/month/year form).  A 'Z' is appended before the cast so the value
    is read as UTC whatever the session time zone; impossible dates such as
    30 February give NULL.
    """
    pattern = ISO_LOCAL_OR_Z if allow_z else ISO_LOCAL
    bare = F.regexp_replace(text, "Z$", "") if allow_z else text
    return F.when(text.rlike(pattern), F.concat(bare, F.lit("Z")).try_cast("timestamp"))


def iso_timestamp(ts: Column) -> Column:
    """ISO text without zone: six fraction digits, or none when they are all zero."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch with microsecond fraction, as DECIMAL(16,6)."""
    return (F.unix_micros(ts.cast("timestamp")).cast("decimal(20,0)")
            / F.lit(1000000)).cast("decimal(16,6)")


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in hours, with fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3600e6)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, with fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def utc_micros(moment: dt.datetime) -> int:
    """Microseconds since 1970; a time without a zone is UTC, whatever the machine's own zone."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return round(aware.timestamp() * 1_000_000)
