"""Time columns that do not depend on the session time zone.

The feed sends zone-less ISO text that means UTC.  Truncations, dates and
labels here are computed from epoch seconds, so results are the same whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less ISO-8601 text with an optional fraction of 1 to 6 digits.
ISO_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_ok(text: Column | str) -> Column:
    """True when ``text`` is strict ISO text that names a real calendar time."""
    return parse_iso_utc(text).isNotNull()


def parse_iso_utc(text: Column | str) -> Column:
    """Parse strict zone-less ISO text as a UTC timestamp; null when unreadable.

    The regular expression rejects other layouts (spaces, slashes, epoch
    numbers, zones); the cast rejects impossible dates such as February 30.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_TEXT), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def canonical_text(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` text of an instant in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def _epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def utc_trunc(ts: Column | str, seconds: int) -> Column:
    """Truncate an instant to a whole multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(_epoch_seconds(ts) / seconds) * seconds)


def utc_minute(ts: Column | str) -> Column:
    return utc_trunc(ts, 60)


def utc_hour(ts: Column | str) -> Column:
    return utc_trunc(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(_epoch_seconds(ts) / 86400).cast("int"))


def hh_mm_label(ts: Column | str) -> Column:
    """Zero-padded 24-hour ``HH:mm`` of an instant in UTC."""
    secs = F.pmod(_epoch_seconds(ts), F.lit(86400))
    return F.format_string("%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"))


def hours_before(as_of: Column, hours: float) -> Column:
    return as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))


def utc_literal(text: str) -> Column:
    """A timestamp literal for zone-less text read as UTC."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
