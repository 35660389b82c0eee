"""Time handling: operating-day parsing, event time and Los Angeles labels.

Event time is wall-clock time without a zone (``timestamp_ntz``), so daylight
saving never shifts it.  File and folder names use the Los Angeles calendar of
the arrival instant.  Every expression here gives the same answer whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone whose calendar names archive files and snapshot folders.
LOCAL_ZONE = "America/Los_Angeles"

# English month abbreviations in calendar order, as used in OPD_DATE.
MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"

# ddMMMyyyy:HH:mm:ss, e.g. 05MAR2026:00:00:00.
_OPD_PATTERN = (
    r"^[0-9]{2}(?i:JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Larger offsets than this many seconds give no event time.
MAX_ABS_SECONDS = 9_000_000_000


def parse_opd_date(text: Column) -> Column:
    """Parse ``ddMMMyyyy:HH:mm:ss`` (month in any case) to ``timestamp_ntz``.

    Any other form, an impossible date or time, or null gives null.  The text
    is put in the order of an ISO time and cast once: generated code stays
    small, and the JVM only interprets methods that are too large.
    """
    month = ((F.instr(F.lit(MONTHS), F.upper(F.substring(text, 3, 3))) + 2) / 3).cast("int")
    iso = F.concat(
        F.substring(text, 6, 4), F.lit("-"), month.cast("string"), F.lit("-"), F.substring(text, 1, 2),
        F.lit(" "), F.substring(text, 11, 8),
    )
    return F.when(text.rlike(_OPD_PATTERN), iso.try_cast("timestamp_ntz"))


def event_timestamp(opd: Column, act_time: Column) -> Column:
    """Operating day plus ``act_time`` seconds on the wall clock, to the microsecond."""
    offset = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), act_time.try_cast("decimal(18,6)"))
    return F.when(F.abs(act_time) <= F.lit(MAX_ABS_SECONDS), opd + offset)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def local_wall_clock(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """The instant as wall-clock time in ``zone`` (daylight saving applied)."""
    seconds = (F.unix_micros(instant.cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_day_label(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """``yyyyMMdd`` of the instant's calendar day in ``zone``."""
    return F.date_format(local_wall_clock(instant, zone), "yyyyMMdd")


def local_time_label(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """``yyyyMMdd_HHmmss`` of the instant in ``zone``, truncated to the second."""
    return F.date_format(local_wall_clock(instant, zone), "yyyyMMdd_HHmmss")


def wall_micros(time: Column) -> Column:
    """Microseconds of a wall-clock time since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def from_wall_micros(micros: Column) -> Column:
    """The wall-clock time of :func:`wall_micros`."""
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
