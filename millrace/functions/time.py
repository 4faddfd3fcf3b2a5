"""Column expressions for log times written as ISO-8601 text.

Logs write times such as ``2014-04-01T09:00:00.123Z`` or
``2014-05-16T14:48:51.386-03:00``.  The wall-clock time as written is the
event time: a zone offset is checked for shape but never applied.  Rows whose
time text does not have exactly this shape, or names a date or time that does
not exist, are unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, 'T', time, optional 1-6 digit fraction, then Z or +-HH:MM.
ISO_TS_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts_text: Column | str) -> Column:
    """Parse ISO-8601 text to ``TIMESTAMP_NTZ`` as written, offset ignored.

    Returns null when the text has the wrong shape or names an impossible
    date or time (Feb 30, hour 24, second 60), never an error.
    """
    local = F.regexp_extract(_col(ts_text), ISO_TS_PATTERN, 1)
    return F.when(local != "", local.try_cast("timestamp_ntz"))


def time_form(ts_text: Column | str) -> Column:
    """How an accepted time text is written: its length and its zone, such as ``24Z``.

    The wall-clock time and this form together are as distinct as the texts,
    and take less room.
    """
    text = _col(ts_text)
    zone = F.when(F.endswith(text, F.lit("Z")), F.lit("Z")).otherwise(F.right(text, F.lit(6)))
    return F.concat(F.length(text).cast("string"), zone)


def has_offset(ts_text: Column | str) -> Column:
    """True when the time text ends with ``+HH:MM`` or ``-HH:MM``."""
    return _col(ts_text).rlike(r"[+-]\d{2}:\d{2}$")


def has_fraction(ts_text: Column | str) -> Column:
    """True when the time text carries fractional seconds."""
    return _col(ts_text).rlike(r"T\d{2}:\d{2}:\d{2}\.")


def hour_label(ts: Column | str) -> Column:
    """Hour of day as two digits, ``00`` to ``23``.

    ``F.hour`` on a wall-clock timestamp is used rather than a formatter, so
    a daylight-saving change in the session zone cannot move the hour.
    """
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def month_label(ts: Column | str) -> Column:
    """Year and month as ``YYYY-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday of the date, 1 = Monday to 7 = Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractions kept.

    Computed on wall-clock values, so no session time zone is involved.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of a count of seconds since 1970."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86400).cast("int"))
