"""Time parsing and calendar helpers that do not depend on the session time zone.

Every calendar field the jobs report (day, hour, week, month) is defined in UTC.
Spark's own ``date_trunc``, ``to_date`` and ``date_format`` on a timestamp follow
``spark.sql.session.timeZone``; the helpers below work on epoch microseconds
instead, so a session in any zone gives the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO 8601 date and time: date, space or T, time with optional fraction,
# optional Z or +hh:mm / -hh:mm offset.
ISO_DATE_TIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$"
# ISO 8601 date, optionally followed by a time as above.
ISO_DATE_OR_DATE_TIME = (
    r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?)?$"
)


def _canonical_instant(c: Column, pattern: str) -> Column:
    """Validate with one anchored regex, then let Spark's cast parse the text.

    The cast reads a space or T separator, a fraction and an offset; a missing
    offset would mean the session time zone, so ``Z`` is appended instead. In
    validated text an offset is either a final ``Z`` or a sign six characters
    from the end, which plain string functions detect cheaply.
    """
    has_zone = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    bare_date = F.length(c) == F.lit(10)
    suffix = F.when(bare_date, F.lit("T00:00:00Z")).when(has_zone, F.lit("")).otherwise(F.lit("Z"))
    return F.when(c.rlike(pattern), F.concat(c, suffix).try_cast("timestamp"))


def parse_utc_instant(col: str | Column) -> Column:
    """Parse ISO date-time text to a timestamp; text without an offset is UTC.

    An offset (``Z`` or ``+01:00``) is applied. Anything else, including
    ``DD/MM/YYYY`` text, surrounding blanks and impossible dates, gives null.
    """
    return _canonical_instant(as_column(col), ISO_DATE_TIME)


def parse_utc_date_or_instant(col: str | Column) -> Column:
    """Like :func:`parse_utc_instant`, but a bare date means midnight UTC."""
    return _canonical_instant(as_column(col), ISO_DATE_OR_DATE_TIME)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal for wall-clock text in UTC, e.g. ``'2021-12-25 07:00:00'``."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def epoch_micros(col: str | Column) -> Column:
    return F.unix_micros(as_column(col))


def utc_date(col: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(epoch_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(col: str | Column) -> Column:
    """``'YYYY-MM'`` of a timestamp in UTC."""
    return F.date_format(utc_date(col), "yyyy-MM")


def utc_text(col: str | Column) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC."""
    micros = epoch_micros(col)
    within_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = F.floor(within_day / F.lit(MICROS_PER_SECOND))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", utc_date(col).cast("string"), F.floor(seconds / 3600), F.floor(seconds / 60) % 60,
        seconds % 60, within_day % F.lit(MICROS_PER_SECOND),
    )


def utc_hour_start(col: str | Column) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    hours = F.floor(epoch_micros(col) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def utc_day_start(day: str | Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(as_column(day)).cast("long") * F.lit(MICROS_PER_DAY))


def monday_on_or_before(day: str | Column) -> Column:
    """The Monday on or before a date (``dayofweek`` is 1 for Sunday, 2 for Monday)."""
    d = as_column(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(month: str | Column) -> Column:
    """First day of a ``'YYYY-MM'`` month, as a date."""
    return F.to_date(F.concat(as_column(month), F.lit("-01")))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds with the fraction kept (double)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def elapsed_whole_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero (bigint)."""
    diff = epoch_micros(end) - epoch_micros(start)
    return ((diff - diff % F.lit(MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("long")


def minus_days(ts: str | Column, days: int) -> Column:
    """``ts`` less whole days of 24 hours, whatever the session's time zone."""
    return F.timestamp_micros(epoch_micros(ts) - F.lit(days * 86_400 * MICROS_PER_SECOND))
