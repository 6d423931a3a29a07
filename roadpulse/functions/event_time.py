"""Column expressions over the ISO-8601 ``event_time`` text of a reading.

Event times are wall-clock times written by the sensor, e.g.
``2025-06-02T14:57:27.565656``.  Some carry a ``Z`` or ``+02:00`` style
offset, some use a space instead of ``T``.  The day and hour that count are
always the ones *written* in the text: an offset never moves a reading into
another day or hour, whatever the session time zone or daylight-saving rules.
So times are held as ``timestamp_ntz`` and offsets are dropped, not applied.

Text that is not a valid ISO-8601 date-time gives null instead of failing the
job: a strict pattern gates the text, and ``try_cast`` rejects impossible
calendar dates such as ``2025-02-30``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.util import as_column

# Accepted layout: date, ``T`` or space, time with optional seconds and fraction, and an
# optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset.  Group 1 is the wall clock.
ISO_EVENT_TIME = (
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def wall_clock(event_time: Column | str) -> Column:
    """``timestamp_ntz`` written in ``event_time``, offset ignored; null if invalid."""
    text = as_column(event_time)
    # Text that does not match gives "", which casts to null like an impossible date.
    return F.regexp_extract(text, ISO_EVENT_TIME, 1).try_cast("timestamp_ntz")


def event_date(event_time: Column | str) -> Column:
    """The calendar day written at the start of ``event_time``."""
    return F.to_date(wall_clock(event_time))


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a ``timestamp_ntz``, as ``timestamp_ntz``.

    Built from the fields rather than ``date_trunc``, which returns a
    session-zone ``timestamp`` and can shift hours around daylight-saving
    changes.
    """
    t = as_column(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def event_hour(event_time: Column | str) -> Column:
    """The written date and hour of ``event_time`` as ``timestamp_ntz``."""
    return hour_start(wall_clock(event_time))


def hour_of_day(event_time: Column | str) -> Column:
    """The hour 0-23 written in ``event_time``."""
    return F.hour(wall_clock(event_time))


# Hours whose readings count as rush hour: 07:00-09:59 and 17:00-19:59.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def is_rush_hour(event_time: Column | str) -> Column:
    """True in rush hours by the written clock, false otherwise, null if invalid."""
    return hour_of_day(event_time).isin(*RUSH_HOURS)


def format_iso(ts: Column | str) -> Column:
    """Render a ``timestamp_ntz`` as ISO text the way readings write it.

    ``YYYY-MM-DDTHH:MM:SS`` followed by six fraction digits, or by nothing when
    the fraction is zero.  Built from the fields: ``date_format`` would pass the
    value through the session zone and move times around daylight-saving gaps.
    """
    t = as_column(ts)
    clock = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t),
    )
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long") % 1_000_000
    fraction = F.when(micros != 0, F.format_string(".%06d", micros)).otherwise(F.lit(""))
    return F.when(t.isNotNull(), F.concat(clock, fraction))


_MICROS_PER_DAY = 86_400_000_000


def utc_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock ``timestamp_ntz`` read as UTC.

    Built from the written fields, so the session time zone never enters.
    """
    t = as_column(ts)
    day = F.unix_date(F.to_date(t)).cast("long") * _MICROS_PER_DAY
    clock = (
        F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )
    return day + clock


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a ``timestamp`` (an instant), in any session zone."""
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
