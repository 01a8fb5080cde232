"""Durations, ages and padded intervals over zone-less timestamps.

Durations are carried as whole microseconds (``LongType``) and turned into days
or hours once, at the end, so sums are exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _time_of_day_micros(ts: Column) -> Column:
    # Microseconds since midnight, read from the wall-clock fields.
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal seconds with the fraction
    return (F.hour(ts).cast("long") * MICROS_PER_HOUR + F.minute(ts).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact ``end - start`` in microseconds; null when either side is null.

    Computed from calendar days and wall-clock fields, so zone-less timestamps
    are never converted through the session time zone (whose daylight-saving
    changes would otherwise add or remove an hour).
    """
    start, end = _c(start), _c(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * MICROS_PER_DAY + _time_of_day_micros(end) - _time_of_day_micros(start)


def micros_to_days(micros: str | Column) -> Column:
    """Microseconds as fractional days (a double)."""
    return _c(micros).cast("double") / F.lit(float(MICROS_PER_DAY))


def micros_to_hours(micros: str | Column) -> Column:
    return _c(micros).cast("double") / F.lit(float(MICROS_PER_HOUR))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Exact ``end - start`` in fractional days; negative results are kept."""
    return micros_to_days(micros_between(start, end))


def age_by_days(dob: str | Column, at: str | Column) -> Column:
    """Whole days from ``dob``'s date to ``at``'s date, integer-divided by 365.

    The division truncates toward zero, as integer division in SQL does.
    """
    days = F.datediff(F.to_date(_c(at)), F.to_date(_c(dob)))
    return ((days - days % 365) / 365).cast("int")


def _month_day_time_key(ts: Column) -> Column:
    # Position within the calendar year as one comparable number:
    # month, day of month and time of day in microseconds.
    return (F.month(ts).cast("long") * 100 + F.dayofmonth(ts)) * F.lit(MICROS_PER_DAY) \
        + _time_of_day_micros(ts)


def calendar_age(dob: str | Column, at: str | Column) -> Column:
    """Completed years from ``dob`` to ``at``.

    The year difference, less one when ``at``'s month, day and time of day come
    before ``dob``'s.  A 29 February birthday is reached on 1 March in other years.
    """
    dob, at = _c(dob), _c(at)
    years = F.year(at) - F.year(dob)
    before = _month_day_time_key(at) < _month_day_time_key(dob)
    return (years - F.when(before, 1).otherwise(0)).cast("int")


def within_padded(ts: str | Column, start: str | Column, end: str | Column,
                  pad_hours: float) -> Column:
    """``start - pad <= ts <= end + pad``, bounds included; false when any side is null."""
    pad = F.make_dt_interval(secs=F.lit(float(pad_hours) * 3600.0))
    ts, start, end = _c(ts), _c(start), _c(end)
    return F.coalesce((ts >= start - pad) & (ts <= end + pad), F.lit(False))
