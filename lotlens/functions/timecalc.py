"""Time arithmetic on wall-clock (``TIMESTAMP_NTZ``) columns.

All expressions are built-ins, so they stay inside whole-stage code generation, and none depends
on the session time zone.  Cutoffs are literals compared with the bare column, which lets the
parquet reader skip row groups (a function wrapped around the column would block that).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def ts_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (``F.lit`` of a datetime would give a zoned timestamp)."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def calendar_cutoff(as_of: dt.datetime, days: int) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days`` days: the start of a calendar-day look-back."""
    return dt.datetime.combine(as_of.date(), dt.time()) - dt.timedelta(days=days)


def instant_cutoff(as_of: dt.datetime, days: int) -> dt.datetime:
    """``as_of`` minus ``days`` days at the same time of day: an exact-instant look-back."""
    return as_of - dt.timedelta(days=days)


def since(col: str | Column, start: dt.datetime) -> Column:
    """``col >= start`` on the bare column; there is no upper bound, later rows stay."""
    c = F.col(col) if isinstance(col, str) else col
    return c >= ts_literal(start)


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, as a long.

    Built from the calendar fields of the value itself (date, hour, minute, seconds with
    fraction), so the result never depends on the session time zone or its daylight-saving
    shifts, which a difference of zoned timestamps would.
    """
    c = F.col(col) if isinstance(col, str) else col
    days = F.unix_date(F.to_date(c)).cast("long")
    # Seconds with their fraction as decimal(8,6); times 10^6 stays a narrow (long-backed) decimal.
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000).cast("decimal(7,0)")).cast("long")
    )


def from_micros(micros: str | Column) -> Column:
    """The wall-clock timestamp of microseconds since 1970-01-01: the inverse of ``epoch_micros``."""
    c = F.col(micros) if isinstance(micros, str) else micros
    seconds = (c.cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def days_to_micros(days: str | Column) -> Column:
    """Fractional days as whole microseconds; NULL and negative values give 0."""
    c = F.col(days) if isinstance(days, str) else days
    micros = (c * F.lit(86_400_000_000).cast("decimal(11,0)")).cast("long")
    return F.greatest(F.coalesce(micros, F.lit(0)), F.lit(0)).cast("long")


def micros_to_hours(micros: str | Column) -> Column:
    """Unrounded hours as a double."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return c.cast("double") / F.lit(float(_MICROS_PER_HOUR))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact ``floor(value / divisor)`` of a long, as a long, for a positive ``divisor``.

    ``value - pmod(value, divisor)`` is an exact multiple of ``divisor``.  For divisors of 4096
    and more the quotient of any long stays below 2^51, so one binary division lands on it and
    rounding removes the error.  Smaller divisors divide as decimals: the quotient's fraction is
    then at least 1/4096 away from the next integer, so the decimal result's 6-digit rounding can
    never cross it.
    """
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    d = F.lit(divisor).cast("long")
    multiple = value - F.pmod(value, d)
    if divisor >= 4096:
        return F.round(multiple / d).cast("long")
    return F.floor(value.cast("decimal(19,0)") / F.lit(divisor).cast("decimal(4,0)")).cast("long")


def round_half_away_div(value: Column, divisor: int) -> Column:
    """``value / divisor`` rounded half away from zero, as a long, for a long ``value``."""
    half = divisor // 2 if divisor % 2 == 0 else None
    magnitude = F.abs(value)
    if half is None:
        # Odd divisor: n/d is never exactly halfway, so rounding 2n/2d is the same question.
        q = floor_div(magnitude * 2 + F.lit(divisor), 2 * divisor)
    else:
        q = floor_div(magnitude + F.lit(half), divisor)
    return F.when(value < 0, -q).otherwise(q).cast("long")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end``, rounded half away from zero to 2 decimals.

    Computed on exact integers from the microsecond difference (hundredths of an hour rounded
    half away from zero), so no binary rounding error can move a value across a boundary.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    hundredths = round_half_away_div(micros_between(s, e), _MICROS_PER_HOUR // 100)
    return (hundredths.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(20,2)")


def hours_between_literal(start: str | Column, end: dt.datetime) -> Column:
    return hours_between(start, ts_literal(end))


def whole_seconds(col: str | Column) -> Column:
    """Seconds since the epoch with the fraction of a second dropped (floor)."""
    return floor_div(epoch_micros(col), 1_000_000)


def outage_minutes(requested: str | Column, recovered: str | Column) -> Column:
    """Whole minutes of an outage.

    Fractions of a second are dropped from both ends, the difference is taken in seconds, divided
    by 60 and rounded half away from zero (90 s give 2).  A recovery before the request gives a
    negative value, which is kept.
    """
    return round_half_away_div(whole_seconds(recovered) - whole_seconds(requested), 60)


def day_of(col: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)
