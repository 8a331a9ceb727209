"""Timestamp parsing, durations and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted timestamp layout, yyyy-MM-dd HH:mm:ss; seconds 00-59.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

SECONDS_PER_DAY = 86400.0


def parse_timestamp(c: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    Anything else -- junk, empty text, a date without time, an impossible date
    such as February 30th or hour 24 -- becomes NULL.  The layout is checked
    with a pattern and the parts go through ``try_make_timestamp_ntz``, which
    rejects impossible dates without raising and ignores the session time zone.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    made = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)")
    )
    return F.when(c.rlike(TIMESTAMP_TEXT), made).otherwise(F.lit(None).cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Signed elapsed seconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("SECOND", start, end)


def days_between(start: Column, end: Column, digits: int = 1) -> Column:
    """Signed elapsed days (seconds / 86400), rounded half to even to ``digits``.

    ``datediff`` would count calendar days; this counts elapsed time.
    """
    from marketlake.functions.numbers import round_half_even

    return round_half_even(seconds_between(start, end) / F.lit(SECONDS_PER_DAY), digits)


def strictly_before(later: Column, earlier: Column) -> Column:
    """``later < earlier``; false, never NULL, when either side is NULL."""
    return F.coalesce(later < earlier, F.lit(False))


def at_or_before(a: Column, b: Column) -> Column:
    """``a <= b``; false when either side is NULL."""
    return F.coalesce(a <= b, F.lit(False))


def date_key(c: Column) -> Column:
    """Date or timestamp -> ``yyyyMMdd`` integer; NULL stays NULL."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c: Column) -> Column:
    """Full English month name (``monthname`` abbreviates)."""
    return F.date_format(c, "MMMM")


def day_name(c: Column) -> Column:
    """Full English day name."""
    return F.date_format(c, "EEEE")


def iso_weekday(c: Column) -> Column:
    """ISO weekday: Monday = 1 ... Sunday = 7."""
    return (F.weekday(c) + 1).cast("int")


def month_label(month_name_col: Column, year_col: Column) -> Column:
    """``'Oct 2017'``: first three letters of the month name, a space, the year."""
    return F.concat(F.substring(month_name_col, 1, 3), F.lit(" "), year_col.cast("string"))
