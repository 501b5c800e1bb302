"""Strict ISO date parsing and day arithmetic.

Exports carry dates as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text. A
value in any other shape is a broken export: parsing raises instead of
guessing, so a refresh stops before it overwrites anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally with a time of day (space or 'T'), optional fraction.
ISO_DATE_PATTERN: str = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"

MICROS_PER_DAY = 86_400 * 1_000_000

# Reporting date of the shop's refresh: ages and recency are measured to it.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str, name: str | None = None) -> Column:
    """Parse ISO text to ``timestamp_ntz``; null stays null, junk raises.

    The check runs inside the generated code, so it costs nothing beyond the
    parse itself and fails the task (and the job) on the first bad value.
    """
    label = name or (c if isinstance(c, str) else "date")
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        c.rlike(ISO_DATE_PATTERN), F.to_timestamp_ntz(c)
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unparsable date in {label}: "), c)).cast("timestamp_ntz")
    )


def parse_dated(c: Column | str, pattern: str | None = None, name: str | None = None) -> Column:
    """Parse text in the given format (ISO if none) to ``timestamp_ntz``; null stays null, anything else raises."""
    if pattern is None:
        return parse_iso_timestamp(c, name)
    label = name or (c if isinstance(c, str) else "date")
    c = _col(c)
    unfit = F.raise_error(F.concat(F.lit(f"date in {label} is not {pattern}: "), c)).cast("timestamp_ntz")
    return F.when(c.isNotNull(), F.coalesce(F.to_timestamp_ntz(c, F.lit(pattern)), unfit))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, whatever the session and
    process time zones (built from text, not from a zoned instant)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_of_literal(as_of: dt.datetime | None = None) -> Column:
    """The reporting instant as a ``timestamp_ntz`` literal."""
    return ntz_literal(as_of or DEFAULT_AS_OF)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def fractional_days_between(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def age_in_years(birth: Column, as_of: dt.datetime | None = None) -> Column:
    """Whole days lived, floor-divided by 365 (leap days ignored)."""
    days = whole_days_between(birth, as_of_literal(as_of))
    return F.floor(days / F.lit(365)).cast("int")
