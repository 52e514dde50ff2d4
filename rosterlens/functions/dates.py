"""Date helpers: literals, inclusive range expansion, shift-cycle positions and periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_lit(value: dt.date) -> Column:
    return F.lit(value)


def timestamp_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the driver's and session's zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def expand_days(
    df: DataFrame,
    from_col: str,
    to_col: str,
    start: dt.date,
    end: dt.date,
    out: str = "day",
) -> DataFrame:
    """One row per day of the inclusive range ``[from_col, to_col]`` inside ``[start, end]``.

    Reversed ranges and NULL bounds give no rows. The range is clamped to the window
    before it is expanded, so a range of years only generates its days in the window and
    the day filter never has to sit above the generator.
    """
    lo, hi = F.to_date(F.col(from_col)), F.to_date(F.col(to_col))
    clamped_lo = F.greatest(lo, date_lit(start))
    clamped_hi = F.least(hi, date_lit(end))
    return (
        df.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi) & (lo <= date_lit(end)) & (hi >= date_lit(start)))
        .withColumn(out, F.explode(F.sequence(clamped_lo, clamped_hi)))
    )


def cycle_slot(day: Column, start_date: Column, cycle_days: Column) -> Column:
    """The 1-based day of a rotating cycle that ``day`` falls on.

    The whole-day difference from the cycle start is taken modulo the cycle length with
    the sign of the difference, so days before the start mostly give 0 or less and match
    no numbered shift. A zero or NULL cycle length gives NULL.
    """
    return F.try_mod(F.datediff(day, start_date), cycle_days) + F.lit(1)


def week_start(day: Column) -> Column:
    """The Monday of the ISO week holding ``day``."""
    return F.to_date(F.date_trunc("week", day))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
