"""Roster bookings: liveness, matching to approved demand and the rostered measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import is_live_at

KEY = ["day", "facility_id", "contract_type"]
MATCH_COLUMNS = ["person_id", "detail_id", "day", "facility_id", "contract_type", "schedule_id"]


def live_roster(roster: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bookings never deleted, or deleted only after ``as_of``.

    Deletion is judged at run time, not on the reported day: a booking deleted before
    ``as_of`` is gone from every day.
    """
    return roster.where(is_live_at(F.col("deleted_at"), as_of))


def roster_demand_match(
    roster: DataFrame,
    lines: DataFrame,
    as_of: dt.datetime,
    distinct: bool = True,
    days: tuple[dt.date, ...] | None = None,
    window: tuple[dt.date, dt.date] | None = None,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """Live bookings matched to approved demand on the same line and day.

    ``lines`` are approved lines clamped to the window (see ``approved_lines``). The roster
    joins them on the line id as text, compared exactly, so ``'0123'`` or ``'123 '`` match
    nothing. Only the overlap of the booking with the clamped line is expanded into days,
    after the join, so long bookings never generate days outside the window. Site,
    contract type and schedule come from the demand side. ``days``, when given, keeps only
    those days. ``window`` (the run's first and last day) drops bookings that end before it
    or start after it on the raw columns, so Parquet can skip them; such bookings could not
    overlap a clamped line anyway. Lines grow with the bookings, so the two are merged on the executors
    rather than gathered on the driver for a broadcast. ``more`` names further columns of the bookings
    or lines to keep.
    """
    lo, hi = F.to_date("from_date"), F.to_date("to_date")
    usable = F.col("detail_id").isNotNull() & lo.isNotNull() & hi.isNotNull() & (lo <= hi)
    if window is not None:
        usable = usable & (F.col("from_date") <= F.lit(window[1])) & (F.col("to_date") >= F.lit(window[0]))
    own = [column for column in more if column in roster.columns]
    bookings = live_roster(roster, as_of).where(usable).select("person_id", "detail_id", lo.alias("r_lo"), hi.alias("r_hi"), *own)
    joined = bookings.join(lines.hint("merge"), bookings["detail_id"] == lines["detail_key"], "inner").select(
        "person_id",
        bookings["detail_id"],
        "facility_id",
        "contract_type",
        "schedule_id",
        F.greatest("r_lo", "lo").alias("o_lo"),
        F.least("r_hi", "hi").alias("o_hi"),
        *more,
    )
    matched = joined.where(F.col("o_lo") <= F.col("o_hi")).select(
        "person_id",
        "detail_id",
        F.explode(F.sequence("o_lo", "o_hi")).alias("day"),
        "facility_id",
        "contract_type",
        "schedule_id",
        *more,
    )
    if days is not None:
        matched = matched.where(F.col("day").isin(list(days)))
    return matched.distinct() if distinct else matched


def person_day_workable(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per booked person, day, site and contract type, flagged when any of the
    person's matched lines is workable that day."""
    return (
        matches.join(calendar, ["schedule_id", "day"], "left")
        .groupBy(*KEY, "person_id")
        .agg(F.max(F.coalesce(F.col("n_workable"), F.lit(0)) > 0).alias("workable"))
    )


def roster_measures(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct people booked per day, site and contract type, overall and on workable days.

    Distinct counting runs in two aggregations: first to one row per person and key
    (shuffled on the person too, so a busy site-day spreads over many tasks), then a
    count per key, which is combined map-side before its shuffle.
    """
    return (
        person_day_workable(matches, calendar)
        .groupBy(*KEY)
        .agg(
            F.count_if(F.col("workable")).alias("rostered_workable"),
            F.count(F.lit(1)).alias("rostered_total"),
        )
    )


def rostered_total(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*KEY).agg(F.count_distinct("person_id").alias("rostered_total"))


def rostered_workable(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    return (
        person_day_workable(matches, calendar)
        .where(F.col("workable"))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("rostered_workable"))
    )


def workable_bookings(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Matches whose line is workable on the day (at least one workable entry)."""
    return matches.join(calendar.where(F.col("n_workable") > 0), ["schedule_id", "day"], "left_semi")


def roster_orphans(roster: DataFrame, requirements: DataFrame) -> DataFrame:
    """Bookings whose line id text matches no request line, with the likely cause.

    ``null`` for a NULL id; ``format`` when the id matches a line after trimming spaces and
    leading zeros; ``unknown`` otherwise.
    """
    line_keys = (
        requirements.select(F.explode("details.id").alias("id"))
        .where(F.col("id").isNotNull())
        .select(F.col("id").cast("string").alias("key"))
        .distinct()
    )
    orphans = roster.join(line_keys, roster["detail_id"] == line_keys["key"], "left_anti")
    stripped = F.regexp_replace(F.trim(F.col("detail_id")), "^0+", "")
    normalized = F.when(
        (stripped == "") & (F.trim(F.col("detail_id")) != ""), F.lit("0")
    ).otherwise(stripped)
    tagged = orphans.withColumn("_norm", normalized)
    fixable = line_keys.select(F.col("key").alias("_norm"), F.lit(True).alias("_fixable"))
    return tagged.join(fixable, "_norm", "left").select(
        "person_id",
        "detail_id",
        F.when(F.col("detail_id").isNull(), "null")
        .when(F.col("_fixable"), "format")
        .otherwise("unknown")
        .alias("cause"),
    )
