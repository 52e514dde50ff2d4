"""How much a day's figures still move after they were first reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import is_live_at
from rosterlens.operators.attendance import present_timecards, timecard_assignment_match, timecard_resolved
from rosterlens.operators.demand import approved_lines
from rosterlens.operators.roster import roster_demand_match
from rosterlens.params import RunParams, keep_chosen_days

KEY = ["day", "facility_id"]
FIGURES = ["requested_first", "requested_final", "booked_first", "booked_final", "present_first", "present_final"]


def _reported_at() -> Column:
    """A day is first reported at the midnight that ends it."""
    return F.date_add("day", 1).cast("timestamp_ntz")


def _people(rows: DataFrame, person: str, known_since: str, name: str, as_of: dt.datetime) -> DataFrame:
    """Distinct people per day and site in the first and in the final view."""
    not_yet_deleted = F.col("deleted_at").isNull() | (F.col("deleted_at") > _reported_at())
    per_person = rows.where(F.col(person).isNotNull()).groupBy(*KEY, person).agg(
        F.max((F.col(known_since) <= _reported_at()) & not_yet_deleted).alias("_first"),
        F.max(is_live_at(F.col("deleted_at"), as_of)).alias("_final"),
    )
    return per_person.where(F.col("_first") | F.col("_final")).groupBy(*KEY).agg(
        F.count_if("_first").alias(f"{name}_first"), F.count_if("_final").alias(f"{name}_final")
    )


def first_report_vs_final(
    requirements: DataFrame, roster: DataFrame, timecards: DataFrame, assignments: DataFrame, params: RunParams
) -> DataFrame:
    """Requested, booked and present people per day and site, as first reported and as known at ``as_of``.

    The first view of a day knows the requests made and the cards updated by the midnight that ends it, and
    only the deletions made by then. A request or card without such a time is in the final view only.
    Both views come from one pass over each table: rows deleted before any view are left out, and each of the
    others is judged for both. A day and site are listed when either view has approved demand or a present
    person; people without an id are not counted.
    """
    earliest = min(params.as_of, dt.datetime.combine(params.window_start + dt.timedelta(days=1), dt.time()))
    lines = approved_lines(requirements, params, ("created_at",))
    line_days = keep_chosen_days(lines.withColumn("day", F.explode(F.sequence("lo", "hi"))), params)
    requested = line_days.groupBy(*KEY).agg(
        F.sum(F.when(F.col("created_at") <= _reported_at(), F.col("quantity"))).alias("requested_first"),
        F.sum("quantity").alias("requested_final"),
    )
    window = (params.window_start, params.window_end)
    bookings = roster_demand_match(roster, lines, earliest, False, params.days, window, ("created_at", "deleted_at"))
    cards = present_timecards(timecard_resolved(timecards, params, F.col("updated_at")), params.sites)
    present = timecard_assignment_match(cards, assignments, earliest, ("updated_at", "deleted_at"))
    parts = requested.unionByName(
        _people(bookings, "person_id", "created_at", "booked", params.as_of), allowMissingColumns=True
    ).unionByName(_people(present, "employee_id", "updated_at", "present", params.as_of), allowMissingColumns=True)
    return parts.groupBy(*KEY).agg(*[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in FIGURES])
