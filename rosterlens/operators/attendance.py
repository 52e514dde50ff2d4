"""Timecards: site resolution, assignment matching and the present measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions import is_live_at, not_true, site_allowed, timestamp_lit
from rosterlens.params import RunParams, day_chosen

KEY = ["day", "facility_id", "contract_type"]
RESOLVED_COLUMNS = ["employee_id", "day", "is_deleted", "absence_id", "assignment_id", "facility_id"]
MATCH_COLUMNS = ["employee_id", "day", "facility_id", "assignment_id", "contract_type", "provider_id", "matched"]


def applied_in_window(params: RunParams):
    """Calendar day of ``applied_for`` inside the window, as a range on the raw timestamp
    so that the bounds reach the Parquet scan."""
    start = timestamp_lit(dt.datetime.combine(params.window_start, dt.time()))
    end = timestamp_lit(dt.datetime.combine(params.window_end + dt.timedelta(days=1), dt.time()))
    inside = (F.col("applied_for") >= start) & (F.col("applied_for") < end)
    chosen = day_chosen(F.to_date("applied_for"), params)
    return inside if chosen is None else inside & chosen


def resolve_timecards(timecards: DataFrame, *more: Column) -> DataFrame:
    """Lifts absence and assignment ids out of their structs and resolves the site.

    The site is the planned one, else that of the first punch as stored (NULL when there
    is no punch or that punch has no site; later punches are not consulted). ``more`` adds columns.
    """
    return timecards.select(
        "employee_id",
        F.to_date("applied_for").alias("day"),
        "is_deleted",
        F.col("absence.id").alias("absence_id"),
        F.col("assignment.id").alias("assignment_id"),
        F.coalesce(
            F.col("expected_work_day.facility_id"), F.get(F.col("punches"), 0).getField("facility_id")
        ).alias("facility_id"),
        *more,
    )


def timecard_resolved(timecards: DataFrame, params: RunParams, *more: Column) -> DataFrame:
    """Resolved timecards whose day lies in the window; repeats kept."""
    return resolve_timecards(timecards.where(applied_in_window(params)), *more)


def present_timecards(resolved: DataFrame, sites) -> DataFrame:
    """Cards that count as presence: not deleted, no absence, at an allowed site."""
    return resolved.where(
        not_true(F.col("is_deleted")) & F.col("absence_id").isNull() & site_allowed(F.col("facility_id"), sites)
    )


def live_assignments(assignments: DataFrame, as_of: dt.datetime) -> DataFrame:
    return assignments.select(
        F.col("id").alias("_assignment_key"),
        "contract_type",
        "provider_id",
        "deleted_at",
        (not_true(F.col("is_deleted")) & is_live_at(F.col("deleted_at"), as_of)).alias("_live"),
    )


def timecard_assignment_match(
    present: DataFrame, assignments: DataFrame, as_of: dt.datetime, more: tuple[str, ...] = ()
) -> DataFrame:
    """Present cards with their assignment's contract type and provider.

    A card whose assignment is deleted (flag set, or deleted at or before ``as_of``) is
    dropped; a card whose id matches no assignment is kept with NULLs, and so is a card
    without assignment. The filter runs after the left join, so a card on a deleted
    assignment is dropped rather than turned into an unmatched one.

    The cards are read once. Assignments grow with the staff, so they are merged on the executors
    rather than gathered on the driver for a broadcast. Cards without an assignment id go through the
    left join too; the second key, which changes no match, spreads them by employee. ``more`` names
    further columns to keep, of the cards or ``deleted_at`` of the assignment.
    """
    known = live_assignments(assignments, as_of).hint("merge")
    same = present["assignment_id"] == known["_assignment_key"]
    spread = F.coalesce(present["assignment_id"], present["employee_id"]) == known["_assignment_key"]
    return (
        present.join(known, same & spread, "left")
        .where(F.col("_assignment_key").isNull() | F.col("_live"))
        .withColumn("matched", F.col("_assignment_key").isNotNull())
        .select(*MATCH_COLUMNS, *more)
    )


def attendance_bucket():
    """with_provider, no_provider (unmatched ids included) or no_shift."""
    return (
        F.when(F.col("assignment_id").isNull(), F.lit("no_shift"))
        .when(F.col("provider_id").isNotNull(), F.lit("with_provider"))
        .otherwise(F.lit("no_provider"))
    )


def attendance_counts(matched: DataFrame) -> DataFrame:
    """Distinct present employees per day, site and contract type, in three groups.

    Rather than three distinct counts (which Spark would evaluate by copying every row
    three times), cards are first reduced to one row per employee and key with three
    flags, then the flags are counted. One employee may count in several groups.
    """
    has_id = F.col("assignment_id").isNotNull()
    per_employee = matched.groupBy(*KEY, "employee_id").agg(
        F.max(has_id & F.col("provider_id").isNotNull()).alias("_wp"),
        F.max(has_id & F.col("provider_id").isNull()).alias("_np"),
        F.max(~has_id).alias("_ns"),
    )
    return per_employee.groupBy(*KEY).agg(
        F.count_if("_wp").alias("present_with_provider"),
        F.count_if("_np").alias("present_no_provider"),
        F.count_if("_ns").alias("present_no_shift"),
    )


def restrict_to_facilities(resolved: DataFrame, facilities: DataFrame) -> DataFrame:
    """Cards whose resolved site equals, exactly, one of ``facilities.facility_id``.

    The distinct codes are as few as there are sites, so they travel to the cards. Dealing the cards out by
    site instead would put all of a busy site into one task.
    """
    codes = F.broadcast(facilities.select("facility_id").distinct())
    return resolved.join(codes, "facility_id", "left_semi").select(*resolved.columns)


def timecard_exclusion_counts(resolved: DataFrame, assignments: DataFrame, params: RunParams) -> DataFrame:
    """Per day, how many cards each attendance rule removes; buckets sum to the total.

    Each card lands in the first bucket that applies: deleted, absent, no_site,
    other_site, dead_assignment (matched to a deleted assignment), else kept.
    """
    stage = (
        F.when(F.coalesce(F.col("is_deleted"), F.lit(False)), "deleted")
        .when(F.col("absence_id").isNotNull(), "absent")
        .when(F.col("facility_id").isNull(), "no_site")
        .when(~site_allowed(F.col("facility_id"), params.sites), "other_site")
    )
    known = live_assignments(assignments, params.as_of)
    staged = resolved.join(known, resolved["assignment_id"] == known["_assignment_key"], "left").select(
        "day",
        F.coalesce(stage, F.when(~F.col("_live"), F.lit("dead_assignment")), F.lit("kept")).alias("_stage"),
    )
    buckets = ["deleted", "absent", "no_site", "other_site", "dead_assignment", "kept"]
    return (
        staged.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total"),
            *[F.count_if(F.col("_stage") == b).alias(b) for b in buckets],
        )
    )


def _shape(value: Column, kind: T.DataType) -> list[Column]:
    """Where a value is NULL and how long its lists are: what a hash of the value passes over."""
    shape = [value.isNull()]
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            shape += _shape(value[field.name], field.dataType)
    elif isinstance(kind, T.ArrayType):
        shape += [F.size(value), F.transform(value, lambda item: F.struct(*_shape(item, kind.elementType)))]
    return shape


def duplicate_timecards(timecards: DataFrame) -> DataFrame:
    """Cards stored more than once, identical in every column including nested ones.

    Cards of the same employee and moment are told apart by 128 bits of hashes over all their columns, so
    only these numbers are held in memory and shuffled, not the nested rows. Grouping combines copies
    map-side, so even a row copied millions of times reaches the shuffle once per task.
    """
    shape = [part for field in timecards.schema.fields for part in _shape(F.col(field.name), field.dataType)]
    hashes = [F.xxhash64(F.lit(seed), *shape, *timecards.columns).alias(f"_hash_{seed}") for seed in (1, 2)]
    return (
        timecards.groupBy("employee_id", "applied_for", *hashes)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("employee_id", "applied_for", "copies")
    )


def late_timecards(timecards: DataFrame, params: RunParams) -> DataFrame:
    """Cards updated after their day was reported (the run on the next day at 00:00)."""
    day = F.to_date("applied_for")
    cutoff = F.date_add(day, 1).cast("timestamp_ntz")
    return timecards.where(applied_in_window(params)).select(
        "employee_id",
        day.alias("day"),
        "updated_at",
        F.datediff(F.to_date("updated_at"), day).alias("days_late"),
        cutoff.alias("_cutoff"),
    ).where(F.col("updated_at") > F.col("_cutoff")).drop("_cutoff")
