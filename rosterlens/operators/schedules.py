"""Rotating shift schedules: live schedules, workable entries and the workable calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import cycle_slot, date_lit, not_true
from rosterlens.params import RunParams


def live_schedules(schedules: DataFrame) -> DataFrame:
    """Schedules not deleted (false or NULL), with the cycle days of their workable entries.

    ``workable_days`` keeps stored order and repeats; entries whose ``workable`` is false
    or NULL are left out, and a schedule without any gets an empty list.
    """
    workable = F.transform(
        F.filter(F.col("pattern.shifts"), lambda s: s["workable"]), lambda s: s["cycle_day"]
    )
    return schedules.where(not_true(F.col("is_deleted"))).select(
        F.col("id").alias("schedule_id"),
        "start_date",
        F.col("pattern.cycle_days").alias("cycle_days"),
        F.coalesce(workable, F.array().cast("array<int>")).alias("workable_days"),
    )


def workable_shift_entries(schedules: DataFrame) -> DataFrame:
    """One row per shift entry with ``workable`` true, for every schedule, deleted ones too."""
    return (
        schedules.select(
            F.col("id").alias("schedule_id"),
            "is_deleted",
            F.col("pattern.cycle_days").alias("cycle_days"),
            F.explode("pattern.shifts").alias("shift"),
        )
        .where(F.col("shift.workable"))
        .select("schedule_id", "is_deleted", "cycle_days", F.col("shift.cycle_day").alias("cycle_day"))
    )


def schedule_calendar(schedules: DataFrame, params: RunParams) -> DataFrame:
    """``(schedule_id, day, n_workable)`` for live schedules and days of the window.

    ``n_workable`` counts the workable entries numbered with the day's cycle position;
    repeated entries count each time. Only days with ``n_workable > 0`` are kept. The
    result is bounded by schedules times window days, whatever the size of the demand.
    """
    slot = cycle_slot(F.col("day"), F.col("start_date"), F.col("pattern.cycle_days"))
    n = F.size(F.filter(F.col("pattern.shifts"), lambda s: s["workable"] & (s["cycle_day"] == slot)))
    window = F.sequence(date_lit(params.window_start), date_lit(params.window_end))
    if params.days is not None:
        window = F.array(*[date_lit(d) for d in params.days])
    return (
        schedules.where(not_true(F.col("is_deleted")))
        .select(F.col("id").alias("schedule_id"), "start_date", "pattern", F.explode(window).alias("day"))
        .select("schedule_id", "day", F.coalesce(n, F.lit(0)).cast("int").alias("n_workable"))
        .where(F.col("n_workable") > 0)
    )


def schedule_pattern_check(schedules: DataFrame) -> DataFrame:
    """Schedules whose pattern is not a clean cycle, one boolean column per problem."""
    shifts = F.col("pattern.shifts")
    cycle = F.col("pattern.cycle_days")
    days = F.filter(F.transform(shifts, lambda s: s["cycle_day"]), lambda d: d.isNotNull())
    flags = {
        "null_pattern": F.col("pattern").isNull(),
        "bad_cycle": cycle.isNull() | (cycle < 1),
        "repeated_day": F.coalesce(F.size(F.array_distinct(days)) < F.size(days), F.lit(False)),
        "out_of_range": F.coalesce(
            F.exists(shifts, lambda s: (s["cycle_day"] < 1) | (s["cycle_day"] > cycle)), F.lit(False)
        ),
        "no_entries": shifts.isNull() | (F.size(shifts) == 0),
        "null_workable": F.coalesce(F.exists(shifts, lambda s: s["workable"].isNull()), F.lit(False)),
    }
    any_flag = None
    for flag in flags.values():
        any_flag = flag if any_flag is None else (any_flag | flag)
    return schedules.select(
        F.col("id").alias("schedule_id"), *[c.alias(name) for name, c in flags.items()]
    ).where(any_flag)
