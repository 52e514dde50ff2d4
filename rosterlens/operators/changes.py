"""Which days of the report have other input rows than when they were last computed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions import date_lit
from rosterlens.operators.attendance import applied_in_window, live_assignments
from rosterlens.operators.demand import approved_lines
from rosterlens.operators.roster import live_roster
from rosterlens.operators.schedules import schedule_calendar
from rosterlens.params import RunParams
from rosterlens.sources.tables import StaffingTables


def _row_hash(table: str, *columns: Column | str) -> Column:
    """A hash of a row that tells NULLs apart by column, as a number that can be summed exactly."""
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(F.lit(table), *values, *[v.isNull() for v in values]).cast("decimal(20,0)")


def _from_to(rows: DataFrame, first: Column, last: Column, value: Column) -> DataFrame:
    """``value`` from ``first`` through ``last``, as the two days on which the running total changes."""
    steps = F.array(F.struct(first.alias("day"), value.alias("step")), F.struct(F.date_add(last, 1).alias("day"), (-value).alias("step")))
    return rows.select(F.inline(steps))


def input_fingerprints(tables: StaffingTables, params: RunParams) -> DataFrame:
    """``day`` and ``fingerprint`` of all input rows that the report of each day in the window is computed from.

    That is every timecard of the day with its assignment, and the approved lines, live bookings and
    schedules that cover it. A fingerprint is a sum of row hashes, so the order of rows does not matter and a
    repeated row counts. Date ranges are not expanded: each adds its hash on its first day and takes it away
    after its last. Only those sums, one per day, meet in one task.
    """
    spark = tables.timecard.sparkSession
    known = live_assignments(tables.assignment, params.as_of).select(
        "_assignment_key", _row_hash("assignment", "contract_type", "provider_id", "_live").alias("_assignment")
    )
    cards = tables.timecard.where(applied_in_window(params))
    cards = cards.join(known, F.col("assignment.id") == F.col("_assignment_key"), "left")
    worked = F.to_date("applied_for")
    lines = approved_lines(tables.staff_requirement, params)
    start, end = date_lit(params.window_start), date_lit(params.window_end)
    bookings = live_roster(tables.roster, params.as_of).where((F.col("from_date") <= F.least("to_date", end)) & (F.col("to_date") >= start))
    steps = [
        _from_to(cards, worked, worked, _row_hash("timecard", *tables.timecard.columns, "_assignment")),
        _from_to(lines, F.col("lo"), F.col("hi"), _row_hash("line", "detail_id", "facility_id", "contract_type", "schedule_id", "quantity")),
        _from_to(bookings, F.greatest("from_date", start), F.least("to_date", end), _row_hash("booking", "person_id", "detail_id")),
        _from_to(schedule_calendar(tables.shift_schedule, params), F.col("day"), F.col("day"), _row_hash("schedule", "schedule_id", "n_workable")),
        # Days without any input have a fingerprint as well.
        spark.range(1).select(F.explode(F.sequence(start, end)).alias("day"), F.lit(0).cast("decimal(20,0)").alias("step")),
    ]
    union = steps[0]
    for more in steps[1:]:
        union = union.unionByName(more)
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = union.groupBy("day").agg(F.sum("step").alias("step")).withColumn("total", F.sum("step").over(up_to))
    sites = "every site" if params.sites is None else ",".join(params.sites)
    return totals.where(F.col("day").between(start, end)).select(
        "day", F.concat_ws(":", F.col("total").cast("string"), F.crc32(F.lit(sites).cast("binary")).cast("string")).alias("fingerprint")
    )


def changed_days(before: dict[dt.date, str], now: dict[dt.date, str]) -> list[dt.date]:
    """Days whose fingerprint is new or different."""
    return sorted(day for day, fingerprint in now.items() if before.get(day) != fingerprint)
