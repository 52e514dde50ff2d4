"""Staffing demand: request lines, approved line-days and the requested measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import date_lit, expand_days, not_true, site_allowed
from rosterlens.params import APPROVED_STATUSES, RunParams, keep_chosen_days

KEY = ["day", "facility_id", "contract_type"]


def requirement_details_flat(requirements: DataFrame) -> DataFrame:
    """One row per request line, with its request's id and site; all statuses and dates.

    A NULL or empty list of lines gives no row; a request stored twice gives its lines twice.
    """
    return requirements.select(
        "requirement_id", F.col("facility").alias("facility_id"), F.inline("details")
    ).withColumnRenamed("id", "detail_id")


def detail_days(requirements: DataFrame, params: RunParams) -> DataFrame:
    """``(detail_id, day)`` for every line and every day of its range inside the window."""
    lines = requirements.select(F.inline("details")).select(
        F.col("id").alias("detail_id"), "from_date", "to_date"
    )
    days = expand_days(lines, "from_date", "to_date", params.window_start, params.window_end)
    return keep_chosen_days(days, params).select("detail_id", "day")


def approved_lines(requirements: DataFrame, params: RunParams, more: tuple[str, ...] = ()) -> DataFrame:
    """Approved lines at allowed sites whose range meets the window, clamped to it.

    With chosen days (``params.days``) only lines covering one of them are kept.

    One row per stored line (repeated requests repeat it), with ``lo``/``hi`` the first and
    last day of the line inside the window and ``detail_key`` the line id as decimal text,
    the form roster rows refer to it by. ``more`` names further columns of the requests to keep.
    """
    lines = (
        requirements.where(site_allowed(F.col("facility"), params.sites))
        .select(F.col("facility").alias("facility_id"), *more, F.inline("details"))
        .where(F.col("status").isin(list(APPROVED_STATUSES)))
    )
    lo, hi = F.to_date("from_date"), F.to_date("to_date")
    start, end = date_lit(params.window_start), date_lit(params.window_end)
    meets = lo.isNotNull() & hi.isNotNull() & (lo <= hi) & (lo <= end) & (hi >= start)
    if params.days is not None:
        chosen = F.array(*[date_lit(d) for d in params.days])
        meets = meets & F.exists(chosen, lambda d: (d >= lo) & (d <= hi))
    return lines.where(meets).select(
        "facility_id",
        F.col("id").alias("detail_id"),
        F.col("id").cast("string").alias("detail_key"),
        "contract_type",
        "schedule_id",
        "quantity",
        F.greatest(lo, start).alias("lo"),
        F.least(hi, end).alias("hi"),
        *more,
    )


def approved_demand(requirements: DataFrame, params: RunParams) -> DataFrame:
    """Approved line-days: one row per (request row, approved line, day in the window).

    This is the shared demand input of the requested and rostered measures.
    """
    lines = approved_lines(requirements, params)
    days = lines.select(
        "facility_id",
        "detail_id",
        "contract_type",
        "schedule_id",
        "quantity",
        F.explode(F.sequence("lo", "hi")).alias("day"),
    )
    return keep_chosen_days(days, params)


def with_workable_count(demand: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds ``n_workable`` (0 when the schedule is missing, deleted or off that day)."""
    return demand.join(calendar, ["schedule_id", "day"], "left").withColumn(
        "n_workable", F.coalesce(F.col("n_workable"), F.lit(0))
    )


def requested_total(demand: DataFrame) -> DataFrame:
    """Sum of requested quantity per day, site and contract type, whatever the schedule."""
    return demand.groupBy(*KEY).agg(F.sum("quantity").alias("requested_total"))


def requested_workable(demand_with_calendar: DataFrame) -> DataFrame:
    """Sum of quantity times workable entries, over line-days that are workable at all."""
    return (
        demand_with_calendar.where(F.col("n_workable") > 0)
        .groupBy(*KEY)
        .agg(F.sum(F.col("quantity") * F.col("n_workable")).alias("requested_workable"))
    )


def demand_measures(demand_with_calendar: DataFrame) -> DataFrame:
    """Both requested measures in one aggregate.

    Every key of the workable measure is also a key of the total, so one pass gives the
    key set of both. Repeated shift entries multiply the workable sum, so it may exceed
    the total.
    """
    workable = F.when(F.col("n_workable") > 0, F.col("quantity") * F.col("n_workable"))
    return demand_with_calendar.groupBy(*KEY).agg(
        F.sum(workable).alias("requested_workable"),
        F.sum("quantity").alias("requested_total"),
    )


def demand_with_schedule(demand: DataFrame, schedules: DataFrame, calendar: DataFrame) -> DataFrame:
    """Approved line-days whose schedule exists and is live, with ``n_workable``."""
    live_ids = schedules.where(not_true(F.col("is_deleted"))).select(F.col("id").alias("schedule_id"))
    return with_workable_count(demand.join(live_ids, "schedule_id", "left_semi"), calendar).select(
        "facility_id", "detail_id", "contract_type", "schedule_id", "quantity", "day", "n_workable"
    )


def demand_without_schedule(demand: DataFrame, schedules: DataFrame) -> DataFrame:
    """Approved line-days whose schedule is NULL, unknown (``missing``) or deleted.

    Such days count in requested_total but never in requested_workable. A repeated
    request gives one row.
    """
    known = schedules.select(
        F.col("id").alias("schedule_id"), F.coalesce(F.col("is_deleted"), F.lit(False)).alias("_deleted")
    )
    return (
        demand.join(known, "schedule_id", "left")
        .where(F.col("_deleted").isNull() | F.col("_deleted"))
        .select(
            "detail_id",
            "day",
            "facility_id",
            "schedule_id",
            F.when(F.col("_deleted"), F.lit("deleted")).otherwise(F.lit("missing")).alias("reason"),
        )
        .distinct()
    )


def active_facilities(requirements: DataFrame) -> DataFrame:
    """Distinct non-NULL site codes with any request, of any status or date, as stored."""
    return (
        requirements.select(F.col("facility").alias("facility_id"))
        .where(F.col("facility_id").isNotNull())
        .distinct()
    )


def requirement_interval_quality(requirements: DataFrame) -> DataFrame:
    """Request lines per site by range shape: reversed, open, longer than 366 days, normal."""
    lines = requirement_details_flat(requirements)
    lo, hi = F.col("from_date"), F.col("to_date")
    shape = (
        F.when(hi < lo, "reversed")
        .when(lo.isNull() | hi.isNull(), "open")
        .when(F.datediff(hi, lo) > 366, "long")
        .otherwise("normal")
    )
    return (
        lines.withColumn("_shape", shape)
        .groupBy("facility_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("_shape") == "reversed").alias("n_reversed"),
            F.count_if(F.col("_shape") == "open").alias("n_open"),
            F.count_if(F.col("_shape") == "long").alias("n_long"),
            F.count_if(F.col("_shape") == "normal").alias("n_normal"),
        )
    )
