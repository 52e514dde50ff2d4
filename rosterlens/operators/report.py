"""The daily headcount report: assembling measures, site relabelling and derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.functions import site_allowed
from rosterlens.operators import attendance, demand, roster, schedules
from rosterlens.operators.ordering import number_rows, report_order
from rosterlens.params import MEASURES, REPORT_KEY, RunParams
from rosterlens.sources.tables import StaffingTables

KEY = list(REPORT_KEY)
REPORT_COLUMNS = [*KEY, *MEASURES]


def assemble_report(*measure_frames: DataFrame) -> DataFrame:
    """Puts measure results onto the union of their keys, zero-filling missing measures.

    One union and one aggregate replace a distinct key spine and a left join per measure.
    Grouping treats NULL as a key of its own, equal only to NULL, so a NULL contract type
    never meets the text ``N/A``.
    """
    frames = list(measure_frames)
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame, allowMissingColumns=True)
    present = set(union.columns)
    aggs = [
        F.coalesce(F.max(m) if m in present else F.lit(None), F.lit(0)).cast("long").alias(m)
        for m in MEASURES
    ]
    return union.groupBy(*KEY).agg(*aggs)


def sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy(*report_order())


def _demand_and_roster(tables: StaffingTables, params: RunParams, site_codes: DataFrame | None = None):
    requirements = keep_sites(tables.staff_requirement, "facility", site_codes)
    calendar = schedules.schedule_calendar(tables.shift_schedule, params)
    lines = demand.approved_lines(requirements, params)
    demand_days = demand.approved_demand(requirements, params)
    requested = demand.demand_measures(demand.with_workable_count(demand_days, calendar))
    window = (params.window_start, params.window_end)
    matches = roster.roster_demand_match(tables.roster, lines, params.as_of, False, params.days, window)
    rostered = roster.roster_measures(matches, calendar)
    return requested, rostered


def headcount_report(tables: StaffingTables, params: RunParams, ordered: bool = True) -> DataFrame:
    """Requested, rostered and present people per day, site and contract type.

    The site list applies to demand and timecards before anything is aggregated (and so
    to the roster, which only counts against matched demand). Three aggregates (demand,
    roster, attendance) are assembled by one union and group-by. Days without activity
    have no row.
    """
    requested, rostered = _demand_and_roster(tables, params)
    present = attendance.present_timecards(attendance.timecard_resolved(tables.timecard, params), params.sites)
    matched = attendance.timecard_assignment_match(present, tables.assignment, params.as_of)
    report = assemble_report(requested, rostered, attendance.attendance_counts(matched))
    return sort_report(report) if ordered else report


def demand_and_bookings(tables: StaffingTables, params: RunParams) -> DataFrame:
    """The report without attendance (its measures are 0), for views that compare demand and bookings."""
    return assemble_report(*_demand_and_roster(tables, params))


def headcount_report_from_parts(tables: StaffingTables, params: RunParams) -> DataFrame:
    """The same report assembled from the five single-measure results."""
    calendar = schedules.schedule_calendar(tables.shift_schedule, params)
    days = demand.approved_demand(tables.staff_requirement, params)
    lines = demand.approved_lines(tables.staff_requirement, params)
    window = (params.window_start, params.window_end)
    matches = roster.roster_demand_match(tables.roster, lines, params.as_of, False, params.days, window)
    present = attendance.present_timecards(attendance.timecard_resolved(tables.timecard, params), params.sites)
    matched = attendance.timecard_assignment_match(present, tables.assignment, params.as_of)
    return assemble_report(
        demand.requested_workable(demand.with_workable_count(days, calendar)),
        demand.requested_total(days),
        roster.rostered_workable(matches, calendar),
        roster.rostered_total(matches),
        attendance.attendance_counts(matched),
    )


def alias_targets(aliases: DataFrame) -> DataFrame:
    return aliases.select(F.col("alias_code"), F.col("facility_id").alias("_alias_target"))


def remap_facilities(report: DataFrame, aliases: DataFrame, keep_source: bool = False) -> DataFrame:
    """Relabels legacy site codes without re-aggregating.

    A site and its legacy code therefore give two rows with one key, each with its own
    measures. With ``keep_source`` the stored code stays in ``source_facility_id``.
    """
    targets = alias_targets(aliases)
    relabelled = report.join(targets, report["facility_id"] == targets["alias_code"], "left")
    out = relabelled.select(
        *[
            F.coalesce(F.col("_alias_target"), report["facility_id"]).alias("facility_id") if c == "facility_id" else report[c]
            for c in report.columns
        ],
        *([report["facility_id"].alias("source_facility_id")] if keep_source else []),
    )
    return out


def keep_sites(df: DataFrame, column: str, codes: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is exactly one of ``codes.facility_id``; all rows for None."""
    if codes is None:
        return df
    return df.join(codes.select(F.col("facility_id").alias(column)), column, "left_semi").select(*df.columns)


def source_codes_for(spark: SparkSession, aliases: DataFrame, sites) -> DataFrame | None:
    """Stored site codes whose relabelled code is on the allow-list, as ``facility_id``.

    The allow-list is checked after relabelling; this inverse lets the inputs be filtered
    before aggregating instead. ``None`` when every site is allowed.
    """
    if sites is None:
        return None
    allowed = spark.createDataFrame([(s,) for s in sites], "facility_id string")
    targets = alias_targets(aliases)
    plain = allowed.join(targets, allowed["facility_id"] == targets["alias_code"], "left_anti")
    legacy = targets.where(site_allowed(F.col("_alias_target"), sites)).select(F.col("alias_code").alias("facility_id"))
    return plain.unionByName(legacy).distinct()


def headcount_report_aliased(
    spark: SparkSession, tables: StaffingTables, params: RunParams, keep_source: bool = False, ordered: bool = True
) -> DataFrame:
    """The report over active sites, with legacy codes relabelled and the site list last.

    Timecards count only at sites that have some request (any status or date). Measures
    are computed per stored site code, then relabelled, then filtered on the new code.
    Inputs are pre-filtered to the codes that can survive that filter, which changes no
    row of the result.
    """
    codes = source_codes_for(spark, tables.facility_alias, params.sites)
    open_params = params.all_sites()
    requested, rostered = _demand_and_roster(tables, open_params, codes)
    resolved = attendance.timecard_resolved(tables.timecard, open_params)
    resolved = attendance.restrict_to_facilities(resolved, demand.active_facilities(tables.staff_requirement))
    resolved = keep_sites(resolved, "facility_id", codes)
    present = attendance.present_timecards(resolved, None)
    matched = attendance.timecard_assignment_match(present, tables.assignment, params.as_of)
    report = assemble_report(requested, rostered, attendance.attendance_counts(matched))
    relabelled = remap_facilities(report, tables.facility_alias, keep_source=True)
    out = relabelled.where(site_allowed(F.col("facility_id"), params.sites))
    if ordered:
        out = out.orderBy(*report_order(), F.col("source_facility_id"))
    return out if keep_source else out.drop("source_facility_id")


def report_sorted(report: DataFrame) -> DataFrame:
    """The report with its published 1-based position (day, site, contract type NULL first)."""
    numbered = number_rows(report, F.col("day"), report_order()[1:])
    return numbered.select("position", *REPORT_COLUMNS).orderBy("position")


def refresh_summary(report: DataFrame) -> DataFrame:
    """Row count, sorted distinct days and the latest day (NULL when empty), as one row."""
    return report.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("day")).alias("days"),
        F.max("day").alias("data_end"),
    )


def fill_rate_daily(report: DataFrame) -> DataFrame:
    return report.select(
        *KEY,
        "requested_total",
        "rostered_total",
        F.when(F.col("requested_total") != 0, F.col("rostered_total") / F.col("requested_total")).alias("fill_rate"),
    )


def attendance_rate_daily(report: DataFrame) -> DataFrame:
    assigned = (F.col("present_with_provider") + F.col("present_no_provider")).alias("present_assigned")
    return report.select(*KEY, assigned, "rostered_workable").select(
        *KEY,
        "present_assigned",
        "rostered_workable",
        F.when(
            F.col("rostered_workable") != 0, F.col("present_assigned") / F.col("rostered_workable")
        ).alias("attendance_rate"),
    )


def understaffed_days(report: DataFrame) -> DataFrame:
    return report.where(F.col("requested_workable") > F.col("rostered_workable")).select(
        *KEY,
        "requested_workable",
        "rostered_workable",
        (F.col("requested_workable") - F.col("rostered_workable")).alias("shortfall"),
    )


def contract_mix_share(report: DataFrame) -> DataFrame:
    """Each contract type's share of a site-day's booked people (rows with a total above 0).

    The window is partitioned by site and day, so each window task holds one site-day's
    contract types, a bounded handful of rows.
    """
    total = F.sum("rostered_total").over(Window.partitionBy("day", "facility_id"))
    return (
        report.select(*KEY, "rostered_total", total.alias("_site_total"))
        .where(F.col("_site_total") > 0)
        .select(*KEY, (F.col("rostered_total") / F.col("_site_total")).alias("share"))
    )


def top_facilities_by_shortfall(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the largest total working-day shortfall (ties by site code).

    The limit is the feature here: ``orderBy().limit()`` runs as a distributed top-k, and
    only those ``k`` rows are ranked.
    """
    totals = understaffed_days(report).groupBy("facility_id").agg(F.sum("shortfall").alias("total_shortfall"))
    order = [F.col("total_shortfall").desc(), F.col("facility_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "facility_id", "total_shortfall"
    )
