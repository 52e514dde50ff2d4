"""Jobs of the headcount report, its measures, the steps under them and views over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.jobs import STANDARD_RUN
from rosterlens.operators import (
    attendance,
    demand,
    filling,
    people,
    people_summaries,
    report,
    restatement,
    roster,
    schedules,
    site_presence,
    sites,
)
from rosterlens.operators.no_show_risk import no_show_risk as forecast_no_shows
from rosterlens.params import RunParams
from rosterlens.session import configure, written_once
from rosterlens.sources.tables import FolderTables, load_staffing_tables, nested_input_scan as scan_inputs

# Days after the standard run for which open places are covered.
COVER_WINDOW = (dt.date(2025, 3, 31), dt.date(2025, 4, 6))

# Days after the standard run that the staffing outlook covers.
OUTLOOK_WINDOW = (dt.date(2025, 3, 31), dt.date(2025, 4, 13))

FORECAST_FROM = dt.date(2025, 3, 17)  # first day whose no-shows are forecast, from the days before it


def _tables(spark: SparkSession, data_dir: str) -> FolderTables:
    configure(spark)
    return load_staffing_tables(spark, data_dir)


def _calendar(t: FolderTables, p: RunParams) -> DataFrame:
    return schedules.schedule_calendar(t.shift_schedule, p)


def _matches(t: FolderTables, p: RunParams, distinct: bool = True) -> DataFrame:
    lines = demand.approved_lines(t.staff_requirement, p)
    return roster.roster_demand_match(t.roster, lines, p.as_of, distinct, p.days, (p.window_start, p.window_end))


def _matched(t: FolderTables, p: RunParams) -> DataFrame:
    present = attendance.present_timecards(attendance.timecard_resolved(t.timecard, p), p.sites)
    return attendance.timecard_assignment_match(present, t.assignment, p.as_of)


def _clocked(t: FolderTables, p: RunParams) -> DataFrame:
    """Present cards on live assignments, with their first and last clock event."""
    cards = attendance.timecard_resolved(t.timecard, p, *people.clock_span())
    present = attendance.present_timecards(cards, p.sites)
    return attendance.timecard_assignment_match(present, t.assignment, p.as_of, ("clock_in", "clock_out"))


def _report(spark: SparkSession, data_dir: str, p: RunParams = STANDARD_RUN, ordered: bool = False) -> DataFrame:
    return report.headcount_report(_tables(spark, data_dir), p, ordered=ordered)


# The report and its assembly ------------------------------------------------------------


def headcount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested, rostered and present people per day, site and contract type."""
    return _report(spark, data_dir, ordered=True)


def headcount_report_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over active sites, legacy codes relabelled, site list applied last."""
    return report.headcount_report_aliased(spark, _tables(spark, data_dir), STANDARD_RUN)


def report_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report assembled from the five single-measure results on the union of their keys."""
    return report.headcount_report_from_parts(_tables(spark, data_dir), STANDARD_RUN)


def facility_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-sites report with legacy site codes relabelled, rows not merged."""
    t = _tables(spark, data_dir)
    full = report.headcount_report(t, STANDARD_RUN.all_sites(), ordered=False)
    return report.remap_facilities(full, t.facility_alias)


def report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report in published order with a 1-based position, as the feed lists it."""
    return report.report_sorted(written_once(_report(spark, data_dir), "report"))


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, sorted distinct days and latest day of the report: what a run logs."""
    return report.refresh_summary(_report(spark, data_dir))


def fill_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked people over requested people per day, site and contract type."""
    return report.fill_rate_daily(_report(spark, data_dir))


def attendance_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """People present with an assignment over people booked on working days."""
    return report.attendance_rate_daily(_report(spark, data_dir))


def understaffed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where fewer people were booked than requested on working days, with the gap."""
    return report.understaffed_days(report.demand_and_bookings(_tables(spark, data_dir), STANDARD_RUN))


def contract_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract type's share of a site-day's booked people."""
    return report.contract_mix_share(_report(spark, data_dir))


def top_facilities_by_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sites with the largest working-day shortfall, over every site."""
    everywhere = report.demand_and_bookings(_tables(spark, data_dir), STANDARD_RUN.all_sites())
    return report.top_facilities_by_shortfall(everywhere)


# Single measures ---------------------------------------------------------------------------


def approved_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved request-line days in the window: the demand both requested measures start from."""
    return demand.approved_demand(_tables(spark, data_dir).staff_requirement, STANDARD_RUN)


def requested_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """People requested per key on approved lines, whatever their schedule."""
    t = _tables(spark, data_dir)
    return demand.requested_total(demand.approved_demand(t.staff_requirement, STANDARD_RUN))


def requested_workable(spark: SparkSession, data_dir: str) -> DataFrame:
    """People requested per key on the working days of each line's live shift cycle."""
    t = _tables(spark, data_dir)
    days = demand.approved_demand(t.staff_requirement, STANDARD_RUN)
    return demand.requested_workable(demand.with_workable_count(days, _calendar(t, STANDARD_RUN)))


def rostered_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people booked per key on approved demand, bookings live at run time."""
    return roster.rostered_total(_matches(_tables(spark, data_dir), STANDARD_RUN, distinct=False))


def rostered_workable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people booked per key on approved demand days that are working days."""
    t = _tables(spark, data_dir)
    return roster.rostered_workable(_matches(t, STANDARD_RUN, distinct=False), _calendar(t, STANDARD_RUN))


def attendance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct present employees per key: with an agency, direct, and without an assignment."""
    return attendance.attendance_counts(_matched(_tables(spark, data_dir), STANDARD_RUN))


# Steps under the measures -------------------------------------------------------------------


def requirement_details_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request line with its request's id and site, all statuses and dates."""
    return demand.requirement_details_flat(_tables(spark, data_dir).staff_requirement)


def detail_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request line's days inside the window, one row per line and day."""
    return demand.detail_days(_tables(spark, data_dir).staff_requirement, STANDARD_RUN)


def active_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site codes with any staffing request, as stored."""
    return demand.active_facilities(_tables(spark, data_dir).staff_requirement)


def live_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedules not deleted, with the cycle days of their workable entries."""
    return schedules.live_schedules(_tables(spark, data_dir).shift_schedule)


def workable_shift_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workable shift entry of every schedule, deleted schedules included."""
    return schedules.workable_shift_entries(_tables(spark, data_dir).shift_schedule)


def schedule_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workable entries per live schedule and day of the window."""
    return _calendar(_tables(spark, data_dir), STANDARD_RUN)


def live_roster_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings still live at run time."""
    return roster.live_roster(_tables(spark, data_dir).roster, STANDARD_RUN.as_of)


def timecard_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timecards in the window with ids lifted out of their structs and the site resolved."""
    return attendance.timecard_resolved(_tables(spark, data_dir).timecard, STANDARD_RUN)


def timecard_assignment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present cards with their assignment's contract type and agency; deleted assignments dropped."""
    return _matched(_tables(spark, data_dir), STANDARD_RUN)


def roster_demand_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live bookings on approved demand, per person, line and day, with site and contract type."""
    return _matches(_tables(spark, data_dir), STANDARD_RUN)


def demand_with_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved demand days on a live schedule, with their workable entry count."""
    t = _tables(spark, data_dir)
    days = demand.approved_demand(t.staff_requirement, STANDARD_RUN)
    return demand.demand_with_schedule(days, t.shift_schedule, _calendar(t, STANDARD_RUN))


def demand_without_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved demand days whose schedule is missing or deleted: never workable demand."""
    t = _tables(spark, data_dir)
    return demand.demand_without_schedule(demand.approved_demand(t.staff_requirement, STANDARD_RUN), t.shift_schedule)


def active_facility_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved timecards at sites that have some staffing request."""
    t = _tables(spark, data_dir)
    resolved = attendance.timecard_resolved(t.timecard, STANDARD_RUN)
    return attendance.restrict_to_facilities(resolved, demand.active_facilities(t.staff_requirement))


# Person-level views -----------------------------------------------------------------------


def overbooked_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-days with more distinct people booked than requested."""
    t = _tables(spark, data_dir)
    return people.overbooked_details(
        _matches(t, STANDARD_RUN, distinct=False), demand.approved_demand(t.staff_requirement, STANDARD_RUN)
    )


def no_show_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People booked on a working day at a site with no present card there that day."""
    t = _tables(spark, data_dir)
    booked = roster.workable_bookings(_matches(t, STANDARD_RUN, distinct=False), _calendar(t, STANDARD_RUN))
    return people.no_show_people(booked, _matched(t, STANDARD_RUN))


def no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each person booked in the last two weeks is to miss the day, to know where to book extra people."""
    t = _tables(spark, data_dir)
    booked = roster.workable_bookings(_matches(t, STANDARD_RUN, distinct=False), _calendar(t, STANDARD_RUN))
    return forecast_no_shows(booked, _matched(t, STANDARD_RUN), STANDARD_RUN.window_start, FORECAST_FROM)


def unrostered_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees present at a site on a day without a live booking there."""
    t = _tables(spark, data_dir)
    return people.unrostered_present(_matched(t, STANDARD_RUN), _matches(t, STANDARD_RUN, distinct=False))


def weekly_distinct_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people booked and present per ISO week, site and contract type."""
    t = _tables(spark, data_dir)
    return people.weekly_distinct_headcount(_matches(t, STANDARD_RUN, distinct=False), _matched(t, STANDARD_RUN))


def monthly_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people booked and present per month and site."""
    t = _tables(spark, data_dir)
    return people.monthly_distinct_people(_matches(t, STANDARD_RUN, distinct=False), _matched(t, STANDARD_RUN))


def provider_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct present employees per day, site and staffing agency."""
    return people.provider_attendance(_matched(_tables(spark, data_dir), STANDARD_RUN))


def facility_day_distinct_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct present people per site and day, across contract types and groups."""
    return people.facility_day_distinct_present(_matched(_tables(spark, data_dir), STANDARD_RUN))


def person_multi_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees counted in two or more report cells on one day."""
    return people.person_multi_bucket(_matched(_tables(spark, data_dir), STANDARD_RUN))


def approx_present_distinct_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct present employees per site and month, for long spans."""
    return people.approx_present_distinct_month(_matched(_tables(spark, data_dir), STANDARD_RUN))


def approx_rostered_distinct_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people booked per site and ISO week."""
    return people.approx_rostered_distinct_week(_matches(_tables(spark, data_dir), STANDARD_RUN, distinct=False))


def _workable(t: FolderTables, p: RunParams) -> DataFrame:
    return roster.workable_bookings(_matches(t, p, distinct=False), _calendar(t, p))


def consecutive_days_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's longest run of days in a row at a site, to flag missed rest days."""
    return people.consecutive_days_present(_matched(_tables(spark, data_dir), STANDARD_RUN))


def agency_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staffing agency's share of the people present per site and ISO week."""
    return people.agency_share_weekly(_matched(_tables(spark, data_dir), STANDARD_RUN))


def booking_without_attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who missed three or more booked working days in a row at a site."""
    t = _tables(spark, data_dir)
    return people.booking_without_attendance_streaks(_workable(t, STANDARD_RUN), _matched(t, STANDARD_RUN))


def double_booked_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People booked at two or more sites on the same working day, over every site."""
    t = _tables(spark, data_dir)
    return people.double_booked_people(_workable(t, STANDARD_RUN.all_sites()), t.facility_alias)


def worked_hours_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each employee worked per ISO week over every site, from clock events."""
    return people.worked_hours_weekly(_clocked(_tables(spark, data_dir), STANDARD_RUN.all_sites()))


def peak_people_on_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most people on site at the same time per site and day, and when, to plan space and evacuation."""
    return site_presence.peak_people_on_site(_clocked(_tables(spark, data_dir), STANDARD_RUN), STANDARD_RUN)


def retention_by_start_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the people who start at a site in a week still work there in later weeks."""
    return site_presence.retention_by_start_week(_matched(_tables(spark, data_dir), STANDARD_RUN), STANDARD_RUN)


def distinct_people_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many people were booked, present and both, for every run of whole weeks of the standard run.

    One summary per site and day is stored first; all spans are answered from those.
    """
    t = _tables(spark, data_dir)
    summaries = written_once(people_summaries.daily_people(_matches(t, STANDARD_RUN, distinct=False), _matched(t, STANDARD_RUN)), "daily-people")
    weeks = [STANDARD_RUN.window_start + dt.timedelta(weeks=n) for n in range((STANDARD_RUN.window_end - STANDARD_RUN.window_start).days // 7 + 1)]
    spans = [(first, last + dt.timedelta(days=6)) for first in weeks for last in weeks if first <= last]
    return people_summaries.distinct_people(summaries, spark.createDataFrame(spans, "first_day date, last_day date"))


def time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each approved request line waited until enough people were booked."""
    t = _tables(spark, data_dir)
    return filling.time_to_fill(t.staff_requirement, t.booking, STANDARD_RUN.sites, STANDARD_RUN.as_of)


def cover_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who could fill next week's open places: people who know the site and are booked nowhere that day."""
    t, ahead = _tables(spark, data_dir), STANDARD_RUN.with_window(*COVER_WINDOW)
    days = demand.with_workable_count(demand.approved_demand(t.staff_requirement, ahead), _calendar(t, ahead))
    places = written_once(filling.open_places(days, _matches(t, ahead)), "open-places")
    known = people.present_triples(_matched(t, STANDARD_RUN)).select("person_id", "facility_id").distinct()
    week = F.explode(F.sequence(F.lit(ahead.window_start), F.lit(ahead.window_end))).alias("day")
    busy = _matches(t, ahead.all_sites(), distinct=False).select("day", "person_id")
    free = known.select("person_id", "facility_id", week).join(busy, ["day", "person_id"], "left_anti")
    return filling.cover_short_lines(places, written_once(free, "free-people"))


def staffing_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """People requested, booked and expected to show up per site in the two weeks after the run."""
    t, ahead = _tables(spark, data_dir), STANDARD_RUN.with_window(*OUTLOOK_WINDOW)
    days = demand.approved_demand(t.staff_requirement, ahead)
    requested = demand.requested_workable(demand.with_workable_count(days, _calendar(t, ahead)))
    return people.staffing_outlook(requested, _workable(t, ahead), _workable(t, STANDARD_RUN), _matched(t, STANDARD_RUN))


# Data quality -------------------------------------------------------------------------------


def nested_input_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five staffing inputs, each read with its declared schema."""
    configure(spark)
    return scan_inputs(spark, data_dir)


def roster_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose line id matches no request line, with the likely cause."""
    t = _tables(spark, data_dir)
    return roster.roster_orphans(t.roster, t.staff_requirement)


def timecard_exclusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many timecards each attendance rule removes."""
    t = _tables(spark, data_dir)
    return attendance.timecard_exclusion_counts(
        attendance.timecard_resolved(t.timecard, STANDARD_RUN), t.assignment, STANDARD_RUN
    )


def duplicate_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timecards stored more than once, identical in every column."""
    return attendance.duplicate_timecards(_tables(spark, data_dir).timecard)


def requirement_interval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines per site by the shape of their date range."""
    return demand.requirement_interval_quality(_tables(spark, data_dir).staff_requirement)


def schedule_pattern_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedules whose pattern is not a clean cycle, one flag per problem."""
    return schedules.schedule_pattern_check(_tables(spark, data_dir).shift_schedule)


def unknown_site_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site codes in requests and timecards that are not clean known codes."""
    t = _tables(spark, data_dir)
    return sites.unknown_site_codes(t.staff_requirement, t.timecard, t.facility_alias)


def site_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every unknown site code the known sites it most resembles, so that misspelt rows can be corrected."""
    t = _tables(spark, data_dir)
    return sites.site_code_suggestions(t.staff_requirement, t.timecard, t.facility_alias)


def late_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timecards that arrived after their day had been reported."""
    return attendance.late_timecards(_tables(spark, data_dir).timecard, STANDARD_RUN)


def first_report_vs_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's figures as first reported and as known now: how far back a refresh must recompute."""
    t = _tables(spark, data_dir)
    return restatement.first_report_vs_final(t.staff_requirement, t.roster, t.timecard, t.assignment, STANDARD_RUN)
