"""Refresh runs save exactly what their merge computes, positions follow the published
orders, and replaying daily runs ends where one run over the whole span does."""

import datetime as dt

from pyspark.sql import functions as F

from rosterlens.jobs import STANDARD_RUN, history_jobs
from rosterlens.operators import history as hist
from rosterlens.operators.report import headcount_report
from rosterlens.plans import refresh as plans
from rosterlens.session import fresh_work_dir
from rosterlens.sources.store import SnapshotStore
from rosterlens.sources.tables import StaffingTables, load_staffing_tables

from tests.compare import assert_same_rows

COLUMNS = hist.HISTORY_COLUMNS


def assert_positions_are_one_to_n(rows):
    positions = sorted(r["position"] for r in rows.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))


def test_replace_days_refresh_saves_the_replace_merge(spark, sf0001):
    saved = history_jobs.refresh_replace_days(spark, sf0001)
    assert_positions_are_one_to_n(saved)
    assert_same_rows(saved.select(*COLUMNS), history_jobs.merge_replace_days(spark, sf0001).select(*COLUMNS))
    ordered = [(r["day"], r["facility_id"], r["contract_type"] or "None") for r in saved.orderBy("position").collect()]
    assert ordered == sorted(ordered)


def test_cutoff_refresh_saves_the_cutoff_merge(spark, sf0001):
    saved = history_jobs.refresh_from_cutoff(spark, sf0001)
    assert_positions_are_one_to_n(saved)
    assert_same_rows(saved.select(*COLUMNS), history_jobs.merge_from_cutoff(spark, sf0001).select(*COLUMNS))


def test_day_by_day_replay_equals_one_run_over_the_span(spark, sf0001):
    tables = load_staffing_tables(spark, sf0001)
    store = SnapshotStore(spark, fresh_work_dir(spark, "test-replay"), new=True)
    first, last = dt.date(2025, 3, 20), dt.date(2025, 3, 24)
    outcome = plans.refresh_day_by_day(spark, tables, store, first, last, STANDARD_RUN)
    # The first run has no history, so it starts 30 days back; each later run adds a day.
    span = STANDARD_RUN.with_window(first - dt.timedelta(days=29), last - dt.timedelta(days=1))
    once = hist.as_history(headcount_report(tables, span, ordered=False))
    assert_same_rows(outcome.rows.select(*COLUMNS), once)
    versions = {r["file_name"] for r in store.versions().collect()}
    assert versions == {"latest", *[(first + dt.timedelta(days=i)).isoformat() for i in range(5)]}


def test_rerun_on_the_same_day_starts_from_the_same_history(spark, sf0001):
    tables = load_staffing_tables(spark, sf0001)
    store = SnapshotStore(spark, fresh_work_dir(spark, "test-rerun"), new=True)
    run = dt.date(2025, 3, 10)
    first = plans.refresh_replace_days(spark, tables, store, run, STANDARD_RUN, publish=False)
    again = plans.refresh_replace_days(spark, tables, store, run, STANDARD_RUN, publish=False)
    assert_same_rows(first.rows, again.rows)
    assert store.read(run.isoformat()).where(F.col("day").isNull()).count() == 0


def test_a_run_after_an_outage_goes_on_from_the_latest_copy(spark, sf0001):
    tables = load_staffing_tables(spark, sf0001)
    store = SnapshotStore(spark, fresh_work_dir(spark, "test-outage"), new=True)
    first = plans.refresh_replace_days(spark, tables, store, dt.date(2025, 3, 10), STANDARD_RUN, publish=False)
    stored = first.rows.select("day").distinct().count()
    late = plans.refresh_replace_days(spark, tables, store, dt.date(2025, 3, 20), STANDARD_RUN, publish=False)
    assert late.window_start == dt.date(2025, 3, 10)
    assert late.rows.select("day").distinct().count() > stored


def test_only_days_with_changed_input_rows_are_computed_again(spark, sf0001):
    tables = load_staffing_tables(spark, sf0001)
    run = STANDARD_RUN.with_window(dt.date(2025, 3, 10), dt.date(2025, 3, 23))
    store = SnapshotStore(spark, fresh_work_dir(spark, "test-changed"), new=True)

    def refresh(run_date, **changed):
        inputs = {name: getattr(tables, name) for name in ("staff_requirement", "shift_schedule", "roster", "timecard", "assignment")}
        inputs |= changed
        saved, days = plans.refresh_changed_days(spark, StaffingTables(**inputs), store, dt.date(2025, 3, run_date), run)
        once = hist.as_history(headcount_report(StaffingTables(**inputs), run, ordered=False))
        assert_same_rows(hist.history_rows(store.rows_of(saved)), once)
        return saved, [d.day for d in days]

    cards, day = tables.timecard, F.to_date("applied_for")
    first, days = refresh(24)
    assert days == list(range(10, 24))
    shuffled, days = refresh(25, timecard=cards.repartition(5, "updated_at"), roster=tables.roster.repartition(3))
    assert days == [] and shuffled.days == first.days
    late = cards.unionByName(cards.where((day == dt.date(2025, 3, 12)) & (F.col("employee_id") % 5 == 0)))
    second, days = refresh(26, timecard=late)
    assert days == [12] and {d.day.day for d in second.days if d.commit == second.commit} == {12}
    assert_same_rows(store.rows_of(first), store.read("2025-03-24"))

    reassigned = tables.assignment.withColumn("provider_id", F.when(F.col("provider_id").isNull(), 1).otherwise(F.col("provider_id")))
    assert refresh(27, timecard=late, assignment=reassigned)[1] == list(range(10, 24))
    cancelled = tables.roster.where("NOT (from_date >= DATE'2025-03-18' AND from_date = to_date)")
    assert min(refresh(28, timecard=late, assignment=reassigned, roster=cancelled)[1], default=31) >= 18
    request = tables.staff_requirement.withColumn(
        "details", F.filter("details", lambda d: ~((d["from_date"] >= dt.date(2025, 3, 15)) & (d["quantity"] > 3)))
    )
    assert min(refresh(29, timecard=late, assignment=reassigned, roster=cancelled, staff_requirement=request)[1]) >= 15
    off = tables.shift_schedule.withColumn("is_deleted", F.lit(True))
    changed = refresh(30, timecard=late, assignment=reassigned, roster=cancelled, staff_requirement=request, shift_schedule=off)[1]
    assert changed == list(range(10, 24))
