"""Jobs without a SQL statement of their result: approximate counts against exact ones,
schedule checks and live schedules on made-up patterns, the schema-checked scan, and the
measure totals against a plain Python sum."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterlens.jobs import STANDARD_RUN, history_jobs, report_jobs
from rosterlens.operators import attendance, people, schedules
from rosterlens.params import MEASURES
from rosterlens.session import fresh_work_dir
from rosterlens.sources import schemas
from rosterlens.sources.tables import SchemaMismatch, load_staffing_tables, scan_table, table_path


def within_sketch_error(approx: int, exact: int) -> bool:
    # Four standard errors of the sketch, and a small absolute slack for tiny groups.
    return abs(approx - exact) <= max(2, 4 * people.APPROX_RSD * exact)


def test_approximate_monthly_presence_is_close_to_exact(spark, sf001):
    tables = load_staffing_tables(spark, sf001)
    present = attendance.present_timecards(attendance.timecard_resolved(tables.timecard, STANDARD_RUN), STANDARD_RUN.sites)
    matched = attendance.timecard_assignment_match(present, tables.assignment, STANDARD_RUN.as_of)
    exact = {
        (r["month"], r["facility_id"]): r["n"]
        for r in matched.groupBy(F.trunc("day", "month").alias("month"), "facility_id")
        .agg(F.count_distinct("employee_id").alias("n"))
        .collect()
    }
    approx = {(r["month"], r["facility_id"]): r["present_people_approx"] for r in report_jobs.approx_present_distinct_month(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(within_sketch_error(approx[k], exact[k]) for k in exact)


def test_approximate_weekly_bookings_are_close_to_exact(spark, sf001):
    approx = {(r["week_start"], r["facility_id"]): r["rostered_people_approx"] for r in report_jobs.approx_rostered_distinct_week(spark, sf001).collect()}
    matches = report_jobs.roster_demand_match(spark, sf001)
    exact = {
        (r["week_start"], r["facility_id"]): r["n"]
        for r in matches.groupBy(F.to_date(F.date_trunc("week", "day")).alias("week_start"), "facility_id")
        .agg(F.count_distinct("person_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(within_sketch_error(approx[k], exact[k]) for k in exact)
    assert all(k[0].weekday() == 0 for k in exact)


@pytest.fixture(scope="module")
def made_up_schedules(spark):
    """Made-up shift patterns for the test, one per kind of dirt plus clean ones."""
    D = dt.date(2025, 1, 1)

    def shifts(*pairs):
        return [{"cycle_day": d, "workable": w} for d, w in pairs]

    data = [
        (1, D, False, {"cycle_days": 3, "shifts": shifts((1, True), (2, False), (3, True))}),
        (2, D, None, {"cycle_days": 2, "shifts": shifts((2, True), (1, True), (2, True))}),
        (3, D, True, {"cycle_days": 2, "shifts": shifts((1, True))}),
        (4, D, False, {"cycle_days": 0, "shifts": shifts((1, True))}),
        (5, D, False, {"cycle_days": 2, "shifts": shifts((3, True))}),
        (6, D, False, {"cycle_days": 2, "shifts": []}),
        (7, D, False, {"cycle_days": 2, "shifts": shifts((1, None), (2, False))}),
        (8, D, False, None),
    ]
    return spark.createDataFrame(data, schemas.SHIFT_SCHEDULE)


def test_schedule_check_flags_each_kind_of_dirt(made_up_schedules):
    rows = {r["schedule_id"]: r.asDict() for r in schedules.schedule_pattern_check(made_up_schedules).collect()}
    assert 1 not in rows and 3 not in rows
    assert rows[2]["repeated_day"]
    assert rows[4]["bad_cycle"]
    assert rows[5]["out_of_range"]
    assert rows[6]["no_entries"]
    assert rows[7]["null_workable"]
    assert rows[8]["null_pattern"]


def test_live_schedules_keep_workable_days_in_stored_order(made_up_schedules):
    rows = {r["schedule_id"]: r["workable_days"] for r in schedules.live_schedules(made_up_schedules).collect()}
    assert 3 not in rows, "deleted"
    assert rows[1] == [1, 3]
    assert rows[2] == [2, 1, 2], "NULL is_deleted is live; repeats and stored order kept"
    assert rows[6] == [] and rows[7] == [] and rows[8] == []


def test_input_scan_counts_every_row_and_rejects_a_mistyped_file(spark, sf0001):
    counts = {r["table_name"]: r["n_rows"] for r in report_jobs.nested_input_scan(spark, sf0001).collect()}
    assert counts == {name: pq.ParquetFile(table_path(sf0001, name)).metadata.num_rows for name in schemas.STAFFING_INPUTS}
    folder = fresh_work_dir(spark, "test-mistyped")
    bad = scan_table(spark, sf0001, "assignment").withColumn("provider_id", F.col("provider_id").cast("string"))
    bad.write.parquet(table_path(folder, "assignment"))
    with pytest.raises(SchemaMismatch, match="provider_id"):
        scan_table(spark, folder, "assignment")


def test_measure_totals_equal_a_plain_sum(spark, sf0001):
    history = history_jobs.merged_history_sorted(spark, sf0001).collect()
    expected = {}
    for r in history:
        sums = expected.setdefault(r["facility_id"], [0.0] * len(MEASURES))
        for i, m in enumerate(MEASURES):
            sums[i] += r[m] or 0.0
    got = {r["facility_id"]: [r[m] for m in MEASURES] for r in history_jobs.measure_totals(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for site, sums in expected.items():
        assert got[site] == pytest.approx(sums)
