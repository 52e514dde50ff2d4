"""The report's rules on small hand-built inputs, odd rows included."""

import datetime as dt

import pytest

from rosterlens.operators import attendance, demand, report, roster, schedules
from rosterlens.params import MEASURES, RunParams
from rosterlens.sources import schemas
from rosterlens.sources.tables import StaffingTables

D = dt.date
TS = dt.datetime

PARAMS = RunParams(D(2024, 1, 1), D(2024, 1, 3), TS(2024, 1, 4), ("F1",))


def line(i, status, ctype, sched, qty, lo, hi):
    return (i, status, ctype, sched, qty, lo, hi)


@pytest.fixture(scope="module")
def hand_tables(spark):
    """The hand-worked case: one site, six request lines, seven bookings, nine cards."""
    requirements = spark.createDataFrame(
        [
            (
                1,
                "F1",
                TS(2023, 12, 1),
                [
                    line(10, "APPROVED", "FULL", 1, 5, D(2023, 12, 30), D(2024, 1, 5)),
                    line(11, "CONFIRMED", "DAILY", 2, 2, D(2024, 1, 1), D(2024, 1, 3)),
                    line(12, "REJECTED", "FULL", 1, 9, D(2024, 1, 1), D(2024, 1, 3)),
                    line(13, "FINALIZED", "FULL", 1, 7, D(2024, 1, 3), D(2024, 1, 1)),
                    line(14, "APPROVED", "FULL", 1, 4, D(2024, 1, 1), None),
                    line(15, "FINALIZED", "FULL", 99, 1, D(2024, 1, 2), D(2024, 1, 2)),
                ],
            ),
            (2, None, TS(2023, 12, 1), None),
            (3, "F2", TS(2023, 12, 1), []),
        ],
        schemas.STAFF_REQUIREMENT,
    )
    shift_schedule = spark.createDataFrame(
        [
            (1, D(2024, 1, 1), None, (3, [(1, True), (2, True), (3, False)])),
            (2, D(2024, 1, 3), False, (2, [(1, True), (2, True)])),
        ],
        schemas.SHIFT_SCHEDULE,
    )
    rost = spark.createDataFrame(
        [
            (1, "10", D(2024, 1, 1), D(2024, 1, 3), None),
            (1, "10", D(2024, 1, 2), D(2024, 1, 2), None),
            (2, "10", D(2024, 1, 2), D(2024, 1, 3), TS(2024, 2, 1)),
            (3, "10", D(2024, 1, 1), D(2024, 1, 3), TS(2024, 1, 2)),
            (4, "11", D(2024, 1, 1), D(2024, 1, 2), None),
            (5, "010", D(2024, 1, 1), D(2024, 1, 3), None),
            (6, "12", D(2024, 1, 1), D(2024, 1, 3), None),
        ],
        schemas.ROSTER,
    )
    assignment = spark.createDataFrame(
        [(100, "FULL", 7, False, None), (101, None, None, None, None), (102, "FULL", 7, True, None)],
        schemas.ASSIGNMENT,
    )
    day = TS(2024, 1, 1, 6, 0)

    def card(emp, assignment_id, absence_id, deleted, planned, punches):
        return (
            emp,
            day,
            deleted,
            (absence_id,),
            None if assignment_id is None else (assignment_id,),
            None if planned is None else (planned,),
            [(p, None) for p in punches],
            day,
        )

    timecard = spark.createDataFrame(
        [
            card(1, 100, None, False, "F1", []),
            card(1, 100, None, None, "F1", ["F2"]),
            card(2, 101, None, False, "F1", ["F1"]),
            card(3, 999, None, False, "F1", ["F1"]),
            card(4, None, None, False, None, ["F1", "F2"]),
            card(5, 102, None, False, "F1", ["F1"]),
            card(6, 100, 1, False, "F1", ["F1"]),
            card(7, None, None, False, None, []),
            card(8, 100, None, True, "F1", ["F1"]),
        ],
        schemas.TIMECARD,
    )
    return StaffingTables(requirements, shift_schedule, rost, timecard, assignment)


EXPECTED = {
    (D(2024, 1, 1), "F1", None): (0, 0, 0, 0, 0, 2, 1),
    (D(2024, 1, 1), "F1", "DAILY"): (2, 2, 1, 1, 0, 0, 0),
    (D(2024, 1, 1), "F1", "FULL"): (5, 5, 1, 1, 1, 0, 0),
    (D(2024, 1, 2), "F1", "DAILY"): (0, 2, 0, 1, 0, 0, 0),
    (D(2024, 1, 2), "F1", "FULL"): (5, 6, 2, 2, 0, 0, 0),
    (D(2024, 1, 3), "F1", "DAILY"): (2, 2, 0, 0, 0, 0, 0),
    (D(2024, 1, 3), "F1", "FULL"): (0, 5, 0, 2, 0, 0, 0),
}


def as_dict(rows):
    return {(r["day"], r["facility_id"], r["contract_type"]): tuple(r[m] for m in MEASURES) for r in rows}


def test_hand_worked_report(hand_tables):
    rows = report.headcount_report(hand_tables, PARAMS).collect()
    assert as_dict(rows) == EXPECTED
    keys = [(r["day"], r["contract_type"] or "") for r in rows]
    assert keys == sorted(keys), "NULL contract type first, then text"


def test_parts_equal_fused_plan(hand_tables):
    fused = report.headcount_report(hand_tables, PARAMS, ordered=False).collect()
    parts = report.headcount_report_from_parts(hand_tables, PARAMS).collect()
    assert sorted(map(tuple, fused), key=str) == sorted(map(tuple, parts), key=str)


def test_reversed_and_open_ranges_give_no_days(spark, hand_tables):
    days = demand.approved_demand(hand_tables.staff_requirement, PARAMS).collect()
    assert {r["detail_id"] for r in days} == {10, 11, 15}
    assert min(r["day"] for r in days if r["detail_id"] == 10) == D(2024, 1, 1)


def test_cycle_position_keeps_the_sign_of_the_difference(spark):
    rows = spark.createDataFrame(
        [
            (1, D(2024, 1, 10), None, (7, [(1, True)])),
            (2, D(2024, 1, 1), None, (0, [(1, True)])),
            (3, D(2024, 1, 1), None, None),
            (4, D(2024, 1, 1), None, (2, [(1, True), (1, True), (2, None)])),
            (5, D(2024, 1, 1), True, (1, [(1, True)])),
        ],
        schemas.SHIFT_SCHEDULE,
    )
    params = RunParams(D(2024, 1, 1), D(2024, 1, 4), TS(2024, 1, 5))
    got = {(r["schedule_id"], r["day"]): r["n_workable"] for r in schedules.schedule_calendar(rows, params).collect()}
    # Schedule 1 starts on the 10th with a 7-day cycle: the 3rd is 7 days earlier, a
    # whole cycle, so it falls on day 1; other earlier days give 0 or less.
    assert got[(1, D(2024, 1, 3))] == 1
    assert (1, D(2024, 1, 4)) not in got and (1, D(2024, 1, 2)) not in got
    assert not any(k[0] in (2, 3, 5) for k in got)
    # Repeated entries count twice; a NULL workable flag never counts.
    assert got[(4, D(2024, 1, 1))] == 2 and (4, D(2024, 1, 2)) not in got


def test_roster_ids_match_as_exact_text(spark, hand_tables):
    lines = demand.approved_lines(hand_tables.staff_requirement, PARAMS)
    matched = roster.roster_demand_match(hand_tables.roster, lines, PARAMS.as_of).collect()
    people = {r["person_id"] for r in matched}
    assert people == {1, 2, 4}


def test_deleted_assignment_drops_card_but_unknown_id_is_kept(spark, hand_tables):
    resolved = attendance.timecard_resolved(hand_tables.timecard, PARAMS)
    present = attendance.present_timecards(resolved, PARAMS.sites)
    matched = attendance.timecard_assignment_match(present, hand_tables.assignment, PARAMS.as_of).collect()
    by_employee = {r["employee_id"]: r for r in matched}
    assert 5 not in by_employee
    assert by_employee[3]["matched"] is False and by_employee[3]["contract_type"] is None
    assert by_employee[4]["facility_id"] == "F1"


def test_null_contract_type_never_meets_text_na(spark):
    measures = [
        spark.createDataFrame([(D(2024, 1, 1), "F1", None, 3)], "day date, facility_id string, contract_type string, requested_total long"),
        spark.createDataFrame([(D(2024, 1, 1), "F1", "N/A", 4)], "day date, facility_id string, contract_type string, rostered_total long"),
    ]
    rows = report.assemble_report(*measures).collect()
    got = {r["contract_type"]: (r["requested_total"], r["rostered_total"]) for r in rows}
    assert got == {None: (3, 0), "N/A": (0, 4)}


def test_legacy_codes_relabel_without_merging(spark):
    rep = spark.createDataFrame(
        [(D(2024, 1, 1), "FC11", "X", 1), (D(2024, 1, 1), "LEG11", "X", 2), (D(2024, 1, 1), "OLD30", "X", 3)],
        "day date, facility_id string, contract_type string, requested_total long",
    )
    aliases = spark.createDataFrame([("LEG11", "FC11"), ("OLD30", "FC30")], schemas.FACILITY_ALIAS)
    rows = report.remap_facilities(rep, aliases).collect()
    assert sorted((r["facility_id"], r["requested_total"]) for r in rows) == [("FC11", 1), ("FC11", 2), ("FC30", 3)]
    codes = report.source_codes_for(spark, aliases, ("FC11",)).collect()
    assert sorted(r["facility_id"] for r in codes) == ["FC11", "LEG11"]


def test_inputs_are_kept_by_exact_site_code(spark):
    aliases = spark.createDataFrame([("LEG11", "FC11"), ("OLD30", "FC30")], schemas.FACILITY_ALIAS)
    cards = spark.createDataFrame([("FC11",), ("LEG11",), ("OLD30",), (" FC11",), (None,)], "facility_id string")
    kept = report.keep_sites(cards, "facility_id", report.source_codes_for(spark, aliases, ("FC11",))).collect()
    assert sorted(r["facility_id"] for r in kept) == ["FC11", "LEG11"]


def test_present_counts_read_the_timecards_once(spark, sf0001):
    from rosterlens.jobs import report_jobs

    for job in (report_jobs.attendance_counts, report_jobs.timecard_exclusion_counts):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("applied_for#") and len([x for x in plan.splitlines() if "Relation" in x and "applied_for" in x]) == 1


def test_legacy_codes_report_under_their_site_and_inactive_sites_do_not_count(spark, hand_tables):
    day = D(2024, 1, 1)
    requirements = spark.createDataFrame(
        [
            (1, "OLD1", TS(2023, 12, 1), [line(20, "APPROVED", "FULL", 1, 3, day, day)]),
            (2, "F1", TS(2023, 12, 1), [line(21, "APPROVED", "FULL", 1, 5, day, day)]),
            (3, "F2", TS(2023, 12, 1), [line(22, "APPROVED", "FULL", 1, 9, day, day)]),
        ],
        schemas.STAFF_REQUIREMENT,
    )
    at = ["OLD1", "F1", "F1", "F2", "OLD2"]  # nobody ever requested people for OLD2
    moment = TS(2024, 1, 1, 6)
    cards = spark.createDataFrame([(n, moment, False, None, None, (site,), [], moment) for n, site in enumerate(at)], schemas.TIMECARD)
    aliases = spark.createDataFrame([("OLD1", "F1"), ("OLD2", "F1")], schemas.FACILITY_ALIAS)
    tables = StaffingTables(requirements, hand_tables.shift_schedule, hand_tables.roster, cards, hand_tables.assignment, aliases)
    rows = report.headcount_report_aliased(spark, tables, PARAMS).collect()
    # A site and its legacy code keep a row each under the site's name.
    assert sorted((str(r["contract_type"]), *[r[m] for m in MEASURES]) for r in rows) == [
        ("FULL", 3, 3, 0, 0, 0, 0, 0),
        ("FULL", 5, 5, 0, 0, 0, 0, 0),
        ("None", 0, 0, 0, 0, 0, 0, 1),
        ("None", 0, 0, 0, 0, 0, 0, 2),
    ]
    assert {(r["day"], r["facility_id"]) for r in rows} == {(day, "F1")}


def test_summary_of_a_run_and_of_an_empty_report(spark):
    days = spark.createDataFrame([(D(2024, 1, 3),), (D(2024, 1, 1),), (D(2024, 1, 3),)], "day date")
    assert tuple(report.refresh_summary(days).first()) == (3, [D(2024, 1, 1), D(2024, 1, 3)], D(2024, 1, 3))
    assert tuple(report.refresh_summary(days.where("false")).first()) == (0, [], None)
