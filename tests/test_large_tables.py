"""Steps over tables that grow: what is sent to every task, and what is dealt out between tasks."""

import datetime as dt

from rosterlens.operators import attendance, roster
from rosterlens.sources import schemas

DAY, AS_OF = dt.date(2025, 1, 6), dt.datetime(2025, 3, 31)
PRESENT = "employee_id long, day date, facility_id string, assignment_id long"
LINES = "detail_key string, facility_id string, contract_type string, schedule_id long, lo date, hi date"


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_assignments_are_merged_rather_than_broadcast(spark, capsys):
    present = spark.createDataFrame([(1, DAY, "A", 7), (2, DAY, "A", None), (3, DAY, "A", 8), (9, DAY, "A", None)], PRESENT)
    assignments = spark.createDataFrame([(7, "FT", 5, False, None), (9, "PT", 5, False, None)], schemas.ALL_TABLES["assignment"])
    matched = attendance.timecard_assignment_match(present, assignments, AS_OF)
    assert "BroadcastExchange" not in plan_of(matched, capsys)
    found = {r["employee_id"]: (r["contract_type"], r["matched"]) for r in matched.collect()}
    assert found == {1: ("FT", True), 2: (None, False), 3: (None, False), 9: (None, False)}


def test_request_lines_are_merged_rather_than_broadcast(spark, capsys):
    bookings = spark.createDataFrame([(1, "10", DAY, DAY, None), (2, "11", DAY, DAY, None)], schemas.ALL_TABLES["roster"])
    lines = spark.createDataFrame([("10", "A", "FT", 1, DAY, DAY)], LINES)
    matches = roster.roster_demand_match(bookings, lines, AS_OF)
    assert "BroadcastExchange" not in plan_of(matches, capsys)
    assert [r["person_id"] for r in matches.collect()] == [1]


def test_cards_are_not_dealt_out_by_site(spark, capsys):
    cards = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "employee_id long, facility_id string")
    sites = spark.createDataFrame([("A",), ("A",)], "facility_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the requests were too many for it
    try:
        kept = attendance.restrict_to_facilities(cards, sites)
        assert "SortMergeJoin" not in plan_of(kept, capsys)
        assert [r["employee_id"] for r in kept.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_duplicate_cards_are_found_without_shuffling_their_punches(spark, capsys):
    at = dt.datetime(2025, 1, 6, 8)

    def card(employee, punches, absence=None):
        return (employee, at, None, absence, None, None, punches, at)

    rows = [
        *[card(1, [("A", at), (None, None)])] * 3,
        # The same values in the same order, but not the same fields, lists or structs.
        card(2, [("A", None), (None, at)]), card(2, [("A", at)]), card(2, [("A", at), (None, None)]),
        card(3, None), card(3, []), card(3, None, (None,)), card(3, [None]),
        card(4, [("A", at)]), card(4, [("A", at + dt.timedelta(microseconds=1))]),
    ]
    found = attendance.duplicate_timecards(spark.createDataFrame(rows, schemas.TIMECARD))
    exchanges = [line for line in plan_of(found, capsys).splitlines() if "Exchange" in line]
    assert exchanges and not any("punches" in line for line in exchanges)
    assert [tuple(r) for r in found.collect()] == [(1, at, 3)]
