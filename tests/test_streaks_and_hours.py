"""Runs of presence, missed bookings, clashes, agency shares and worked hours on small made-up rows."""

import datetime as dt

from rosterlens.operators import people
from rosterlens.operators.history import measure_rollup
from rosterlens.params import MEASURES


def march(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [str(value) for value in row])


def present(spark, cards):
    return spark.createDataFrame(
        [(who, march(day).date(), site, agency) for who, day, site, agency in cards],
        "employee_id long, day date, facility_id string, provider_id long",
    )


def booked(spark, bookings):
    return spark.createDataFrame(
        [(who, march(day).date(), site, line) for who, day, site, line in bookings],
        "person_id long, day date, facility_id string, detail_id string",
    )


def test_longest_run_is_the_earliest_and_repeats_count_once(spark):
    cards = [(1, d, "A", None) for d in (3, 3, 4, 6, 7, 9)] + [(1, 5, "B", None)]
    assert rows(people.consecutive_days_present(present(spark, cards))) == [
        (1, "A", 2, march(3).date(), march(4).date()),
        (1, "B", 1, march(5).date(), march(5).date()),
    ]


def test_agency_share_counts_people_once_a_week(spark):
    # Monday 3 to Sunday 9 March is one week; employee 1 works for two agencies.
    cards = [(1, 3, "A", 7), (1, 9, "A", 7), (1, 4, "A", 8), (2, 5, "A", None), (3, 10, "A", 7)]
    week, following = march(3).date(), march(10).date()
    assert rows(people.agency_share_weekly(present(spark, cards))) == [
        (week, "A", 7, 1, 2, 0.5),
        (week, "A", 8, 1, 2, 0.5),
        (following, "A", 7, 1, 1, 1.0),
    ]


def test_only_an_attended_booked_day_ends_a_streak(spark):
    bookings = booked(spark, [(1, d, "A", "x") for d in (3, 4, 4, 7, 10, 11, 12, 13)])
    # Present on the 5th without a booking, on the 10th with one, on the 12th at another site.
    seen = present(spark, [(1, 5, "A", None), (1, 10, "A", None), (1, 12, "B", None)])
    assert rows(people.booking_without_attendance_streaks(bookings, seen)) == [
        (1, "A", march(3).date(), march(7).date(), 3),
        (1, "A", march(11).date(), march(13).date(), 3),
    ]


def test_a_legacy_code_is_no_second_site(spark):
    aliases = spark.createDataFrame([("OLD", "A")], "alias_code string, facility_id string")
    bookings = [(1, 3, "A", "x"), (1, 3, "OLD", "y"), (2, 3, "OLD", "x"), (2, 3, "B", "y"), (2, 3, "B", "y"), (2, 3, "B", "z")]
    found = people.double_booked_people(booked(spark, bookings), aliases)
    assert rows(found) == [(2, march(3).date(), ["A", "B"], 3)]


def test_worked_hours_count_overlaps_once(spark):
    cards = [
        (1, march(3), march(3, 8), march(3, 12)),
        (1, march(3), march(3, 8), march(3, 12)),  # stored twice
        (1, march(3), march(3, 9), march(3, 10)),  # inside the first
        (1, march(3), march(3, 11), march(3, 13, 30)),
        (1, march(4), march(4, 8), march(4, 8)),  # one clock event
        (1, march(9), march(9, 22), march(10, 2)),  # ends in the next week
        (2, march(5), None, None),
    ]
    matched = spark.createDataFrame(cards, "employee_id long, day timestamp_ntz, clock_in timestamp_ntz, clock_out timestamp_ntz")
    matched = matched.withColumn("day", matched["day"].cast("date"))
    week = march(3).date()
    assert rows(people.worked_hours_weekly(matched)) == [(1, week, 9.5, 1), (2, week, 0.0, 1)]


def test_outlook_uses_each_sites_own_show_rate(spark):
    requested = spark.createDataFrame(
        [(march(20).date(), "A", "FULL", 3), (march(20).date(), "A", None, 1), (march(20).date(), "B", None, None)],
        "day date, facility_id string, contract_type string, requested_workable long",
    )
    coming = booked(spark, [(1, 20, "A", "x"), (1, 20, "A", "y"), (2, 20, "A", "x")])
    past = booked(spark, [(1, 3, "A", "x"), (2, 3, "A", "x"), (1, 4, "A", "x"), (2, 4, "A", "x")])
    seen = present(spark, [(1, 3, "A", None), (1, 4, "B", None)])
    assert rows(people.staffing_outlook(requested, coming, past, seen)) == [
        (march(20).date(), "A", 4, 2, 0.25, 0.5, 3.5),
        (march(20).date(), "B", 0, 0, None, None, None),
    ]


def test_rollup_tells_a_null_contract_type_from_a_subtotal(spark):
    schema = "day date, facility_id string, contract_type string, " + ", ".join(f"{m} double" for m in MEASURES)
    history = [(march(3).date(), "A", None, *[1.0] * 7), (march(3).date(), "A", "FULL", None, *[2.0] * 6)]
    totals = measure_rollup(spark.createDataFrame(history, schema), ("facility_id", "contract_type"))
    assert totals.columns[:4] == ["by_facility", "by_contract_type", "facility_id", "contract_type"]
    assert [r[:6] for r in rows(totals)] == [
        (False, False, None, None, 1.0, 3.0),
        (False, True, None, "FULL", 0.0, 2.0),
        (False, True, None, None, 1.0, 1.0),
        (True, False, "A", None, 1.0, 3.0),
        (True, True, "A", "FULL", 0.0, 2.0),
        (True, True, "A", None, 1.0, 1.0),
    ]
