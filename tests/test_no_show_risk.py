"""The no-show forecast: better than one risk for all, and blind to what happens later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterlens.jobs import report_jobs
from rosterlens.operators.no_show_risk import no_show_risk

CASE = "person_id long, day date, facility_id string"
FIRST, FORECAST = dt.date(2025, 1, 1), dt.date(2025, 2, 10)


def test_forecast_beats_one_risk_for_all(spark, data_root):
    folder = f"{data_root}/sf0.1"
    case = ["person_id", "day", "facility_id"]
    missed = report_jobs.no_show_people(spark, folder).withColumn("missed", F.lit(1.0))
    risks = report_jobs.no_show_risk(spark, folder)
    scored = risks.join(missed, case, "left").fillna(0.0, ["missed"])
    n, distinct, lowest, highest, error, share = scored.agg(
        F.count("risk"), F.count_distinct(*case), F.min("risk"), F.max("risk"), F.avg((F.col("risk") - F.col("missed")) ** 2), F.avg("missed")
    ).first()
    assert n == distinct == risks.count() > 5000
    assert 0 <= lowest < highest <= 1
    assert error < 0.93 * share * (1 - share)


@pytest.fixture(scope="module")
def made_up(spark):
    """Person 1 comes every day, person 2 never; both are booked every day. Person 3 is new."""
    days = [FIRST + dt.timedelta(days=i) for i in range(45)]
    booked = [(p, d, "A") for d in days for p in (1, 2)] + [(3, days[-1], "B")]
    present = [(1, d, "A") for d in days]
    return spark.createDataFrame(booked, CASE), spark.createDataFrame(present, CASE).withColumnRenamed("person_id", "employee_id")


def test_habits_decide_and_later_cards_do_not(made_up):
    booked, present = made_up
    read = lambda cards: {tuple(r)[:3]: r["risk"] for r in no_show_risk(booked, cards, FIRST, FORECAST).collect()}
    risks = read(present)
    assert {p for p, _, _ in risks} == {1, 2, 3} and min(d for _, d, _ in risks) == FORECAST and len(risks) == 11
    of = lambda person: {r for (p, _, _), r in risks.items() if p == person}
    assert max(of(1)) < 0.5 < min(of(2)) and of(3) == of(2)
    assert read(present.where(F.col("day") < F.lit(FORECAST))) == risks


def test_without_a_past_every_risk_is_a_half(made_up):
    booked, present = made_up
    assert {r["risk"] for r in no_show_risk(booked, present, FIRST, FIRST).collect()} == {0.5}
