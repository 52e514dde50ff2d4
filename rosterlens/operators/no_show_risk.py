"""How likely booked people are to miss a working day, learned from the days before.

What tells most is how often a person has come to the site so far. People are therefore grouped by the share of
days they were present there. Each group's risk is the share of booked days that such people missed in the last
weeks before the forecast, when their habits were measured up to the start of those weeks in the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions import date_lit
from rosterlens.operators.people import booked_triples, present_triples

LEARNING_DAYS = 14  # the last days before the forecast, from which each group's risk is learned
GROUPS = 20  # of equal width in the share of days present; people never seen at the site are one more
PRIOR_CASES = 20  # a group's risk starts from the overall one, as if seen this many times

_CASE = ["person_id", "day", "facility_id"]


def _with_habit(cases: DataFrame, present: DataFrame, first_day: dt.date, until: dt.date) -> DataFrame:
    """Adds ``habit``, from 0 (never at the site before ``until``) to ``GROUPS`` (there every day)."""
    days = max(1, (until - first_day).days)
    seen = present.where(F.col("day") < date_lit(until)).groupBy("person_id", "facility_id").agg(F.count("*").alias("_days"))
    habit = F.least(F.ceil(F.coalesce("_days", F.lit(0)) * GROUPS / days), F.lit(GROUPS)).cast("long")
    return cases.join(seen, ["person_id", "facility_id"], "left").select(*_CASE, habit.alias("habit"))


def _risks(learned: DataFrame) -> DataFrame:
    """``habit`` and ``risk`` for every group, those without cases included; a half if nothing was learned."""
    counts = learned.groupBy("habit").agg(F.count("*").alias("cases"), F.sum("missed").alias("missed"))
    every = learned.sparkSession.range(GROUPS + 1).withColumnRenamed("id", "habit").join(counts, "habit", "left")
    total = lambda column: F.sum(column).over(Window.partitionBy())  # over one row per group
    overall = F.coalesce(total("missed") / total("cases"), F.lit(0.5))
    known: Column = F.coalesce("missed", F.lit(0)) + PRIOR_CASES * overall
    return every.select("habit", (known / (F.coalesce("cases", F.lit(0)) + PRIOR_CASES)).alias("risk"))


def no_show_risk(workable_matches: DataFrame, matched: DataFrame, first_day: dt.date, forecast_from: dt.date) -> DataFrame:
    """The probability that each person booked from ``forecast_from`` on misses the day, one row per case.

    ``matched`` are present cards since ``first_day``; none of ``forecast_from`` or later is looked at. People and
    sites never seen before get the risk of people who were never at the site.
    """
    booked = booked_triples(workable_matches)
    present = present_triples(matched).where(F.col("day") < date_lit(forecast_from))
    start = forecast_from - dt.timedelta(days=LEARNING_DAYS)
    past = booked.where((F.col("day") >= date_lit(start)) & (F.col("day") < date_lit(forecast_from)))
    outcomes = present.where(F.col("day") >= date_lit(start)).withColumn("came", F.lit(1))
    missed = F.col("came").isNull().cast("int").alias("missed")
    learned = _with_habit(past, present, first_day, start).join(outcomes, _CASE, "left").select("habit", missed)
    cases = _with_habit(booked.where(F.col("day") >= date_lit(forecast_from)), present, first_day, forecast_from)
    return cases.join(_risks(learned), "habit").select(*_CASE, "risk")
