"""Who is on site when, and for how long people stay with a site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions import date_lit, timestamp_lit, week_start
from rosterlens.params import RunParams


def merged_spans(spans: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
    """Joins overlapping and touching spans ``[start, end)`` of the same ``by`` into one.

    In order of their start, a span that begins after the latest end so far opens a new one.
    """
    in_order = Window.partitionBy(*by).orderBy(start, end)
    ended = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(*by, start, end)
        .distinct()
        .withColumn("_opens", F.coalesce(F.col(start) > ended, F.lit(True)).cast("int"))
        .withColumn("_span", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*by, "_span")
        .agg(F.min(start).alias(start), F.max(end).alias(end))
        .drop("_span")
    )


def peak_people_on_site(matched: DataFrame, params: RunParams) -> DataFrame:
    """Most people on site at the same time, per site and day, and the earliest moment of it.

    ``matched`` are present cards with ``clock_in`` and ``clock_out``. A card puts its employee at its site from the
    first clock event up to the last; fewer than two different times give no stay. Night shifts count on
    both days. Each employee's overlapping stays are merged first, then arrivals and departures at the same
    moment are added up, so the running total of a site's day has one row per moment, not per person.
    """
    first = timestamp_lit(dt.datetime.combine(params.window_start, dt.time()))
    after = timestamp_lit(dt.datetime.combine(params.window_end + dt.timedelta(days=1), dt.time()))
    # Checked before the stays are cut to the window, since greatest and least pass over NULL times.
    stayed = matched.where(F.col("clock_in") < F.col("clock_out"))
    stays = stayed.select("facility_id", "employee_id", F.greatest("clock_in", first).alias("came"), F.least("clock_out", after).alias("left"))
    stays = merged_spans(stays.where(F.col("came") < F.col("left")), ["facility_id", "employee_id"], "came", "left")
    last_moment = F.col("left") - F.expr("INTERVAL 1 MICROSECOND")
    on_day = stays.select("*", F.explode(F.sequence(F.to_date("came"), F.to_date(last_moment))).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    moves = F.array(
        F.struct(F.greatest("came", midnight).alias("moment"), F.lit(1).alias("step")),
        F.struct(F.least("left", F.date_add("day", 1).cast("timestamp_ntz")).alias("moment"), F.lit(-1).alias("step")),
    )
    moments = on_day.select("day", "facility_id", F.inline(moves)).groupBy("day", "facility_id", "moment").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("day", "facility_id").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    people = moments.withColumn("people", F.sum("step").over(so_far))
    return people.groupBy("day", "facility_id").agg(
        F.max("people").alias("peak_people"), F.min_by("moment", F.struct(-F.col("people"), "moment")).alias("peak_at")
    )


def retention_by_start_week(matched: DataFrame, params: RunParams) -> DataFrame:
    """Of the people who start at a site in a week, how many still work there in each later week.

    A person starts with the first present day at the site inside the window and stays through the last one,
    whatever weeks off lie between. Every start week has a row for each week up to the last of the window.
    """
    people = matched.groupBy("facility_id", "employee_id").agg(week_start(F.min("day")).alias("start_week"), week_start(F.max("day")).alias("last_week"))
    cohort = ["start_week", "facility_id"]
    weeks = lambda last: F.floor(F.datediff(last, "start_week") / 7).cast("int")
    left_in = people.groupBy(*cohort, weeks(F.col("last_week")).alias("stayed")).agg(F.count("*").alias("n"))
    through = week_start(date_lit(params.window_end))
    return (
        left_in.groupBy(*cohort)
        .agg(F.sum("n").alias("started"), F.collect_list(F.struct("stayed", "n")).alias("stays"))
        .select("*", F.explode(F.sequence(F.lit(0), weeks(through))).alias("weeks_later"))
        .withColumn("still", F.filter("stays", lambda s: s["stayed"] >= F.col("weeks_later")))
        .withColumn("remaining", F.aggregate("still", F.lit(0).cast("long"), lambda total, s: total + s["n"]))
        .select(*cohort, "weeks_later", "started", "remaining", (F.col("remaining") / F.col("started")).alias("remaining_share"))
    )
