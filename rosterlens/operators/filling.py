"""Filling request lines: how long it takes, and who could take the places still open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions import site_allowed, timestamp_lit
from rosterlens.operators.site_presence import merged_spans
from rosterlens.params import APPROVED_STATUSES
from rosterlens.session import written_once


def time_to_fill(requirements: DataFrame, bookings: DataFrame, sites, as_of: dt.datetime) -> DataFrame:
    """When each approved request line first had enough people booked, and how many hold a booking now.

    A booking holds from ``booked_at`` until just before ``cancelled_at``. Each line's people are followed as a running
    total over bookings and cancellations; a person with several bookings on a line counts once. A line
    may be full as soon as it is created; one that never was has no ``filled_at``.
    """
    now, forever = timestamp_lit(as_of), timestamp_lit(dt.datetime(9999, 12, 31))
    lines = (
        requirements.where(site_allowed(F.col("facility"), sites) & (F.col("created_at") <= now))
        .select("requirement_id", F.col("facility").alias("facility_id"), "created_at", F.inline("details"))
        .where(F.col("id").isNotNull() & (F.col("quantity") >= 1) & F.col("status").isin(list(APPROVED_STATUSES)))
        .select("requirement_id", F.col("id").alias("detail_id"), "facility_id", "contract_type", "quantity", "created_at")
        .distinct()
    )
    held = bookings.where(F.col("person_id").isNotNull() & F.col("detail_id").isNotNull() & (F.col("booked_at") <= now))
    held = held.select("detail_id", "person_id", "booked_at", F.coalesce("cancelled_at", forever).alias("until"))
    held = merged_spans(held.where(F.col("booked_at") < F.col("until")), ["detail_id", "person_id"], "booked_at", "until")
    moves = F.array(F.struct(F.col("booked_at").alias("since"), F.lit(1).alias("step")), F.struct(F.col("until").alias("since"), F.lit(-1).alias("step")))
    moments = held.select("detail_id", F.inline(moves)).groupBy("detail_id", "since").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy("detail_id").orderBy("since")
    levels = moments.select(
        "detail_id",
        "since",
        F.sum("step").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("people"),
        F.coalesce(F.lead("since").over(in_order), forever).alias("until"),
    ).where(F.col("since") <= now)

    key = lines.columns
    enough = (F.col("people") >= F.col("quantity")) & (F.col("until") > F.col("created_at"))
    filled = lines.join(levels, "detail_id", "left").groupBy(*key).agg(
        F.min(F.when(enough, F.greatest("since", "created_at"))).alias("filled_at"),
        F.coalesce(F.max(F.when(F.col("until") > now, F.col("people"))), F.lit(0)).cast("long").alias("booked_now"),
    )
    seconds = lambda name: F.unix_micros(F.col(name).cast("timestamp")) / 1_000_000
    hours = (seconds("filled_at") - seconds("created_at")) / 3600
    return filled.select(*key, "filled_at", hours.alias("hours_to_fill"), "booked_now")


def open_places(demand_days: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per place that is still open: ``day``, ``detail_id``, ``facility_id``.

    ``demand_days`` are approved line-days with ``n_workable``. A line has its largest stored quantity, less the
    people booked on it that day.
    """
    line = ["detail_id", "facility_id", "day"]
    wanted = demand_days.where(F.col("detail_id").isNotNull() & (F.col("n_workable") > 0)).groupBy(*line).agg(F.max("quantity").alias("quantity"))
    booked = matches.groupBy(F.col("detail_id").alias("detail_key"), "day").agg(F.count_distinct("person_id").alias("booked"))
    wanted = wanted.withColumn("detail_key", F.col("detail_id").cast("string"))
    left = wanted.join(booked, ["detail_key", "day"], "left").withColumn("open", F.col("quantity") - F.coalesce("booked", F.lit(0)))
    return left.where(F.col("open") > 0).select(*line, F.explode(F.sequence(F.lit(1), F.col("open").cast("int")))).select(*line)


def cover_short_lines(places: DataFrame, free: DataFrame) -> DataFrame:
    """Proposes free people for open places: ``day``, ``person_id``, ``detail_id``, ``facility_id``.

    ``free`` has one row per ``day``, ``person_id`` and ``facility_id`` where the person could work. In every round each free
    person asks at one site that still has places, and each site takes as many as it has. So after a round a
    site is full or has taken all who asked, and there are at most as many rounds as sites. At the end
    nobody is placed twice, no line has too many, and no free person fits a place left open.
    """
    proposals = None
    of_person = Window.partitionBy("day", "person_id").orderBy(F.xxhash64("person_id", "facility_id"), "facility_id")
    site_day = ["day", "facility_id"]
    places = places.withColumn("seat", F.row_number().over(Window.partitionBy(*site_day).orderBy("detail_id")))
    while True:
        open_sites = places.select(*site_day).distinct()
        asking = free.join(open_sites, site_day).withColumn("choice", F.row_number().over(of_person)).where("choice = 1").drop("choice")
        queue = Window.partitionBy(*site_day).orderBy(F.xxhash64("person_id"), "person_id")
        first_seat = places.groupBy(*site_day).agg(F.min("seat").alias("first_seat"))
        asking = asking.withColumn("turn", F.row_number().over(queue)).join(first_seat, site_day)
        asking = asking.withColumn("seat", F.col("first_seat") + F.col("turn") - 1)
        taken = written_once(asking.join(places, [*site_day, "seat"]).select("day", "person_id", "detail_id", "facility_id", "seat"), "cover")
        proposals = taken if proposals is None else proposals.unionByName(taken)
        if taken.isEmpty():
            return proposals.drop("seat")
        free = written_once(free.join(taken.select("day", "person_id"), ["day", "person_id"], "left_anti"), "cover-free")
        places = written_once(places.join(taken.select(*site_day, "seat"), [*site_day, "seat"], "left_anti"), "cover-places")
