"""Distinct people over any span of days, from small daily summaries.

Distinct counts of days cannot be added up. A theta sketch of each day's people can be merged with those of
other days, and two merged sketches can be intersected, so spans are answered without reading
bookings or timecards again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches keep up to 2**13 hashes: exact for fewer people, and a standard error of about 1.1% beyond.
SKETCH_LOG_SIZE = 13


def daily_people(matches: DataFrame, matched: DataFrame) -> DataFrame:
    """``day``, ``facility_id`` and sketches of the people ``booked`` and ``present`` there.

    Its size depends on the number of sites and days, not of people.
    """
    sketch = lambda person: F.theta_sketch_agg(person, SKETCH_LOG_SIZE)
    booked = matches.groupBy("day", "facility_id").agg(sketch("person_id").alias("booked"))
    present = matched.groupBy("day", "facility_id").agg(sketch("employee_id").alias("present"))
    return booked.join(present, ["day", "facility_id"], "full_outer")


def distinct_people(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """About how many different people were booked, present, and both, per span and site.

    ``spans`` has ``first_day`` and ``last_day``, both inclusive. A NULL ``facility_id`` stands for all sites together,
    where a person at two of them counts once. People who were booked on one day and present on another
    count in ``both_people``. Spans without anyone have no row.
    """
    days = spans.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    here_and_everywhere = F.explode(F.array(F.col("facility_id"), F.lit(None).cast("string"))).alias("facility_id")
    merged = (
        days.join(summaries, "day")
        .select("first_day", "last_day", here_and_everywhere, "booked", "present")
        .groupBy("first_day", "last_day", "facility_id")
        .agg(*[F.theta_union_agg(c, SKETCH_LOG_SIZE).alias(c) for c in ("booked", "present")])
    )
    people = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return merged.select(
        "first_day",
        "last_day",
        "facility_id",
        people("booked").alias("booked_people"),
        people("present").alias("present_people"),
        people(F.theta_intersection("booked", "present")).alias("both_people"),
    )
