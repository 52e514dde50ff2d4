"""Person-level views over bookings and presence: no-shows, unbooked presence, distinct
people per week or month, agencies, overbooked lines, streaks, clashes and worked hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions import month_start, week_start
from rosterlens.operators.attendance import attendance_bucket

# Relative standard deviation asked of the HyperLogLog++ sketches; about 95% of
# estimates then fall within twice this of the exact count.
APPROX_RSD = 0.02


def booked_triples(matches: DataFrame) -> DataFrame:
    return matches.select("person_id", "day", "facility_id").distinct()


def present_triples(matched: DataFrame) -> DataFrame:
    return matched.select(F.col("employee_id").alias("person_id"), "day", "facility_id").distinct()


def no_show_people(workable_matches: DataFrame, matched: DataFrame) -> DataFrame:
    """Booked on a workable day at a site, with no present card there that day."""
    return booked_triples(workable_matches).join(
        present_triples(matched), ["person_id", "day", "facility_id"], "left_anti"
    )


def unrostered_present(matched: DataFrame, matches: DataFrame) -> DataFrame:
    """Present at a site on a day without any live booking there that day."""
    present = matched.groupBy(F.col("employee_id").alias("person_id"), "day", "facility_id").agg(
        F.max(F.col("assignment_id").isNotNull()).alias("has_assignment")
    )
    return present.join(booked_triples(matches), ["person_id", "day", "facility_id"], "left_anti").select(
        F.col("person_id").alias("employee_id"), "day", "facility_id", "has_assignment"
    )


def _people_per_period(matches: DataFrame, matched: DataFrame, period, period_name: str, by: list[str]) -> DataFrame:
    rostered = (
        matches.select(period(F.col("day")).alias(period_name), *by, F.col("person_id").alias("_who"))
        .groupBy(period_name, *by)
        .agg(F.count_distinct("_who").alias("rostered_people"))
    )
    present = (
        matched.select(period(F.col("day")).alias(period_name), *by, F.col("employee_id").alias("_who"))
        .groupBy(period_name, *by)
        .agg(F.count_distinct("_who").alias("present_people"))
    )
    union = rostered.unionByName(present, allowMissingColumns=True)
    return union.groupBy(period_name, *by).agg(
        F.coalesce(F.max("rostered_people"), F.lit(0)).alias("rostered_people"),
        F.coalesce(F.max("present_people"), F.lit(0)).alias("present_people"),
    )


def weekly_distinct_headcount(matches: DataFrame, matched: DataFrame) -> DataFrame:
    """Distinct people booked and present per ISO week, site and contract type."""
    return _people_per_period(matches, matched, week_start, "week_start", ["facility_id", "contract_type"])


def monthly_distinct_people(matches: DataFrame, matched: DataFrame) -> DataFrame:
    """Distinct people booked and present per calendar month and site, any contract type."""
    return _people_per_period(matches, matched, month_start, "month", ["facility_id"])


def provider_attendance(matched: DataFrame) -> DataFrame:
    """Distinct present employees per day, site and staffing agency (direct hires left out)."""
    return (
        matched.where(F.col("provider_id").isNotNull())
        .groupBy("day", "facility_id", "provider_id")
        .agg(F.count_distinct("employee_id").alias("present"))
    )


def facility_day_distinct_present(matched: DataFrame) -> DataFrame:
    """Distinct present people per site and day, whatever their contract type or group."""
    return matched.groupBy("day", "facility_id").agg(F.count_distinct("employee_id").alias("present"))


def person_multi_bucket(matched: DataFrame) -> DataFrame:
    """Employees counted in two or more (site, contract type, group) cells on one day."""
    cell = F.struct("facility_id", "contract_type", attendance_bucket().alias("bucket"))
    return (
        matched.groupBy("employee_id", "day")
        .agg(F.count_distinct(cell).alias("n_groups"))
        .where(F.col("n_groups") >= 2)
    )


def overbooked_details(matches: DataFrame, demand_days: DataFrame) -> DataFrame:
    """Line-days with more distinct people booked than the quantity requested.

    The quantity is the line's on that day, the largest if a repeated request stores it
    twice; NULL quantities are left out.
    """
    booked = matches.groupBy("detail_id", "day").agg(
        F.count_distinct("person_id").alias("booked"), F.min("facility_id").alias("facility_id")
    )
    quantity = demand_days.groupBy(F.col("detail_id").cast("string").alias("detail_id"), "day").agg(
        F.max("quantity").alias("quantity")
    )
    return (
        booked.join(quantity, ["detail_id", "day"])
        .where(F.col("quantity").isNotNull() & (F.col("booked") > F.col("quantity")))
        .select("detail_id", "facility_id", "day", "quantity", "booked")
    )


def approx_present_distinct_month(matched: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct present employees per month and site (HyperLogLog++)."""
    return matched.groupBy(month_start(F.col("day")).alias("month"), "facility_id").agg(
        F.approx_count_distinct("employee_id", rsd).alias("present_people_approx")
    )


def approx_rostered_distinct_week(matches: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct people booked per ISO week and site (HyperLogLog++)."""
    return matches.groupBy(week_start(F.col("day")).alias("week_start"), "facility_id").agg(
        F.approx_count_distinct("person_id", rsd).alias("rostered_people_approx")
    )


def consecutive_days_present(matched: DataFrame) -> DataFrame:
    """Each employee's longest run of days in a row at a site; the earliest one if several are longest.

    Days are numbered in order, so the day minus its number is the same all through a run.
    """
    days = matched.select("employee_id", "facility_id", "day").distinct()
    order = Window.partitionBy("employee_id", "facility_id").orderBy("day")
    runs = (
        days.withColumn("_run", F.date_sub("day", F.row_number().over(order)))
        .groupBy("employee_id", "facility_id", "_run")
        .agg(F.count(F.lit(1)).alias("longest_run"), F.min("day").alias("run_start"), F.max("day").alias("run_end"))
    )
    longest = F.max_by(
        F.struct("longest_run", "run_start", "run_end"), F.struct("longest_run", -F.unix_date("run_start"))
    )
    return runs.groupBy("employee_id", "facility_id").agg(longest.alias("_best")).select("employee_id", "facility_id", "_best.*")


def agency_share_weekly(matched: DataFrame) -> DataFrame:
    """Each agency's share of the distinct people present per ISO week and site.

    Everyone gives one row per agency and one without agency, which counts the whole site. So the cards
    are read once, and agencies meet their site's total among the few counted rows.
    """
    people = matched.groupBy(week_start(F.col("day")).alias("week_start"), "facility_id", "employee_id").agg(
        F.collect_set("provider_id").alias("_agencies")
    )
    anyone = F.array(F.lit(None).cast(matched.schema["provider_id"].dataType))
    counted = (
        people.select("week_start", "facility_id", F.explode(F.concat("_agencies", anyone)).alias("provider_id"))
        .groupBy("week_start", "facility_id", "provider_id")
        .agg(F.count(F.lit(1)).alias("agency_people"))
    )
    whole_site = F.max(F.when(F.col("provider_id").isNull(), F.col("agency_people")))
    return (
        counted.withColumn("site_people", whole_site.over(Window.partitionBy("week_start", "facility_id")))
        .where(F.col("provider_id").isNotNull())
        .withColumn("share", F.col("agency_people") / F.col("site_people"))
    )


def booking_without_attendance_streaks(workable_matches: DataFrame, matched: DataFrame, min_days: int = 3) -> DataFrame:
    """Booked working days that a person missed in a row at a site, ``min_days`` or more.

    Only an attended booked day ends a streak: missed days with equally many attended ones before
    them belong together.
    """
    keys = ["person_id", "day", "facility_id"]
    booked = booked_triples(workable_matches).join(
        present_triples(matched).withColumn("_present", F.lit(1)), keys, "left"
    )
    order = Window.partitionBy("person_id", "facility_id").orderBy("day")
    return (
        booked.withColumn("_attended", F.count("_present").over(order))
        .where(F.col("_present").isNull())
        .groupBy("person_id", "facility_id", "_attended")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("missed_days"))
        .where(F.col("missed_days") >= min_days)
        .drop("_attended")
    )


def double_booked_people(workable_matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """People booked at two or more sites on one working day; a legacy code is the site it reports under."""
    current = aliases.select(F.col("alias_code").alias("facility_id"), F.col("facility_id").alias("_now"))
    return (
        workable_matches.join(current, "facility_id", "left")
        .groupBy("person_id", "day")
        .agg(
            F.sort_array(F.collect_set(F.coalesce("_now", "facility_id"))).alias("sites"),
            F.size(F.collect_set("detail_id")).cast("long").alias("n_lines"),
        )
        .where(F.size("sites") >= 2)
    )


def clock_span() -> list:
    """First and last clock event of a card, NULL without any; needs the stored ``punches``."""
    times = F.col("punches")["punched_at"]
    return [F.array_min(times).alias("clock_in"), F.array_max(times).alias("clock_out")]


def worked_hours_weekly(matched: DataFrame) -> DataFrame:
    """Hours per employee and ISO week covered by at least one card (``matched`` with ``clock_span``).

    In order of their start, each span adds only what lies after the latest end before it. Repeated
    cards are merged before the window, which then holds one employee's week.
    """
    micros = lambda name: F.unix_micros(F.col(name).cast("timestamp"))
    has_span = F.col("clock_in") < F.col("clock_out")
    spans = matched.select(
        "employee_id",
        week_start(F.col("day")).alias("week_start"),
        "day",
        F.when(has_span, micros("clock_in")).alias("_in"),
        F.when(has_span, micros("clock_out")).alias("_out"),
    ).distinct()
    earlier = Window.partitionBy("employee_id", "week_start").orderBy("_in", "_out", "day").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0), F.col("_out") - F.greatest("_in", F.max("_out").over(earlier)))
    return (
        spans.withColumn("_added", F.when(F.col("_in").isNotNull(), added))
        .groupBy("employee_id", "week_start", "day")
        .agg(F.sum("_added").alias("_added"))
        .groupBy("employee_id", "week_start")
        .agg(
            (F.coalesce(F.sum("_added"), F.lit(0)) / F.lit(3_600_000_000)).alias("worked_hours"),
            F.count_if(F.col("_added").isNull()).alias("unmeasured_days"),
        )
    )


def staffing_outlook(requested: DataFrame, coming: DataFrame, past: DataFrame, matched: DataFrame) -> DataFrame:
    """People requested, booked and expected per coming day and site.

    ``requested`` is the working-day demand of the coming days and ``coming`` their bookings; ``past``
    and ``matched`` are earlier bookings and presence, from which each site's share of people who
    showed up is taken.
    """
    keys = ["person_id", "day", "facility_id"]
    shown = booked_triples(past).join(present_triples(matched).withColumn("_present", F.lit(1)), keys, "left")
    rates = shown.groupBy("facility_id").agg((F.count("_present") / F.count(F.lit(1))).alias("show_rate"))
    booked = booked_triples(coming).groupBy("day", "facility_id").agg(F.count(F.lit(1)).alias("booked"))
    wanted = requested.groupBy("day", "facility_id").agg(
        F.sum(F.coalesce("requested_workable", F.lit(0))).cast("long").alias("requested")
    )
    expected = F.col("booked") * F.col("show_rate")
    return (
        wanted.join(booked, ["day", "facility_id"], "left")
        .join(rates, "facility_id", "left")
        .select("day", "facility_id", "requested", F.coalesce("booked", F.lit(0)).alias("booked"), "show_rate")
        .withColumns({"expected_present": expected, "expected_gap": F.col("requested") - expected})
    )
