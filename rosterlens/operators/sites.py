"""Site codes: which stored codes are not clean known codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Clean site codes are FC01 to FC30, written exactly so.
KNOWN_SITE_PATTERN = r"\AFC(0[1-9]|[12][0-9]|30)\z"
KNOWN_SITES = tuple(f"FC{number:02d}" for number in range(1, 31))

SMALL_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def unknown_site_codes(requirements: DataFrame, timecards: DataFrame, aliases: DataFrame) -> DataFrame:
    """Codes in requests and planned timecard sites that are not clean known codes.

    Case and spaces matter. ``maps_to`` is the alias target when the code is a legacy code.
    Counting runs map-side per code before the shuffle.
    """
    codes = requirements.select(F.lit("request").alias("source"), F.col("facility").alias("code")).unionByName(
        timecards.select(F.lit("timecard").alias("source"), F.col("expected_work_day.facility_id").alias("code"))
    )
    unknown = (
        codes.where(F.col("code").isNotNull() & ~F.col("code").rlike(KNOWN_SITE_PATTERN))
        .groupBy("source", "code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    targets = aliases.select(F.col("alias_code"), F.col("facility_id").alias("maps_to"))
    return unknown.join(targets, unknown["code"] == targets["alias_code"], "left").select(
        "source", "code", "n_rows", "maps_to"
    )


def _comparable(code: Column) -> Column:
    """A code without outer spaces and with A to Z for a to z; other letters stay as they are."""
    return F.translate(F.trim(code), SMALL_LETTERS, SMALL_LETTERS.upper())


def site_code_suggestions(requirements: DataFrame, timecards: DataFrame, aliases: DataFrame) -> DataFrame:
    """For every unknown site code, the known sites whose code is the fewest edits away.

    Known are the clean codes and the legacy codes, which stand for their current site. Case and outer spaces
    cost nothing. All sites at the smallest distance are listed, by name. Each different code is compared once
    with the list of known codes, which is as long as there are sites and travels with the query.
    """
    known = {site: site for site in KNOWN_SITES} | {r["alias_code"]: r["facility_id"] for r in aliases.select("alias_code", "facility_id").collect()}
    used = requirements.select(F.col("facility").alias("code")).unionByName(timecards.select(F.col("expected_work_day.facility_id").alias("code")))
    unknown = used.where(F.col("code").isNotNull() & ~F.col("code").isin(list(known))).distinct()
    targets = F.array(*[F.struct(_comparable(F.lit(code)).alias("code"), F.lit(site).alias("site")) for code, site in known.items()])
    distances = F.transform(
        targets, lambda t: F.struct(F.levenshtein(_comparable(F.col("code")), t["code"]).alias("distance"), t["site"].alias("site"))
    )
    nearest = unknown.withColumn("distances", distances).withColumn("distance", F.array_min("distances")["distance"])
    at_distance = F.filter("distances", lambda d: d["distance"] == F.col("distance"))["site"]
    return nearest.select("code", "distance", F.array_sort(F.array_distinct(at_distance)).alias("suggestions"))
