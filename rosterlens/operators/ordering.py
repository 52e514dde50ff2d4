"""Published orderings and distributed row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def report_order() -> list[Column]:
    """Day, site, contract type; a NULL contract type first, text by code point."""
    return [F.col("day").asc(), F.col("facility_id").asc(), F.col("contract_type").asc_nulls_first()]


def merged_order() -> list[Column]:
    """Day, site, contract type with a NULL contract type ranked as the text ``None``."""
    return [F.col("day").asc(), F.col("facility_id").asc(), F.coalesce(F.col("contract_type"), F.lit("None")).asc()]


def number_rows(df: DataFrame, bucket: Column, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based position following ``bucket`` and then ``order``.

    ``bucket`` is a coarse leading part of the ordering (a day, or a segment and a day).
    Rows are numbered within their bucket by a window partitioned on it, and each bucket
    is offset by the row count of all earlier buckets. Only the per-bucket counts pass
    through a single task, never the rows (a NULL bucket comes first), so numbering stays distributed as long as no
    single bucket is huge.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = tagged.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    return (
        numbered.join(offsets, numbered["_bucket"].eqNullSafe(offsets["_bucket"]))
        .drop(offsets["_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_offset", "_rn")
    )
