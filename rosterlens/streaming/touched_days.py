"""Keeping daily results current as timecards arrive as a stream.

Timecards land as files in a folder, in the order they were updated; a card may arrive
days after the day it belongs to, or arrive again corrected. Exact distinct counts of
people cannot be incremented, so every micro-batch:

1. appends its cards to an accumulated card table, partitioned by ``day`` and
   ``batch_id``. The partition of a replayed batch is overwritten, not duplicated;
2. collects the days its cards fall on (a list bounded by the window length);
3. recomputes those days from all cards of those days, read back with partition pruning,
   plus the static tables;
4. overwrites exactly those days in the result table (dynamic partition overwrite).

Every touched day gets a marker row, so a day whose rows all disappear after a
correction is still replaced. Progress lives in the stream's checkpoint: a restart
resumes from the last committed batch, and a batch run twice leaves the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlens.operators import attendance, report
from rosterlens.params import RunParams
from rosterlens.sources import schemas
from rosterlens.sources.tables import StaffingTables

MARKER = "_day_marker"


def card_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Timecard files of ``landing`` as a stream, oldest files first; all new ones at once unless a number is given."""
    reader = spark.readStream.schema(schemas.TIMECARD)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing)


def _accumulate(batch: DataFrame, batch_id: int, cards_path: str, params: RunParams) -> list[dt.date]:
    """Writes the batch's cards in the window and returns the days they fall on, gathered
    while writing (the set is bounded by the window length)."""
    touched = Observation(f"touched-{batch_id}")
    cards = (
        batch.where(attendance.applied_in_window(params))
        .withColumn("day", F.to_date("applied_for"))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .observe(touched, F.collect_set("day").alias("days"))
    )
    # One task per day, so that a batch adds one file to each day it touches.
    by_day = cards.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("day", "batch_id").parquet(cards_path)
    return list(touched.get["days"] or [])


def _cards_of(spark: SparkSession, cards_path: str, days: list[dt.date]) -> DataFrame:
    return spark.read.parquet(cards_path).where(F.col("day").isin(days)).drop("day", "batch_id")


def _write_days(result: DataFrame, days: list[dt.date], output: str, spark: SparkSession) -> None:
    markers = spark.createDataFrame([(d,) for d in days], "day date").withColumn(MARKER, F.lit(True))
    rows = result.withColumn(MARKER, F.lit(False))
    rows.unionByName(markers, allowMissingColumns=True).repartition("day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(output)


def read_result(spark: SparkSession, output: str) -> DataFrame:
    """The result table without its day markers, ``day`` first as computed."""
    stored = spark.read.parquet(output).where(~F.col(MARKER)).drop(MARKER)
    return stored.select("day", *[c for c in stored.columns if c != "day"])


def _batch_handler(
    spark: SparkSession, cards_path: str, output: str, params: RunParams, recompute: Callable[[DataFrame, list[dt.date]], DataFrame]
):
    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _accumulate(batch, batch_id, cards_path, params)
        if not days:
            return
        result = recompute(_cards_of(spark, cards_path, days), sorted(days))
        _write_days(result, days, output, spark)

    return handle


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def attendance_counts_stream(
    spark: SparkSession,
    landing: str,
    assignments: DataFrame,
    params: RunParams,
    state: str,
    output: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keeps the daily present counts (per day, site, contract type) in ``output``.

    ``state`` holds the stream checkpoint and the accumulated cards. ``files_per_batch``
    bounds each micro-batch; without it, a batch takes all files that have landed.
    """

    def recompute(cards: DataFrame, days: list[dt.date]) -> DataFrame:
        present = attendance.present_timecards(attendance.resolve_timecards(cards), params.sites)
        matched = attendance.timecard_assignment_match(present, assignments, params.as_of)
        return attendance.attendance_counts(matched)

    handler = _batch_handler(spark, f"{state}/cards", output, params, recompute)
    return _start(card_stream(spark, landing, files_per_batch), handler, f"{state}/checkpoint", available_now)


def report_refresh_stream(
    spark: SparkSession,
    landing: str,
    tables: StaffingTables,
    params: RunParams,
    state: str,
    output: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keeps the stored headcount report current for every day a card arrives for.

    Each batch recomputes the full report (demand, roster and presence) for the days its
    cards touch, using all cards so far for those days and the static tables. Only those
    days are expanded and joined, so a late card for an old day costs that day alone.
    """

    def recompute(cards: DataFrame, days: list[dt.date]) -> DataFrame:
        day_tables = StaffingTables(
            staff_requirement=tables.staff_requirement,
            shift_schedule=tables.shift_schedule,
            roster=tables.roster,
            timecard=cards,
            assignment=tables.assignment,
            facility_alias=tables.facility_alias,
        )
        return report.headcount_report(day_tables, params.with_days(days), ordered=False)

    handler = _batch_handler(spark, f"{state}/cards", output, params, recompute)
    return _start(card_stream(spark, landing, files_per_batch), handler, f"{state}/checkpoint", available_now)
