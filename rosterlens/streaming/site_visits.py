"""A register of who was on site from when to when, kept while timecards stream in.

A visit is a longest series of clock events of one employee at one site in which each event follows the one
before within ``VISIT_GAP``. A late event can lengthen a visit or join two, so visits are session windows
whose state Spark keeps until no event can change them any more. Finished visits are appended to the output
once; those that may still change are read from the stream's own state.

Cards must arrive in the order of ``updated_at``. An event counts if it lies between ``OLDEST_EVENT`` before and
``NEWEST_EVENT`` after its card's update, so no later card can bring an event that is further behind the newest
one than both spans together. That is the watermark: state is dropped beyond it, and no event comes too late.
State is spread over employees and sites. For very many open visits, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider before the first start.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlens.streaming.touched_days import card_stream

VISIT_GAP = "8 hours"
OLDEST_EVENT = "30 days"
NEWEST_EVENT = "2 days"
LATEST_BEHIND = "32 days 1 second"  # both spans together; the second keeps a visit open for an event just at its end
VISIT = "employee_id long, facility_id string, arrived_at timestamp_ntz, left_at timestamp_ntz"


def clock_events(cards: DataFrame, sites: Collection[str]) -> DataFrame:
    """``employee_id``, ``facility_id`` and ``punched_at`` of every clock event that counts.

    Left out are deleted cards, other sites, and events without a time or too far from their card's update.
    """
    events = cards.where(~F.coalesce("is_deleted", F.lit(False))).select("employee_id", "updated_at", F.inline("punches"))
    earliest, latest = F.expr(f"updated_at - INTERVAL {OLDEST_EVENT}"), F.expr(f"updated_at + INTERVAL {NEWEST_EVENT}")
    counts = F.col("facility_id").isin(list(sites)) & F.col("punched_at").between(earliest, latest)
    return events.where(counts).select("employee_id", "facility_id", "punched_at")


def site_visits(events: DataFrame) -> DataFrame:
    """One row per visit, from clock events of a table or a stream. Repeated events change nothing."""
    moments = events.withColumn("punched_at", F.col("punched_at").cast("timestamp"))
    if events.isStreaming:
        moments = moments.withWatermark("punched_at", LATEST_BEHIND)
    visit = F.session_window("punched_at", VISIT_GAP).alias("visit")
    spans = moments.groupBy("employee_id", "facility_id", visit).agg(F.max("punched_at").alias("left_at"))
    moment = lambda column: F.col(column).cast("timestamp_ntz")
    return spans.select("employee_id", "facility_id", moment("visit.start").alias("arrived_at"), moment("left_at").alias("left_at"))


def site_visits_stream(
    spark: SparkSession,
    landing: str,
    sites: Collection[str],
    state: str,
    output: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Appends every finished visit to ``output``. ``state`` holds the checkpoint, from which a restart goes on."""
    visits = site_visits(clock_events(card_stream(spark, landing, files_per_batch), sites))
    writer = visits.writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", state)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_visits(spark: SparkSession, state: str, output: str) -> DataFrame:
    """All visits so far, the unfinished ones included. To be read while the stream is stopped."""
    finished = spark.read.schema(VISIT).parquet(output)
    kept = spark.read.format("statestore").load(state).select("value.*")
    # The last value of a kept session is the aggregate: its latest event.
    moment = lambda column: F.col(column).cast("timestamp_ntz")
    unfinished = kept.select("employee_id", "facility_id", moment("session_window.start"), moment(f"`{kept.columns[-1]}`"))
    return finished.union(unfinished)
