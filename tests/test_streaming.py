"""The timecard streams: after every file has arrived, the stored daily counts equal the
batch result over the same cards; a restart and a late repeated file change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterlens.jobs import STANDARD_RUN
from rosterlens.operators import attendance
from rosterlens.session import fresh_work_dir
from rosterlens.sources import schemas
from rosterlens.sources.tables import scan_table
from rosterlens.streaming import attendance_counts_stream, read_result, read_visits, site_visits_stream
from rosterlens.streaming.site_visits import clock_events, site_visits

from tests.compare import assert_same_rows


def land_in_arrival_order(cards, landing, n_files=3):
    """Writes ``cards`` as ``n_files`` files of equal ``updated_at`` span, oldest first."""
    seconds = F.col("updated_at").cast("timestamp").cast("double")
    lo, hi = cards.agg(F.min(seconds), F.max(seconds)).first()
    width = (hi - lo) / n_files if hi > lo else 1.0
    slot = F.least(F.floor((seconds - F.lit(lo)) / F.lit(width)), F.lit(n_files - 1))
    tagged = cards.withColumn("_slot", F.coalesce(slot, F.lit(n_files - 1)))
    for i in range(n_files):
        tagged.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def stream_inputs(spark, sf0001):
    cards = scan_table(spark, sf0001, "timecard")
    assignments = scan_table(spark, sf0001, "assignment")
    landing = fresh_work_dir(spark, "test-landing")
    land_in_arrival_order(cards, landing)
    return cards, assignments, landing


def batch_counts(cards, assignments):
    present = attendance.present_timecards(attendance.timecard_resolved(cards, STANDARD_RUN), STANDARD_RUN.sites)
    return attendance.attendance_counts(attendance.timecard_assignment_match(present, assignments, STANDARD_RUN.as_of))


def test_stream_matches_batch_and_survives_restart_and_repeats(spark, stream_inputs):
    cards, assignments, landing = stream_inputs
    state, output = fresh_work_dir(spark, "test-state"), fresh_work_dir(spark, "test-output")
    attendance_counts_stream(spark, landing, assignments, STANDARD_RUN, state, output).awaitTermination()
    expected = batch_counts(cards, assignments)
    assert_same_rows(read_result(spark, output), expected)

    # Restart on the same checkpoint with nothing new: no batch runs, nothing changes.
    attendance_counts_stream(spark, landing, assignments, STANDARD_RUN, state, output).awaitTermination()
    assert_same_rows(read_result(spark, output), expected)

    # A late file repeating one day's cards: those days are recomputed, counts stay exact.
    busiest = cards.groupBy(F.to_date("applied_for").alias("d")).count().orderBy(F.desc("count"), "d").first()["d"]
    cards.where(F.to_date("applied_for") == F.lit(busiest)).coalesce(1).write.mode("append").parquet(landing)
    attendance_counts_stream(spark, landing, assignments, STANDARD_RUN, state, output).awaitTermination()
    assert_same_rows(read_result(spark, output), expected)


CARD = "employee_id long, updated_at timestamp_ntz, is_deleted boolean, punches array<struct<facility_id string, punched_at timestamp_ntz>>"


def card(employee, updated, *punches, deleted=None):
    at = lambda text: dt.datetime.fromisoformat(f"2025-{text}")
    return employee, at(updated), deleted, [(site, text and at(text)) for site, text in punches]


def test_late_events_lengthen_and_join_visits(spark):
    landing, state, output = (fresh_work_dir(spark, f"test-visits-{kind}") for kind in ("landing", "state", "output"))
    arrivals = [
        [
            card(1, "01-02 00:00", ("A", "01-01 06:00"), ("A", "01-01 14:00"), ("A", "01-01 22:01"), ("B", "01-01 07:00")),
            card(2, "01-02 00:00", ("A", "01-01 06:00"), ("A", "01-01 20:00"), ("A", None), (None, "01-01 06:00")),
            card(3, "01-02 00:00", ("A", "01-01 06:00"), deleted=True),
            card(4, "01-02 00:00", ("A", "01-04 00:01"), ("A", "01-04 00:00")),
        ],
        # The first of these joins the two visits of employee 2; the second comes one minute too late to count.
        [card(2, "01-31 13:00", ("A", "01-01 13:00")), card(1, "01-31 13:00", ("A", "01-01 12:59"), ("B", "01-01 07:00"))],
        [card(5, "03-20 00:00", ("A", "03-19 00:00")), card(2, "03-20 00:00", ("A", "01-01 21:00"))],
    ]
    for cards in arrivals:
        whole = scan_like(spark, cards)
        whole.coalesce(1).write.mode("append").parquet(landing)
        site_visits_stream(spark, landing, ["A"], state, output).awaitTermination()
    found = sorted((r[0], f"{r[2]:%m-%d %H:%M}", f"{r[3]:%m-%d %H:%M}") for r in read_visits(spark, state, output).collect())
    assert found == [
        (1, "01-01 06:00", "01-01 14:00"),
        (1, "01-01 22:01", "01-01 22:01"),
        (2, "01-01 06:00", "01-01 20:00"),
        (4, "01-04 00:00", "01-04 00:00"),
        (5, "03-19 00:00", "03-19 00:00"),
    ]
    # Only the last visit can still change; no state is kept for the others.
    assert spark.read.format("statestore").load(state).count() == 1


def scan_like(spark, cards):
    """Cards with the columns that visits need; all others are NULL."""
    rows = spark.createDataFrame(cards, CARD)
    known = set(rows.columns)
    return rows.select(*[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TIMECARD])


def test_streamed_visits_equal_those_of_the_whole_table(spark, stream_inputs):
    cards, _, landing = stream_inputs
    state, output = fresh_work_dir(spark, "test-visits-state"), fresh_work_dir(spark, "test-visits-output")
    site_visits_stream(spark, landing, STANDARD_RUN.sites, state, output, files_per_batch=1).awaitTermination()
    assert_same_rows(read_visits(spark, state, output), site_visits(clock_events(cards, STANDARD_RUN.sites)))


def test_a_stream_keeps_one_version_of_its_state_in_memory(spark):
    landing, state, output = (fresh_work_dir(spark, f"test-memory-{kind}") for kind in ("landing", "state", "output"))
    for day in ("02", "03", "04"):
        scan_like(spark, [card(int(day), f"01-{day} 00:00", ("A", f"01-{day} 00:00"))]).coalesce(1).write.mode("append").parquet(landing)
    visits = site_visits_stream(spark, landing, ["A"], state, output, files_per_batch=1)
    visits.awaitTermination()
    used = [batch["stateOperators"][0] for batch in visits.recentProgress if batch["stateOperators"]]
    latest = used[-1]
    assert latest["numRowsTotal"] == 3
    # A second version would add three quarters as much again; the cache itself takes a little for each partition.
    assert latest["memoryUsedBytes"] < 1.2 * latest["customMetrics"]["stateOnCurrentVersionSizeBytes"]
