"""Jobs over stored report history: reading it, choosing where a run starts, merging,
comparing, publishing, and the refresh runs that save new versions.

Stored history comes from the ``report_snapshot`` table (one row per stored file). Jobs
that save history import it into a fresh versioned store under the session's checkpoint
folder, run there, and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions import timestamp_lit
from rosterlens.jobs import STANDARD_RUN, STANDARD_RUN_DATE
from rosterlens.operators import history as hist
from rosterlens.operators import report
from rosterlens.plans import refresh as plans
from rosterlens.session import configure, fresh_work_dir, written_once
from rosterlens.sources.snapshots import IngestedHistory, history_of, ingest_snapshots
from rosterlens.sources.store import SnapshotStore
from rosterlens.sources.tables import StaffingTables, load_staffing_tables, scan_table

INGEST_COLUMNS = ["file_name", *hist.HISTORY_COLUMNS]

# History files the comparison and merge jobs read, by their stored names.
LATEST_FILE = "report_latest.json"
DIFF_OLD_FILE = "report_2025-03-21.json"
DIFF_NEW_FILE = "report_2025-03-26.json"
DROP_HISTORY_FILE = "report_2025-03-26.json"
APPEND_HISTORY_FILE = "report_2025-03-17.json"

# Windows of the new report in the drop and append jobs.
DROP_WINDOW = (dt.date(2025, 3, 20), dt.date(2025, 3, 30))
APPEND_WINDOW = (dt.date(2025, 3, 17), dt.date(2025, 3, 30))

# First and last date for which the report as known then is given.
KNOWN_ON_DATES = (dt.date(2025, 3, 10), dt.date(2025, 3, 31))

# Last run before an outage of two weeks, in the job that resumes after it.
RUN_BEFORE_OUTAGE = dt.date(2025, 3, 17)

# When the first of the two runs saw the timecards, in the job that refreshes changed days.
FIRST_CHANGE_RUN = dt.datetime(2025, 3, 24)

# First run date of the day-by-day replay (it runs through the standard run date).
REPLAY_FIRST_RUN = dt.date(2025, 2, 1)


def _ingest(spark: SparkSession, data_dir: str) -> IngestedHistory:
    configure(spark)
    return ingest_snapshots(scan_table(spark, data_dir, "report_snapshot"))


def _report_over(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    tables = load_staffing_tables(spark, data_dir)
    return report.headcount_report(tables, STANDARD_RUN.with_window(start, end), ordered=False)


def _picked_rows(ingested: IngestedHistory, pick: DataFrame) -> DataFrame:
    return ingested.rows.join(pick.select("file_name"), "file_name", "left_semi")


def _new_store(spark: SparkSession, purpose: str, ingested: IngestedHistory | None) -> SnapshotStore:
    store = SnapshotStore(spark, fresh_work_dir(spark, purpose), new=True)
    if ingested is not None:
        store.import_files(ingested.rows, ingested.files, ingested.quarantine)
    return store


# Reading history ----------------------------------------------------------------------


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every stored history file; unreadable rows go to a quarantine folder."""
    ingested = _ingest(spark, data_dir)
    ingested.quarantine.write.mode("errorifexists").parquet(fresh_work_dir(spark, "quarantine"))
    return ingested.rows.select(*INGEST_COLUMNS)


def latest_snapshot_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history the standard run starts from."""
    return hist.latest_snapshot_pick(_ingest(spark, data_dir).files, STANDARD_RUN_DATE)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last day each stored history file covers."""
    return hist.high_water_mark(_ingest(spark, data_dir).files)


def pending_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days the standard run still has to compute."""
    files = _ingest(spark, data_dir).files
    return hist.pending_window(hist.latest_snapshot_pick(files, STANDARD_RUN_DATE), STANDARD_RUN_DATE)


def merged_history_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored history numbered in merged order (NULL contract type as 'None')."""
    rows = hist.history_rows(history_of(_ingest(spark, data_dir), LATEST_FILE))
    return hist.sorted_with_position(rows, null_as_text=True)


def measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure of the latest stored history summed per site."""
    return hist.measure_totals(history_of(_ingest(spark, data_dir), LATEST_FILE))


def snapshot_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored history as one compact JSON document."""
    return hist.json_feed(history_of(_ingest(spark, data_dir), LATEST_FILE))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and measures added, removed or changed between two stored history files."""
    ingested = _ingest(spark, data_dir)
    return hist.snapshot_diff(history_of(ingested, DIFF_OLD_FILE), history_of(ingested, DIFF_NEW_FILE))


def restated_days_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputes the days of the latest stored history and lists what changed."""
    stored = history_of(_ingest(spark, data_dir), LATEST_FILE)
    span = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).collect()[0]
    if span["first"] is None:
        return hist.restated_days(stored, stored.limit(0))
    fresh = hist.as_history(_report_over(spark, data_dir, span["first"], span["last"]))
    return hist.restated_days(stored, fresh)


def report_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as it was known on each date of the last weeks, to explain decisions taken on it."""
    first, last = KNOWN_ON_DATES
    dates = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("known_on"))
    return hist.known_on(_ingest(spark, data_dir).rows, dates)


# Merging ------------------------------------------------------------------------------------


def _pending(ingested: IngestedHistory, run_date: dt.date, any_file: bool):
    pick = (
        hist.newest_dated_file(ingested.files, run_date)
        if any_file
        else hist.latest_snapshot_pick(ingested.files, run_date)
    )
    found = pick.collect()
    mark = found[0]["data_end"] if found else None
    return pick, plans.window_after(mark, run_date)


def merge_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the standard run merged with the pending days, replacing whole days."""
    ingested = _ingest(spark, data_dir)
    pick, (start, end, up_to_date) = _pending(ingested, STANDARD_RUN_DATE, any_file=False)
    history = hist.history_rows(_picked_rows(ingested, pick))
    if up_to_date:
        return history
    fresh = written_once(_report_over(spark, data_dir, start, end), "new-days")
    return hist.merge_replace_days(history, hist.as_history(fresh))


def measure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every measure of the merged history by any of day, site and contract type."""
    return hist.measure_rollup(merge_replace_days(spark, data_dir))


def merge_from_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the standard run cut at the window start, with the aliased new days."""
    ingested = _ingest(spark, data_dir)
    pick, (start, end, up_to_date) = _pending(ingested, STANDARD_RUN_DATE, any_file=True)
    history = hist.history_rows(_picked_rows(ingested, pick))
    if up_to_date:
        return history
    tables = load_staffing_tables(spark, data_dir)
    new_days = report.headcount_report_aliased(spark, tables, STANDARD_RUN.with_window(start, end), ordered=False)
    fresh = hist.as_history(written_once(new_days, "new-days"))
    if fresh.isEmpty():
        return history
    return hist.merge_from_cutoff(history, fresh, start)


def drop_refreshed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history without the days a newly computed report holds."""
    history = hist.history_rows(history_of(_ingest(spark, data_dir), DROP_HISTORY_FILE))
    fresh = _report_over(spark, data_dir, *DROP_WINDOW)
    return hist.drop_refreshed_days(history, fresh)


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history with newly computed rows appended, missing measures as 0."""
    history = hist.history_rows(history_of(_ingest(spark, data_dir), APPEND_HISTORY_FILE))
    fresh = hist.as_history(_report_over(spark, data_dir, *APPEND_WINDOW))
    return hist.append_rows(history, fresh)


# Saving versions and refresh runs -----------------------------------------------------------


def snapshot_write_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the newest dated history as the run date's version, twice, and reads every
    dated version back: one copy of the run's version, older versions untouched."""
    ingested = _ingest(spark, data_dir)
    store = _new_store(spark, "snapshots", ingested)
    newest = ingested.files.where(F.col("snapshot_date").isNotNull()).orderBy(F.col("snapshot_date").desc()).limit(1)
    rows = _picked_rows(ingested, newest).select("row_index", *hist.HISTORY_COLUMNS)
    store.write(rows, STANDARD_RUN_DATE)
    store.write(rows, STANDARD_RUN_DATE)
    return store.read_all_dated().select("snapshot_date", *hist.HISTORY_COLUMNS)


def snapshot_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a store still holds after every save had a same-day rerun and the superseded saves were removed.

    Each dated history file is saved as the version of its date, first without its latest day, then
    whole, each time with its JSON feed. One row per version: its rows and its first and last day.
    """
    ingested = _ingest(spark, data_dir)
    rows = written_once(ingested.rows.select("file_name", "row_index", *hist.HISTORY_COLUMNS), "stored-rows")
    store = _new_store(spark, "cleaned", None)
    latest_days = rows.groupBy("file_name").agg(F.max("day").alias("latest_day"))
    dated = ingested.files.where("snapshot_date IS NOT NULL").join(latest_days, "file_name", "left")
    for file in dated.orderBy("snapshot_date", "file_name").select("file_name", "snapshot_date", "latest_day").collect():
        whole = rows.where(F.col("file_name") == file["file_name"])
        for version in (whole.where(F.col("day") < F.lit(file["latest_day"])), whole):
            saved = store.write(version, file["snapshot_date"])
            store.write_feed(hist.json_feed(store.rows_of(saved)), saved)
    store.clean_up()
    return store.contents()


def _refresh_inputs(spark: SparkSession, data_dir: str, purpose: str, with_history: bool = True):
    ingested = _ingest(spark, data_dir) if with_history else None
    return load_staffing_tables(spark, data_dir), _new_store(spark, purpose, ingested)


def refresh_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard daily refresh that replaces days, as saved and read back."""
    tables, store = _refresh_inputs(spark, data_dir, "refresh-replace")
    return plans.refresh_replace_days(spark, tables, store, STANDARD_RUN_DATE, STANDARD_RUN).rows


def refresh_from_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard daily refresh that cuts history at the window start, as saved."""
    tables, store = _refresh_inputs(spark, data_dir, "refresh-cutoff")
    return plans.refresh_from_cutoff(spark, tables, store, STANDARD_RUN_DATE, STANDARD_RUN).rows


def restate_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard refresh that recomputes the last 7 days and keeps 14, as saved."""
    tables, store = _refresh_inputs(spark, data_dir, "refresh-restate")
    return plans.restate_window_refresh(spark, tables, store, STANDARD_RUN_DATE, STANDARD_RUN).rows


def resume_after_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two daily refreshes two weeks apart: the second finds no recent version and goes on from the
    latest copy that the first one saved."""
    ingested = _ingest(spark, data_dir)
    known = F.col("snapshot_date") < F.lit(RUN_BEFORE_OUTAGE)
    store = _new_store(spark, "refresh-outage", None)
    store.import_files(ingested.rows.where(known), ingested.files.where(known))
    tables = load_staffing_tables(spark, data_dir)
    plans.refresh_replace_days(spark, tables, store, RUN_BEFORE_OUTAGE, STANDARD_RUN)
    resumed = plans.refresh_replace_days(spark, tables, store, STANDARD_RUN_DATE, STANDARD_RUN)
    return resumed.rows.select(*hist.HISTORY_COLUMNS)


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report after two runs a week apart, the second of which computed only what had changed.

    The first run sees the timecards as they were a week earlier. ``recomputed`` marks rows of days that
    the second run computed.
    """
    configure(spark)
    tables = load_staffing_tables(spark, data_dir)
    known = tables.timecard.where(F.col("updated_at") < timestamp_lit(FIRST_CHANGE_RUN))
    earlier = StaffingTables(tables.staff_requirement, tables.shift_schedule, tables.roster, known, tables.assignment)
    store = _new_store(spark, "refresh-changed", None)
    plans.refresh_changed_days(spark, earlier, store, FIRST_CHANGE_RUN.date(), STANDARD_RUN)
    saved, changed = plans.refresh_changed_days(spark, tables, store, STANDARD_RUN_DATE, STANDARD_RUN)
    measures = [F.col(m).cast("long").alias(m) for m in hist.MEASURES]
    return store.rows_of(saved).select(*hist.KEY, *measures, F.col("day").isin(changed).alias("recomputed"))


def refresh_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs from 2025-02-01 through 2025-03-31, starting with no history."""
    tables, store = _refresh_inputs(spark, data_dir, "refresh-daily", with_history=False)
    outcome = plans.refresh_day_by_day(spark, tables, store, REPLAY_FIRST_RUN, STANDARD_RUN_DATE, STANDARD_RUN)
    return outcome.rows.select(*hist.HISTORY_COLUMNS)
