"""Incremental refresh of the stored headcount report.

A daily run picks the history it starts from, works out the days still to compute (the
pending window), computes only those days, merges them into the history and saves the
result as the run date's version and as ``latest``, then publishes a JSON feed. Only the
window's dates and a run summary reach the Spark driver; rows stay on the executors and
in the store.

Two merge policies are offered:

- ``refresh_replace_days``: replace every stored day the new rows contain; publish and
  save even when there is nothing new.
- ``refresh_from_cutoff``: drop stored days from the window start on and append; stop
  without writing when up to date or when the new report is empty.

Only the computed days are written; the saved version shares all others with the history it
started from.

Recomputing rather than adding is required: distinct counts of people cannot be merged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators import history as hist
from rosterlens.operators import report
from rosterlens.operators.changes import changed_days, input_fingerprints
from rosterlens.operators.ordering import merged_order, report_order
from rosterlens.params import RunParams
from rosterlens.sources.store import LATEST, SavedVersion, SnapshotStore
from rosterlens.sources.tables import StaffingTables

HISTORY_COLUMNS = hist.HISTORY_COLUMNS


@dataclass
class RefreshOutcome:
    """What a run did: its window, whether it wrote, and the resulting rows."""

    run_date: dt.date
    window_start: dt.date
    window_end: dt.date
    up_to_date: bool
    history_version: str | None
    wrote: bool
    rows: DataFrame
    summary: dict = field(default_factory=dict)


def window_after(mark: dt.date | None, run_date: dt.date, cold_start_days: int = 30) -> tuple[dt.date, dt.date, bool]:
    """The pending window after ``mark`` (``cold_start_days`` before the run when None)."""
    mark = mark if mark is not None else run_date - dt.timedelta(days=cold_start_days)
    start, end = mark + dt.timedelta(days=1), run_date - dt.timedelta(days=1)
    return start, end, start > end


def _pick(store: SnapshotStore, run_date: dt.date, any_file: bool) -> SavedVersion | None:
    if not store.has_manifest():
        return None
    versions = store.versions()
    chosen = hist.newest_dated_file(versions, run_date) if any_file else hist.latest_snapshot_pick(versions, run_date)
    found = chosen.collect()
    return store.find(found[0]["file_name"]) if found else None


def _fresh_report(spark: SparkSession, tables: StaffingTables, params: RunParams, aliased: bool) -> DataFrame:
    if aliased:
        rep = report.headcount_report_aliased(spark, tables, params, keep_source=True, ordered=False)
        return hist.as_history(rep, keep=("source_facility_id",))
    return hist.as_history(report.headcount_report(tables, params, ordered=False))


def _summary(store: SnapshotStore, saved: SavedVersion, publish: bool) -> dict:
    """What was saved; with ``publish``, also the JSON feed written from it and the run's figures."""
    summary = {"commit": saved.commit, "n_rows": sum(d.n_rows for d in saved.days), "data_end": saved.data_end}
    if publish:
        rows = store.rows_of(saved)
        summary["feed"] = store.write_feed(hist.json_feed(hist.history_rows(rows)), saved)
        summary.update(report.refresh_summary(rows).collect()[0].asDict())
    return summary


def refresh_replace_days(
    spark: SparkSession,
    tables: StaffingTables,
    store: SnapshotStore,
    run_date: dt.date,
    params: RunParams,
    publish: bool = True,
    cold_start_days: int = 30,
) -> RefreshOutcome:
    """Daily refresh that replaces stored days with recomputed ones.

    History is the newest version dated 1 to 7 days before the run that holds rows, else
    ``latest``. The merged history is saved as the run's version and as ``latest`` even
    when nothing was pending, so a same-day rerun replaces it with the same rows.
    """
    picked = _pick(store, run_date, any_file=False)
    start, end, up_to_date = window_after(picked.data_end if picked else None, run_date, cold_start_days)
    fresh = None if up_to_date else _fresh_report(spark, tables, params.with_window(start, end), aliased=False)
    saved = store.write(fresh, run_date, shared=picked, order=merged_order()[1:])
    rows = hist.sorted_with_position(hist.history_rows(store.rows_of(saved)))
    summary = _summary(store, saved, publish)
    return RefreshOutcome(run_date, start, end, up_to_date, picked.version if picked else None, True, rows, summary)


def refresh_from_cutoff(
    spark: SparkSession,
    tables: StaffingTables,
    store: SnapshotStore,
    run_date: dt.date,
    params: RunParams,
    publish: bool = True,
    cold_start_days: int = 30,
) -> RefreshOutcome:
    """Daily refresh over the aliased report that cuts history at the window start.

    History is the newest version dated 1 to 7 days before the run, even an empty one;
    without one, history is empty and the mark is ``cold_start_days`` before the run.
    Stops without writing when up to date or when the new report is empty. Otherwise
    history rows before the window come first in stored order, then the new rows in
    report order.
    """
    picked = _pick(store, run_date, any_file=True)
    version = picked.version if picked else None
    start, end, up_to_date = window_after(picked.data_end if picked else None, run_date, cold_start_days)
    fresh = None
    if not up_to_date:
        fresh = store.stage(_fresh_report(spark, tables, params.with_window(start, end), aliased=True))
    if fresh is None or fresh.isEmpty():
        loaded = store.rows_of(picked) if picked else store.no_rows()
        return RefreshOutcome(run_date, start, end, up_to_date, version, False, hist.in_stored_order(loaded))
    kept = picked.keeping(lambda day: day is not None and day < start) if picked else None
    order = [*report_order()[1:], F.col("source_facility_id").asc_nulls_first()]
    saved = store.write(fresh, run_date, shared=kept, order=order)
    rows = hist.in_stored_order(store.rows_of(saved))
    return RefreshOutcome(run_date, start, end, False, version, True, rows, _summary(store, saved, publish))


def restate_window_refresh(
    spark: SparkSession,
    tables: StaffingTables,
    store: SnapshotStore,
    run_date: dt.date,
    params: RunParams,
    restate_days: int = 7,
    retain_days: int = 14,
) -> RefreshOutcome:
    """Refresh that recomputes the last ``restate_days`` days and keeps ``retain_days``.

    Stored days do change after the fact (late timecards, corrected bookings); this run
    recomputes a trailing window whatever the stored mark says, and trims history to a
    rolling span.
    """
    picked = _pick(store, run_date, any_file=False)
    start, end = run_date - dt.timedelta(days=restate_days), run_date - dt.timedelta(days=1)
    first_kept = run_date - dt.timedelta(days=retain_days)
    fresh = _fresh_report(spark, tables, params.with_window(max(start, first_kept), end), aliased=False)
    kept = picked.keeping(lambda day: day is not None and first_kept <= day < start) if picked else None
    saved = store.write(fresh, run_date, shared=kept, order=report_order()[1:])
    rows = hist.history_rows(store.rows_of(saved))
    return RefreshOutcome(run_date, start, end, False, picked.version if picked else None, True, rows, _summary(store, saved, False))


def refresh_changed_days(
    spark: SparkSession, tables: StaffingTables, store: SnapshotStore, run_date: dt.date, params: RunParams
) -> tuple[SavedVersion, list[dt.date]]:
    """Brings the stored report of a whole window up to date, computing only the days whose input rows changed.

    The latest copy holds a fingerprint of each day's input rows, whichever tables they come from. Days with
    the same fingerprint stay as stored, so late timecards cost the days they belong to. Returns what was
    saved and the days computed anew; without a change, none is and nothing but the manifest is written.
    """
    known = store.find(LATEST)
    now = {r["day"]: r["fingerprint"] for r in input_fingerprints(tables, params).collect()}
    changed = changed_days(known.inputs if known else {}, now)
    fresh = _fresh_report(spark, tables, params.with_days(changed), aliased=False) if changed else None
    kept = known.keeping(lambda day: day in now and day not in changed) if known else None
    return store.write(fresh, run_date, shared=kept, order=report_order()[1:], inputs=now), changed


def refresh_day_by_day(
    spark: SparkSession,
    tables: StaffingTables,
    store: SnapshotStore,
    first_run: dt.date,
    last_run: dt.date,
    params: RunParams,
) -> RefreshOutcome:
    """Runs ``refresh_replace_days`` for each run date in turn.

    Each run reads only what the previous run saved; the final history equals one run
    over the whole span, except that days without rows are absent.
    """
    outcome = None
    day = first_run
    while day <= last_run:
        outcome = refresh_replace_days(spark, tables, store, day, params, publish=False)
        day += dt.timedelta(days=1)
    return outcome
