"""Report history: choosing where a run starts, merging new days, comparing and publishing.

History rows are typed: ``day DATE``, ``facility_id``, ``contract_type`` and the seven
measures as doubles, the form the published feed carries them in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions import date_lit
from rosterlens.operators.ordering import merged_order, number_rows, report_order
from rosterlens.params import MEASURES, STORED_MEASURES

HISTORY_COLUMNS = ["day", "facility_id", "contract_type", *MEASURES]
KEY = ["day", "facility_id", "contract_type"]


def as_history(report: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report rows with their measures as doubles, the stored form of history.

    ``keep`` names extra columns to carry along (such as the stored site code).
    """
    return report.select(
        "day", "facility_id", "contract_type", *[F.col(m).cast("double").alias(m) for m in MEASURES], *keep
    )


def history_rows(rows: DataFrame) -> DataFrame:
    """Only the history columns of typed rows (drops file names and positions)."""
    return rows.select(*HISTORY_COLUMNS)


# Where a run starts ------------------------------------------------------------------------


def latest_snapshot_pick(files: DataFrame, run_date: dt.date, lookback_days: int = 7, fallback: bool = True) -> DataFrame:
    """The history a run starts from, as at most one row.

    The newest file dated 1 to ``lookback_days`` days before the run that holds rows;
    failing that (with ``fallback``) the undated copy if it holds rows. A file dated on the
    run day itself is never a candidate, so a rerun the same day starts from the same
    history. ``files`` has ``file_name, snapshot_date, stored_rows, mark``.
    """
    dated = F.col("snapshot_date").between(
        date_lit(run_date - dt.timedelta(days=lookback_days)), date_lit(run_date - dt.timedelta(days=1))
    )
    candidate = dated | (F.col("snapshot_date").isNull() & F.lit(fallback))
    return (
        files.where(candidate & (F.col("stored_rows") > 0))
        .orderBy(F.col("snapshot_date").desc_nulls_last())
        .limit(1)
        .select("file_name", "snapshot_date", F.col("stored_rows").alias("n_rows"), F.col("mark").alias("data_end"))
    )


def newest_dated_file(files: DataFrame, run_date: dt.date, lookback_days: int = 7) -> DataFrame:
    """The newest file dated 1 to ``lookback_days`` days before the run, even an empty one."""
    dated = F.col("snapshot_date").between(
        date_lit(run_date - dt.timedelta(days=lookback_days)), date_lit(run_date - dt.timedelta(days=1))
    )
    return (
        files.where(dated)
        .orderBy(F.col("snapshot_date").desc())
        .limit(1)
        .select("file_name", "snapshot_date", F.col("stored_rows").alias("n_rows"), F.col("mark").alias("data_end"))
    )


def high_water_mark(files: DataFrame) -> DataFrame:
    """The last day each file covers: its stored marker, else its latest row's day.

    A bare array has no stored marker. A file with no rows and no marker gives no row.
    """
    return files.where(F.col("mark").isNotNull()).select("file_name", "mark")


def pending_window(pick: DataFrame, run_date: dt.date, cold_start_days: int = 30) -> DataFrame:
    """Days still to compute: from the day after the mark through the day before the run.

    ``pick`` is at most one row with ``data_end``. Without history the mark is
    ``cold_start_days`` before the run. The mark is the last day with data, so trailing
    days without rows are computed again.
    """
    cold = date_lit(run_date - dt.timedelta(days=cold_start_days))
    end = date_lit(run_date - dt.timedelta(days=1))
    mark = pick.agg(F.max("data_end").alias("mark")).select(F.coalesce("mark", cold).alias("mark"))
    return mark.select(
        F.date_add("mark", 1).alias("window_start"),
        end.alias("window_end"),
        (F.date_add("mark", 1) > end).alias("up_to_date"),
    )


# Merging ---------------------------------------------------------------------------------------


def drop_refreshed_days(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """History rows whose day occurs in no new row. The set of new days is bounded by
    the run window, so the anti-join is broadcast at run time."""
    return history.join(fresh.select("day").distinct(), "day", "left_anti")


def append_rows(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Bag union; a measure a side lacks is 0."""
    union = history.unionByName(fresh, allowMissingColumns=True)
    return union.select(
        *[c for c in union.columns if c not in MEASURES],
        *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in MEASURES],
    )


def merge_replace_days(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replaces every stored day that the new rows contain, whole days at a time.

    A stored day with no new rows stays, even inside the run window.
    """
    return append_rows(drop_refreshed_days(history, fresh), fresh)


def merge_from_cutoff(history: DataFrame, fresh: DataFrame, start: dt.date) -> DataFrame:
    """Cuts history at ``start`` and appends the new rows.

    Stored days from ``start`` on are dropped even when no new row has them. Callers skip
    the merge when there are no new rows, leaving history unchanged.
    """
    return append_rows(history.where(F.col("day") < date_lit(start)), fresh)


# Ordering ----------------------------------------------------------------------------------------


def sorted_with_position(rows: DataFrame, null_as_text: bool = True) -> DataFrame:
    """History numbered by day, site and contract type (NULL as the text ``None``, or
    first), with a 1-based ``position``."""
    order = merged_order() if null_as_text else report_order()
    numbered = number_rows(rows, F.col("day"), order[1:])
    return numbered.select("position", *[c for c in rows.columns]).orderBy("position")


def in_stored_order(rows: DataFrame) -> DataFrame:
    """History numbered in stored order (``row_index``), with a 1-based ``position``."""
    numbered = number_rows(rows, F.floor(F.col("row_index") / 1024), [F.col("row_index").asc()])
    return numbered.select("position", *HISTORY_COLUMNS).orderBy("position")


# Comparing ---------------------------------------------------------------------------------------


def _measure_long(rows: DataFrame, side: str, measures) -> DataFrame:
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    )
    return rows.select(*KEY, F.lit(side).alias("side"), stacked.alias("_m")).select(
        *KEY, "side", F.col("_m.measure").alias("measure"), F.col("_m.value").alias("value")
    )


def _compare(old: DataFrame, new: DataFrame, measures) -> DataFrame:
    """One row per key and measure with both sides' values and whether each side has
    the key. One union and one aggregate; grouping matches NULL contract types."""
    both = _measure_long(old, "old", measures).unionByName(_measure_long(new, "new", measures))
    return both.groupBy(*KEY, "measure").agg(
        F.max(F.when(F.col("side") == "old", F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("side") == "new", F.col("value"))).alias("new_value"),
        F.max(F.col("side") == "old").alias("_in_old"),
        F.max(F.col("side") == "new").alias("_in_new"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, measures=STORED_MEASURES) -> DataFrame:
    """Keys added, removed and changed between two histories, per measure."""
    cmp = _compare(old, new, measures)
    change = (
        F.when(~F.col("_in_new"), F.lit("removed"))
        .when(~F.col("_in_old"), F.lit("added"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed"))
    )
    return (
        cmp.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*KEY, "measure", "change", "old_value", "new_value")
    )


def restated_days(stored: DataFrame, fresh: DataFrame, measures=STORED_MEASURES) -> DataFrame:
    """Keys and measures where a recomputed report differs from what was stored; a
    missing side counts as 0."""
    cmp = _compare(stored, fresh, measures).select(
        *KEY,
        "measure",
        F.coalesce("old_value", F.lit(0.0)).alias("stored_value"),
        F.coalesce("new_value", F.lit(0.0)).alias("fresh_value"),
    )
    return cmp.where(F.col("stored_value") != F.col("fresh_value"))


def measure_totals(rows: DataFrame) -> DataFrame:
    """Each measure summed per site; person-days, not people."""
    return rows.groupBy("facility_id").agg(*[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in MEASURES])


def measure_rollup(rows: DataFrame, by: tuple[str, ...] = tuple(KEY)) -> DataFrame:
    """Each measure summed for every subset of the columns ``by``, up to the grand total.

    ``by_<column>`` tells whether a row is grouped by that column, which sets a stored NULL apart from
    a subtotal. Sums over days are person-days, not people.
    """
    flags = {c: "by_" + c.removesuffix("_id") for c in by}
    sums = [F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in MEASURES]
    grouped = rows.cube(*by).agg(*[(F.grouping(c) == 0).alias(flag) for c, flag in flags.items()], *sums)
    return grouped.select(*flags.values(), *by, *MEASURES)


def known_on(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """The history as it was known on each of the ``dates`` (column ``known_on``).

    ``rows`` are those of dated files, with ``file_name`` and ``snapshot_date``. On a date the newest file saved by then is
    known, however old; of files saved on one day, the last by name. A file without rows hides nothing. Only
    file names and dates are sorted together, one row each.
    """
    files = rows.where("snapshot_date IS NOT NULL").groupBy("snapshot_date").agg(F.max("file_name").alias("file_name"))
    asked = dates.select(F.col("known_on").alias("snapshot_date"), F.lit(None).cast("string").alias("file_name"), F.lit(True).alias("asked"))
    timeline = files.withColumn("asked", F.lit(False)).unionByName(asked.distinct())
    so_far = Window.orderBy("snapshot_date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = timeline.withColumn("file_name", F.last("file_name", ignorenulls=True).over(so_far))
    newest = newest.where(F.col("asked") & F.col("file_name").isNotNull()).select(F.col("snapshot_date").alias("known_on"), "file_name")
    return newest.join(rows.select("file_name", *HISTORY_COLUMNS), "file_name").select("known_on", "file_name", *HISTORY_COLUMNS)


# Publishing ------------------------------------------------------------------------------------


def _row_object() -> Column:
    return F.struct(
        F.date_format("day", "yyyy-MM-dd").alias("day"),
        "facility_id",
        "contract_type",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )


def json_feed(rows: DataFrame) -> DataFrame:
    """The whole history as one compact JSON document ``{"rows": [...], "data_end": ...}``.

    Rows are ordered by day, site and contract type (NULL first) and keep an explicit null
    contract type; non-ASCII text is written as is. Each day's rows are serialised by
    their own task; only the per-day fragments meet in the final task that joins them
    into the one document.
    """
    options = {"ignoreNullFields": "false"}
    per_day = rows.groupBy("day").agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.col("facility_id").alias("_f"), F.col("contract_type").alias("_c"), _row_object().alias("_o"))
            )
        ).alias("_items")
    )
    fragments = per_day.select(
        "day", F.to_json(F.transform("_items", lambda i: i["_o"]), options).alias("_json")
    ).select("day", F.expr("substring(_json, 2, length(_json) - 2)").alias("_fragment"))
    document = fragments.agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("day", "_fragment"))), lambda x: x["_fragment"]), ","
        ).alias("_body"),
        F.max("day").alias("_data_end"),
    )
    data_end = F.when(F.col("_data_end").isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('"'), F.date_format("_data_end", "yyyy-MM-dd"), F.lit('"'))
    )
    return document.select(
        F.concat(
            F.lit('{"rows":['), F.coalesce(F.col("_body"), F.lit("")), F.lit('],"data_end":'), data_end, F.lit("}")
        ).alias("document")
    )
