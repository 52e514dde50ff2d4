"""Stored history: reading both file shapes, coercion, quarantine, picking, merging,
the versioned store and the JSON feed."""

import datetime as dt
import json
import pytest
from pyspark.sql import functions as F

from rosterlens.operators import history as hist
from rosterlens.operators.ordering import number_rows
from rosterlens.params import MEASURES
from rosterlens.plans.refresh import window_after
from rosterlens.session import fresh_work_dir
from rosterlens.sources import schemas
from rosterlens.sources.snapshots import ingest_snapshots
from rosterlens.sources.store import LATEST, SnapshotStore

D = dt.date


def row(day, site, ctype, **measures):
    return {"day": day, "facility_id": site, "contract_type": ctype, **measures}


@pytest.fixture(scope="module")
def catalogue(spark):
    """Made-up history files for the test: every shape the reader must take."""
    files = [
        (
            "report_2024-01-05.json",
            D(2024, 1, 5),
            {"rows": [row("2024-01-03", "F1", None, requested_workable="3", present_no_shift="")], "data_end": "2024-01-03"},
        ),
        (
            "report_2024-01-06.json",
            D(2024, 1, 6),
            [row("2024-01-04T00:00:00", "F1", "FULL", requested_workable=2.0, requested_total=4.0, present_no_shift=None)],
        ),
        ("report_2024-01-07.json", D(2024, 1, 7), {"rows": [], "data_end": "2024-01-04"}),
        (
            "report_2024-01-08.json",
            D(2024, 1, 8),
            {"rows": [row("2024-01-05", "F1", "São", rostered_workable="n/d"), row("2024-01-06", "F1", "DAILY", rostered_workable="7")]},
        ),
        ("report_latest.json", None, {"rows": [row("2024-01-02", "F2", None, present_no_shift="1")], "data_end": "2024-01-02"}),
        ("report_broken.json", D(2024, 1, 2), "{not json"),
    ]
    data = [(name, date, payload if isinstance(payload, str) else json.dumps(payload)) for name, date, payload in files]
    return spark.createDataFrame(data, schemas.REPORT_SNAPSHOT)


def test_ingest_coerces_both_shapes_and_sets_aside_junk(catalogue):
    ingested = ingest_snapshots(catalogue)
    rows = {(r["file_name"], r["day"]): r for r in ingested.rows.collect()}
    first = rows[("report_2024-01-05.json", D(2024, 1, 3))]
    assert first["requested_workable"] == 3.0 and first["present_no_shift"] == 0.0 and first["requested_total"] == 0.0
    bare = rows[("report_2024-01-06.json", D(2024, 1, 4))]
    assert bare["requested_total"] == 4.0 and bare["contract_type"] == "FULL"
    assert ("report_2024-01-08.json", D(2024, 1, 5)) not in rows
    assert rows[("report_2024-01-08.json", D(2024, 1, 6))]["rostered_workable"] == 7.0
    bad = {(r["file_name"], r["reason"]) for r in ingested.quarantine.collect()}
    assert bad == {("report_2024-01-08.json", "unreadable rostered_workable"), ("report_broken.json", "unreadable file")}


def test_pick_mark_and_window(catalogue):
    files = ingest_snapshots(catalogue).files
    marks = {r["file_name"]: r["mark"] for r in hist.high_water_mark(files).collect()}
    assert marks["report_2024-01-06.json"] == D(2024, 1, 4)
    assert marks["report_2024-01-07.json"] == D(2024, 1, 4)
    assert marks["report_2024-01-08.json"] == D(2024, 1, 6)
    pick = hist.latest_snapshot_pick(files, D(2024, 1, 8)).collect()
    assert [r["file_name"] for r in pick] == ["report_2024-01-06.json"], "empty and same-day files are skipped"
    window = hist.pending_window(hist.latest_snapshot_pick(files, D(2024, 1, 8)), D(2024, 1, 8)).collect()[0]
    assert (window["window_start"], window["window_end"], window["up_to_date"]) == (D(2024, 1, 5), D(2024, 1, 7), False)
    fallback = hist.latest_snapshot_pick(files, D(2024, 3, 1)).collect()
    assert [r["file_name"] for r in fallback] == ["report_latest.json"]
    assert window_after(None, D(2024, 3, 1)) == (D(2024, 2, 1), D(2024, 2, 29), False)


def history_frame(spark, days):
    data = [(D(2024, 1, d), "F1", None, *[float(d)] * len(MEASURES)) for d in days]
    return spark.createDataFrame(data, schemas.HISTORY_ROW)


def test_merges_differ_only_on_stored_days_without_new_rows(spark):
    stored = history_frame(spark, [1, 2, 3])
    fresh = history_frame(spark, [2]).withColumn("requested_total", F.lit(99.0))
    replaced = {(r["day"].day, r["requested_total"]) for r in hist.merge_replace_days(stored, fresh).collect()}
    cut = {(r["day"].day, r["requested_total"]) for r in hist.merge_from_cutoff(stored, fresh, D(2024, 1, 2)).collect()}
    assert replaced == {(1, 1.0), (2, 99.0), (3, 3.0)}
    assert cut == {(1, 1.0), (2, 99.0)}


def test_json_feed_round_trips_and_keeps_null_explicit(spark):
    rows = history_frame(spark, [2, 1]).unionByName(
        spark.createDataFrame([(D(2024, 1, 1), "F1", "Zé", *[0.5] * len(MEASURES))], schemas.HISTORY_ROW)
    )
    document = hist.json_feed(rows).collect()[0]["document"]
    parsed = json.loads(document)
    assert parsed["data_end"] == "2024-01-02"
    assert '"contract_type":null' in document and "Zé" in document
    assert [(r["day"], r["contract_type"]) for r in parsed["rows"]] == [
        ("2024-01-01", None),
        ("2024-01-01", "Zé"),
        ("2024-01-02", None),
    ]
    original = {(r["day"].isoformat(), r["contract_type"], r["present_no_shift"]) for r in rows.collect()}
    assert {(r["day"], r["contract_type"], r["present_no_shift"]) for r in parsed["rows"]} == original
    empty = json.loads(hist.json_feed(rows.limit(0)).collect()[0]["document"])
    assert empty == {"rows": [], "data_end": None}


def test_diff_and_restated_match_null_keys(spark):
    old = history_frame(spark, [1, 2])
    new = history_frame(spark, [2, 3]).withColumn(
        "present_no_shift", F.when(F.dayofmonth("day") == 2, F.lit(5.0)).otherwise(F.col("present_no_shift"))
    )
    diff = {(r["day"].day, r["measure"], r["change"]) for r in hist.snapshot_diff(old, new).collect()}
    assert (2, "present_no_shift", "changed") in diff
    assert (1, "requested_workable", "removed") in diff and (3, "requested_workable", "added") in diff
    assert not any(d == 2 and m != "present_no_shift" for d, m, _ in diff)


def test_positions_follow_the_published_orders(spark):
    rows = spark.createDataFrame(
        [(D(2024, 1, 1), "F1", c, *[0.0] * len(MEASURES)) for c in ["PERMANENT_FT", None, "DAY_LABOR", "N/A"]],
        schemas.HISTORY_ROW,
    )
    as_text = [r["contract_type"] for r in hist.sorted_with_position(rows, null_as_text=True).collect()]
    null_first = [r["contract_type"] for r in hist.sorted_with_position(rows, null_as_text=False).collect()]
    assert as_text == ["DAY_LABOR", "N/A", None, "PERMANENT_FT"]
    assert null_first == [None, "DAY_LABOR", "N/A", "PERMANENT_FT"]


def test_store_versions_are_atomic_and_reruns_replace_only_their_own(spark):
    store = SnapshotStore(spark, fresh_work_dir(spark, "store-test"), new=True)
    store.write(history_frame(spark, [1, 2]), D(2024, 1, 3))
    store.write(history_frame(spark, [1, 2, 3]), D(2024, 1, 4))
    store.write(history_frame(spark, [1, 2, 3, 4]), D(2024, 1, 4))
    versions = {r["file_name"]: r["stored_rows"] for r in store.versions().collect()}
    assert versions == {"2024-01-03": 2, "2024-01-04": 4, LATEST: 4}
    assert store.read("2024-01-03").count() == 2
    dated = store.read_all_dated().groupBy("snapshot_date").count().collect()
    assert {(r["snapshot_date"], r["count"]) for r in dated} == {(D(2024, 1, 3), 2), (D(2024, 1, 4), 4)}


def stored_days(spark, store):
    """Every stored day with the rows its files hold, by commit."""
    rows = spark.read.parquet(f"{store.root}/data").groupBy("commit", "day").count().collect()
    return {(r["commit"], r["day"].day): r["count"] for r in rows}


def test_versions_share_the_days_that_did_not_change(spark):
    store = SnapshotStore(spark, fresh_work_dir(spark, "store-test"), new=True)
    first = store.write(history_frame(spark, [1, 2, 3]), D(2024, 1, 4))
    changed = history_frame(spark, [3, 4]).withColumn("requested_total", F.lit(9.0))
    second = store.write(changed, D(2024, 1, 5), shared=first)
    same = store.write(None, D(2024, 1, 6), shared=second.keeping(lambda day: day > D(2024, 1, 1)))
    written = {(first.commit, 1): 1, (first.commit, 2): 1, (first.commit, 3): 1, (second.commit, 3): 1, (second.commit, 4): 1}
    assert stored_days(spark, store) == written

    def totals(version):
        return {r["day"].day: r["requested_total"] for r in store.read(version).collect()}

    assert totals("2024-01-04") == {1: 1.0, 2: 2.0, 3: 3.0}
    assert totals("2024-01-05") == {1: 1.0, 2: 2.0, 3: 9.0, 4: 9.0}
    assert totals("2024-01-06") == totals(LATEST) == {2: 2.0, 3: 9.0, 4: 9.0}
    assert same.data_end == D(2024, 1, 4) and store.read_all_dated().count() == 3 + 4 + 3


def test_clean_up_removes_what_this_store_object_superseded(spark):
    root = fresh_work_dir(spark, "store-test")
    earlier = SnapshotStore(spark, root, new=True)
    old = earlier.write(history_frame(spark, [1, 2]), D(2024, 1, 3))
    store = SnapshotStore(spark, root)
    rerun = store.write(history_frame(spark, [2]), D(2024, 1, 3), shared=old)
    failed = store.write(history_frame(spark, [1, 2, 3]), D(2024, 1, 4), shared=rerun)
    feed = store.write_feed(hist.json_feed(hist.history_rows(store.rows_of(failed))), failed)
    last = store.write(history_frame(spark, [3]), D(2024, 1, 4), shared=rerun)
    store.stage(history_frame(spark, [5])).count()
    before = {version: store.read(version).count() for version in ("2024-01-03", "2024-01-04", LATEST)}

    removed = store.clean_up()
    assert len(removed) == 3 and feed in removed and f"{root}/data/commit={failed.commit}" in removed
    # Day 2 of the earlier run is superseded too, but only its own run may delete it.
    assert stored_days(spark, store) == {(old.commit, 1): 1, (old.commit, 2): 1, (rerun.commit, 2): 1, (last.commit, 3): 1}
    left = store.superseded_days().collect()
    assert [(r["commit"], r["day"]) for r in left] == [(old.commit, D(2024, 1, 2))]
    assert {version: store.read(version).count() for version in before} == before
    assert {r["version"]: r["n_rows"] for r in store.contents().collect()} == before
    assert store.clean_up() == []
    assert earlier.clean_up() == [f"{root}/data/commit={old.commit}/version=2024-01-03/day=2024-01-02"]


def test_elements_and_numbers_that_cannot_be_read_are_set_aside_alone(spark):
    # The file is made up for this test.
    payload = '[7, {"day": "2025-01-01", "facility_id": "FC03", "requested_workable": "12d"}, {"day": "2025-01-02"}, null]'
    schema = "file_name string, snapshot_date date, payload string"
    found = ingest_snapshots(spark.createDataFrame([("a.json", None, payload)], schema))
    assert [r["row_index"] for r in found.rows.collect()] == [2]
    assert sorted(r["row_index"] for r in found.quarantine.collect()) == [0, 1, 3]


def test_rows_without_a_bucket_are_numbered_first(spark):
    rows = spark.createDataFrame([(None, 1), (5, 2), (None, 3)], "bucket int, n int")
    numbered = number_rows(rows, F.col("bucket"), [F.col("n").asc()]).collect()
    assert sorted((r["n"], r["position"]) for r in numbered) == [(1, 1), (2, 3), (3, 2)]
