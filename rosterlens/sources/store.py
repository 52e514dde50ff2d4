"""A versioned store of report history on shared storage, in Parquet.

Layout under ``root``:

- ``data/commit=<commit>/version=<name>/day=<day>/``: the rows of each day that a commit wrote.
- ``manifest/``: one small file per commit, one row per version it publishes, with the list of the
  version's days and of the commit that wrote each of them. It may also hold fingerprints of the
  input rows that each day was computed from.
- ``quarantine/<commit>/``: stored rows that could not be read, when importing.
- ``staging/<id>/`` and ``feed/<version>-<commit>/``: a run's new rows before merging, and
  its published JSON feed.

A version is a dated snapshot (``YYYY-MM-DD``) or ``latest``. Versions share the days they have in
common, so a run writes only the days it computed, and ``latest`` takes no space of its own. A commit
first writes its days under a folder no reader looks at, then appends its manifest file; readers resolve
each version to its newest commit. So a reader never sees a half-written version, a rerun on the same
day supersedes only its own version, and older versions are never touched.

Superseded data stays until it is removed. :meth:`SnapshotStore.clean_up` deletes what this store object
itself has written and no version needs. What earlier runs have left is listed by
:meth:`SnapshotStore.superseded_days`, for the retention job of whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.params import MEASURES

LATEST = "latest"

ROW_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)

# Where a day of a version is stored: the folder names below ``data``.
PLACE = ["commit", "version", "day"]

STORED_SCHEMA = T.StructType([*ROW_SCHEMA.fields, T.StructField("commit", T.StringType()), T.StructField("version", T.StringType())])

DAYS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("commit", T.StringType()),
            T.StructField("version", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("n_rows", T.LongType()),
        ]
    )
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("data_end", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("commit", T.StringType()),
        T.StructField("committed_at", T.LongType()),
        T.StructField("days", DAYS_TYPE),
        T.StructField("inputs", T.MapType(T.DateType(), T.StringType())),
    ]
)


@dataclass(frozen=True)
class StoredDay:
    """One day of a version, and the commit and version it was first saved with."""

    commit: str
    version: str
    day: dt.date | None
    n_rows: int

    @property
    def folder(self) -> str:
        day = self.day.isoformat() if self.day is not None else "__HIVE_DEFAULT_PARTITION__"
        return f"commit={self.commit}/version={self.version}/day={day}"


@dataclass(frozen=True)
class SavedVersion:
    """A version as one commit published it."""

    version: str
    commit: str
    data_end: dt.date | None
    days: tuple[StoredDay, ...]
    inputs: dict[dt.date, str]

    def keeping(self, wanted: Callable[[dt.date | None], bool]) -> SavedVersion:
        """The same version with only the days that are wanted."""
        return replace(self, days=tuple(d for d in self.days if wanted(d.day)))


def version_name(snapshot_date: dt.date | None) -> str:
    return snapshot_date.isoformat() if snapshot_date is not None else LATEST


class SnapshotStore:
    """Versioned report history under ``root`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """``new`` marks a store this job creates, so it is known to hold no version yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: bool | None = False if new else None
        # What this object has written: commits, the feed of each commit, and staged rows.
        self._own_commits: set[str] = set()
        self._own_feeds: dict[str, str] = {}
        self._own_staging: list[str] = []

    # Reading ------------------------------------------------------------------------------

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")

    def _current(self) -> DataFrame:
        """The newest manifest row of each version."""
        newest = Window.partitionBy("version").orderBy(F.col("committed_at").desc(), F.col("commit").desc())
        return self.manifest().withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")

    def versions(self) -> DataFrame:
        """One row per version: its newest commit, with ``file_name``, ``stored_rows`` and
        ``mark`` named as the history planning steps expect them."""
        return self._current().select(
            F.col("version").alias("file_name"),
            "snapshot_date",
            F.col("n_rows").alias("stored_rows"),
            F.col("data_end").alias("mark"),
            "commit",
        )

    def has_manifest(self) -> bool:
        if self._known is not None:
            return self._known
        try:
            self.manifest().limit(1).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        self._known = True
        return True

    def find(self, version: str, commit: str | None = None) -> SavedVersion | None:
        """A version by its newest commit, or as ``commit`` published it; its list of days has one entry a day."""
        if not self.has_manifest():
            return None
        wanted = F.col("version") == version
        if commit is not None:
            wanted &= F.col("commit") == commit
        found = self.manifest().where(wanted).orderBy(F.col("committed_at").desc(), F.col("commit").desc()).limit(1).collect()
        if not found:
            return None
        row = found[0]
        return SavedVersion(version, row["commit"], row["data_end"], tuple(StoredDay(**d.asDict()) for d in row["days"]), row["inputs"] or {})

    def read(self, version: str, commit: str | None = None) -> DataFrame:
        """Rows of one version; empty if it has none. ``row_index`` ascends in stored order."""
        saved = self.find(version, commit)
        return self.rows_of(saved) if saved else self.no_rows()

    def no_rows(self) -> DataFrame:
        """History without rows."""
        return self.spark.createDataFrame([], ROW_SCHEMA)

    def rows_of(self, saved: SavedVersion) -> DataFrame:
        """Rows of a version, read from the folders of its days alone."""
        if not saved.days:
            return self.no_rows()
        data = f"{self.root}/data"
        reader = self.spark.read.schema(STORED_SCHEMA).option("basePath", data)
        return reader.parquet(*[f"{data}/{day.folder}" for day in saved.days]).select(*ROW_SCHEMA.names)

    def read_all_dated(self) -> DataFrame:
        """Every dated version's rows (its newest commit only) with its ``snapshot_date``.

        One scan of the data folder joined to the days of the resolved manifest, which prune the
        scan's partitions at run time. A day that several versions share is given once for each.
        """
        if not self.has_manifest():
            return self.no_rows().withColumn("snapshot_date", F.lit(None).cast("date"))
        dated = self._current().where(F.col("version") != LATEST).select("snapshot_date", F.explode("days").alias("at"))
        stored = self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.root}/data")
        same_place = [stored[c].eqNullSafe(F.col(f"at.{c}")) for c in PLACE]
        return stored.join(dated, same_place).select(*ROW_SCHEMA.names, "snapshot_date")

    def contents(self) -> DataFrame:
        """One row per version, counted from its stored rows: ``n_rows``, ``first_day`` and ``last_day``."""
        current = self._current()
        stored = self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.root}/data").groupBy(*PLACE).agg(F.count("*").alias("n"))
        held = current.select(F.col("version").alias("held_by"), F.explode("days").alias("at"))
        found = stored.join(held, [stored[c].eqNullSafe(F.col(f"at.{c}")) for c in PLACE]).groupBy("held_by")
        days = found.agg(F.sum("n").alias("n_rows"), F.min("at.day").alias("first_day"), F.max("at.day").alias("last_day"))
        every = current.select("version").join(days, F.col("version") == F.col("held_by"), "left")
        return every.select("version", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "first_day", "last_day")

    # Writing ------------------------------------------------------------------------------

    def stage(self, rows: DataFrame) -> DataFrame:
        """Writes ``rows`` to a fresh staging folder and reads them back.

        A run computes its new rows once here; every later step reads the stored copy instead of
        recomputing the report, and a lost executor costs a re-read rather than a recomputation
        from the inputs. :meth:`clean_up` deletes it.
        """
        path = f"{self.root}/staging/{self._commit_id()[0]}"
        self._own_staging.append(path)
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _commit_id(self) -> tuple[str, int]:
        now = time.time_ns()
        return f"{now:020d}-{uuid.uuid4().hex[:8]}", now

    def write(
        self,
        rows: DataFrame | None,
        snapshot_date: dt.date,
        shared: SavedVersion | None = None,
        order: list[Column] | None = None,
        also_latest: bool = True,
        inputs: dict[dt.date, str] | None = None,
    ) -> SavedVersion:
        """Saves the version of ``snapshot_date`` (and the same as ``latest``).

        It holds ``rows`` and those days of ``shared``, an earlier version, that have none among them. Only
        ``rows`` are written. They are typed history rows; ``order`` sorts them within a day, and
        stored order puts the days of a save by date. ``inputs`` are fingerprints of the days' input rows.
        """
        commit, now = self._commit_id()
        name = version_name(snapshot_date)
        written = self._write_days(rows, commit, name, order) if rows is not None else []
        new_days = {d.day for d in written}
        days = [d for d in (shared.days if shared else ()) if d.day not in new_days] + written
        known_days = [d.day for d in days if d.day is not None]
        saved = SavedVersion(name, commit, max(known_days, default=None), tuple(days), inputs or {})
        places = [(d.commit, d.version, d.day, d.n_rows) for d in days]
        # The latest copy has no date of its own: a run resumes from it however old it is.
        names = [(name, snapshot_date), *([(LATEST, None)] if also_latest else [])]
        entries = [(version, date, saved.data_end, sum(d.n_rows for d in days), commit, now, places, saved.inputs) for version, date in names]
        self._publish(self.spark.createDataFrame(entries, MANIFEST_SCHEMA))
        return saved

    def _write_days(self, rows: DataFrame, commit: str, name: str, order: list[Column] | None) -> list[StoredDay]:
        self._own_commits.add(commit)
        path = f"{self.root}/data/commit={commit}/version={name}"
        if order is not None:
            # Ascends over days and within them, also next to the days of other saves.
            in_day = F.row_number().over(Window.partitionBy("day").orderBy(*order))
            rows = rows.withColumn("row_index", F.unix_date("day").cast("long") * 2**32 + in_day)
        elif "row_index" not in rows.columns:
            rows = rows.withColumn("row_index", F.lit(None).cast("long"))
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ROW_SCHEMA.fields])
        typed.repartition("day").write.mode("errorifexists").partitionBy("day").parquet(path)
        counts = self.spark.read.schema(ROW_SCHEMA).parquet(path).groupBy("day").count().collect()
        return [StoredDay(commit, name, r["day"], r["count"]) for r in counts]

    def import_files(self, ingested_rows: DataFrame, files: DataFrame, quarantine: DataFrame | None = None) -> str:
        """Imports stored history files as versions, in one commit.

        Dated files become the version of their date, the undated copy becomes ``latest``;
        a file's ``mark`` becomes its ``data_end`` and its stored row count its ``n_rows``.
        """
        commit, now = self._commit_id()
        self._own_commits.add(commit)
        path = f"{self.root}/data/commit={commit}"
        version = F.coalesce(F.col("snapshot_date").cast("string"), F.lit(LATEST)).alias("version")
        rows = ingested_rows.select(*ROW_SCHEMA.names, version)
        rows.repartition("version", "day").write.mode("errorifexists").partitionBy("version", "day").parquet(path)
        if quarantine is not None:
            quarantine.write.mode("errorifexists").parquet(f"{self.root}/quarantine/{commit}")
        stored = self.spark.read.schema(STORED_SCHEMA).parquet(path).groupBy("version", "day").agg(F.count("*").alias("n_rows"))
        place = F.struct(F.lit(commit).alias("commit"), "version", "day", "n_rows")
        places = stored.groupBy("version").agg(F.collect_list(place).alias("days"))
        entries = files.select("snapshot_date", "mark", "stored_rows", version).join(places, "version", "left")
        self._publish(
            entries.select(
                "version",
                "snapshot_date",
                F.col("mark").alias("data_end"),
                F.col("stored_rows").alias("n_rows"),
                F.lit(commit).alias("commit"),
                F.lit(now).alias("committed_at"),
                F.coalesce("days", F.array().cast(DAYS_TYPE)).alias("days"),
                F.lit(None).cast("map<date,string>").alias("inputs"),
            )
        )
        return commit

    def _publish(self, entries: DataFrame) -> None:
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        self._known = True

    def write_feed(self, document: DataFrame, saved: SavedVersion) -> str:
        """Writes the published document of a saved version; returns its folder."""
        path = f"{self.root}/feed/{saved.version}-{saved.commit}"
        self._own_feeds[saved.commit] = path
        document.write.mode("errorifexists").text(path)
        return path

    # Removing -----------------------------------------------------------------------------

    def superseded_days(self) -> DataFrame:
        """The stored days that no current version holds, as ``commit``, ``version`` and ``day`` (their folder names).

        Days of a save that is still running count as superseded until it is published, so a retention
        job should pass over commits of the last hours; their names start with their time.
        """
        live = self._current().select(F.explode("days").alias("at"))
        stored = self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.root}/data").select(*PLACE).distinct()
        return stored.join(live, [stored[c].eqNullSafe(F.col(f"at.{c}")) for c in PLACE], "left_anti")

    def clean_up(self) -> list[str]:
        """Deletes what this object wrote and no current version needs; returns the deleted folders.

        That is the days and feeds of superseded saves, the remains of saves that failed, and staged
        rows. Nothing that another run wrote is deleted, however old. A second call finds nothing.
        """
        gone, self._own_staging = self._own_staging, []
        own = sorted(self._own_commits)
        if own and self.has_manifest():
            current = self._current()
            needed = current.select(F.explode("days").alias("at")).select("at.commit").where(F.col("commit").isin(own))
            needed = {r["commit"] for r in needed.distinct().collect()}
            superseded = self.superseded_days().where(F.col("commit").isin(list(needed))).select("*", F.lit(0).alias("n_rows"))
            gone += [f"{self.root}/data/{StoredDay(**r.asDict()).folder}" for r in superseded.collect()]
            gone += [f"{self.root}/data/commit={commit}" for commit in own if commit not in needed]
            self._own_commits = needed
            published = {r["commit"] for r in current.where(F.col("commit").isin(list(self._own_feeds))).select("commit").collect()}
            gone += [self._own_feeds.pop(commit) for commit in sorted(self._own_feeds.keys() - published)]
        for folder in gone:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return gone
