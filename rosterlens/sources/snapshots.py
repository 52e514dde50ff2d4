"""Reading stored report history files.

A history file is compact JSON, either ``{"rows": [...], "data_end": "YYYY-MM-DD"}`` or a
bare array of rows. Rows carry measures as text (``"132"``) in older files and numbers
(``132.0``) in newer ones, and a measure may be missing altogether. The stored catalogue
is a table of ``(file_name, snapshot_date, payload)``; parsing runs per file on the
executors with a declared schema, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.sources import schemas

MEASURES = schemas.MEASURE_FIELDS
HISTORY_COLUMNS = ["day", "facility_id", "contract_type", *MEASURES]


# A cast alone would also accept ``12d`` or ``NaN``.
PLAIN_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\z"


def _stored_day(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def parse_files(catalogue: DataFrame) -> DataFrame:
    """One row per stored file: its shape, stored rows and stored ``data_end``.

    ``readable`` is false when the payload is not JSON of either shape; such a file is
    set aside whole. ``stored_rows`` counts every stored row, readable or not, and
    ``mark`` is the stored ``data_end`` if present, else the latest day among the rows.
    """
    payload = F.col("payload")
    is_array = F.ltrim(payload).startswith("[")
    envelope = F.from_json(payload, schemas.STORED_ENVELOPE)
    bare = F.from_json(payload, schemas.STORED_BARE_ARRAY)
    parsed = catalogue.select(
        "file_name",
        "snapshot_date",
        F.when(is_array, F.lit("array")).otherwise(F.lit("object")).alias("shape"),
        F.when(is_array, bare).otherwise(envelope.getField("rows")).alias("rows"),
        F.when(is_array, F.lit(None)).otherwise(envelope.getField("data_end")).alias("stored_data_end"),
        F.when(is_array, F.json_array_length(payload).isNotNull())
        .otherwise(F.json_object_keys(payload).isNotNull())
        .alias("readable"),
    )
    # Each element is parsed by itself, so one that is no row spoils no other.
    parsed = parsed.withColumn(
        "rows",
        F.transform(
            "rows",
            lambda text: F.struct(
                F.from_json(text, schemas.STORED_ROW).alias("row"),
                F.coalesce(F.ltrim(text).startswith("{"), F.lit(False)).alias("is_row"),
                text.alias("text"),
            ),
        ),
    )
    latest_day = F.array_max(F.transform(F.col("rows"), lambda r: _stored_day(r["row"]["day"])))
    return parsed.select(
        "file_name",
        "snapshot_date",
        "shape",
        "readable",
        "rows",
        F.coalesce(F.size("rows"), F.lit(0)).cast("long").alias("stored_rows"),
        _stored_day(F.col("stored_data_end")).alias("stored_data_end"),
        F.coalesce(_stored_day(F.col("stored_data_end")), latest_day).alias("mark"),
    )


def _measure_problem(text: Column) -> Column:
    trimmed = F.trim(text)
    return trimmed.isNotNull() & (trimmed != "") & ~trimmed.rlike(PLAIN_NUMBER)


def _measure_value(text: Column) -> Column:
    return F.coalesce(F.nullif(F.trim(text), F.lit("")).try_cast("double"), F.lit(0.0))


@dataclass(frozen=True)
class IngestedHistory:
    """Typed rows, the rows and files set aside, and one summary row per file."""

    rows: DataFrame
    quarantine: DataFrame
    files: DataFrame


def ingest_snapshots(catalogue: DataFrame) -> IngestedHistory:
    """Typed history rows of every stored file, with file name and stored position.

    ``day`` is the first ten characters of the stored day as a date. Each measure, text or
    number, becomes a double; missing, NULL or empty text gives 0. A row with a measure
    that is neither a number nor empty, or a day that is not a date, goes to
    ``quarantine`` with its file name and the reason; so does an unreadable file.
    """
    files = parse_files(catalogue)
    exploded = files.where("readable").select(
        "file_name", "snapshot_date", F.posexplode("rows").alias("row_index", "element")
    ).withColumn("r", F.col("element.row"))
    bad_measures = F.filter(
        F.array(*[F.when(_measure_problem(F.col(f"r.{m}")), F.lit(m)) for m in MEASURES]), lambda x: x.isNotNull()
    )
    bad_day = F.col("r.day").isNotNull() & _stored_day(F.col("r.day")).isNull()
    checked = exploded.select(
        "file_name",
        "snapshot_date",
        "row_index",
        "r",
        F.col("element.text").alias("text"),
        F.when(~F.col("element.is_row"), F.array(F.lit("row"))).when(bad_day, F.concat(F.array(F.lit("day")), bad_measures)).otherwise(bad_measures).alias("_bad"),
    )
    rows = checked.where(F.size("_bad") == 0).select(
        "file_name",
        "snapshot_date",
        F.col("row_index").cast("long").alias("row_index"),
        _stored_day(F.col("r.day")).alias("day"),
        F.col("r.facility_id").alias("facility_id"),
        F.col("r.contract_type").alias("contract_type"),
        *[_measure_value(F.col(f"r.{m}")).alias(m) for m in MEASURES],
    )
    bad_rows = checked.where(F.size("_bad") > 0).select(
        "file_name",
        F.col("row_index").cast("long").alias("row_index"),
        F.concat(F.lit("unreadable "), F.array_join("_bad", ", ")).alias("reason"),
        F.col("text").alias("stored_row"),
    )
    bad_files = files.where(~F.col("readable")).select(
        "file_name",
        F.lit(None).cast("long").alias("row_index"),
        F.lit("unreadable file").alias("reason"),
        F.lit(None).cast("string").alias("stored_row"),
    )
    summary = files.drop("rows")
    return IngestedHistory(rows=rows, quarantine=bad_rows.unionByName(bad_files), files=summary)


def history_of(ingested: IngestedHistory, file_name: str) -> DataFrame:
    """Typed rows of one stored file, in stored order."""
    return ingested.rows.where(F.col("file_name") == file_name)
