"""Scanning the input tables with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.sources import schemas


class SchemaMismatch(ValueError):
    """An input file lacks a declared column or stores it with another type."""


def schema_problems(declared: T.DataType, actual: T.DataType, path: str = "") -> list[str]:
    """Differences between a declared and a stored type; extra stored fields are allowed."""
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            return [f"{path or '<root>'}: expected struct, found {actual.simpleString()}"]
        stored = {f.name: f.dataType for f in actual.fields}
        problems = []
        for field in declared.fields:
            name = f"{path}.{field.name}" if path else field.name
            if field.name not in stored:
                problems.append(f"{name}: missing")
            else:
                problems.extend(schema_problems(field.dataType, stored[field.name], name))
        return problems
    if isinstance(declared, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            return [f"{path}: expected array, found {actual.simpleString()}"]
        return schema_problems(declared.elementType, actual.elementType, f"{path}[]")
    if declared != actual:
        return [f"{path}: expected {declared.simpleString()}, found {actual.simpleString()}"]
    return []


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Files whose footers are read at the same time; each is a small Spark job of its own.
FOOTERS_AT_ONCE = 32


def file_problems(spark: SparkSession, declared: T.StructType, path: str) -> dict[str, list[str]]:
    """What does not fit the declared schema, for every file of a table that has such a problem.

    Spark takes a folder's schema from one of its files, and reads a column that another file lacks as
    NULL. So the footer of every file is read, on the executors and through Spark's own file systems.
    """

    def problems(file: str) -> list[str]:
        return schema_problems(declared, spark.read.parquet(file).schema)

    files = sorted(spark.read.schema(declared).parquet(path).inputFiles())
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return {file: found for file, found in zip(files, pool.map(problems, files), strict=True) if found}


def scan_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one input table with its declared schema.

    With ``validate`` the stored schema of every Parquet file (footers only, no data) is checked
    first, and a missing or mistyped declared column raises :class:`SchemaMismatch` with the names of
    the files.
    """
    declared = schemas.ALL_TABLES[name]
    path = table_path(data_dir, name)
    if validate:
        problems = file_problems(spark, declared, path)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(f"{file}: {', '.join(found)}" for file, found in problems.items()))
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class StaffingTables:
    """The five nested staffing inputs, the site alias lookup and the times of bookings."""

    staff_requirement: DataFrame
    shift_schedule: DataFrame
    roster: DataFrame
    timecard: DataFrame
    assignment: DataFrame
    facility_alias: DataFrame | None = None
    booking: DataFrame | None = None


class FolderTables:
    """The tables of :class:`StaffingTables` in a folder, each opened and checked at its first use.

    A job over timecards alone therefore neither needs nor reads the other inputs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in StaffingTables.__dataclass_fields__:
            raise AttributeError(name)
        table = scan_table(self._spark, self._data_dir, name)
        setattr(self, name, table)
        return table


def load_staffing_tables(spark: SparkSession, data_dir: str) -> FolderTables:
    return FolderTables(spark, data_dir)


def nested_input_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and schema check of each staffing input, one row per table.

    Each table is read with its declared schema; a table that does not fit fails the job.
    The row counts run as Spark aggregates, one small job per table, unioned.
    """
    parts = []
    for name in schemas.STAFFING_INPUTS:
        df = scan_table(spark, data_dir, name, validate=True)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(True).alias("schema_ok")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
