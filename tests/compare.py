"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(con, sql: str):
    return con.execute(sql).fetchall()


def register_views(con, data_dir: str, names) -> None:
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")


def bag_difference(spark_rows, sql_rows, limit: int = 5) -> str:
    left, right = as_bag(spark_rows), as_bag(sql_rows)
    if left == right:
        return ""
    only_spark = list((left - right).items())[:limit]
    only_sql = list((right - left).items())[:limit]
    return (
        f"spark {sum(left.values())} rows, sql {sum(right.values())} rows\n"
        f"only in spark: {only_spark}\nonly in sql: {only_sql}"
    )


def assert_same_rows(left, right) -> None:
    """Two DataFrames hold the same bag of rows, matching columns by name."""
    columns = sorted(left.columns)
    assert columns == sorted(right.columns), (left.columns, right.columns)
    diff = bag_difference(left.select(*columns).collect(), right.select(*columns).collect())
    assert not diff, diff
