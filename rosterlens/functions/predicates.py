"""Predicates for soft deletion and site allow-lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.dates import timestamp_lit


def not_true(flag: Column) -> Column:
    """True when a three-valued flag is false or NULL."""
    return ~F.coalesce(flag, F.lit(False))


def is_live_at(deleted_at: Column, as_of: dt.datetime) -> Column:
    """Never deleted, or deleted only after ``as_of``."""
    return deleted_at.isNull() | (deleted_at > timestamp_lit(as_of))


def site_allowed(site: Column, sites: Iterable[str] | None) -> Column:
    """Exact membership in the allow-list; ``None`` allows every non-NULL site."""
    if sites is None:
        return site.isNotNull()
    sites = list(sites)
    if not sites:
        return F.lit(False)
    return site.isin(sites)
