"""Run parameters shared by every report operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request-line statuses that make demand count.
APPROVED_STATUSES = ("FINALIZED", "APPROVED", "CONFIRMED")

# The seven report measures, in published order.
MEASURES = (
    "requested_workable",
    "requested_total",
    "rostered_workable",
    "rostered_total",
    "present_with_provider",
    "present_no_provider",
    "present_no_shift",
)

# The five measures every stored history row carries; the two totals are newer.
STORED_MEASURES = (
    "requested_workable",
    "rostered_workable",
    "present_with_provider",
    "present_no_provider",
    "present_no_shift",
)

REPORT_KEY = ("day", "facility_id", "contract_type")


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(value)


@dataclass(frozen=True)
class RunParams:
    """One report run.

    ``window_start`` and ``window_end`` bound the reported days, both inclusive.
    ``as_of`` is the moment soft deletions are judged at: a row deleted at or before it is
    gone from every day of the run. ``sites`` is the site allow-list; ``None`` means every
    non-NULL site. Site codes are compared exactly as stored. ``days``, when given, keeps
    only those days of the window: each day is computed exactly as in a run over the whole
    window, so a run over scattered days costs those days only.
    """

    window_start: dt.date
    window_end: dt.date
    as_of: dt.datetime
    sites: tuple[str, ...] | None = None
    days: tuple[dt.date, ...] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "window_start", _as_date(self.window_start))
        object.__setattr__(self, "window_end", _as_date(self.window_end))
        object.__setattr__(self, "as_of", _as_datetime(self.as_of))
        if self.sites is not None:
            object.__setattr__(self, "sites", tuple(self.sites))
        if self.days is not None:
            object.__setattr__(self, "days", tuple(sorted({_as_date(d) for d in self.days})))

    @property
    def is_empty(self) -> bool:
        return self.window_start > self.window_end

    def with_window(self, start: dt.date | str, end: dt.date | str) -> "RunParams":
        return replace(self, window_start=_as_date(start), window_end=_as_date(end))

    def all_sites(self) -> "RunParams":
        return replace(self, sites=None)

    def with_days(self, days) -> "RunParams":
        """Only ``days`` (a non-empty collection), with the window from the first to the last."""
        chosen = sorted({_as_date(d) for d in days})
        return replace(self, window_start=chosen[0], window_end=chosen[-1], days=tuple(chosen))


def day_chosen(day: Column, params: RunParams) -> Column | None:
    """``day`` is one of ``params.days``; ``None`` when every day of the window is."""
    if params.days is None:
        return None
    return day.isin(list(params.days))


def keep_chosen_days(df: DataFrame, params: RunParams, column: str = "day") -> DataFrame:
    """``df`` restricted to the chosen days of ``params``, unchanged when all days are."""
    chosen = day_chosen(F.col(column), params)
    return df if chosen is None else df.where(chosen)
