"""Column-level building blocks: date ranges, shift cycles and soft-deletion predicates."""

from rosterlens.functions.dates import (
    cycle_slot,
    date_lit,
    expand_days,
    month_start,
    timestamp_lit,
    week_start,
)
from rosterlens.functions.predicates import is_live_at, not_true, site_allowed

__all__ = [
    "cycle_slot",
    "date_lit",
    "expand_days",
    "is_live_at",
    "month_start",
    "not_true",
    "site_allowed",
    "timestamp_lit",
    "week_start",
]
