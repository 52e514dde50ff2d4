"""Structured Streaming jobs that keep daily results current as timecards arrive."""

from rosterlens.streaming.site_visits import read_visits, site_visits_stream
from rosterlens.streaming.touched_days import (
    attendance_counts_stream,
    card_stream,
    read_result,
    report_refresh_stream,
)

__all__ = ["attendance_counts_stream", "card_stream", "read_result", "read_visits", "report_refresh_stream", "site_visits_stream"]
