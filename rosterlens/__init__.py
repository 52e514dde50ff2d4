"""Workforce headcount analytics on Spark.

From nested staffing requests, rotating shift schedules, rosters, assignments and
timecards, the package computes how many people were requested, rostered and present
per day, site and contract type, and keeps that report current through incremental
refreshes, versioned snapshots and a JSON feed.

Layout:

- ``sources``: declared input schemas, table scans, snapshot reading and writing.
- ``functions``: column-level building blocks (date ranges, cycle days, soft deletes).
- ``operators``: DataFrame-to-DataFrame steps of the report and its diagnostics.
- ``plans``: incremental refresh jobs built from the operators.
- ``streaming``: Structured Streaming jobs that keep the report current.
- ``jobs``: ready-to-run jobs over a folder of input tables.
"""

from rosterlens.params import RunParams

__all__ = ["RunParams"]
