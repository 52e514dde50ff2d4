"""Ready-to-run jobs: each takes a session and the folder holding the input tables
(``<name>.parquet`` per table) and returns the job's result as a DataFrame.

Every job runs the report at its standard run (see :data:`STANDARD_RUN`) unless it
documents other dates. Jobs that store history write under a fresh folder inside the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from rosterlens.params import RunParams

# The standard daily run of the bundled jobs: the activity span of the staffing data,
# deletions judged at the start of the following day, and the three reported sites.
STANDARD_RUN = RunParams(
    window_start=dt.date(2025, 1, 6),
    window_end=dt.date(2025, 3, 30),
    as_of=dt.datetime(2025, 3, 31, 0, 0, 0),
    sites=("FC03", "FC11", "FC17"),
)

# The run date of the standard refresh: the day after the window ends.
STANDARD_RUN_DATE = dt.date(2025, 3, 31)
