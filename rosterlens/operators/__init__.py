"""DataFrame-to-DataFrame steps of the headcount report and its diagnostics.

- ``demand``: request lines, approved line-days, requested measures.
- ``schedules``: live schedules and the workable calendar of rotating shift cycles.
- ``roster``: live bookings matched to demand, rostered measures.
- ``attendance``: timecard site resolution, assignment matching, present measures.
- ``report``: assembling the measures, relabelling sites, rates and rankings.
- ``people``: person-level views (no-shows, distinct people per period, agencies).
- ``history``: typed report history, merges, diffs and the JSON feed.
- ``ordering``: published orderings and distributed row numbering.
- ``sites``: site-code hygiene.
"""
