"""A run over chosen days computes each of them exactly as a run over the whole window."""

import datetime as dt

from pyspark.sql import functions as F

from rosterlens.jobs import STANDARD_RUN
from rosterlens.operators import report
from rosterlens.sources.tables import load_staffing_tables

from tests.compare import assert_same_rows

# Scattered days: the first day, a lone day, two adjacent days and the last day.
CHOSEN = [dt.date(2025, 1, 6), dt.date(2025, 2, 3), dt.date(2025, 3, 10), dt.date(2025, 3, 11), dt.date(2025, 3, 30)]


def test_report_over_chosen_days(spark, odd):
    tables = load_staffing_tables(spark, odd)
    whole = report.headcount_report(tables, STANDARD_RUN, ordered=False)
    chosen = report.headcount_report(tables, STANDARD_RUN.with_days(CHOSEN), ordered=False)
    assert_same_rows(chosen, whole.where(F.col("day").isin(CHOSEN)))


def test_aliased_report_over_chosen_days(spark, sf001):
    tables = load_staffing_tables(spark, sf001)
    whole = report.headcount_report_aliased(spark, tables, STANDARD_RUN, keep_source=True, ordered=False)
    chosen = report.headcount_report_aliased(spark, tables, STANDARD_RUN.with_days(CHOSEN), keep_source=True, ordered=False)
    expected = whole.where(F.col("day").isin(CHOSEN))
    assert expected.count() > 0
    assert_same_rows(chosen, expected)
