"""First and final views of a day on small made-up rows, worked out by hand."""

import datetime as dt

from rosterlens.operators.restatement import first_report_vs_final
from rosterlens.params import RunParams

DAY = dt.date(2025, 3, 3)
BEFORE, NEXT_NIGHT, LATER = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 10)
PARAMS = RunParams(DAY, DAY, dt.datetime(2025, 3, 31), ("A", "B", "C"))


def test_late_requests_cards_and_deletions_move_the_figures(spark):
    line = lambda key, quantity: [(key, "APPROVED", "X", 1, quantity, DAY, DAY)]
    requests = spark.createDataFrame(
        [
            (1, "A", NEXT_NIGHT, line(11, 5)),  # made just in time for the first report
            (2, "A", LATER, line(12, 7)),
            (3, "B", None, line(13, None)),
        ],
        "requirement_id long, facility string, created_at timestamp_ntz, details array<struct<id long, status string, "
        "contract_type string, schedule_id long, quantity long, from_date date, to_date date>>",
    )
    roster = spark.createDataFrame(
        [
            (1, "11", DAY, DAY, None),
            (1, "12", DAY, DAY, None),
            (2, "11", DAY, DAY, LATER),  # booked when first reported, deleted since
            (3, "11", DAY, DAY, NEXT_NIGHT),
            (4, "12", DAY, DAY, None),
            (None, "11", DAY, DAY, None),
        ],
        "person_id long, detail_id string, from_date date, to_date date, deleted_at timestamp_ntz",
    )
    shift = dt.datetime(2025, 3, 3, 6)
    cards = spark.createDataFrame(
        [
            (1, shift, None, None, (21,), ("A",), None, shift),
            (2, shift, None, None, (22,), ("A",), None, shift),  # its assignment was deleted later
            (3, shift, None, None, None, ("A",), None, LATER),
            (4, shift, None, None, (99,), ("C",), None, None),
            (5, shift, None, None, (23,), ("C",), None, shift),
        ],
        "employee_id long, applied_for timestamp_ntz, is_deleted boolean, absence struct<id long>, assignment struct<id long>, "
        "expected_work_day struct<facility_id string>, punches array<struct<facility_id string, punched_at timestamp_ntz>>, "
        "updated_at timestamp_ntz",
    )
    assignments = spark.createDataFrame(
        [(21, "X", 1, None, None), (22, "X", 1, False, LATER), (23, "X", 1, False, BEFORE)],
        "id long, contract_type string, provider_id long, is_deleted boolean, deleted_at timestamp_ntz",
    )
    found = first_report_vs_final(requests, roster, cards, assignments, PARAMS)
    assert sorted(map(tuple, found.collect())) == [
        (DAY, "A", 5, 12, 2, 2, 2, 2),
        (DAY, "B", 0, 0, 0, 0, 0, 0),
        (DAY, "C", 0, 0, 0, 0, 0, 1),
    ]
