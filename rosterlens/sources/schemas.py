"""Declared schemas of the five staffing inputs, the lookup tables and stored history.

Every input is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAFF_REQUIREMENT = T.StructType(
    [
        T.StructField("requirement_id", T.LongType()),
        T.StructField("facility", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField(
            "details",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("status", T.StringType()),
                        T.StructField("contract_type", T.StringType()),
                        T.StructField("schedule_id", T.LongType()),
                        T.StructField("quantity", T.LongType()),
                        T.StructField("from_date", T.DateType()),
                        T.StructField("to_date", T.DateType()),
                    ]
                )
            ),
        ),
    ]
)

SHIFT_SCHEDULE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField(
            "pattern",
            T.StructType(
                [
                    T.StructField("cycle_days", T.IntegerType()),
                    T.StructField(
                        "shifts",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("cycle_day", T.IntegerType()),
                                    T.StructField("workable", T.BooleanType()),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
    ]
)

ROSTER = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("detail_id", T.StringType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("deleted_at", T.TimestampNTZType()),
    ]
)

ASSIGNMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("provider_id", T.LongType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("deleted_at", T.TimestampNTZType()),
    ]
)

TIMECARD = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("applied_for", T.TimestampNTZType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("absence", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField("assignment", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField("expected_work_day", T.StructType([T.StructField("facility_id", T.StringType())])),
        T.StructField(
            "punches",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("facility_id", T.StringType()),
                        T.StructField("punched_at", T.TimestampNTZType()),
                    ]
                )
            ),
        ),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

FACILITY_ALIAS = T.StructType(
    [
        T.StructField("alias_code", T.StringType()),
        T.StructField("facility_id", T.StringType()),
    ]
)

REPORT_SNAPSHOT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The five nested staffing inputs, by table name.
STAFFING_INPUTS = {
    "staff_requirement": STAFF_REQUIREMENT,
    "shift_schedule": SHIFT_SCHEDULE,
    "roster": ROSTER,
    "timecard": TIMECARD,
    "assignment": ASSIGNMENT,
}

BOOKING = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("detail_id", T.LongType()),
        T.StructField("booked_at", T.TimestampNTZType()),
        T.StructField("cancelled_at", T.TimestampNTZType()),
    ]
)

ALL_TABLES = {
    **STAFFING_INPUTS,
    "booking": BOOKING,
    "facility_alias": FACILITY_ALIAS,
    "report_snapshot": REPORT_SNAPSHOT,
}

MEASURE_FIELDS = [
    "requested_workable",
    "requested_total",
    "rostered_workable",
    "rostered_total",
    "present_with_provider",
    "present_no_provider",
    "present_no_shift",
]

# One stored history row as written in a snapshot file. Measures are read as text:
# older rows hold strings such as "132", newer ones numbers such as 132.0, and a
# string schema accepts both, keeping the exact stored text for validation.
STORED_ROW = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        *[T.StructField(m, T.StringType()) for m in MEASURE_FIELDS],
    ]
)

# The rows of a file are first read as text, each element on its own.
STORED_ENVELOPE = T.StructType(
    [
        T.StructField("rows", T.ArrayType(T.StringType())),
        T.StructField("data_end", T.StringType()),
    ]
)

STORED_BARE_ARRAY = T.ArrayType(T.StringType())

# Typed history rows, as the merge and export steps use them.
HISTORY_ROW = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURE_FIELDS],
    ]
)
