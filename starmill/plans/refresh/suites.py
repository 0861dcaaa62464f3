"""Check suites for the bronze and silver quality gates."""

from starmill.plans.layout import BRONZE_TABLES, REQUIRED_COLUMNS
from starmill.plans.star.dimensions import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PASSENGER_COUNT,
    DIM_PAYMENT_TYPE,
    DIM_TAXI,
)
from starmill.quality.checks import (
    merge_suites,
    build_suite_for_datasets,
    invalid_percent,
    missing_percent,
    required_columns,
)

BRONZE_SCAN = "check_bronze"
SILVER_SCAN = "check_silver"

# A required column fails when its null percentage is at or above this threshold.
MISSING_PERCENT_THRESHOLD = 10

# Templates for the check names shown in reports.
_NULL_CHECK_NAME = "Check rate of null values in {}"
_CALENDAR_CHECK_NAME = "Ensure {} values are valid in dim_date"

# Dimension columns that must not contain nulls.
_NOT_NULL_COLUMNS = {
    DIM_TAXI: ("taxi_id", "taxi"),
    DIM_PASSENGER_COUNT: ("passenger_count_id", "passenger_count"),
    DIM_DATE: ("date_id", "full_date"),
    DIM_PAYMENT_TYPE: ("payment_type", "name"),
    DIM_LOCATION: (
        "locationid",
        "zonename",
        "borough",
        "servicezone",
        "affluencerating",
    ),
}
_CALENDAR_VALUES = {"month": range(1, 13), "day": range(1, 32)}

FEED_CHECKS = (
    required_columns(REQUIRED_COLUMNS),
    *(
        missing_percent(
            column,
            "<",
            MISSING_PERCENT_THRESHOLD,
            _NULL_CHECK_NAME.format(column.upper()),
        )
        for column in REQUIRED_COLUMNS
    ),
)

BRONZE_SUITE = build_suite_for_datasets(BRONZE_TABLES.values(), FEED_CHECKS)

SILVER_SUITE = merge_suites(
    {
        table: [
            missing_percent(
                column, "=", 0, _NULL_CHECK_NAME.format(table.removeprefix("silver_"))
            )
            for column in columns
        ]
        for table, columns in _NOT_NULL_COLUMNS.items()
    },
    {
        DIM_DATE: [
            invalid_percent(
                column, valid_values, "=", 0, _CALENDAR_CHECK_NAME.format(column)
            )
            for column, valid_values in _CALENDAR_VALUES.items()
        ]
    },
)
