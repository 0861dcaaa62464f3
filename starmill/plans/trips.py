"""The canonical definition of a valid trip, shared by the fact table, reports and models."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval

from starmill.functions.clock import to_calendar_date, seconds_between
from starmill.functions.logic import sum_columns, all_not_null, all_of
from starmill.functions.money import (
    parse_amount,
    is_valid_amount,
    money_type,
    plain_decimal_text,
)
from starmill.operators.shaping import union_with_source_label
from starmill.plans.layout import (
    CHARGES,
    DROPOFF,
    MONEY_COLUMNS,
    PICKUP,
    REQUIRED_COLUMNS,
)

Feeds = Mapping[str, DataFrame]

WHOLE_UNIT_SCALE = 0
CENT_SCALE = 2
REVENUE_TYPE = "decimal(28,2)"

ROUTE = ("pickup_location_id", "dropoff_location_id")

# Maps bronze column names to the names used from silver onwards.
SILVER_COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    PICKUP: "pickup_datetime",
    DROPOFF: "dropoff_datetime",
    "date": "full_date",
}

# Values outside these bounds are treated as meter errors.
MAX_MILES = 100
MIN_MINUTES = 1
MAX_MINUTES = 180


def bronze_rows(feeds: Feeds, *extra_columns: str) -> DataFrame:
    """Union all feeds, returning ``dataset``, the required columns and any ``extra_columns``.

    An already typed feed can be used in place of a bronze table; its money columns are converted to strings.
    """
    normalized_feeds = {name: with_money_as_text(feed) for name, feed in feeds.items()}
    return union_with_source_label(
        normalized_feeds, [*REQUIRED_COLUMNS, *extra_columns]
    )


def with_money_as_text(feed: DataFrame) -> DataFrame:
    """Format numeric money columns as plain decimal strings, since the fact load rejects scientific notation."""
    numeric_columns = [
        name
        for name, dtype in feed.dtypes
        if name.lower() in MONEY_COLUMNS and dtype != "string"
    ]
    if not numeric_columns:
        return feed
    # Casting a double to a string is slow; a separate projection ensures it runs only once per value.
    string_df = feed.withColumns(
        {name: col(name).cast("string") for name in numeric_columns}
    )
    return string_df.withColumns(
        {name: plain_decimal_text(col(name)) for name in numeric_columns}
    )


@cache
def is_complete() -> Column:
    """Check that a bronze row has no null required columns and that all eight charges parse. Never null."""
    return all_not_null(REQUIRED_COLUMNS) & all_of(
        is_valid_amount(col(charge)) for charge in CHARGES
    )


def unparseable_charge_flags() -> dict[str, Column]:
    """Return a flag per charge that is true if it is not a valid amount, and null if the charge is null."""
    return {charge: ~is_valid_amount(col(charge)) for charge in CHARGES}


def sum_charges(scale: int) -> Column:
    """Sum the charges of a complete bronze row, rounding each charge first."""
    return sum_columns(parse_amount(col(charge), scale) for charge in CHARGES).cast(
        money_type(scale)
    )


def to_silver_trips(bronze_df: DataFrame, scale: int = CENT_SCALE) -> DataFrame:
    """Return the complete bronze rows with silver column names, decimal charges and a recomputed total.

    Duplicates and negative amounts are kept. Strings are validated by the filter and parsed afterwards,
    so column pruning can skip conversions that a query doesn't use.
    """
    charges = {charge: parse_amount(col(charge), scale) for charge in CHARGES}
    return (
        bronze_df.filter(is_complete())
        .withColumns({**charges, "date": to_calendar_date(col("date"))})
        .withColumn(
            "total_amount", sum_columns(map(col, CHARGES)).cast(money_type(scale))
        )
        .withColumnsRenamed(SILVER_COLUMN_RENAMES)
    )


def complete_trips(feeds: Feeds, scale: int = CENT_SCALE) -> DataFrame:
    """Return the complete rows from all feeds as silver trips."""
    return to_silver_trips(bronze_rows(feeds), scale)


def get_money_scale(table: DataFrame) -> int:
    """Return the decimal scale of the money columns in a fact or reporting table."""
    return table.schema["total_amount"].dataType.scale


def trip_duration_seconds() -> Column:
    """Return the trip duration in fractional seconds."""
    return seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def has_plausible_distance() -> Column:
    """Check that the distance is greater than 0 and at most ``MAX_MILES``."""
    return (col("trip_distance") > 0) & (col("trip_distance") <= MAX_MILES)


def has_plausible_duration_and_distance() -> Column:
    """Check that both duration and distance are plausible enough for estimating speeds and tariffs."""
    duration = col("dropoff_datetime") - col("pickup_datetime")
    min_duration, max_duration = (
        make_dt_interval(mins=lit(bound)) for bound in (MIN_MINUTES, MAX_MINUTES)
    )
    return has_plausible_distance() & duration.between(min_duration, max_duration)


def trip_count_and_revenue_aggs() -> list[Column]:
    """Return the trip count and revenue aggregates used by most reports."""
    return [count("*").alias("trips"), F.sum("total_amount").alias("revenue")]
