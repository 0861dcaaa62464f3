"""Build the trip fact table and report rejected rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from starmill.functions.logic import sum_columns, concat_matching_names
from starmill.operators.joins import lookup
from starmill.plans.layout import CHARGES, REQUIRED_COLUMNS
from starmill.plans.star.dimensions import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PASSENGER_COUNT,
    DIM_PAYMENT_TYPE,
    DIM_TAXI,
    store_dimensions,
)
from starmill.plans.trips import (
    SILVER_COLUMN_RENAMES,
    WHOLE_UNIT_SCALE,
    Feeds,
    bronze_rows,
    complete_trips,
    is_complete,
    unparseable_charge_flags,
)
from starmill.sources.scratch import checkpoint
from starmill.sources.warehouse import Warehouse

Tables = Mapping[str, DataFrame]

FACT = "silver_fact_table"
FACT_REJECTS = "quarantine_fact_rows"
# Bronze rows loaded into the fact table from a stream rather than a feed.
LANDED_ROWS = "bronze_landed"

FACT_COLUMNS = (
    "vendor_id",
    "ratecode_id",
    "store_and_fwd_flag",
    "date_id",
    "taxi_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "passenger_count_id",
    "trip_distance",
    "pickup_datetime",
    "dropoff_datetime",
    *CHARGES,
    "total_amount",
)

# Maps each bronze foreign key column to its dimension table and that table's natural key.
FOREIGN_KEYS = {
    "date": (DIM_DATE, "full_date"),
    "taxi": (DIM_TAXI, "taxi"),
    "pulocationid": (DIM_LOCATION, "locationid"),
    "dolocationid": (DIM_LOCATION, "locationid"),
    "payment_type": (DIM_PAYMENT_TYPE, "payment_type"),
    "passenger_count": (DIM_PASSENGER_COUNT, "passenger_count"),
}
SURROGATE_KEYS = {
    DIM_DATE: "date_id",
    DIM_TAXI: "taxi_id",
    DIM_PASSENGER_COUNT: "passenger_count_id",
}


def fact_rows(
    trips: DataFrame, dimensions: Tables, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return trips whose six foreign keys all resolve, with the fact columns and any ``extra_columns``.

    As long as the dimensions are small enough to broadcast, this takes one pass with no shuffle.
    """
    for column, (table, natural_key) in FOREIGN_KEYS.items():
        surrogate_key = SURROGATE_KEYS.get(table)
        join_keys = {SILVER_COLUMN_RENAMES.get(column, column): natural_key}
        trips = lookup(
            trips,
            dimensions[table],
            join_keys,
            take={surrogate_key: surrogate_key} if surrogate_key else None,
        )
    return trips.select(*FACT_COLUMNS, *extra_columns)


def with_landed_rows(feeds: Feeds, warehouse: Warehouse) -> Feeds:
    """Add any rows streamed into this warehouse as an extra feed, since a rebuild must preserve them."""
    return (
        {**feeds, LANDED_ROWS: warehouse.refresh(LANDED_ROWS)}
        if warehouse.exists(LANDED_ROWS)
        else feeds
    )


def store_star(
    feeds: Feeds, warehouse: Warehouse, money_scale: int = WHOLE_UNIT_SCALE
) -> dict[str, DataFrame]:
    """Rebuild the dimensions, then the fact table from the stored dimensions, and return all six tables.

    They must be rebuilt together: surrogate keys are ranks, so one new member can change existing keys.
    """
    feeds = with_landed_rows(feeds, warehouse)
    dimensions = store_dimensions(feeds, warehouse)
    fact = warehouse.replace(
        FACT, fact_rows(complete_trips(feeds, money_scale), dimensions)
    )
    return {**dimensions, FACT: fact}


def validate_and_store_star(
    feeds: Feeds, warehouse: Warehouse, money_scale: int = WHOLE_UNIT_SCALE
) -> DataFrame:
    """Rebuild the star schema unless any charge is unparseable, and return a one-row status report.

    Charges are validated before anything is written, so a rejected load leaves all tables unchanged.
    """
    error_count = sum_columns(
        when(flag, 1).otherwise(0) for flag in unparseable_charge_flags().values()
    )
    error_stats = checkpoint(
        bronze_rows(feeds)
        .select(error_count.alias("faults"))
        .agg(
            coalesce(F.sum("faults"), lit(0)).alias("unreadable_cells"),
            count_if(col("faults") > 0).alias("unreadable_rows"),
        )
    )
    if error_stats.first().unreadable_cells:
        status, rows_written = "failed", None
    else:
        status = "written"
        rows_written = store_star(feeds, warehouse, money_scale)[FACT].count()
    return error_stats.select(
        lit(status).alias("status"),
        "*",
        lit(rows_written).cast("long").alias("fact_rows"),
    )


def with_reject_reasons(bronze_df: DataFrame) -> DataFrame:
    """Add columns listing each bronze row's null required columns and unparseable charges."""
    return bronze_df.withColumns(
        {
            "null_columns": concat_matching_names(
                {name: isnull(name) for name in REQUIRED_COLUMNS}
            ),
            "unreadable_columns": concat_matching_names(unparseable_charge_flags()),
        }
    )


def get_incomplete_rows(bronze_df: DataFrame) -> DataFrame:
    """Return bronze rows that have null required columns or unparseable charges, with reject reasons."""
    return with_reject_reasons(bronze_df.filter(~is_complete()))


def get_rejected_rows(bronze_df: DataFrame, dimensions: Tables) -> DataFrame:
    """Return bronze rows rejected by a fact load against existing dimensions, with reject reasons.

    These are incomplete rows and rows with a foreign key missing from its dimension. The unmatched key
    columns are listed in ``unresolved_columns``.
    """
    joined_df = bronze_df
    for column, (table, key) in FOREIGN_KEYS.items():
        joined_df = lookup(
            joined_df,
            dimensions[table],
            {column: key},
            {f"_member_{column}": key},
            "left",
        )
    unresolved = concat_matching_names(
        {name: isnotnull(name) & isnull(f"_member_{name}") for name in FOREIGN_KEYS}
    )
    flagged_df = joined_df.select(
        *bronze_df.columns, unresolved.alias("unresolved_columns")
    )
    rejected_df = flagged_df.filter(~is_complete() | (col("unresolved_columns") != ""))
    # Few rows are rejected, so rebalance to avoid writing a small file from every task.
    return with_reject_reasons(rejected_df.hint("rebalance"))
