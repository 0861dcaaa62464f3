"""Dimension tables. Members come from all bronze rows, including those excluded from the fact table."""

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, dayofmonth, grouping, month, when

from starmill.functions.clock import to_calendar_date, weekday_name
from starmill.functions.logic import all_not_null
from starmill.operators.dimensions import members, with_surrogate_key
from starmill.operators.shaping import union_tables
from starmill.plans.trips import ROUTE, SILVER_COLUMN_RENAMES, Feeds, bronze_rows
from starmill.plans.vocabulary import PAYMENT_NAME, ZONE_LABELS
from starmill.session import run_in_parallel
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse

DIM_PASSENGER_COUNT = "silver_dim_passenger_count"
DIM_TAXI = "silver_dim_taxi"
DIM_DATE = "silver_dim_date"
DIM_PAYMENT_TYPE = "silver_dim_payment_type"
DIM_LOCATION = "silver_dim_location"


def passenger_count_dimension(feeds: Feeds) -> DataFrame:
    """Build the passenger count dimension with surrogate keys in ascending order. Zero is a valid count."""
    counts = members(feeds.values(), ["passenger_count"], "passenger_count")
    return with_surrogate_key(counts, "passenger_count_id")


def taxi_dimension(feeds: Feeds) -> DataFrame:
    """Build the taxi dimension with one surrogate key per spelling. Null is kept so silver checks can detect it."""
    return with_surrogate_key(
        members(feeds.values(), ["taxi"], "taxi", keep_null=True), "taxi_id"
    )


def date_dimension(feeds: Feeds, *, keep_null: bool = False) -> DataFrame:
    """Build the date dimension with surrogate keys and calendar attributes. Dates with no rows are omitted."""
    dates = members(
        feeds.values(),
        [to_calendar_date(col("date"))],
        "full_date",
        keep_null=keep_null,
    )
    return with_calendar_columns(with_surrogate_key(dates, "date_id"))


def with_calendar_columns(dates: DataFrame) -> DataFrame:
    """Add the month, day of month and weekday name derived from ``full_date``."""
    day = col("full_date")
    return dates.withColumns(
        {"month": month(day), "day": dayofmonth(day), "dayofweek": weekday_name(day)}
    )


def payment_type_dimension(feeds: Feeds) -> DataFrame:
    """Build the payment type dimension from observed codes and their names. The code is the natural key."""
    codes = members(feeds.values(), ["payment_type"], "payment_type")
    return codes.withColumn("name", PAYMENT_NAME.of(col("payment_type")))


def location_dimension(feeds: Feeds, *, keep_null: bool = False) -> DataFrame:
    """Build the dimension of pickup and dropoff zones with their four labels. The zone ID is the natural key."""
    zones = members(
        feeds.values(),
        ["pulocationid", "dolocationid"],
        "locationid",
        keep_null=keep_null,
    )
    return zones.withColumns(
        {name: labels.of(col("locationid")) for name, labels in ZONE_LABELS.items()}
    )


def route_dimension(feeds: Feeds) -> DataFrame:
    """Build the route dimension with a surrogate key for each observed (pickup, dropoff) zone pair."""
    routes = bronze_rows(feeds).withColumnsRenamed(SILVER_COLUMN_RENAMES).select(*ROUTE)
    return with_surrogate_key(routes.filter(all_not_null(ROUTE)).distinct(), "route_id")


DIMENSIONS: dict[str, Callable[[Feeds], DataFrame]] = {
    DIM_PASSENGER_COUNT: passenger_count_dimension,
    DIM_TAXI: taxi_dimension,
    DIM_DATE: date_dimension,
    DIM_PAYMENT_TYPE: payment_type_dimension,
    DIM_LOCATION: location_dimension,
}

# Bronze source columns for each dimension.
SOURCE_COLUMNS = {
    DIM_PASSENGER_COUNT: ("passenger_count",),
    DIM_TAXI: ("taxi",),
    DIM_DATE: ("date",),
    DIM_PAYMENT_TYPE: ("payment_type",),
    DIM_LOCATION: ("pulocationid", "dolocationid"),
}


def get_distinct_source_values(
    feeds: Feeds, names: Iterable[str] = tuple(DIMENSIONS)
) -> DataFrame:
    """Return distinct source values for the given dimensions in one scan. ``source`` names each row's column."""
    columns = [column for name in names for column in SOURCE_COLUMNS[name]]
    source = coalesce(*[when(grouping(column) == 0, column) for column in columns])
    combined_df = union_tables(feed.select(*columns) for feed in feeds.values())
    return combined_df.groupingSets([[column] for column in columns], *columns).agg(
        source.alias("source")
    )


def get_dimension_builders(
    feeds: Feeds, names: Collection[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Materialize the distinct source values in one scan and return a builder function for each dimension."""
    values = materialize(get_distinct_source_values(feeds, names))
    values_by_dimension = {
        name: values.filter(col("source").isin(*SOURCE_COLUMNS[name])) for name in names
    }
    return {
        name: partial(DIMENSIONS[name], {"values": values_by_dimension[name]})
        for name in names
    }


def store_dimensions(
    feeds: Feeds, warehouse: Warehouse, names: Collection[str] = tuple(DIMENSIONS)
) -> dict[str, DataFrame]:
    """Rebuild dimensions from one column-pruned scan of the feeds and return the stored tables."""
    builders = get_dimension_builders(feeds, names)
    return run_in_parallel(
        warehouse.spark, lambda name: warehouse.replace(name, builders[name]()), names
    )


def read_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the five stored dimensions, keyed by table name."""
    return {name: warehouse.read(name) for name in DIMENSIONS}
