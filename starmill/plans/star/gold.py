"""Reporting tables: the fact table denormalized with dimension attributes, without aggregation."""

from pyspark.sql import DataFrame

from starmill.operators.dimensions import cross_join_dimension
from starmill.operators.joins import lookup
from starmill.plans.star.dimensions import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PASSENGER_COUNT,
    DIM_PAYMENT_TYPE,
    DIM_TAXI,
)
from starmill.plans.star.fact import FACT, SURROGATE_KEYS, Tables

GENERAL_KPI = "gold_general_kpi"
MAP_ANALYSIS = "gold_map_analysis"


def general_kpi(star: Tables) -> DataFrame:
    """Return five measures for each trip, with its date and taxi type."""
    trips_with_date = _lookup_attributes(star[FACT], star, DIM_DATE, "full_date")
    return _lookup_attributes(trips_with_date, star, DIM_TAXI, "taxi").select(
        "full_date",
        "taxi",
        "fare_amount",
        "total_amount",
        "trip_distance",
        "congestion_surcharge",
        "improvement_surcharge",
    )


def map_analysis(star: Tables, *, match_taxi: bool = False) -> DataFrame:
    """Return each trip with its date and pickup zone labels.

    By default, trips are cross joined with all taxi types, as existing dashboards expect. This multiplies
    counts by the number of taxi types. With ``match_taxi``, each trip appears once, with its own taxi type.
    """
    labels = ("zonename", "borough", "affluencerating")
    trips = lookup(
        _lookup_attributes(star[FACT], star, DIM_DATE, "full_date"),
        star[DIM_LOCATION],
        on={"pickup_location_id": "locationid"},
        take={label: label for label in labels},
    )
    if match_taxi:
        trips = _lookup_attributes(trips, star, DIM_TAXI, "taxi")
    else:
        trips = cross_join_dimension(trips, star[DIM_TAXI], "taxi_id")
    return trips.select(
        "full_date",
        "taxi",
        "trip_distance",
        "pickup_location_id",
        "dropoff_location_id",
        *labels,
    )


def denormalize_trips(star: Tables) -> DataFrame:
    """Denormalize the star schema into one wide table, with pickup and dropoff zone labels."""
    trips = _lookup_attributes(star[FACT], star, DIM_DATE, "full_date", "dayofweek")
    trips = _lookup_attributes(trips, star, DIM_TAXI, "taxi")
    trips = _lookup_attributes(trips, star, DIM_PASSENGER_COUNT, "passenger_count")
    trips = lookup(
        trips,
        star[DIM_PAYMENT_TYPE],
        {"payment_type": "payment_type"},
        {"payment_name": "name"},
    )
    zone_columns = []
    for prefix in ("pickup", "dropoff"):
        join_keys = {f"{prefix}_location_id": "locationid"}
        label_columns = {
            f"{prefix}_{label}": label for label in ("borough", "servicezone")
        }
        trips = lookup(trips, star[DIM_LOCATION], join_keys, label_columns)
        zone_columns += [*join_keys, *label_columns]
    return trips.select(
        "pickup_datetime",
        "dropoff_datetime",
        "full_date",
        "dayofweek",
        "taxi",
        "payment_name",
        "passenger_count",
        *zone_columns,
        "trip_distance",
        "total_amount",
    )


def _lookup_attributes(
    df: DataFrame, star: Tables, dimension: str, *attributes: str
) -> DataFrame:
    key = SURROGATE_KEYS[dimension]
    return lookup(df, star[dimension], {key: key}, {name: name for name in attributes})
