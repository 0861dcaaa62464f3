"""Sketch-based summaries of routes and fares."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    shiftleft,
    shiftright,
)

from starmill.functions.clock import to_calendar_date, month_start
from starmill.functions.logic import all_not_null, is_finite
from starmill.operators.shaping import union_with_source_label
from starmill.operators.sketches import distinct_sketch, frequent_items, merged_estimate
from starmill.plans.feeds.prepare import GREEN_TIMESTAMP_RENAMES
from starmill.plans.layout import PICKUP
from starmill.plans.trips import Feeds, bronze_rows

ROUTE_SKETCHES = "daily_route_sketches"

_FARE_FRACTIONS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the maximum relative rank error is 1 / accuracy.
_RANK_ACCURACY = 2_000


def daily_route_sketches(feeds: Feeds) -> DataFrame:
    """Return each day's count of trips with a route and a distinct-count sketch of those routes."""
    return (
        bronze_rows(feeds)
        .filter(all_not_null(["date", "pulocationid", "dolocationid"]))
        .groupBy("date")
        .agg(count("*").alias("trips"), distinct_sketch(_route_code()).alias("routes"))
    )


def estimate_distinct_routes(sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and estimated distinct routes per day, per month and overall."""
    day = col("date")
    periods = create_map(
        lit("day"), day, lit("month"), month_start(day), lit("all"), lit(None)
    )
    return (
        sketches_df.select("*", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            F.sum("trips").alias("trips"),
            merged_estimate("routes").alias("routes_estimate"),
        )
        .drop("period")
    )


def estimate_frequent_routes(raw_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for roughly ``min_share`` of all trips or more, with estimated counts."""
    frequent_df = frequent_items(
        raw_df.select(_route_code().alias("route")), "route", min_share
    )
    return frequent_df.select(
        shiftright("route", 32).cast("int").alias("pulocationid"),
        shiftright(shiftleft("route", 32), 32).cast("int").alias("dolocationid"),
        col("estimate").alias("trips_estimate"),
        col("total").alias("all_trips"),
    )


def estimate_daily_fare_quantiles(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and approximate percentiles of finite fares per raw feed and pickup date."""
    aligned_feeds = {
        name: raw_df.withColumnsRenamed(GREEN_TIMESTAMP_RENAMES)
        for name, raw_df in raw_feeds.items()
    }
    quantiles = percentile_approx(
        "fare_amount", list(_FARE_FRACTIONS.values()), _RANK_ACCURACY
    )
    return (
        union_with_source_label(aligned_feeds, [PICKUP, "fare_amount"])
        .filter(isnotnull(PICKUP) & is_finite(col("fare_amount")))
        .groupBy("dataset", to_calendar_date(col(PICKUP)).alias("pickup_day"))
        .agg(
            count("*").alias("fares"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_FARE_FRACTIONS)
            ],
        )
    )


def _route_code() -> Column:
    """Pack the pickup and dropoff zone ids into one long; null if either id is null."""
    pickup, dropoff = (
        col(name).cast("long") for name in ("pulocationid", "dolocationid")
    )
    return shiftleft(pickup, 32).bitwiseOR(dropoff.bitwiseAND(0xFFFFFFFF))
