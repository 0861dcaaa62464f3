"""Profile raw feeds before preparing them."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    isnotnull,
    lit,
    when,
)

from starmill.functions.clock import to_calendar_date, timestamp_ntz_literal
from starmill.functions.logic import all_not_null, safe_divide
from starmill.operators.drift import (
    KOLMOGOROV_SMIRNOV,
    TOTAL_VARIATION,
    compute_distribution_distances,
)
from starmill.operators.joins import broadcast_if_small
from starmill.operators.profiling import compare_schemas
from starmill.operators.shaping import union_tables
from starmill.plans.feeds.prepare import CUTOFF, GREEN_TIMESTAMP_RENAMES, latest_per_day
from starmill.plans.layout import PICKUP
from starmill.sources.scratch import materialize

_BIAS_MEASURES = {
    "pickup_hour": TOTAL_VARIATION,
    "pulocationid": TOTAL_VARIATION,
    "payment_type": TOTAL_VARIATION,
    "trip_distance": KOLMOGOROV_SMIRNOV,
    "fare_amount": KOLMOGOROV_SMIRNOV,
}


def profile_feeds(
    raw_feeds: Mapping[str, DataFrame], cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return one row per raw feed with its size, pickup time range, and row and day counts since the cutoff."""
    return union_tables(
        _profile_raw_feed(name, raw_df, cutoff) for name, raw_df in raw_feeds.items()
    )


def compare_feed_schemas(
    raw_yellow_df: DataFrame, raw_green_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Return each column's type in both raw feeds and in bronze, and whether the raw types match."""
    types_df = compare_schemas(
        {
            "yellow_type": raw_yellow_df,
            "green_type": raw_green_df,
            "bronze_type": bronze_df,
        }
    )
    types_match = coalesce(col("yellow_type") == col("green_type"), lit(False))
    return types_df.withColumn("feeds_agree", types_match)


def measure_daily_cap_bias(feed_df: DataFrame) -> DataFrame:
    """Measure how the daily trip cap shifts the distributions of hour, zone, payment type, distance and fare."""
    full_df, capped_df = (
        df.withColumn("pickup_hour", hour(PICKUP))
        for df in (feed_df, latest_per_day(feed_df))
    )
    distances_df = compute_distribution_distances(full_df, capped_df, _BIAS_MEASURES)
    return distances_df.withColumnsRenamed(
        {"old_values": "feed_values", "new_values": "kept_values"}
    )


def find_stuck_timestamps(
    feeds_df: DataFrame, min_trips: int = 20, min_ratio: float = 10
) -> DataFrame:
    """Find pickup timestamps at which a vendor's clock appears to be stuck.

    A timestamp is flagged if it has at least ``min_trips`` rows and at least ``min_ratio`` times the average of the
    vendor's other timestamps that day. Comparing within a vendor accounts for meters with minute precision.
    """
    group_keys = ["taxi", "vendorid", "date"]
    trip_count = col("trips")
    counts_df = (
        feeds_df.filter(all_not_null(group_keys))
        .groupBy(*group_keys, PICKUP)
        .agg(count("*").alias("trips"))
    )
    # Collapse timestamps below min_trips into one row per group to reduce the data materialized and joined.
    candidates_df = materialize(
        counts_df.groupBy(
            *group_keys,
            when(trip_count >= min_trips, col(PICKUP)).alias("pickup_datetime")
        ).agg(F.sum(trip_count).alias("trips"), count("*").alias("times"))
    )
    daily_df = candidates_df.groupBy(*group_keys).agg(
        F.sum(trip_count).alias("day_trips"), F.sum("times").alias("day_times")
    )
    baseline = coalesce(
        safe_divide(col("day_trips") - trip_count, col("day_times") - 1), lit(0.0)
    )
    return (
        candidates_df.join(broadcast_if_small(daily_df), group_keys)
        .filter(isnotnull("pickup_datetime") & (trip_count >= min_ratio * baseline))
        .select(
            "taxi",
            "vendorid",
            "pickup_datetime",
            trip_count,
            baseline.alias("usual_trips"),
        )
    )


def _profile_raw_feed(name: str, raw_df: DataFrame, cutoff: datetime) -> DataFrame:
    pickup = col(PICKUP)
    is_since_cutoff = pickup >= timestamp_ntz_literal(cutoff)
    return raw_df.withColumnsRenamed(GREEN_TIMESTAMP_RENAMES).agg(
        lit(name).alias("dataset"),
        count("*").alias("row_count"),
        lit(len(raw_df.columns)).alias("column_count"),
        count_if(pickup.isNull()).alias("null_pickups"),
        count_if(is_since_cutoff).alias("rows_since_cutoff"),
        count_distinct(when(is_since_cutoff, to_calendar_date(pickup))).alias(
            "days_since_cutoff"
        ),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
    )
