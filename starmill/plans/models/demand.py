"""Forecast a week of taxi demand per borough, and cluster zones by hourly demand profile."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    median,
    nullif,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    weekday,
    when,
)

from starmill.functions.clock import to_calendar_date, hours, is_weekend
from starmill.functions.logic import safe_divide
from starmill.operators.clustering import assign_clusters
from starmill.plans.vocabulary import BOROUGH
from starmill.sources.scratch import materialize

FORECAST_START = date(2024, 3, 25)

_HOURS_PER_WEEK = 7 * 24
# Maximum relative deviation from the weekday median for an inlier day, before allowing for Poisson noise.
_TYPICAL_DEVIATION = 0.1
# Days below this fraction of the trip-weighted median daily total are not representative of their weekday.
_OUTLIER_SHARE = 0.05
# Prior weight: a weekday needs about this many trips before its own hourly profile outweighs that of similar days.
_SHAPE_PRIOR_TRIPS = 20_000


def forecast_week(trips: DataFrame, start: date = FORECAST_START) -> DataFrame:
    """Forecast each borough's pickups for the 168 hours from ``start``, training on all earlier days with trips.

    The forecast is the product of the weekday's level, a linear trend, and the hour's share of the day. All three
    exclude outlier days caused by holidays, surges, outages or incorrect meter clocks. The result also includes
    actual and previous-week pickups. After the initial aggregation, all steps run on one row per borough and hour.
    """
    pickup = col("pickup_datetime")
    offset = col("offset")
    hours_from_start = datediff(to_calendar_date(pickup), lit(start)).cast(
        "long"
    ) * 24 + F.hour(pickup)
    counts_df = materialize(
        trips.groupBy(
            BOROUGH.of(col("pickup_location_id")).alias("borough"),
            hours_from_start.alias("offset"),
        ).agg(count("*").alias("actual_trips"))
    )
    history_days_df = counts_df.filter(offset < 0).select(
        "borough", floor(offset / 24).alias("day")
    )
    date_spine_df = (
        history_days_df.select("borough")
        .distinct()
        .withColumn("day", explode(lit(list(range(-7, 7)))))
    )
    grid_df = (
        history_days_df.union(date_spine_df)
        .distinct()
        .select(
            "borough",
            explode(sequence(24 * col("day"), 24 * col("day") + 23)).alias("offset"),
        )
        .join(counts_df, ["borough", "offset"], "left")
        .fillna(0, ["actual_trips"])
        .withColumn("hour_start", lit(start).cast("timestamp_ntz") + hours(offset))
        .withColumn("known", when(offset < 0, col("actual_trips")))
        .withColumn(
            "last_week_trips",
            lag("known", _HOURS_PER_WEEK).over(
                Window.partitionBy("borough").orderBy(offset)
            ),
        )
    )
    return (
        _with_forecast(grid_df)
        .filter(offset >= 0)
        .select(
            "borough", "hour_start", "actual_trips", "last_week_trips", "forecast_trips"
        )
    )


def cluster_zones_by_hourly_demand(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones with at least ``min_trips`` pickups by their hour-of-day pickup distribution."""
    zone = "pickup_location_id"
    shares = [
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / F.sum("count")
        for hour in range(24)
    ]
    profiles_df = materialize(
        trips.groupBy(zone, F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy(zone)
        .agg(F.sum("count").alias("trips"), array(*shares).alias("profile"))
        .filter(col("trips") >= min_trips)
    )
    assignments_df = assign_clusters(profiles_df, "profile", num_clusters)
    cluster_ids_df = assignments_df.groupBy("cluster").agg(
        F.min(zone).alias("cluster_id")
    )
    return assignments_df.join(broadcast(cluster_ids_df), "cluster").select(
        zone, "trips", "cluster_id", col("distance").alias("centre_distance")
    )


def _with_forecast(grid_df: DataFrame) -> DataFrame:
    """Add ``forecast_trips`` to every hour of the grid, using only the historical counts in ``known``.

    Intermediate values are computed per borough:

    - ``usual`` is the median daily total for the weekday, excluding low-volume outlier days;
    - ``learned`` is the hourly count on inlier days, whose total is close enough to ``usual``;
    - ``relative`` is an inlier day's total divided by ``usual``, and ``trend`` is a linear fit to these ratios,
      held constant from two weeks after the last inlier day;
    - the level is the weekday's inlier trips per unit of trend, and the hourly share is the hour's fraction of
      those trips, shrunk towards the share across all working days or all weekend days.
    """

    def over_borough(aggregate: Column, *partition_columns: str) -> Column:
        return aggregate.over(Window.partitionBy("borough", *partition_columns))

    day = to_calendar_date(col("hour_start"))
    day_total = col("day_total")
    weekday_median = col("usual")
    # Variance-stabilizing transform: 2 * sqrt(count) has a standard deviation of about 1, however large the count.
    is_inlier = (
        2 * F.abs(sqrt(day_total) - sqrt(weekday_median))
        <= _TYPICAL_DEVIATION * sqrt(weekday_median) + 3
    )
    # Weighting by trip count keeps the median robust even when there are many near-empty outlier days.
    weighted_median = over_borough(
        percentile("day_total", 0.5, coalesce("known", lit(0)))
    )
    trend_day = least("day", over_borough(F.max(when(is_inlier, col("day")))) + 14)
    linear_trend = (
        over_borough(regr_intercept("relative", "day"))
        + over_borough(regr_slope("relative", "day")) * trend_day
    )
    prior_share = safe_divide(
        over_borough(F.sum("learned"), "weekend", "hour"),
        over_borough(F.sum("learned"), "weekend"),
    )
    hourly_share = safe_divide(
        over_borough(F.sum("learned"), "weekday", "hour")
        + _SHAPE_PRIOR_TRIPS * prior_share,
        over_borough(F.sum("learned"), "weekday") + _SHAPE_PRIOR_TRIPS,
    )
    level = safe_divide(
        over_borough(F.sum("learned"), "weekday"),
        over_borough(F.sum(when(is_inlier, col("trend") / 24)), "weekday"),
    )
    calendar_columns = {
        "day": floor(col("offset") / 24),
        "weekday": weekday(day),
        "weekend": is_weekend(day),
        "hour": F.hour("hour_start"),
    }
    return (
        grid_df.withColumns(calendar_columns)
        .withColumn("day_total", nullif(over_borough(F.sum("known"), "day"), lit(0)))
        .withColumn(
            "real_total", when(day_total > _OUTLIER_SHARE * weighted_median, day_total)
        )
        .withColumn("usual", over_borough(median("real_total"), "weekday"))
        .withColumn("learned", when(is_inlier, col("known")))
        .withColumn("relative", when(is_inlier, day_total / weekday_median))
        .withColumn("trend", greatest(coalesce(linear_trend, lit(1.0)), lit(0.1)))
        .withColumn(
            "forecast_trips", coalesce(level * col("trend") * hourly_share, lit(0.0))
        )
    )
