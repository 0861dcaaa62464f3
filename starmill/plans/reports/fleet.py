"""Fleet demand metrics by time and zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hour,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from starmill.functions.clock import (
    to_calendar_date,
    hour_start,
    seconds_between,
    weekday_name,
)
from starmill.functions.logic import safe_divide
from starmill.operators.ordered import add_previous_value, add_running_totals
from starmill.plans.trips import (
    has_plausible_duration_and_distance,
    trip_duration_seconds,
)


def summarize_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Aggregate demand, occupancy and traffic speed by taxi type and hour of the week."""
    pickup_time = col("pickup_datetime")
    is_plausible = col("timed")
    miles = F.sum(when(is_plausible, col("trip_distance")))
    hours_driven = F.sum(when(is_plausible, trip_duration_seconds())) / 3600
    return (
        trips.withColumn("timed", has_plausible_duration_and_distance())
        .groupBy(
            "taxi",
            weekday_name(to_calendar_date(pickup_time)).alias("dayofweek"),
            hour(pickup_time).alias("pickup_hour"),
        )
        .agg(
            count("*").alias("trips"),
            avg("passenger_count").alias("avg_passengers"),
            count_if(is_plausible).alias("timed_trips"),
            safe_divide(miles, hours_driven).alias("speed_mph"),
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trips at any pickup per taxi type and day, and when the peak first occurred.

    A trip is active from pickup (inclusive) to dropoff (exclusive), so concurrency is the running total
    of departures minus arrivals. This avoids a self-join.
    """
    valid_trips = trips.filter(col("dropoff_datetime") > col("pickup_datetime"))
    deltas = _count_departures_and_arrivals(valid_trips, "taxi", "moment").select(
        "taxi",
        "moment",
        (col("departures") > 0).alias("is_pickup"),
        (col("departures") - col("arrivals")).alias("change"),
    )
    concurrency = col("change_so_far")
    return (
        add_running_totals(deltas, ["taxi"], ["moment"], ["change"])
        .filter("is_pickup")
        .groupBy("taxi", to_calendar_date(col("moment")).alias("pickup_day"))
        .agg(
            F.max(concurrency).alias("peak_trips"),
            min_by("moment", struct(-concurrency, "moment")).alias("peak_at"),
        )
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone and hour, with the cumulative net flow since midnight."""
    daily_window = Window.partitionBy(
        "locationid", to_calendar_date(col("hour_start"))
    ).orderBy("hour_start")
    return (
        _count_departures_and_arrivals(
            trips, "locationid", hour_start(col("moment")).alias("hour_start")
        )
        .withColumn("net", col("arrivals") - col("departures"))
        .withColumn("net_today", F.sum("net").over(daily_window))
    )


def compute_next_fare_waits(
    trips: DataFrame, max_wait_seconds: float = 3600
) -> DataFrame:
    """Count dropoffs followed by a pickup within ``max_wait_seconds`` per taxi type and zone, with the mean wait."""
    partition_keys = ["taxi", "locationid"]
    event_time = col("moment")
    arrivals = col("arrivals")
    pickup_time = when(col("departures") > 0, event_time)
    # In descending time order, the previous value is the next pickup.
    timeline = add_previous_value(
        _count_departures_and_arrivals(trips, *partition_keys, "moment"),
        partition_keys,
        [event_time.desc()],
        pickup_time,
        "next_pickup",
    )
    wait = col("wait")
    matched_count = F.sum(when(wait <= max_wait_seconds, arrivals).otherwise(0))
    total_wait = F.sum(when(wait <= max_wait_seconds, arrivals * wait))
    return (
        timeline.filter(arrivals > 0)
        .withColumn("wait", seconds_between(event_time, col("next_pickup")))
        .groupBy("taxi", col("locationid").alias("dropoff_location_id"))
        .agg(
            F.sum(arrivals).alias("dropoffs"),
            matched_count.alias("matched"),
            safe_divide(total_wait, matched_count).alias("avg_wait_seconds"),
        )
    )


def _count_departures_and_arrivals(
    trips: DataFrame, *group_keys: Column | str
) -> DataFrame:
    """Count ``departures`` and ``arrivals`` by any grouping of ``taxi``, ``locationid`` and ``moment``."""
    events = [
        struct(
            col(f"{event_type}_location_id").alias("locationid"),
            col(f"{event_type}_datetime").alias("moment"),
            lit(event_type == "pickup").alias("departs"),
        )
        for event_type in ("pickup", "dropoff")
    ]
    is_departure = col("departs")
    return (
        trips.select("taxi", inline(array(*events)))
        .groupBy(*group_keys)
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
        )
    )
