"""Zone, borough and route metrics. Trips are pre-aggregated by route to avoid skew from busy zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, rank, row_number

from starmill.functions.logic import percent
from starmill.plans.reports.revenue import aggregate_monthly_routes
from starmill.plans.trips import REVENUE_TYPE, ROUTE, trip_count_and_revenue_aggs
from starmill.plans.vocabulary import BOROUGH, ZONE_LABELS


def summarize_zones(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, distance and destinations per pickup zone, with its borough share and rank."""
    zone = col("pickup_location_id")
    labels = [
        ZONE_LABELS[name].of(zone).alias(name)
        for name in ("zonename", "borough", "affluencerating")
    ]
    borough_window = Window.partitionBy("borough")
    return (
        trips.groupBy(*ROUTE)
        .agg(*trip_count_and_revenue_aggs(), F.sum("trip_distance").alias("miles"))
        .groupBy(zone)
        .agg(
            *labels,
            F.sum("trips").alias("trips"),
            F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
            (F.sum("miles") / F.sum("trips")).alias("avg_distance"),
            count("*").alias("destinations"),
        )
        .withColumns(
            {
                "borough_percent": percent(
                    col("trips"), F.sum("trips").over(borough_window)
                ),
                "borough_rank": rank().over(borough_window.orderBy(desc("trips"))),
            }
        )
    )


def pivot_borough_flows(trips: DataFrame) -> DataFrame:
    """Count trips per taxi type and pickup borough, pivoted by dropoff borough."""
    origin = BOROUGH.of(col("pickup_location_id")).alias("pickup_borough")
    counts = [
        count_if(col("destination") == name).alias(f"to_{name.lower()}")
        for name in BOROUGH.names
    ]
    return (
        trips.withColumn("destination", BOROUGH.of(col("dropoff_location_id")))
        .groupBy("taxi", origin)
        .agg(*counts, count("*").alias("trips"))
    )


def get_busiest_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by trip count per month and taxi type, breaking ties by ascending zone IDs."""
    rank_window = Window.partitionBy("month_start", "taxi").orderBy(
        desc("trips"), *ROUTE
    )
    return (
        aggregate_monthly_routes(trips)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("month_start", "taxi", "position", *ROUTE, "trips", "revenue")
    )
