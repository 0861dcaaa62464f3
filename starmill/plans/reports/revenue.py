"""Revenue reports. Windows and subtotals run on pre-aggregated rows, never on individual trips."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_date, when

from starmill.functions.clock import month_start
from starmill.functions.logic import percent, safe_divide
from starmill.operators.quantiles import exact_percentiles
from starmill.plans.trips import REVENUE_TYPE, ROUTE, trip_count_and_revenue_aggs
from starmill.plans.vocabulary import AFFLUENCE, BOROUGH, PAYMENT_NAME


def aggregate_daily_metrics(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue, surcharges, distance and average fare by day and taxi type."""
    sum_cols = (
        "fare_amount",
        "congestion_surcharge",
        "improvement_surcharge",
        "trip_distance",
    )
    return (
        trips.groupBy("full_date", "taxi")
        .agg(
            *trip_count_and_revenue_aggs(),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .withColumn("avg_fare", safe_divide(col("fare_amount"), col("trips")))
    )


def aggregate_monthly_routes(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by month, taxi type and route."""
    month = month_start(col("full_date")).alias("month_start")
    return trips.groupBy(month, "taxi", *ROUTE).agg(*trip_count_and_revenue_aggs())


def build_revenue_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip count, revenue and distinct routes over month, taxi type and pickup borough."""
    return (
        aggregate_monthly_routes(trips)
        .withColumn("borough", BOROUGH.of(col("pickup_location_id")))
        .cube("month_start", "taxi", "borough")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
            count_distinct(*ROUTE).alias("routes"),
        )
    )


def compute_revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute daily, month-to-date and rolling 7-day revenue and the week-over-week ratio per taxi type."""
    day = unix_date("full_date")
    taxi_window = Window.partitionBy("taxi").orderBy(day)
    month_window = Window.partitionBy("taxi", month_start(col("full_date"))).orderBy(
        day
    )

    def sum_revenue_over(window: WindowSpec) -> Column:
        return F.sum("revenue").over(window).cast(REVENUE_TYPE)

    return (
        trips.groupBy("taxi", "full_date")
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumns(
            {
                "revenue_month_to_date": sum_revenue_over(month_window),
                "revenue_7d": sum_revenue_over(taxi_window.rangeBetween(-6, 0)),
                "week_ratio": safe_divide(
                    col("revenue"), sum_revenue_over(taxi_window.rangeBetween(-7, -7))
                ),
            }
        )
    )


def compute_payment_shares(trips: DataFrame) -> DataFrame:
    """Compute each payment type's trip share and tips by taxi type and pickup zone affluence."""
    segment_cols = ["taxi", "affluencerating"]
    fares = col("fares")
    return (
        trips.withColumn("affluencerating", AFFLUENCE.of(col("pickup_location_id")))
        .groupBy(*segment_cols, "payment_type")
        .agg(
            count("*").alias("trips"),
            F.sum("tip_amount").alias("tips"),
            F.sum("fare_amount").alias("fares"),
        )
        .select(
            *segment_cols,
            "payment_type",
            PAYMENT_NAME.of(col("payment_type")).alias("name"),
            "trips",
            percent(
                col("trips"), F.sum("trips").over(Window.partitionBy(*segment_cols))
            ).alias("percent"),
            "tips",
            when(fares > 0, percent(col("tips"), fares)).alias("tip_percent"),
        )
    )


def compute_zone_fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact 50th, 90th and 99th fare percentiles for each pickup zone."""
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    return exact_percentiles(
        trips, ["pickup_location_id"], "fare_amount", percentiles, count="trips"
    )
