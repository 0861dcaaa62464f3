"""Dashboard queries for revenue, location and fleet metrics."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import inputs
from starmill.plans.reports import fleet, places, revenue


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, surcharges and distance by day and taxi type."""
    return revenue.aggregate_daily_metrics(inputs.trips(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and distinct routes by month, taxi type and pickup borough, with all subtotals."""
    return revenue.build_revenue_cube(inputs.trips(spark, data_dir))


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date, rolling seven-day and week-over-week revenue per taxi type."""
    return revenue.compute_revenue_trend(inputs.trips(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment type shares and tip metrics by taxi type and pickup zone affluence."""
    return revenue.compute_payment_shares(inputs.trips(spark, data_dir))


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of fares per pickup zone."""
    return revenue.compute_zone_fare_percentiles(inputs.trips(spark, data_dir))


def map_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, distance and revenue per pickup zone, with its share and rank within its borough."""
    return places.summarize_zones(inputs.trips(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between each pair of boroughs per taxi type."""
    return places.pivot_borough_flows(inputs.trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per month and taxi type."""
    return places.get_busiest_routes(inputs.trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, occupancy and traffic speed by hour of the week."""
    return fleet.summarize_by_hour_of_week(inputs.trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent trips as a measure of the required fleet size."""
    return fleet.compute_daily_peak_concurrency(inputs.trips(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures per zone and hour to show taxi surpluses and shortages."""
    return fleet.compute_hourly_net_flow(inputs.trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average wait from a dropoff to the next pickup in each zone."""
    return fleet.compute_next_fare_waits(inputs.trips(spark, data_dir))
