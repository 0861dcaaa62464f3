"""Sketch-based approximation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.sampling import sample_per_group
from starmill.operators.sketches import estimate_cardinalities
from starmill.plans import inputs
from starmill.plans.estimates import summaries
from starmill.plans.feeds.prepare import prepare_yellow_feed
from starmill.sources.warehouse import Warehouse


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the raw yellow feed."""
    return estimate_cardinalities(inputs.raw_yellow(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route sketches and merge them to estimate distinct routes per period."""
    sketches_df = summaries.daily_route_sketches(inputs.bronze(spark, data_dir))
    return summaries.estimate_distinct_routes(
        Warehouse.scratch(spark).replace(summaries.ROUTE_SKETCHES, sketches_df)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fare percentiles for both raw feeds."""
    return summaries.estimate_daily_fare_quantiles(
        inputs.read_tables(spark, data_dir, "raw_yellow", "raw_green")
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent routes in the raw yellow feed, with approximate counts."""
    return summaries.estimate_frequent_routes(inputs.raw_yellow(spark, data_dir))


def sample_trips_per_day(
    spark: SparkSession, data_dir: str, size: int = 200
) -> DataFrame:
    """Draw an unbiased, reproducible sample of yellow trips per day; taking the latest skews towards the evening."""
    trips = prepare_yellow_feed(inputs.raw_yellow(spark, data_dir)).drop("taxi")
    return sample_per_group(trips, ["date"], size, "draw_no")
