"""Build individual star schema and reporting tables without running quality gates."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.shaping import union_with_source_label
from starmill.operators.sql_slots import run_transform
from starmill.plans import inputs
from starmill.plans.layout import BRONZE
from starmill.plans.star import dimensions, fact, gold
from starmill.plans.trips import CENT_SCALE, complete_trips
from starmill.sources.warehouse import Warehouse

VENDOR_ACTIVITY = """
SELECT vendorid,
       count_if(is_yellow) AS yellow_rows,
       count_if(NOT is_yellow) AS green_rows,
       max(tpep_pickup_datetime) AS last_pickup
FROM (
    SELECT vendorid, tpep_pickup_datetime, true AS is_yellow FROM {{ yellow_table }}
    UNION ALL
    SELECT vendorid, tpep_pickup_datetime, false AS is_yellow FROM {{ green_table }}
)
GROUP BY vendorid
"""


def dim_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the passenger count dimension from both feeds."""
    return _build_scratch_dimension(spark, data_dir, dimensions.DIM_PASSENGER_COUNT)


def dim_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the taxi dimension from both feeds, keeping null as a member."""
    return _build_scratch_dimension(spark, data_dir, dimensions.DIM_TAXI)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the date dimension from both feeds, with month, day and weekday."""
    return _build_scratch_dimension(spark, data_dir, dimensions.DIM_DATE)


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the payment type dimension from both feeds, with codes and names."""
    return _build_scratch_dimension(spark, data_dir, dimensions.DIM_PAYMENT_TYPE)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the location dimension from both feeds, with four labels per pickup or dropoff zone."""
    return _build_scratch_dimension(spark, data_dir, dimensions.DIM_LOCATION)


def dim_date_keep_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with a null member, ordered last, for rows without a date."""
    return dimensions.date_dimension(inputs.bronze(spark, data_dir), keep_null=True)


def dim_location_keep_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension with a null member, using default labels, for rows without a zone."""
    return dimensions.location_dimension(inputs.bronze(spark, data_dir), keep_null=True)


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route dimension from observed (pickup, dropoff) zone pairs, with consecutive surrogate keys."""
    return dimensions.route_dimension(inputs.bronze(spark, data_dir))


def fact_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip fact table with each charge rounded to whole units."""
    return fact.store_star(inputs.bronze(spark, data_dir), Warehouse.scratch(spark))[
        fact.FACT
    ]


def fact_taxi_trips_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip fact table with each charge rounded to the cent."""
    return fact.store_star(
        inputs.bronze(spark, data_dir), Warehouse.scratch(spark), CENT_SCALE
    )[fact.FACT]


def fact_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table unless any charge is unparseable, and return the load status."""
    return fact.validate_and_store_star(
        inputs.bronze(spark, data_dir), Warehouse.scratch(spark)
    )


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows rejected from the fact table, listing their null and unparseable columns."""
    bronze_df = union_with_source_label(inputs.bronze(spark, data_dir), BRONZE.names)
    return Warehouse.scratch(spark).replace(
        fact.FACT_REJECTS, fact.get_incomplete_rows(bronze_df)
    )


def gold_general_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five measures for each trip, with its date and taxi type."""
    warehouse = Warehouse.scratch(spark)
    star = fact.store_star(inputs.bronze(spark, data_dir), warehouse)
    return warehouse.replace(gold.GENERAL_KPI, gold.general_kpi(star))


def gold_map_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each trip with its pickup zone labels, cross joined with all taxi types."""
    warehouse = Warehouse.scratch(spark)
    star = fact.store_star(inputs.bronze(spark, data_dir), warehouse)
    return warehouse.replace(gold.MAP_ANALYSIS, gold.map_analysis(star))


def gold_map_analysis_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each trip once, with its pickup zone labels and its own taxi type."""
    warehouse = Warehouse.scratch(spark)
    star = fact.store_star(inputs.bronze(spark, data_dir), warehouse)
    return warehouse.replace(
        gold.MAP_ANALYSIS, gold.map_analysis(star, match_taxi=True)
    )


def star_wide_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table, at cent precision, to all five dimensions for ad hoc analysis."""
    feeds = inputs.bronze(spark, data_dir)
    dim_tables = dimensions.store_dimensions(feeds, Warehouse.scratch(spark))
    return gold.denormalize_trips(
        {**dim_tables, fact.FACT: fact.fact_rows(complete_trips(feeds), dim_tables)}
    )


def sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a templated SQL query over both feeds and store the row counts and latest pickup per vendor."""
    yellow, green = inputs.bronze(spark, data_dir).values()
    tables = {"yellow_table": yellow, "green_table": green}
    return run_transform(
        VENDOR_ACTIVITY, tables, Warehouse.scratch(spark), "vendor_activity"
    )


def _build_scratch_dimension(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return Warehouse.scratch(spark).replace(
        name, dimensions.DIMENSIONS[name](inputs.bronze(spark, data_dir))
    )
