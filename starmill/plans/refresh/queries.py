"""Run the quality gates and the gated refresh, including bad-load and restart scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from starmill.operators.shaping import union_with_source_label
from starmill.plans import inputs
from starmill.plans.deliveries.records import (
    get_current_records,
    append_records_to_feeds,
)
from starmill.plans.refresh import suites
from starmill.plans.refresh.job import RefreshJob, load_raw_feeds
from starmill.plans.star import gold
from starmill.plans.star.dimensions import store_dimensions
from starmill.plans.star.fact import FACT
from starmill.quality.checks import invalid_percent
from starmill.quality.gate import run_gate
from starmill.quality.rule_tables import suite_to_rule_table
from starmill.session import run_in_parallel
from starmill.sources.parquet import create_literal_df
from starmill.sources.warehouse import Warehouse

_GENERAL_KPI_SCHEMA = (
    "full_date date, taxi string, fare_amount decimal(18,0), total_amount decimal(18,0), "
    "trip_distance double, congestion_surcharge decimal(18,0), improvement_surcharge decimal(18,0)"
)

# Run number -> bronze rule suite, then the comparison and threshold for the percentage of unknown dropoff zones.
_RULE_GATES = {1: ("codes", "=", 0), 2: ("tags", "=", 0), 3: ("zones", "<", 10)}
_KNOWN_ZONES = range(1, 266)


def bronze_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feed has the 20 required columns, each under 10% null, and persist the verdict."""
    feeds = inputs.bronze(spark, data_dir)
    return run_gate(
        suites.BRONZE_SCAN, suites.BRONZE_SUITE, feeds, Warehouse.scratch(spark)
    ).report


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions, check them for nulls and invalid months and days, and persist the verdict."""
    warehouse = Warehouse.scratch(spark)
    dimensions = store_dimensions(inputs.bronze(spark, data_dir), warehouse)
    return run_gate(
        suites.SILVER_SCAN, suites.SILVER_SUITE, dimensions, warehouse
    ).report


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty warehouse from bronze through both gates, and report on every table."""
    return RefreshJob(
        *inputs.bronze(spark, data_dir).values(), Warehouse.scratch(spark)
    ).run()


def gated_refresh_bronze_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh successfully, then rerun with unprepared raw files; the bronze gate fails and no tables are rebuilt."""
    warehouse = Warehouse.scratch(spark)
    RefreshJob(*inputs.bronze(spark, data_dir).values(), warehouse).run()
    return RefreshJob(
        *inputs.read_tables(spark, data_dir, "raw_yellow", "raw_green").values(),
        warehouse
    ).run()


def gated_refresh_silver_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then rerun with the delivered records appended; gold is unchanged if a dimension fails validation."""
    warehouse = Warehouse.scratch(spark)
    feeds = inputs.bronze(spark, data_dir)
    RefreshJob(*feeds.values(), warehouse).run()
    records = warehouse.replace(
        "delivered_records", get_current_records(inputs.deliveries(spark, data_dir))
    )
    return RefreshJob(
        *append_records_to_feeds(feeds, records).values(), warehouse
    ).run()


def gated_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh before the fact table is built, then resume it using only persisted state."""
    warehouse = Warehouse.scratch(spark)
    feeds = inputs.bronze(spark, data_dir)
    RefreshJob(*feeds.values(), warehouse).run(stop_before_fact=True)
    return RefreshJob(
        *feeds.values(), Warehouse(spark, warehouse.namespace, warehouse.location)
    ).run()


def rule_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh three empty warehouses, each with its own user-defined rules at both gates."""
    feeds = inputs.bronze(spark, data_dir)
    rules = inputs.quality_rules(spark, data_dir)

    def run_refresh(run_no: int) -> DataFrame:
        suite, *threshold_args = _RULE_GATES[run_no]
        bronze_rules = rules.filter(
            (col("suite") == suite) & lower("dataset").isin(*feeds)
        )
        silver_rules = suite_to_rule_table(
            spark,
            suite,
            {
                FACT: [
                    invalid_percent(
                        "dropoff_location_id", _KNOWN_ZONES, *threshold_args
                    )
                ]
            },
        )
        return RefreshJob(
            *feeds.values(),
            Warehouse.scratch(spark),
            bronze_checks=bronze_rules,
            silver_checks=silver_rules
        ).run()

    return union_with_source_label(
        run_in_parallel(spark, run_refresh, _RULE_GATES), label="run_no"
    )


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw files and return the KPI table, or an empty DataFrame if a gate fails."""
    warehouse = Warehouse.scratch(spark)
    bronze_tables = load_raw_feeds(
        inputs.raw_yellow(spark, data_dir), inputs.raw_green(spark, data_dir), warehouse
    )
    RefreshJob(*bronze_tables, warehouse).run()
    if warehouse.exists(gold.GENERAL_KPI):
        return warehouse.read(gold.GENERAL_KPI)
    return create_literal_df(spark, [], _GENERAL_KPI_SCHEMA)
