"""Merge, validate and version the loader's deliveries, and update warehouse tables incrementally."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from starmill.plans import inputs
from starmill.plans.deliveries import daily_tables, live_star, records, stable_keys
from starmill.plans.star.dimensions import store_dimensions
from starmill.plans.star.fact import SURROGATE_KEYS, store_star
from starmill.plans.star.gold import GENERAL_KPI
from starmill.sources.warehouse import Warehouse


def merge_synced_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the syncs into a trip table in half-month increments; replaying the first increment is a no-op."""
    warehouse = Warehouse.scratch(spark)
    deliveries = inputs.deliveries(spark, data_dir)
    is_first_half = dayofmonth("synced_at") <= 15
    records.merge_increment(deliveries.filter(is_first_half), warehouse)
    records.merge_increment(deliveries.filter(~is_first_half), warehouse)
    return records.merge_increment(deliveries.filter(is_first_half), warehouse)


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 record history, and return each version's validity interval and changed columns."""
    history = records.store_history(
        inputs.deliveries(spark, data_dir), Warehouse.scratch(spark)
    )
    return history.select(
        "record_id",
        "version",
        "valid_from",
        "valid_to",
        "is_deleted",
        "changed_columns",
    )


def gate_each_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze null-rate check on each sync, loading those that pass and quarantining the rest."""
    return records.gate_syncs(
        inputs.deliveries(spark, data_dir), Warehouse.scratch(spark)
    )


def dims_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add delivered members to the surrogate-keyed dimensions, and report which keys a rebuild would change."""
    warehouse = Warehouse.scratch(spark)
    dims_before = store_dimensions(
        inputs.bronze(spark, data_dir), warehouse, SURROGATE_KEYS
    )
    current_records = records.get_current_records(
        inputs.deliveries(spark, data_dir), stable_keys.NUMBERED_COLUMNS
    )
    dims_after = stable_keys.extend_dimensions(
        {"delivered": current_records}, warehouse, SURROGATE_KEYS
    )
    return stable_keys.compare_surrogate_keys(dims_before, dims_after)


def incremental_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily trip counts and revenue from bronze, then merge the delivered trips into the affected partitions."""
    warehouse = Warehouse.scratch(spark)
    daily_tables.build_daily_kpi(inputs.bronze(spark, data_dir), warehouse)
    current_records = records.get_current_records(inputs.deliveries(spark, data_dir))
    return daily_tables.merge_delivery(current_records, "synced_trips", warehouse)


def backfill_day(
    spark: SparkSession, data_dir: str, day: date = daily_tables.BUSIEST_DAY
) -> DataFrame:
    """Publish the KPI table partitioned by day, then backfill one day from deduplicated rows."""
    warehouse = Warehouse.scratch(spark)
    feeds = inputs.bronze(spark, data_dir)
    daily_tables.publish_kpi_by_day(store_star(feeds, warehouse), warehouse)
    return daily_tables.backfill_with_audit(feeds, day, warehouse)


def syncs_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply accepted syncs to the star schema and gold tables in half-month increments, then replay the first."""
    warehouse = Warehouse.scratch(spark)
    deliveries = inputs.deliveries(spark, data_dir)
    live_star.publish(inputs.bronze(spark, data_dir), warehouse)
    is_first_half = dayofmonth("synced_at") <= 15
    for increment_filter in (is_first_half, ~is_first_half, is_first_half):
        live_star.apply_syncs(deliveries.filter(increment_filter), warehouse)
    return warehouse.read(GENERAL_KPI)
