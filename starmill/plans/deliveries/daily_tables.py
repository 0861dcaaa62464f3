"""Reporting tables partitioned by day, so that an update overwrites only the affected partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    when,
)

from starmill.functions.clock import to_calendar_date
from starmill.operators.joins import broadcast_if_small
from starmill.plans.deliveries.stable_keys import extend_dimensions
from starmill.plans.star import gold
from starmill.plans.star.fact import FACT, Tables, fact_rows, with_landed_rows
from starmill.plans.trips import (
    Feeds,
    complete_trips,
    get_money_scale,
    trip_count_and_revenue_aggs,
)
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse

DAILY_KPI = "gold_daily_kpi"
FULL_BUILD = "full build"
# The day with the most trips, and therefore the most duplicates.
BUSIEST_DAY = date(2024, 1, 18)

_DAY = "full_date"
_KEY = (_DAY, "taxi")


def build_daily_kpi(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Overwrite the table of trip counts and revenue per day and taxi colour.

    Each row lists the ``deliveries`` that it includes. The list is committed in the same file as the
    metrics, so merges are idempotent even if an earlier attempt wrote only some partitions.
    """
    return warehouse.replace(
        DAILY_KPI, _aggregate_daily_kpi(feeds, FULL_BUILD), partition_by=_DAY
    )


def merge_delivery(
    bronze_df: DataFrame, delivery_name: str, warehouse: Warehouse
) -> DataFrame:
    """Merge the complete trips in ``bronze_df`` into the daily KPI table, at most once per ``delivery_name``.

    Returns the whole table, with the delivery's effect on each row as ``outcome``.
    """
    target_df = warehouse.read(DAILY_KPI)
    includes_delivery = array_contains("deliveries", delivery_name)
    delivery_kpis = _aggregate_daily_kpi({delivery_name: bronze_df}, delivery_name)
    pending_df = materialize(
        delivery_kpis.join(target_df.filter(includes_delivery), list(_KEY), "left_anti")
    )
    if not pending_df.isEmpty():
        affected_df = target_df.join(broadcast_if_small(pending_df), _DAY, "left_semi")
        # Each (day, colour) key has at most two rows here: one from the target and one from the delivery.
        merged_df = (
            affected_df.unionByName(pending_df)
            .groupBy(*_KEY)
            .agg(
                F.sum("trips").alias("trips"),
                F.sum("revenue")
                .cast(target_df.schema["revenue"].dataType)
                .alias("revenue"),
                flatten(collect_list("deliveries")).alias("deliveries"),
            )
        )
        target_df = warehouse.replace_partitions(
            DAILY_KPI, materialize(merged_df), _DAY
        )
    outcome = when(~includes_delivery, "unchanged").when(
        size("deliveries") == 1, "inserted"
    )
    return target_df.select(
        *_KEY, "trips", "revenue", outcome.otherwise("updated").alias("outcome")
    )


def publish_kpi_by_day(star: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite the trip-level KPI table, partitioning it by day to support backfills."""
    return warehouse.replace(
        gold.GENERAL_KPI, gold.general_kpi(star), partition_by=_DAY
    )


def backfill_kpi_day(feeds: Feeds, day: date, warehouse: Warehouse) -> DataFrame:
    """Rebuild one day's partition of the KPI table from deduplicated bronze rows, and return the stored table.

    Missing dimension members are inserted first, so no complete row is dropped. The table's other
    partitions are neither read nor written.
    """
    day_feeds = {
        name: feed.filter(to_calendar_date(col("date")) == day)
        for name, feed in with_landed_rows(feeds, warehouse).items()
    }
    deduplicated_feeds = {name: feed.distinct() for name, feed in day_feeds.items()}
    trips = complete_trips(
        deduplicated_feeds, get_money_scale(warehouse.read(gold.GENERAL_KPI))
    )
    dimensions = extend_dimensions(day_feeds, warehouse)
    backfill_df = materialize(
        gold.general_kpi({**dimensions, FACT: fact_rows(trips, dimensions)})
    )
    if backfill_df.isEmpty():
        return warehouse.clear_partition(gold.GENERAL_KPI, _DAY, day)
    return warehouse.replace_partitions(gold.GENERAL_KPI, backfill_df, _DAY)


def backfill_with_audit(feeds: Feeds, day: date, warehouse: Warehouse) -> DataFrame:
    """Backfill one day, and return every day's row counts before and after, with its resulting total amount."""
    counts_before = materialize(
        warehouse.read(gold.GENERAL_KPI)
        .groupBy(_DAY)
        .agg(count("*").alias("rows_before"))
    )
    return (
        backfill_kpi_day(feeds, day, warehouse)
        .groupBy(_DAY)
        .agg(
            count("*").alias("rows_after"), F.sum("total_amount").alias("total_amount")
        )
        .join(broadcast_if_small(counts_before), _DAY, "left")
        .fillna(0, ["rows_before"])
        .select(_DAY, "rows_before", "rows_after", "total_amount")
    )


def _aggregate_daily_kpi(feeds: Feeds, delivery_name: str) -> DataFrame:
    return (
        complete_trips(feeds)
        .groupBy(*_KEY)
        .agg(*trip_count_and_revenue_aggs(), lit([delivery_name]).alias("deliveries"))
    )
