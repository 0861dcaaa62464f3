"""Replay the stored tables through each streaming job and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import inputs
from starmill.plans.layout import BRONZE, BRONZE_TABLES
from starmill.plans.star.dimensions import store_dimensions
from starmill.plans.star.fact import FACT
from starmill.sources.parquet import read_parquet_with_schema
from starmill.sources.warehouse import Warehouse
from starmill.streaming import meters, syncs
from starmill.streaming.landing import replay_as_stream


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both raw feeds into one table with a common schema, exactly once across a restart."""
    warehouse = Warehouse.scratch(spark)
    raw_feeds = [inputs.raw_yellow(spark, data_dir), inputs.raw_green(spark, data_dir)]
    replay_as_stream(
        raw_feeds, partial(meters.ingest_feeds, warehouse=warehouse), restart=True
    )
    return warehouse.refresh(meters.INGESTED_FEEDS)


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming bronze rows to the fact table using the stored dimensions, quarantining incomplete rows."""
    warehouse = Warehouse.scratch(spark)
    feeds = {
        name: read_parquet_with_schema(spark, inputs.table_path(data_dir, name), BRONZE)
        for name in BRONZE_TABLES.values()
    }
    store_dimensions(feeds, warehouse)
    replay_as_stream(
        list(feeds.values()),
        lambda *streams: meters.append_to_fact(
            dict(zip(feeds, streams, strict=True)), warehouse
        ),
        restart=True,
    )
    return warehouse.read(FACT)


def stream_latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's latest 3,000 yellow trips as files arrive."""
    warehouse = Warehouse.scratch(spark)
    replay_as_stream(
        [inputs.raw_yellow(spark, data_dir)],
        partial(meters.keep_latest_per_day, warehouse=warehouse),
    )
    return warehouse.read(meters.LATEST_PER_DAY)


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and passengers per zone over 1-hour windows sliding by 15 minutes."""
    warehouse = Warehouse.scratch(spark)
    replay_as_stream(
        [inputs.raw_yellow(spark, data_dir)],
        partial(meters.track_zone_demand, warehouse=warehouse),
    )
    return warehouse.read(meters.ZONE_DEMAND)


def stream_reversal_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to their original trips, regardless of arrival order."""
    warehouse = Warehouse.scratch(spark)
    replay_as_stream(
        [inputs.raw_yellow(spark, data_dir)],
        partial(meters.match_reversals, warehouse=warehouse),
    )
    return warehouse.read(meters.REVERSAL_MATCHES).drop("date")


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loader retries in the delivery stream, however late they arrive."""
    warehouse = Warehouse.scratch(spark)
    replay_as_stream(
        [inputs.deliveries(spark, data_dir)],
        partial(syncs.drop_retries, warehouse=warehouse),
        restart=True,
    )
    return warehouse.read(syncs.DISTINCT_DELIVERIES).drop("sync_date")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the null rates of required columns per feed and sync, alerting at 10% or above."""
    warehouse = Warehouse.scratch(spark)
    replay_as_stream(
        [inputs.deliveries(spark, data_dir)],
        partial(syncs.monitor_null_rates, warehouse=warehouse),
    )
    return warehouse.read(syncs.NULL_RATES)


def stream_current_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily trip counts and revenue as earlier records are updated or deleted."""
    warehouse = Warehouse.scratch(spark)
    start_query = partial(syncs.track_current_kpi, warehouse=warehouse)
    replay_as_stream([inputs.deliveries(spark, data_dir)], start_query, restart=True)
    return warehouse.read(syncs.CURRENT_KPI)


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate trips delivered over 48 hours after their pickup hour, and count on-time and late rows per hour."""
    warehouse = Warehouse.scratch(spark)
    replay_as_stream(
        [inputs.deliveries(spark, data_dir)],
        partial(syncs.divert_late_trips, warehouse=warehouse),
    )
    return warehouse.read(syncs.PUNCTUALITY)
