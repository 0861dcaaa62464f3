"""Prepare, export and load the feeds."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import inputs
from starmill.plans.feeds import load, overview, prepare
from starmill.plans.layout import FEED, RAW_YELLOW
from starmill.sources.delimited import read_csv, read_numbered_csv
from starmill.sources.folders import VersionedFolder
from starmill.sources.scratch import create_scratch_folder
from starmill.sources.warehouse import Warehouse


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row, column and pickup day counts and the pickup time range of each raw feed."""
    return overview.profile_feeds(
        inputs.read_tables(spark, data_dir, "raw_yellow", "raw_green")
    )


def feed_schema_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column types across both raw feeds and bronze to show where the schemas need aligning."""
    tables = inputs.read_tables(
        spark, data_dir, "raw_yellow", "raw_green", "bronze_yellow"
    )
    return overview.compare_feed_schemas(*tables.values())


def frozen_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup timestamps in the raw feeds with an abnormally high trip count for a single vendor."""
    feeds_df = prepare.prepare_combined_feed(
        inputs.raw_yellow(spark, data_dir), inputs.raw_green(spark, data_dir)
    )
    return overview.find_stuck_timestamps(feeds_df)


def daily_cap_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the cap of 3,000 trips per day biases the yellow feed, and thus all downstream reports."""
    return overview.measure_daily_cap_bias(
        prepare.prepare_yellow_feed(inputs.raw_yellow(spark, data_dir))
    )


def prepare_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's latest 3,000 yellow trips since the cutoff as CSV, and read the export back."""
    feed_df = prepare.latest_per_day(
        prepare.prepare_yellow_feed(inputs.raw_yellow(spark, data_dir))
    )
    return read_csv(spark, prepare.export_feed(feed_df, _scratch_export(spark)), FEED)


def prepare_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all green trips as CSV with the yellow schema, and read the export back."""
    feed_df = prepare.prepare_green_feed(inputs.raw_green(spark, data_dir))
    return read_csv(spark, prepare.export_feed(feed_df, _scratch_export(spark)), FEED)


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300,000 yellow trips for ad hoc exploration."""
    return prepare.get_latest_trips(
        prepare.prepare_yellow_feed(inputs.raw_yellow(spark, data_dir)).drop("taxi")
    )


def export_sorted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every yellow record in pickup order, and read it back with its position in the files."""
    path = prepare.export_in_pickup_order(
        inputs.raw_yellow(spark, data_dir), _scratch_export(spark)
    )
    return read_numbered_csv(spark, path, RAW_YELLOW, "position")


def stack_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of both uncapped feeds to one table, partitioned by pickup date."""
    feeds_df = prepare.prepare_combined_feed(
        inputs.raw_yellow(spark, data_dir), inputs.raw_green(spark, data_dir)
    )
    return Warehouse.scratch(spark).replace("feeds", feeds_df, partition_by="date")


def load_bronze_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load spreadsheet lines into typed bronze tables by header name, quarantining invalid sheets and lines."""
    return load.load_sheets(
        inputs.sheet_lines(spark, data_dir), Warehouse.scratch(spark)
    )


def sheet_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift and the number of loadable lines for each sheet."""
    return load.audit_sheets(inputs.sheet_lines(spark, data_dir))


def _scratch_export(spark: SparkSession) -> VersionedFolder:
    return VersionedFolder(spark, create_scratch_folder(spark, "export"))
