"""Run user-defined rules and monitor feeds and deliveries for outages, drift and freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from starmill.plans import inputs
from starmill.plans.deliveries.records import (
    get_current_records,
    append_records_to_feeds,
)
from starmill.plans.monitoring import arrivals, outages, proposals
from starmill.plans.star.dimensions import store_dimensions
from starmill.plans.star.fact import FOREIGN_KEYS
from starmill.quality import rule_tables, scans
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse

# Tables that a rule can reference.
CHECKABLE_TABLES = (
    "raw_yellow",
    "raw_green",
    "bronze_yellow",
    "bronze_green",
    "synced_trips",
)


def rule_scan(
    spark: SparkSession, data_dir: str, suite: str | None = None
) -> DataFrame:
    """Evaluate each rule in the rule table against the trip table it references."""
    tables = inputs.read_tables(spark, data_dir, *CHECKABLE_TABLES)
    return rule_tables.evaluate_rules(
        inputs.quality_rules(spark, data_dir), tables, suite
    )


def rule_scan_verdicts(
    spark: SparkSession, data_dir: str, suite: str | None = None
) -> DataFrame:
    """Aggregate a rule scan into one verdict per suite and an overall verdict."""
    return rule_tables.summarize_suite_verdicts(rule_scan(spark, data_dir, suite))


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each suite as a named scan before and after loading deliveries, and report regressions and recoveries."""
    warehouse = Warehouse.scratch(spark)
    tables = inputs.read_tables(spark, data_dir, *CHECKABLE_TABLES)
    rules = inputs.quality_rules(spark, data_dir).withColumn(
        "scan_name", concat(lit("check_"), "suite")
    )
    scans.run_scans(rules, tables, warehouse)
    records = materialize(get_current_records(inputs.deliveries(spark, data_dir)))
    scans.run_scans(
        rules,
        tables | append_records_to_feeds(inputs.bronze(spark, data_dir), records),
        warehouse,
    )
    return warehouse.read(scans.SCAN_REPORTS_TABLE).drop("comparison", "threshold")


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate each valid-values rule, with their counts."""
    tables = inputs.read_tables(spark, data_dir, *CHECKABLE_TABLES)
    return rule_tables.find_invalid_values(
        inputs.quality_rules(spark, data_dir), tables
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer null thresholds, allowed values and ranges from bronze, and evaluate them on the delivered records."""
    records = get_current_records(inputs.deliveries(spark, data_dir))
    return proposals.propose_rules(inputs.bronze(spark, data_dir), records)


def daily_missing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze null-rate check for each day."""
    return outages.run_daily_null_checks(inputs.bronze(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a feed's row count is far below or above its recent baseline for that weekday."""
    return outages.detect_volume_anomalies(inputs.bronze(spark, data_dir))


def vendor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours in which a meter vendor reported no trips."""
    return outages.find_pickup_gaps(inputs.bronze(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered foreign key values with no match in the existing dimensions."""
    dimensions = store_dimensions(
        inputs.bronze(spark, data_dir), Warehouse.scratch(spark)
    )
    records = get_current_records(
        inputs.deliveries(spark, data_dir), list(FOREIGN_KEYS)
    )
    return arrivals.count_unresolved_keys(records, dimensions)


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the delivered and loaded trips."""
    records = get_current_records(
        inputs.deliveries(spark, data_dir), list(arrivals.DRIFT_MEASURES)
    )
    return arrivals.measure_drift(inputs.bronze(spark, data_dir), records)


def sync_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from pickup to first delivery for the new trips in each sync."""
    return arrivals.measure_freshness(inputs.deliveries(spark, data_dir))
