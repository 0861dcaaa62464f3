"""Audit queries for the bronze feeds and the fact table."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import inputs
from starmill.plans.audits import money, rows
from starmill.sources.warehouse import Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column: null count, distinct count, mode frequency, and range or length."""
    return rows.profile_feeds(inputs.bronze(spark, data_dir))


def dedupe_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds without exact duplicates, recording each row's occurrence count."""
    return rows.store_deduplicated(
        inputs.bronze(spark, data_dir), Warehouse.scratch(spark)
    )


def reject_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows excluded from the fact table by their combination of null and unparseable columns."""
    return rows.summarize_reject_reasons(inputs.bronze(spark, data_dir))


def fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips whose timestamps, distance, passenger count, total, flag or date are implausible."""
    return rows.build_plausibility_report(inputs.trips(spark, data_dir))


def money_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number formats and unparseable value count for each money column of each feed."""
    return money.audit_money_formats(inputs.bronze(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped rows and revenue rounding error between bronze and the fact table, per feed and day."""
    return money.reconcile_layers(inputs.bronze(spark, data_dir))


def total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences between the source total and the sum of the charges, by vendor."""
    return money.find_total_mismatches(inputs.bronze(spark, data_dir))


def net_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net reversals (negative totals) against their original trips and report unmatched reversals."""
    return money.reconcile_reversals(inputs.trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose fare is an outlier for their route."""
    return money.find_fare_outliers(inputs.trips(spark, data_dir))
