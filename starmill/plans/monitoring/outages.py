"""Detect gaps and spikes in the loaded feeds that table-level checks would miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lag,
    percentile,
    unix_date,
    weekday,
    when,
)

from starmill.functions.clock import hours, minute_number, seconds_between
from starmill.functions.logic import all_not_null
from starmill.operators.profiling import null_rates
from starmill.plans.layout import PICKUP, REQUIRED_COLUMNS
from starmill.plans.refresh.suites import MISSING_PERCENT_THRESHOLD
from starmill.plans.trips import Feeds, bronze_rows


def run_daily_null_checks(feeds: Feeds) -> DataFrame:
    """Run the bronze null-rate check per feed, day and required column. Null dates form a single group."""
    rates = null_rates(bronze_rows(feeds), ["dataset", "date"], REQUIRED_COLUMNS)
    passed = col("missing_percent") < MISSING_PERCENT_THRESHOLD
    return rates.withColumnRenamed("date", "full_date").withColumn("passed", passed)


def detect_volume_anomalies(
    feeds: Feeds,
    *,
    lookback_weeks: int = 4,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5
) -> DataFrame:
    """Compare each feed's daily row count with the median for the same weekday in the preceding weeks.

    The baseline only includes days with rows and requires at least two of them.
    """
    row_count = col("row_count")
    baseline = col("baseline")
    weekday_window = (
        Window.partitionBy("dataset", weekday("full_date"))
        .orderBy(unix_date("full_date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    median = when(
        count(row_count).over(weekday_window) >= 2,
        percentile(row_count, 0.5).over(weekday_window),
    )
    status = (
        when(baseline.isNull(), "unknown")
        .when(row_count < min_ratio * baseline, "low")
        .when(row_count > max_ratio * baseline, "high")
        .otherwise("normal")
    )
    return (
        bronze_rows(feeds)
        .filter(isnotnull("date"))
        .groupBy("dataset", col("date").alias("full_date"))
        .agg(count("*").alias("row_count"))
        .withColumn("baseline", median)
        .withColumn("status", status)
    )


def find_pickup_gaps(feeds: Feeds, threshold_hours: int = 6) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` between a vendor's consecutive pickups.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last pickup of each
    bucket are kept. The window then processes a few rows per day regardless of the vendor's trip volume.
    """
    time_bucket = floor(minute_number(col(PICKUP)) / (60 * threshold_hours))
    gap_start = col("silent_from")
    gap_end = col("silent_until")
    return (
        bronze_rows(feeds)
        .filter(all_not_null(["vendorid", PICKUP]))
        .groupBy("vendorid", time_bucket.alias("slot"))
        .agg(F.min(PICKUP).alias("silent_until"), F.max(PICKUP).alias("last_pickup"))
        .withColumn(
            "silent_from",
            lag("last_pickup").over(Window.partitionBy("vendorid").orderBy("slot")),
        )
        .filter(gap_end - gap_start > hours(threshold_hours))
        .select(
            "vendorid",
            gap_start,
            gap_end,
            (seconds_between(gap_start, gap_end) / 3600).alias("hours"),
        )
    )
