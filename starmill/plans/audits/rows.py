"""Row- and column-level audits: profiling, deduplication and trip plausibility checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from starmill.functions.clock import to_calendar_date, hours
from starmill.functions.logic import percent
from starmill.operators.profiling import count_row_occurrences, profile_columns
from starmill.operators.shaping import union_with_source_label
from starmill.plans.star.fact import get_incomplete_rows
from starmill.plans.trips import Feeds, bronze_rows, has_plausible_distance
from starmill.session import run_in_parallel
from starmill.sources.warehouse import Warehouse


def profile_feeds(feeds: Feeds) -> DataFrame:
    """Compute exact profiling statistics for every column of every feed."""
    return union_with_source_label(
        {dataset: profile_columns(feed) for dataset, feed in feeds.items()}
    )


def store_deduplicated(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Write each deduplicated feed to ``<name>_distinct`` and return the rows with their ``copies`` count."""
    return union_with_source_label(
        run_in_parallel(
            warehouse.spark,
            lambda name: warehouse.replace(
                f"{name}_distinct", count_row_occurrences(feeds[name])
            ),
            feeds,
        )
    )


def summarize_reject_reasons(feeds: Feeds) -> DataFrame:
    """Count the rows excluded from the fact table, and the days affected, per combination of reject reasons.

    Columns that are null together suggest a shared root cause, which per-column null rates can't show.
    """
    return (
        get_incomplete_rows(bronze_rows(feeds))
        .groupBy("dataset", "null_columns", "unreadable_columns")
        .agg(
            count("*").alias("row_count"),
            count_distinct("date").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def build_plausibility_report(trips: DataFrame) -> DataFrame:
    """Return one row per plausibility check, with the number and percentage of trips that violate it."""
    expectations = _expectations()
    counts = trips.agg(
        count("*").alias("trips"),
        *[count_if(~condition).alias(name) for name, condition in expectations.items()],
    )
    violations = col("violations")
    return counts.unpivot(
        "trips", list(expectations), "check_name", "violations"
    ).select(
        "check_name",
        "trips",
        violations,
        percent(violations, col("trips")).alias("percent"),
        (violations == 0).alias("passed"),
    )


def _expectations() -> dict[str, Column]:
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    return {
        "time_order": dropoff > pickup,
        "duration": dropoff - pickup <= hours(24),
        "distance": has_plausible_distance(),
        "passengers": col("passenger_count").between(1, 6),
        "total": col("total_amount") >= 0,
        "flag": col("store_and_fwd_flag").isin("Y", "N"),
        "date": col("full_date") == to_calendar_date(pickup),
    }
