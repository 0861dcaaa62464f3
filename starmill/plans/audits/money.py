"""Audit monetary amounts from the raw spreadsheet strings through to the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from starmill.functions.logic import percent
from starmill.functions.money import is_valid_amount, money_type, parse_money
from starmill.operators.joins import broadcast_if_small, skew_aware_join
from starmill.operators.quantiles import exact_percentiles
from starmill.operators.shaping import union_with_source_label
from starmill.plans.layout import MONEY_COLUMNS
from starmill.plans.trips import (
    CENT_SCALE,
    REVENUE_TYPE,
    ROUTE,
    WHOLE_UNIT_SCALE,
    Feeds,
    to_silver_trips,
    bronze_rows,
    is_complete,
    sum_charges,
)
from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import materialize


def audit_money_formats(feeds: Feeds) -> DataFrame:
    """Count values by number format, including null and unparseable, for each feed and money column."""
    group_cols = ["dataset", "column_name"]
    # The raw strings have low cardinality, so aggregate first and parse each distinct value only once.
    value_counts = (
        union_with_source_label(feeds, MONEY_COLUMNS)
        .unpivot("dataset", list(MONEY_COLUMNS), "column_name", "text")
        .groupBy(*group_cols, "text")
        .agg(count("*").alias("cells"))
    )
    # Add a zero count for each column so that empty feeds still appear in the audit.
    zero_counts = create_literal_df(
        value_counts.sparkSession,
        [(dataset, column, None, 0) for dataset in feeds for column in MONEY_COLUMNS],
        "dataset string, column_name string, text string, cells long",
    )
    text = col("text")
    amount_format = (
        when(text.isNull(), "null")
        .when(~is_valid_amount(text), "unreadable")
        .when(text.contains(","), "comma")
        .when(text.contains("."), "point")
        .otherwise("whole")
    )
    format_counts = [
        F.sum(when(col("form") == name, col("cells")).otherwise(0)).alias(
            f"{name}_cells"
        )
        for name in ("null", "unreadable", "comma", "point", "whole")
    ]
    return (
        value_counts.unionByName(zero_counts)
        .withColumns({"form": amount_format, "amount": parse_money(text, CENT_SCALE)})
        .groupBy(*group_cols)
        .agg(
            *format_counts,
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def reconcile_layers(feeds: Feeds) -> DataFrame:
    """Report the rows excluded from the fact table and the whole-unit revenue rounding error, per feed and day."""
    complete = col("complete")

    def sum_revenue(scale: int) -> Column:
        return coalesce(F.sum(when(complete, sum_charges(scale))), lit(0)).cast(
            REVENUE_TYPE
        )

    return (
        bronze_rows(feeds)
        .withColumn("complete", is_complete())
        .groupBy("dataset", col("date").alias("full_date"))
        .agg(
            count("*").alias("bronze_rows"),
            count_if(complete).alias("fact_rows"),
            count_if(~complete).alias("dropped_rows"),
            sum_revenue(CENT_SCALE).alias("revenue_cents"),
            sum_revenue(WHOLE_UNIT_SCALE).alias("revenue_whole"),
        )
        .withColumn(
            "rounding_gap",
            (col("revenue_whole") - col("revenue_cents")).cast(REVENUE_TYPE),
        )
    )


def find_total_mismatches(feeds: Feeds) -> DataFrame:
    """Count trips for each nonzero difference (recomputed total minus source total), per feed and vendor."""
    vendor_keys = ["dataset", "vendor_id"]
    bronze_df = bronze_rows(feeds, "total_amount").withColumnRenamed(
        "total_amount", "stated_total"
    )
    stated_total = col("stated_total")
    difference = (col("total_amount") - parse_money(stated_total, CENT_SCALE)).cast(
        money_type(CENT_SCALE)
    )
    difference_counts = materialize(
        to_silver_trips(bronze_df.filter(is_valid_amount(stated_total)))
        .groupBy(*vendor_keys, difference.alias("difference"))
        .agg(
            count("*").alias("trips"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    vendor_counts = difference_counts.groupBy(*vendor_keys).agg(
        F.sum("trips").alias("compared")
    )
    trip_percent = percent(col("trips"), col("compared")).alias("percent")
    return (
        difference_counts.filter(col("difference") != 0)
        .join(broadcast_if_small(vendor_counts), vendor_keys)
        .select(
            *vendor_keys, "difference", "trips", trip_percent, "first_date", "last_date"
        )
    )


def reconcile_reversals(trips: DataFrame) -> DataFrame:
    """Return the original count, reversal count and net amount for each trip with a negative-total record.

    Originals and reversals are aggregated together rather than joined, so duplicates can't cause fan-out.
    """
    total = col("total_amount")
    original_count = count_if(total > 0)
    reversal_count = count_if(total < 0)
    return (
        trips.groupBy(
            "taxi",
            "vendor_id",
            "pickup_datetime",
            "dropoff_datetime",
            *ROUTE,
            F.abs(total).alias("amount"),
        )
        .agg(
            original_count.alias("originals"),
            reversal_count.alias("reversals"),
            greatest(reversal_count - original_count, lit(0)).alias(
                "unmatched_reversals"
            ),
            F.sum(total).alias("net_amount"),
        )
        .filter(col("reversals") > 0)
    )


def find_fare_outliers(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Return paid trips whose fare is more than 1.5 interquartile ranges (IQR) outside their route's quartiles."""
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    paid_trips = trips.filter(fare > 0)
    quartiles = exact_percentiles(
        paid_trips, ROUTE, "fare_amount", {"q1": 25, "q3": 75}, count="trips"
    )
    eligible_quartiles = materialize(quartiles.filter(col("trips") >= min_trips))
    # Doubling both sides keeps the comparison in exact decimals.
    is_outlier = 2 * greatest(q1 - fare, fare - q3) > 3 * (q3 - q1)
    return (
        skew_aware_join(paid_trips, eligible_quartiles, ROUTE)
        .filter(is_outlier)
        .select("taxi", "pickup_datetime", *ROUTE, "fare_amount", "q1", "q3")
    )
