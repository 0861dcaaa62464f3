"""Monitor new deliveries for orphan keys, drift from the loaded data, and late-arriving records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from starmill.functions.clock import seconds_between
from starmill.functions.money import parse_money
from starmill.operators.drift import (
    KOLMOGOROV_SMIRNOV,
    TOTAL_VARIATION,
    compute_distribution_distances,
)
from starmill.operators.joins import lookup
from starmill.operators.quantiles import exact_percentiles
from starmill.operators.shaping import union_with_source_label
from starmill.plans.deliveries.records import DELIVERY_KEY
from starmill.plans.layout import PICKUP
from starmill.plans.star.fact import FOREIGN_KEYS, Tables
from starmill.plans.trips import CENT_SCALE, Feeds, bronze_rows
from starmill.sources.scratch import materialize

# A trip is late if the lag from pickup to first delivery exceeds this threshold.
LATE_AFTER_HOURS = 48

DRIFT_MEASURES = {
    "vendorid": TOTAL_VARIATION,
    "passenger_count": TOTAL_VARIATION,
    "ratecodeid": TOTAL_VARIATION,
    "payment_type": TOTAL_VARIATION,
    "pulocationid": TOTAL_VARIATION,
    "trip_distance": KOLMOGOROV_SMIRNOV,
    "fare_amount": KOLMOGOROV_SMIRNOV,
}


def count_unresolved_keys(records: DataFrame, dimensions: Tables) -> DataFrame:
    """Count nulls and orphans (values missing from the dimension) for each foreign key of the bronze records."""
    keys_df = materialize(records.select(*FOREIGN_KEYS))

    def count_records_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def summarize_key(column: str) -> DataFrame:
        dim_table, dim_key = FOREIGN_KEYS[column]
        value_counts = lookup(
            keys_df.groupBy(column).count(),
            dimensions[dim_table],
            {column: dim_key},
            {"member": dim_key},
            "left",
        )
        is_orphan = isnotnull(column) & isnull("member")
        return value_counts.agg(
            count_records_where(lit(True)).alias("records"),
            count_records_where(isnull(column)).alias("null_keys"),
            count_records_where(is_orphan).alias("orphan_records"),
            count_if(is_orphan).alias("orphan_values"),
        )

    return union_with_source_label(
        {column: summarize_key(column) for column in FOREIGN_KEYS}, label="column_name"
    )


def measure_drift(feeds: Feeds, records: DataFrame) -> DataFrame:
    """Measure distribution drift between the feeds and the records for each column in ``DRIFT_MEASURES``."""
    fare = parse_money(col("fare_amount"), CENT_SCALE)
    baseline_df, current_df = (
        df.withColumn("fare_amount", fare) for df in (bronze_rows(feeds), records)
    )
    return compute_distribution_distances(baseline_df, current_df, DRIFT_MEASURES)


def measure_freshness(deliveries: DataFrame) -> DataFrame:
    """Return total and new record counts per feed and sync, with the pickup-to-sync lag of the new records."""
    sync_keys = ["feed", "synced_at"]
    record_versions = deliveries.select(*DELIVERY_KEY, "feed", PICKUP)
    record_counts = (
        record_versions.select(*DELIVERY_KEY, "feed")
        .distinct()
        .groupBy(*sync_keys)
        .agg(count("*").alias("records"))
    )

    lag = col("lag_hours")
    first_deliveries = materialize(
        record_versions.groupBy("record_id")
        .agg(min_by(struct(*sync_keys, PICKUP), "synced_at").alias("first"))
        .select("first.*")
        .select(
            *sync_keys,
            (seconds_between(col(PICKUP), col("synced_at")) / 3600).alias("lag_hours")
        )
    )
    new_record_stats = first_deliveries.groupBy(*sync_keys).agg(
        count("*").alias("new_records"),
        F.max(lag).alias("max_lag_hours"),
        count_if(lag > LATE_AFTER_HOURS).alias("late_records"),
    )
    median_lags = exact_percentiles(
        first_deliveries.filter(lag.isNotNull()),
        sync_keys,
        "lag_hours",
        {"median_lag_hours": 50},
        count="lags",
    )
    return (
        record_counts.join(new_record_stats, sync_keys, "left")
        .join(median_lags, sync_keys, "left")
        .fillna(0, ["new_records", "late_records"])
        .select(
            *sync_keys,
            "records",
            "new_records",
            "median_lag_hours",
            "max_lag_hours",
            "late_records"
        )
    )
