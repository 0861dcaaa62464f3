"""Streaming jobs for the records delivered by the loader."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.clock import to_calendar_date, hour_start, hours
from starmill.operators.changes import (
    add_to_totals,
    prune_partitions,
    filter_newer_rows,
    upsert,
)
from starmill.operators.profiling import null_rates
from starmill.operators.shaping import with_constants
from starmill.plans.deliveries.records import (
    DELIVERY_KEY,
    get_record_table,
    insert_new_deliveries,
)
from starmill.plans.layout import PICKUP, REQUIRED_COLUMNS
from starmill.plans.monitoring.arrivals import LATE_AFTER_HOURS
from starmill.plans.refresh.suites import MISSING_PERCENT_THRESHOLD
from starmill.plans.trips import CENT_SCALE, REVENUE_TYPE, is_complete, sum_charges
from starmill.session import run_in_parallel
from starmill.sources.warehouse import Warehouse
from starmill.streaming.sinks import for_each_batch

DISTINCT_DELIVERIES = "distinct_deliveries"
NULL_RATES = "sync_null_rates"
CURRENT_KPI = "current_daily_kpi"
CONTRIBUTIONS = "current_daily_kpi_contributions"
LATE_TRIPS = "late_trips"
PUNCTUALITY = "hourly_punctuality"
PUNCTUALITY_ROWS = "hourly_punctuality_rows"


def drop_retries(deliveries: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Deduplicate deliveries, appending the first occurrence of each to ``DISTINCT_DELIVERIES``.

    A retry can arrive at any time, so keys never expire. To avoid duplicating every key in streaming state,
    each micro-batch is checked against the table itself, reading only the sync date partitions that it touches.
    """
    table = DISTINCT_DELIVERIES
    return for_each_batch(
        deliveries,
        warehouse,
        table,
        lambda df, _: insert_new_deliveries(df, warehouse, table),
    )


def monitor_null_rates(deliveries: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Upsert each required column's null rate per feed and sync into ``NULL_RATES``, with an alert flag."""
    rates_df = null_rates(
        deliveries.filter(~col("is_deleted")), ["feed", "synced_at"], REQUIRED_COLUMNS
    )
    report_df = rates_df.withColumn(
        "alert", col("missing_percent") >= MISSING_PERCENT_THRESHOLD
    )
    keys = ["feed", "synced_at", "column_name"]
    return for_each_batch(
        report_df,
        warehouse,
        NULL_RATES,
        lambda df, _: upsert(warehouse, NULL_RATES, df, keys),
    )


def track_current_kpi(deliveries: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Maintain trips and revenue per day and taxi colour in ``CURRENT_KPI``, using each record's latest version.

    ``CONTRIBUTIONS`` stores each record's current contribution. A newer version retracts it and adds its own,
    so a micro-batch reads only its records' buckets and the aggregates are never fully recomputed.
    """
    is_counted = ~col("is_deleted") & is_complete()
    contribution = struct(
        col("date").alias("full_date"), "taxi", sum_charges(CENT_SCALE).alias("total")
    )
    versions_df = deliveries.select(
        *DELIVERY_KEY, when(is_counted, contribution).alias("adds")
    )
    contributions_table = get_record_table(warehouse, CONTRIBUTIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = filter_newer_rows(
            batch_df, contributions_table, "synced_at", remembered=["adds"]
        )
        signed_contributions = explode(
            create_map(lit(1), "adds", lit(-1), "replaces.adds")
        ).alias("sign", "share")
        deltas_df = (
            updates_df.select(signed_contributions)
            .filter(isnotnull("share"))
            .select(
                "share.full_date",
                "share.taxi",
                col("sign").cast("long").alias("trips"),
                (col("sign") * col("share.total")).cast(REVENUE_TYPE).alias("revenue"),
            )
        )
        add_to_totals(
            warehouse, CURRENT_KPI, deltas_df, ["full_date", "taxi"], tag=str(batch_id)
        )
        # Upsert last, so that a batch replayed after a crash still finds the contributions it must retract.
        contributions_table.upsert(updates_df.drop("replaces"))

    return for_each_batch(versions_df, warehouse, CURRENT_KPI, process_batch)


def divert_late_trips(deliveries: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Route late-arriving rows to ``LATE_TRIPS`` and count on-time and late rows in ``PUNCTUALITY``.

    A row is late if synced after its own pickup hour's cutoff, so a future-dated pickup can't make other rows late.
    """
    cutoff_time = col("hour_start") + hours(1 + LATE_AFTER_HOURS)
    flagged_df = (
        deliveries.filter(~col("is_deleted") & isnotnull(PICKUP))
        .withColumn("hour_start", hour_start(col(PICKUP)))
        .withColumn("is_late", col("synced_at") > cutoff_time)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("is_late")
        arrivals_df = with_constants(
            batch_df.select(*DELIVERY_KEY, "feed", "hour_start", is_late),
            batch_id=batch_id,
        )
        outputs = {
            LATE_TRIPS: batch_df.filter(is_late).drop(is_late),
            PUNCTUALITY_ROWS: arrivals_df,
        }
        stored_tables = run_in_parallel(
            warehouse.spark,
            lambda table: insert_new_deliveries(outputs[table], warehouse, table),
            outputs,
        )
        sync_dates_df = batch_df.select(
            to_calendar_date(col("synced_at")).alias("sync_date")
        )
        first_arrivals_df = prune_partitions(
            stored_tables[PUNCTUALITY_ROWS], sync_dates_df, "sync_date"
        ).filter(f"batch_id = {batch_id}")
        keys = ["feed", "hour_start"]
        count_columns = [
            (~is_late).cast("long").alias("on_time_rows"),
            is_late.cast("long").alias("late_rows"),
        ]
        add_to_totals(
            warehouse,
            PUNCTUALITY,
            first_arrivals_df.select(*keys, *count_columns),
            keys,
            tag=str(batch_id),
        )

    return for_each_batch(flagged_df, warehouse, PUNCTUALITY, process_batch)
