"""Current state, version history and per-sync quality gate for delivered records.

A sync captures one version of a record, so rows with the same ``record_id`` and ``synced_at`` are retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from starmill.functions.clock import to_calendar_date
from starmill.operators.bucketed import BucketedTable
from starmill.operators.changes import insert_missing, get_latest_per_key, upsert_latest
from starmill.operators.history import build_version_history
from starmill.operators.joins import skew_aware_join
from starmill.operators.profiling import null_rates
from starmill.operators.shaping import align_to_schema
from starmill.plans.layout import BRONZE_TABLES, REQUIRED_COLUMNS
from starmill.plans.refresh.suites import MISSING_PERCENT_THRESHOLD
from starmill.plans.trips import Feeds
from starmill.session import run_in_parallel
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse

DELIVERY_KEY = ("record_id", "synced_at")

MERGED_RECORDS = "synced_records"
RECORD_HISTORY = "record_history"
SYNC_TABLES = {"accepted": "accepted_deliveries", "held": "quarantine_deliveries"}


def get_current_records(
    deliveries: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each record, excluding records whose latest version is a delete.

    Pass ``columns`` to prune unneeded columns from the scan and the shuffle.
    """
    if columns is not None:
        deliveries = deliveries.select(*DELIVERY_KEY, "is_deleted", *columns)
    return _drop_deleted(get_latest_per_key(deliveries, *DELIVERY_KEY))


def split_records_by_table(records: DataFrame) -> dict[str, DataFrame]:
    """Split records by target bronze table, dropping those from unknown feeds."""
    return {
        table: records.filter(col("feed") == feed)
        for feed, table in BRONZE_TABLES.items()
    }


def append_records_to_feeds(feeds: Feeds, records: DataFrame) -> dict[str, DataFrame]:
    """Union each bronze table with the records for its feed."""
    records_by_table = split_records_by_table(records)
    return {
        table: feed.unionByName(align_to_schema(records_by_table[table], feed.columns))
        for table, feed in feeds.items()
    }


def merge_increment(increment: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert deliveries into the record table and return the non-deleted records.

    Deletes are kept as tombstones, so that a late-arriving older update can't restore the
    record. Increments may therefore arrive out of order or be replayed.
    """
    return _drop_deleted(
        upsert_latest(get_record_table(warehouse), increment, "synced_at")
    )


def get_record_table(warehouse: Warehouse, name: str = MERGED_RECORDS) -> BucketedTable:
    """Return the bucketed table that holds the latest version of each record."""
    return BucketedTable(warehouse, name, "record_id")


def store_history(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the history table with every version of each record, including deletes."""
    return warehouse.replace(
        RECORD_HISTORY, build_version_history(deliveries, *DELIVERY_KEY)
    )


def insert_new_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Insert the delivered rows that are not already in ``table``, which is partitioned by sync date."""
    staged_df = deliveries.withColumn("sync_date", to_calendar_date(col("synced_at")))
    return insert_missing(warehouse, table, staged_df, DELIVERY_KEY, "sync_date")


def validate_syncs(distinct_deliveries: DataFrame) -> DataFrame:
    """Return one row per sync, marked ``held`` if any feed fails the bronze null-rate check; deletes are exempt."""
    rates = null_rates(
        distinct_deliveries, ["synced_at", "feed", "is_deleted"], REQUIRED_COLUMNS
    )
    is_first_column = col("column_name") == REQUIRED_COLUMNS[0]
    failure_count = count_if(
        ~col("is_deleted") & (col("missing_percent") >= MISSING_PERCENT_THRESHOLD)
    )
    return rates.groupBy("synced_at").agg(
        F.sum(when(is_first_column, col("row_count"))).alias("records"),
        failure_count.alias("failed_checks"),
        when(failure_count == 0, "accepted").otherwise("held").alias("status"),
    )


def gate_syncs(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Route each sync as a whole to the accepted or quarantine table, and return the sync statuses."""
    sync_statuses = materialize(validate_syncs(deliveries.distinct()))

    def write_syncs(status: str) -> DataFrame:
        return insert_new_deliveries(
            filter_by_sync_status(deliveries, sync_statuses, status),
            warehouse,
            SYNC_TABLES[status],
        )

    run_in_parallel(warehouse.spark, write_syncs, SYNC_TABLES)
    return sync_statuses


def filter_by_sync_status(
    deliveries: DataFrame, sync_statuses: DataFrame, status: str
) -> DataFrame:
    """Return the rows of the syncs with the given ``gate_syncs`` status (``accepted`` or ``held``)."""
    matching_syncs = sync_statuses.filter(col("status") == status)
    return skew_aware_join(
        deliveries, matching_syncs, ["synced_at"], "left_semi"
    ).select(*deliveries.columns)


def _drop_deleted(records: DataFrame) -> DataFrame:
    return records.filter(~col("is_deleted")).drop("is_deleted")
