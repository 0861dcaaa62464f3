"""Incrementally maintain a star schema and its reporting tables from the loader's syncs.

The fact table and both gold tables are partitioned by day, and the fact stores each delivered trip's ``record_id``.
An increment overwrites only the partitions that contain the old or new versions of its records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from starmill.operators.changes import prune_partitions, filter_newer_rows
from starmill.operators.joins import skew_aware_join
from starmill.plans.deliveries.records import (
    gate_syncs,
    get_record_table,
    filter_by_sync_status,
)
from starmill.plans.deliveries.stable_keys import extend_dimensions
from starmill.plans.star import gold
from starmill.plans.star.dimensions import DIM_DATE, store_dimensions
from starmill.plans.star.fact import FACT, Tables, fact_rows, with_landed_rows
from starmill.plans.trips import (
    WHOLE_UNIT_SCALE,
    Feeds,
    to_silver_trips,
    complete_trips,
    is_complete,
    get_money_scale,
)
from starmill.session import run_in_parallel
from starmill.sources.scratch import materialize, scratch_scope
from starmill.sources.warehouse import Warehouse

# State table that tracks each record's latest accepted sync and, if its trip is published, the partition date.
APPLIED_RECORDS = "applied_records"


def publish(
    feeds: Feeds, warehouse: Warehouse, money_scale: int = WHOLE_UNIT_SCALE
) -> None:
    """Load the dimensions, the fact table and both gold tables from bronze, ready for ``apply_syncs``."""
    ensure_no_applied_syncs(warehouse)
    feeds = with_landed_rows(feeds, warehouse)
    star = store_dimensions(feeds, warehouse)
    trips = complete_trips(feeds, money_scale).withColumn(
        "record_id", lit(None).cast("long")
    )
    star[FACT] = warehouse.replace(
        FACT, fact_rows(trips, star, ["record_id"]), partition_by="date_id"
    )
    tables = _build_gold_tables(star)
    run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.replace(name, tables[name], partition_by="full_date"),
        tables,
    )


def has_applied_syncs(warehouse: Warehouse) -> bool:
    """Return whether any sync has been applied to the warehouse's star schema."""
    return warehouse.exists(APPLIED_RECORDS)


def ensure_no_applied_syncs(warehouse: Warehouse) -> None:
    """Raise if syncs have been applied, since a rebuild from the feeds alone would discard their trips."""
    if has_applied_syncs(warehouse):
        raise ValueError(
            f"{warehouse.namespace} follows the loader's syncs; rebuild into another warehouse"
        )


def apply_syncs(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate each sync, propagate accepted inserts, updates and deletes to gold, and return the sync statuses.

    Increments may arrive out of order or be replayed. An interrupted increment must be retried before the
    next one: records are marked as applied only in the last step, so the retry rewrites the same partitions.
    """
    state_table = get_record_table(warehouse, APPLIED_RECORDS)
    sync_statuses = gate_syncs(deliveries, warehouse)
    with scratch_scope():
        accepted_df = filter_by_sync_status(deliveries, sync_statuses, "accepted")
        staged_df = accepted_df.withColumn(
            "published_on", when(~col("is_deleted") & is_complete(), col("date"))
        )
        changes = filter_newer_rows(
            staged_df, state_table, "synced_at", remembered=["published_on"]
        )
        if not changes.isEmpty():
            _overwrite_day_partitions(changes, warehouse)
            state_table.upsert(changes.select("record_id", "synced_at", "published_on"))
    return sync_statuses


def _overwrite_day_partitions(changes: DataFrame, warehouse: Warehouse) -> None:
    upserts = changes.filter(~col("is_deleted"))
    fact = warehouse.read(FACT)
    star = extend_dimensions({"delivered": upserts}, warehouse)
    dates = changes.select(
        explode(array("published_on", "replaces.published_on")).alias("full_date")
    )
    affected_days = materialize(
        star[DIM_DATE].join(dates.distinct(), "full_date", "left_semi")
    )

    unchanged_df = skew_aware_join(
        prune_partitions(fact, affected_days, "date_id"),
        changes.select("record_id"),
        ["record_id"],
        "anti",
    )
    incoming_df = fact_rows(
        to_silver_trips(upserts, get_money_scale(fact)), star, ["record_id"]
    )
    star[FACT] = materialize(incoming_df.unionByName(unchanged_df))
    tables = {FACT: star[FACT], **_build_gold_tables(star)}
    # Safe to collect: at most one row per day affected by the increment.
    empty_days = affected_days.join(
        star[FACT].select("date_id").distinct(), "date_id", "left_anti"
    )
    empty_partitions = empty_days.select(
        "date_id", col("full_date").cast("string")
    ).collect()

    def overwrite_partitions(table_name: str) -> None:
        partition_col = "date_id" if table_name == FACT else "full_date"
        warehouse.replace_partitions(table_name, tables[table_name], partition_col)
        for row in empty_partitions:
            warehouse.clear_partition(table_name, partition_col, row[partition_col])

    run_in_parallel(warehouse.spark, overwrite_partitions, tables)


def _build_gold_tables(star: Tables) -> dict[str, DataFrame]:
    return {
        gold.GENERAL_KPI: gold.general_kpi(star),
        gold.MAP_ANALYSIS: gold.map_analysis(star, match_taxi=True),
    }
