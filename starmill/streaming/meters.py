"""Streaming jobs for raw meter records and bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, window
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.clock import to_calendar_date
from starmill.functions.logic import all_not_null
from starmill.operators.changes import (
    prune_partitions,
    insert_missing,
    filter_by_increment_keys,
    upsert,
)
from starmill.operators.shaping import union_with_source_label
from starmill.plans.feeds import prepare
from starmill.plans.layout import BRONZE, DROPOFF, PICKUP
from starmill.plans.star.dimensions import read_dimensions
from starmill.plans.star.fact import (
    FACT,
    FACT_REJECTS,
    LANDED_ROWS,
    fact_rows,
    get_rejected_rows,
)
from starmill.plans.trips import (
    WHOLE_UNIT_SCALE,
    Feeds,
    to_silver_trips,
    get_money_scale,
)
from starmill.session import run_in_parallel
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse
from starmill.streaming.sinks import append_to_table, for_each_batch

INGESTED_FEEDS = "ingested_feeds"
LATEST_PER_DAY = "yellow_latest_per_day"
ZONE_DEMAND = "zone_demand"
REVERSAL_MATCHES = "reversal_matches"
REVERSAL_SIDES = "reversal_sides"

_TRIP_JOIN_KEYS = ("vendorid", PICKUP, DROPOFF, "pulocationid", "dolocationid")


def ingest_feeds(
    raw_yellow: DataFrame, raw_green: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Align both raw streams to a common schema and append them to ``INGESTED_FEEDS``."""
    return append_to_table(
        prepare.prepare_combined_feed(raw_yellow, raw_green), warehouse, INGESTED_FEEDS
    )


def append_to_fact(feeds: Feeds, warehouse: Warehouse) -> StreamingQuery:
    """Append bronze rows to the fact table, quarantining those that are incomplete or fail a dimension lookup.

    Dimensions are reloaded for each micro-batch, so they can be extended while the stream runs.
    Amounts use the decimal scale of the existing fact table, or whole units if it doesn't exist yet.
    All rows are also appended to ``LANDED_ROWS``, so that later refreshes include them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # LANDED_ROWS is written last, so a batch found there is complete and may already be part of a refresh.
        if warehouse.has_batch(LANDED_ROWS, batch_id):
            return
        dimensions = read_dimensions(warehouse)
        money_scale = (
            get_money_scale(warehouse.read(FACT))
            if warehouse.exists(FACT)
            else WHOLE_UNIT_SCALE
        )
        outputs = {
            FACT: fact_rows(to_silver_trips(batch_df, money_scale), dimensions),
            FACT_REJECTS: get_rejected_rows(batch_df, dimensions),
        }
        run_in_parallel(
            warehouse.spark,
            lambda table: warehouse.append_batch(table, outputs[table], batch_id),
            outputs,
        )
        warehouse.append_batch(LANDED_ROWS, batch_df.drop("dataset"), batch_id)

    return for_each_batch(
        union_with_source_label(feeds, BRONZE.names), warehouse, FACT, process_batch
    )


def keep_latest_per_day(
    raw_yellow: DataFrame, warehouse: Warehouse, trips: int = prepare.TRIPS_PER_DAY
) -> StreamingQuery:
    """Maintain each day's latest trips in ``LATEST_PER_DAY``.

    An evicted trip can never re-enter the sample, so the stored sample is the only state needed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.tag(LATEST_PER_DAY) == str(batch_id):
            return
        if warehouse.exists(LATEST_PER_DAY):
            batch_df = batch_df.unionByName(warehouse.read(LATEST_PER_DAY))
        warehouse.replace(
            LATEST_PER_DAY, prepare.latest_per_day(batch_df, trips), tag=str(batch_id)
        )

    return for_each_batch(
        prepare.prepare_yellow_feed(raw_yellow),
        warehouse,
        LATEST_PER_DAY,
        process_batch,
    )


def track_zone_demand(raw_yellow: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Upsert trip and passenger counts per zone into ``ZONE_DEMAND``, using 1-hour windows sliding by 15 minutes."""
    demand_df = (
        raw_yellow.filter(all_not_null([PICKUP, "pulocationid"]))
        .groupBy(
            "pulocationid",
            window(PICKUP, "1 hour", "15 minutes").start.alias("window_start"),
        )
        .agg(
            count("*").alias("trips"),
            coalesce(F.sum("passenger_count"), lit(0.0)).alias("passengers"),
        )
    )
    keys = ["pulocationid", "window_start"]
    return for_each_batch(
        demand_df,
        warehouse,
        ZONE_DEMAND,
        lambda df, _: upsert(warehouse, ZONE_DEMAND, df, keys),
    )


def match_reversals(raw_yellow: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Insert each trip seen with both a positive total and its negation into ``REVERSAL_MATCHES`` exactly once.

    Either record can arrive arbitrarily late, so candidates never expire. They are stored in ``REVERSAL_SIDES`` rather
    than in streaming state, and each micro-batch searches only the pickup date partitions that it touches.
    """
    total = col("total_amount")
    candidate_keys = [*_TRIP_JOIN_KEYS, "total_amount"]
    match_keys = [*_TRIP_JOIN_KEYS, "amount"]
    candidates_df = raw_yellow.filter(
        all_not_null(_TRIP_JOIN_KEYS) & (total != 0) & ~isnan(total)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(batch_df.distinct())
        stored_df = prune_partitions(
            insert_missing(
                warehouse, REVERSAL_SIDES, incoming_df, candidate_keys, "date"
            ),
            incoming_df,
            "date",
        )
        counterparts_df = filter_by_increment_keys(
            stored_df, incoming_df.withColumn("total_amount", -total), candidate_keys
        )
        matches_df = counterparts_df.select(
            *_TRIP_JOIN_KEYS, F.abs(total).alias("amount"), "date"
        )
        insert_missing(warehouse, REVERSAL_MATCHES, matches_df, match_keys, "date")

    return for_each_batch(
        candidates_df.select(
            *candidate_keys, to_calendar_date(col(PICKUP)).alias("date")
        ),
        warehouse,
        REVERSAL_MATCHES,
        process_batch,
    )
