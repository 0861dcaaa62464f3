"""Tests for streaming jobs with out-of-order data, a restart after every batch, and each batch processed twice.

All rows are synthetic test data, including the unparseable amounts.
"""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from starmill.plans.feeds.prepare import latest_per_day, prepare_yellow_feed
from starmill.plans.layout import BRONZE, DELIVERY, PICKUP, RAW_YELLOW
from starmill.plans.refresh.job import RefreshJob
from starmill.plans.star.fact import FACT, FACT_REJECTS, store_star
from starmill.plans.star.gold import GENERAL_KPI
from starmill.streaming import meters, sinks, syncs
from starmill.streaming.landing import read_landing_stream, replay_as_stream
from tests.builders import (
    make_bronze_trip,
    make_delivery,
    make_bronze_feeds,
    make_df,
    make_raw_trip,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def feed(spark, warehouse, tmp_path, monkeypatch):
    """Return a helper that writes batches to the landing directory one at a time, restarting the query for each.

    Batch handlers run twice to simulate Spark replaying a micro-batch after a crash.
    """

    def for_each_batch_twice(stream_df, target, name, handler):
        return sinks.for_each_batch(
            stream_df, target, name, lambda *args: (handler(*args), handler(*args))
        )

    for module in (meters, syncs):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch_twice)

    def run_batches(start_query, schema, *batches):
        for rows in batches:
            make_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
                str(tmp_path)
            )
            start_query(
                read_landing_stream(spark, str(tmp_path), schema), warehouse
            ).awaitTermination()

    return run_batches


def test_replay_delivers_each_row_exactly_once_across_batches_and_restart(
    spark, warehouse
):
    batches, batch_counts_at_start = {}, []

    def start_query(stream_df):
        batch_counts_at_start.append(len(batches))
        return sinks.for_each_batch(
            stream_df,
            warehouse,
            "probe",
            lambda df, batch_id: batches.update({batch_id: df.collect()}),
        )

    replay_as_stream([spark.range(0, 10, 1, 1)], start_query, restart=True)
    assert (batch_counts_at_start, list(batches)) == ([0, 2], [0, 1, 2])
    assert sorted(row.id for rows in batches.values() for row in rows) == list(
        range(10)
    )


def test_replay_terminates_even_when_trigger_interval_is_set(
    spark, warehouse, set_conf
):
    def start_query(stream_df):
        query = sinks.append_to_table(stream_df, warehouse, "numbers")
        terminated = query.awaitTermination(60)
        query.stop()
        assert terminated
        return query

    set_conf(sinks.INTERVAL_SETTING, "1 hour")
    replay_as_stream([spark.range(10)], start_query)
    assert warehouse.refresh("numbers").count() == 10


def test_query_stays_active_when_trigger_interval_is_set(
    spark, warehouse, tmp_path, set_conf
):
    set_conf(sinks.INTERVAL_SETTING, "100 milliseconds")
    query = sinks.append_to_table(
        read_landing_stream(spark, str(tmp_path), spark.range(0).schema),
        warehouse,
        "numbers",
    )
    try:
        spark.range(0, 3, 1, 1).write.mode("append").parquet(str(tmp_path))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert warehouse.refresh("numbers").count() == 3


def test_orphan_files_from_failed_batch_are_ignored(spark, warehouse, feed):
    numbers_df = spark.range(0, 5, 1, 1)
    feed(partial(sinks.append_to_table, table="numbers"), numbers_df.schema, [(10,)])
    numbers_df.write.mode("append").parquet(warehouse.folder("numbers").current().path)
    feed(partial(sinks.append_to_table, table="numbers"), numbers_df.schema, [(11,)])
    assert_same_rows(warehouse.refresh("numbers"), [(10,), (11,)])


def test_each_row_is_appended_to_existing_fact_or_quarantined(spark, warehouse, feed):
    store_star(make_bronze_feeds(spark, [make_bronze_trip()]), warehouse)
    feed(
        lambda stream_df, target: meters.append_to_fact(
            {"bronze_yellow": stream_df}, target
        ),
        BRONZE,
        [
            make_bronze_trip(),
            make_bronze_trip(),
            make_bronze_trip(taxi=None, extra="?"),
        ],
        [make_bronze_trip(), make_bronze_trip(pulocationid=7, taxi="Yellow")],
    )
    assert warehouse.read(FACT).count() == 4
    reject_reasons_df = warehouse.read(FACT_REJECTS).select(
        "null_columns", "unreadable_columns", "unresolved_columns"
    )
    assert_same_rows(
        reject_reasons_df, [("taxi", "extra", ""), ("", "", "pulocationid,taxi")]
    )


def test_refresh_preserves_streamed_rows(spark, warehouse, feed):
    def run_refresh():
        RefreshJob(
            *make_bronze_feeds(spark, [make_bronze_trip()] * 2).values(), warehouse
        ).run()

    def ingest_batch(*rows):
        feed(
            lambda stream_df, target: meters.append_to_fact(
                {"landed": stream_df}, target
            ),
            BRONZE,
            rows,
        )

    run_refresh()
    ingest_batch(
        make_bronze_trip(),
        make_bronze_trip(pulocationid=7),
        make_bronze_trip(extra=None),
    )
    assert warehouse.read(FACT).count() == 3
    run_refresh()
    assert warehouse.read(FACT).count() == warehouse.read(GENERAL_KPI).count() == 4
    ingest_batch(make_bronze_trip(pulocationid=7))
    assert warehouse.read(FACT).count() == 5


def test_late_arriving_trip_updates_latest_trips_per_day(spark, warehouse, feed):
    first_batch, late_batch = (
        [make_raw_trip(**{PICKUP: datetime(2024, 1, 5, hour)}) for hour in hours]
        for hours in ([9, 23], [22, 8])
    )
    first_batch.append(make_raw_trip(**{PICKUP: datetime(2033, 1, 1)}))
    feed(
        partial(meters.keep_latest_per_day, trips=2),
        RAW_YELLOW,
        first_batch,
        late_batch,
    )
    expected_df = latest_per_day(
        prepare_yellow_feed(make_df(spark, first_batch + late_batch, RAW_YELLOW)), 2
    )
    assert_same_rows(warehouse.read(meters.LATEST_PER_DAY), expected_df)


def test_future_pickup_outlier_does_not_drop_rows_from_windows(warehouse, feed):
    trip = make_raw_trip(**{PICKUP: datetime(2024, 1, 5, 8, 15)})
    future_trip = make_raw_trip(**{PICKUP: datetime(2033, 1, 1)}, pulocationid=7)
    feed(
        meters.track_zone_demand,
        RAW_YELLOW,
        [future_trip, trip],
        [trip | {"passenger_count": None}],
    )
    window_starts = [
        datetime(2024, 1, 5, hour, minute)
        for hour, minute in [(7, 30), (7, 45), (8, 0), (8, 15)]
    ]
    stored_df = warehouse.read(meters.ZONE_DEMAND).filter("pulocationid = 42")
    assert_same_rows(stored_df, [(42, start, 2, 1.0) for start in window_starts])


def test_reversal_matches_once_regardless_of_arrival_order(warehouse, feed):
    batches = [[-5.0, 7.0, 0.0, 9.0], [5.0, 5.0, -7.0, -0.0, -4.5], [-5.0]]
    feed(
        meters.match_reversals,
        RAW_YELLOW,
        *([make_raw_trip(total_amount=total) for total in batch] for batch in batches)
    )
    assert_same_rows(
        warehouse.read(meters.REVERSAL_MATCHES).select("amount"), [(5.0,), (7.0,)]
    )


def test_retries_are_deduplicated_across_syncs_and_restarts(warehouse, feed):
    retried_delivery = make_delivery(1, 2)
    feed(
        syncs.drop_retries,
        DELIVERY,
        [retried_delivery, retried_delivery, make_delivery(1, 30)],
        [retried_delivery, make_delivery(2, 2)],
    )
    stored_df = warehouse.read(syncs.DISTINCT_DELIVERIES).selectExpr(
        "record_id", "day(synced_at)"
    )
    assert_same_rows(stored_df, [(1, 2), (1, 30), (2, 2)])


def test_null_rate_alert_clears_when_remaining_sync_rows_arrive(warehouse, feed):
    def read_alert_status():
        return (
            warehouse.read(syncs.NULL_RATES)
            .filter("column_name = 'extra'")
            .select("row_count", "alert")
        )

    feed(syncs.monitor_null_rates, DELIVERY, [make_delivery(0, 2, extra=None)])
    assert_same_rows(read_alert_status(), [(1, True)])
    feed(
        syncs.monitor_null_rates,
        DELIVERY,
        [make_delivery(record_id, 2) for record_id in range(1, 11)],
    )
    assert_same_rows(read_alert_status(), [(11, False)])


def test_updates_and_deletes_retract_previous_kpi_contributions(warehouse, feed):
    updated_date = date(2024, 4, 1)
    feed(
        syncs.track_current_kpi,
        DELIVERY,
        [
            make_delivery(1, 2),
            make_delivery(2, 2),
            make_delivery(3, 9, is_deleted=True),
            make_delivery(4, 2),
            make_delivery(5, 2, extra=None),
        ],
        [
            make_delivery(1, 3),
            make_delivery(1, 4, date=updated_date),
            make_delivery(2, 3, is_deleted=True),
            make_delivery(3, 8),
        ]
        + [
            make_delivery(4, 3, extra="?"),
            make_delivery(4, 2),
            make_delivery(5, 3, date=updated_date),
        ],
    )
    assert_same_rows(
        warehouse.read(syncs.CURRENT_KPI),
        [(updated_date, "YELLOW", 2, Decimal("42.08"))],
    )


def test_late_row_is_routed_to_late_trips_table_and_counted_once(warehouse, feed):
    on_time_delivery = make_delivery(1, 5, **{PICKUP: datetime(2024, 4, 2, 23, 0)})
    late_delivery = make_delivery(2, 5, **{PICKUP: datetime(2024, 4, 2, 22, 59)})
    feed(
        syncs.divert_late_trips,
        DELIVERY,
        [on_time_delivery, late_delivery],
        [late_delivery, late_delivery | {"record_id": 3}],
    )
    assert_same_rows(warehouse.read(syncs.LATE_TRIPS).select("record_id"), [(2,), (3,)])
    expected_counts = [
        ("yellow", datetime(2024, 4, 2, 23), 1, 0),
        ("yellow", datetime(2024, 4, 2, 22), 0, 2),
    ]
    assert_same_rows(warehouse.read(syncs.PUNCTUALITY), expected_counts)
