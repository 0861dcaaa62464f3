"""Tests for incremental loads, reruns and backfills of warehouse tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmill.operators.bucketed import BucketedTable
from starmill.plans.deliveries import daily_tables, live_star, records, stable_keys
from starmill.plans.layout import BRONZE, DELIVERY
from starmill.plans.refresh.job import RefreshJob
from starmill.plans.star.dimensions import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_PASSENGER_COUNT,
    store_dimensions,
)
from starmill.plans.star.fact import FACT, SURROGATE_KEYS, store_star
from starmill.plans.star.gold import GENERAL_KPI, MAP_ANALYSIS
from tests.builders import make_bronze_trip, make_delivery, make_bronze_feeds, make_df
from tests.comparison import assert_same_rows

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
TOTAL_AMOUNT = Decimal("21.04")


def list_partition_files(warehouse, table, day=""):
    return {path for path in warehouse.read(table).inputFiles() if str(day) in path}


def test_deleted_record_is_restored_only_by_newer_update(spark, warehouse):
    def merge(*rows):
        return records.merge_increment(
            make_df(spark, rows, DELIVERY), warehouse
        ).select("record_id", "extra")

    assert_same_rows(
        merge(make_delivery(1, 5, is_deleted=True), make_delivery(2, 5)), [(2, "1")]
    )
    assert_same_rows(
        merge(make_delivery(1, 4), make_delivery(2, 6, extra=None)), [(2, None)]
    )
    assert_same_rows(merge(make_delivery(1, 6, extra="7")), [(1, "7"), (2, None)])


def test_invalid_sync_is_fully_quarantined_and_rerun_is_idempotent(spark, warehouse):
    valid_sync = [
        make_delivery(1, 2),
        make_delivery(1, 2),
        make_delivery(2, 2, is_deleted=True, extra=None),
    ]
    invalid_sync = [
        make_delivery(3, 3),
        make_delivery(4, 3, feed="green", extra=None, taxi=None),
    ]
    for _ in range(2):
        decisions_df = records.gate_syncs(
            make_df(spark, valid_sync + invalid_sync, DELIVERY), warehouse
        )
    assert_same_rows(
        decisions_df,
        [
            (datetime(2024, 4, 2), 2, 0, "accepted"),
            (datetime(2024, 4, 3), 2, 2, "held"),
        ],
    )
    assert_same_rows(
        warehouse.read(records.SYNC_TABLES["accepted"]).select("record_id"),
        [(1,), (2,)],
    )
    assert_same_rows(
        warehouse.read(records.SYNC_TABLES["held"]).select("record_id"), [(3,), (4,)]
    )


def test_history_stores_values_of_each_version(spark, warehouse):
    rows = [
        make_delivery(1, 2),
        make_delivery(1, 3),
        make_delivery(1, 4, tip_amount="5", extra=None),
    ]
    records.store_history(make_df(spark, rows, DELIVERY), warehouse)
    history_df = warehouse.read(records.RECORD_HISTORY).select(
        "version", "tip_amount", "valid_to", "changed_columns"
    )
    assert_same_rows(
        history_df,
        [(1, "2,49", datetime(2024, 4, 4), None), (2, "5", None, "extra,tip_amount")],
    )


def test_extend_dimensions_preserves_surrogate_keys_and_is_idempotent(spark, warehouse):
    store_dimensions(
        make_bronze_feeds(spark, [make_bronze_trip(date=SECOND)]),
        warehouse,
        SURROGATE_KEYS,
    )
    delivery_df = make_df(
        spark,
        [
            make_bronze_trip(date=FIRST, passenger_count=0.0),
            make_bronze_trip(date=None),
        ],
        BRONZE,
    )
    for _ in range(2):
        dimensions = stable_keys.extend_dimensions(
            {"delivered": delivery_df}, warehouse, SURROGATE_KEYS
        )
    assert_same_rows(dimensions[DIM_PASSENGER_COUNT], [(1, 1.0), (2, 0.0)])
    assert_same_rows(
        dimensions[DIM_DATE], [(1, SECOND, 1, 2, "Tuesday"), (2, FIRST, 1, 1, "Monday")]
    )


def test_merge_delivery_rewrites_only_affected_partitions_and_is_idempotent(
    spark, warehouse
):
    initial_trips = [
        make_bronze_trip(date=FIRST),
        make_bronze_trip(date=SECOND),
        make_bronze_trip(date=SECOND, taxi="GREEN"),
    ]
    daily_tables.build_daily_kpi(make_bronze_feeds(spark, initial_trips), warehouse)
    first_day_files = list_partition_files(warehouse, daily_tables.DAILY_KPI, FIRST)
    delivery_df = make_df(
        spark, [make_bronze_trip(date=SECOND), make_bronze_trip(date=THIRD)], BRONZE
    )
    expected = [
        (FIRST, "YELLOW", 1, TOTAL_AMOUNT, "unchanged"),
        (SECOND, "GREEN", 1, TOTAL_AMOUNT, "unchanged"),
        (SECOND, "YELLOW", 2, 2 * TOTAL_AMOUNT, "updated"),
        (THIRD, "YELLOW", 1, TOTAL_AMOUNT, "inserted"),
    ]
    assert_same_rows(
        daily_tables.merge_delivery(delivery_df, "april", warehouse), expected
    )
    assert (
        first_day_files
        and list_partition_files(warehouse, daily_tables.DAILY_KPI, FIRST)
        == first_day_files
    )

    all_files = list_partition_files(warehouse, daily_tables.DAILY_KPI)
    assert_same_rows(
        daily_tables.merge_delivery(delivery_df, "april", warehouse), expected
    )
    assert list_partition_files(warehouse, daily_tables.DAILY_KPI) == all_files


def test_backfill_overwrites_one_partition_and_is_idempotent(spark, warehouse):
    yellow_trips = [make_bronze_trip(date=FIRST)] * 2 + [
        make_bronze_trip(date=SECOND)
    ] * 3
    feeds = make_bronze_feeds(spark, yellow_trips, [make_bronze_trip(date=SECOND)])
    daily_tables.publish_kpi_by_day(store_star(feeds, warehouse), warehouse)
    first_day_files = list_partition_files(warehouse, GENERAL_KPI, FIRST)
    for rows_before in (4, 2):
        audit_df = daily_tables.backfill_with_audit(feeds, SECOND, warehouse)
        assert_same_rows(audit_df, [(FIRST, 2, 2, 44), (SECOND, rows_before, 2, 44)])

    feeds_without_second_day = make_bronze_feeds(spark, yellow_trips[:2])
    assert_same_rows(
        daily_tables.backfill_with_audit(feeds_without_second_day, SECOND, warehouse),
        [(FIRST, 2, 2, 44)],
    )
    assert (
        first_day_files
        and list_partition_files(warehouse, GENERAL_KPI, FIRST) == first_day_files
    )


def test_backfill_keeps_trips_with_new_location_or_date(spark, warehouse):
    daily_tables.publish_kpi_by_day(
        store_star(
            make_bronze_feeds(spark, [make_bronze_trip(date=SECOND)] * 2), warehouse
        ),
        warehouse,
    )
    corrected_trips = [
        make_bronze_trip(date=SECOND),
        make_bronze_trip(date=SECOND, dolocationid=7, payment_type=4),
    ]
    feeds = make_bronze_feeds(
        spark,
        corrected_trips,
        [make_bronze_trip(date=FIRST, taxi="GREEN", passenger_count=3.0)],
    )
    assert daily_tables.backfill_kpi_day(feeds, SECOND, warehouse).count() == 2
    kpi_df = daily_tables.backfill_kpi_day(feeds, FIRST, warehouse).select(
        "full_date", "taxi"
    )
    assert_same_rows(kpi_df, [(SECOND, "YELLOW"), (SECOND, "YELLOW"), (FIRST, "GREEN")])
    assert_same_rows(
        warehouse.read(DIM_LOCATION).select("locationid"), [(7,), (42,), (137,)]
    )
    assert_same_rows(
        warehouse.read(DIM_DATE).select("date_id", "full_date"),
        [(1, SECOND), (2, FIRST)],
    )


def test_syncs_update_gold_after_interruption_and_rewrite_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    def apply_syncs(*rows):
        live_star.apply_syncs(make_df(spark, rows, DELIVERY), warehouse)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    feeds = make_bronze_feeds(
        spark, [make_bronze_trip(date=FIRST), make_bronze_trip(date=SECOND)]
    )
    live_star.publish(feeds, warehouse)
    first_day_files = list_partition_files(warehouse, GENERAL_KPI, FIRST)
    inserts = make_delivery(1, 2, date=THIRD, pulocationid=7), make_delivery(
        2, 2, date=THIRD
    )
    apply_syncs(*inserts)
    assert warehouse.read(GENERAL_KPI).count() == 4

    update = make_delivery(1, 3, date=SECOND, taxi="Yellow")
    delete = make_delivery(2, 3, is_deleted=True)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BucketedTable, "upsert", raise_interrupt)
        apply_syncs(update, delete)
    apply_syncs(update, delete, *inserts, make_delivery(1, 4, extra=None))
    for table in (GENERAL_KPI, MAP_ANALYSIS):
        published_df = warehouse.read(table).select("full_date", "taxi")
        assert_same_rows(
            published_df, [(FIRST, "YELLOW"), (SECOND, "YELLOW"), (SECOND, "Yellow")]
        )
    keys_df = warehouse.read(FACT).select("date_id", "taxi_id", "record_id")
    assert_same_rows(keys_df, [(1, 1, None), (2, 1, None), (2, 2, 1)])
    assert (
        first_day_files
        and list_partition_files(warehouse, GENERAL_KPI, FIRST) == first_day_files
    )
    with pytest.raises(ValueError, match="follows the loader"):
        RefreshJob(*feeds.values(), warehouse).run()
