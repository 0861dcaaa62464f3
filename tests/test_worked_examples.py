"""Boundary tests for report, audit and monitoring queries, using small inputs and hand-calculated expected results.

All test data is synthetic, including the malformed amounts. The default trip is a yellow taxi trip from zone 42 to 137
on Sunday, 7 January 2024 from 08:15 to 08:25, with a distance of 2 miles, a fare of 12.50 and a total of 21.04.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import nan

import pytest

from starmill.catalog import get_all_queries
from starmill.plans.layout import CHARGES, DROPOFF, PICKUP
from tests.builders import make_bronze_trip, make_delivery, make_raw_trip, write_tables
from tests.comparison import assert_same_rows, collect_rows

DAY = date(2024, 1, 7)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, yellow=(), green=(), **tables):
        return get_all_queries()[name](
            spark,
            write_tables(tmp_path, bronze_yellow=yellow, bronze_green=green, **tables),
        )

    return run_query


def at(hour, minute=0, day=7):
    return datetime(2024, 1, day, hour, minute)


def make_trip_between(pickup_time, dropoff_time, **overrides):
    return make_bronze_trip(**{PICKUP: pickup_time, DROPOFF: dropoff_time}, **overrides)


def make_fare_only_trip(fare, **overrides):
    """Build a bronze trip with the given fare and all other charges defaulting to zero."""
    return make_bronze_trip(
        **dict.fromkeys(CHARGES, "0") | {"fare_amount": str(fare)} | overrides
    )


def test_rows_are_sorted_by_pickup_with_nulls_last(run):
    pickup_times = [at(9), None, at(23, day=6), at(9) - ONE_MICROSECOND, at(9)]
    sorted_df = run(
        "sort_rows",
        raw_yellow=[make_raw_trip() | {PICKUP: time} for time in pickup_times],
    )
    assert sorted_df.toArrow()[PICKUP].to_pylist() == [
        at(23, day=6),
        at(9) - ONE_MICROSECOND,
        at(9),
        at(9),
        None,
    ]


def test_daily_kpis_include_duplicates_and_reversals_but_exclude_incomplete_rows(run):
    trips = [
        make_bronze_trip(),
        make_bronze_trip(),
        make_fare_only_trip("-0,995"),
        make_bronze_trip(vendorid=None),
        make_bronze_trip(extra=""),
    ]
    expected = (DAY, "YELLOW", 3, Decimal("41.08"), 24, 5, Decimal("0.60"), 6.0, 8.0)
    assert_same_rows(run("kpi_daily", trips), [expected])


def test_kpi_cube_counts_distinct_routes_across_taxi_types(run):
    cube_df = run(
        "kpi_cube",
        [
            make_fare_only_trip(1),
            make_fare_only_trip(2, pulocationid=137, dolocationid=42),
        ],
        [make_fare_only_trip(4, taxi="GREEN")],
    )
    expected_cells = [
        ("YELLOW", "Manhattan", 1, 1, 1),
        ("YELLOW", "Brooklyn", 1, 2, 1),
        ("GREEN", "Manhattan", 1, 4, 1),
        ("YELLOW", None, 2, 3, 2),
        ("GREEN", None, 1, 4, 1),
        (None, "Manhattan", 2, 5, 1),
        (None, "Brooklyn", 1, 2, 1),
        (None, None, 3, 7, 2),
    ]
    assert_same_rows(
        cube_df,
        [
            (month, *cell)
            for month in (date(2024, 1, 1), None)
            for cell in expected_cells
        ],
    )


def test_kpi_trend_uses_seven_day_window_and_week_over_week_ratio(run):
    fare_by_date = {
        date(2024, 1, 25) + timedelta(offset): fare
        for offset, fare in [(0, 4), (1, 0), (6, 1), (7, 10), (8, 3)]
    }
    trend_df = run(
        "kpi_trend",
        [make_fare_only_trip(fare, date=day) for day, fare in fare_by_date.items()],
    ).orderBy("full_date")
    expected = [
        (4, 4, 4, None),
        (0, 4, 4, None),
        (1, 5, 5, None),
        (10, 10, 11, 2.5),
        (3, 13, 14, None),
    ]
    assert collect_rows(trend_df.drop("taxi", "full_date")) == expected


def test_payment_mix_tip_rate_is_null_when_fares_sum_to_zero(run):
    trips = [
        make_fare_only_trip(10, tip_amount="1"),
        make_fare_only_trip(30, tip_amount="5"),
    ]
    trips += [
        make_fare_only_trip(5, payment_type=9),
        make_fare_only_trip(-5, payment_type=9),
    ]
    expected = [
        ("High", 1, "Credit card", 2, 50.0, 6, 15.0),
        ("High", 9, "Unknown", 2, 50.0, 0, None),
        ("Medium", 1, "Credit card", 1, 100.0, 0, 0.0),
    ]
    assert_same_rows(
        run("payment_mix", [*trips, make_fare_only_trip(1, pulocationid=51)]).drop(
            "taxi"
        ),
        expected,
    )


def test_fare_percentiles_round_ranks_up(run):
    trips = [make_fare_only_trip(fare) for fare in range(1, 11)] + [
        make_fare_only_trip(fare, pulocationid=7) for fare in range(-1, 10)
    ]
    assert_same_rows(
        run("fare_percentiles", trips), [(42, 10, 5, 9, 10), (7, 11, 4, 8, 9)]
    )


def test_tied_zones_share_a_rank_and_next_rank_is_skipped(run):
    routes = [(1, 5), (1, 5), (100, 5), (100, 6), (7, 5)]
    trips = [
        make_fare_only_trip(1, pulocationid=pickup_zone, dolocationid=dropoff_zone)
        for pickup_zone, dropoff_zone in routes
    ]
    summary_df = run(
        "map_zone_summary",
        trips,
        [make_fare_only_trip(1, taxi="GREEN", pulocationid=101)],
    )
    expected = [
        (1, 2, 1, 40.0, 1),
        (100, 2, 2, 40.0, 1),
        (7, 1, 1, 20.0, 3),
        (101, 1, 1, 100.0, 1),
    ]
    columns = (
        "pickup_location_id",
        "trips",
        "destinations",
        "borough_percent",
        "borough_rank",
    )
    assert_same_rows(summary_df.select(*columns), expected)


def test_borough_flows_use_inclusive_zone_ranges(run):
    trips = [
        make_bronze_trip(dolocationid=zone)
        for zone in (0, 1, 100, 101, 200, 200, 201, 250, 251, 300, 301)
    ]
    assert_same_rows(
        run("borough_flows", trips), [("YELLOW", "Manhattan", 2, 3, 2, 2, 2, 11)]
    )


def test_top_routes_break_ties_by_zone_and_limit_to_ten(run):
    routes = [
        (9, 9),
        (9, 9),
        (2, 1),
        *((1, dropoff_zone) for dropoff_zone in range(9, 0, -1)),
    ]
    top_routes_df = run(
        "top_routes",
        [
            make_fare_only_trip(1, pulocationid=pickup_zone, dolocationid=dropoff_zone)
            for pickup_zone, dropoff_zone in routes
        ],
    )
    assert_same_rows(
        top_routes_df.drop("month_start", "taxi"),
        [(1, 9, 9, 2, 2), *((n + 1, 1, n, 1, 1) for n in range(1, 10))],
    )


def test_average_speed_includes_trips_of_exactly_1_and_180_minutes(run):
    eligible_trips = [
        make_trip_between(at(8), at(8, 1), trip_distance=81.0),
        make_trip_between(at(8), at(11), trip_distance=100.0, passenger_count=6.0),
    ]
    ineligible_trips = [
        make_trip_between(at(8), at(8, 1) - ONE_MICROSECOND),
        make_trip_between(at(8), at(11) + ONE_MICROSECOND),
        make_trip_between(at(8), at(9), trip_distance=0.0),
    ]
    expected = [
        ("YELLOW", "Sunday", 8, 5, 2.0, 2, 60.0),
        ("YELLOW", "Sunday", 9, 1, 1.0, 0, None),
    ]
    assert_same_rows(
        run(
            "weekday_hour_demand",
            [*eligible_trips, *ineligible_trips, make_trip_between(at(9), at(9))],
        ),
        expected,
    )


def test_peak_concurrency_treats_dropoff_time_as_exclusive(run):
    first_day_trips = [
        make_trip_between(at(8), at(9)),
        make_trip_between(at(9), at(10)),
        make_trip_between(at(9), at(9)),
        make_trip_between(at(23), at(1, day=8) + ONE_MICROSECOND),
    ]
    peaks_df = run(
        "peak_trips_in_progress",
        [*first_day_trips, make_trip_between(at(1, day=8), at(2, day=8))],
    )
    assert_same_rows(
        peaks_df,
        [("YELLOW", DAY, 1, at(8)), ("YELLOW", date(2024, 1, 8), 2, at(1, day=8))],
    )


def test_zone_running_balance_resets_at_midnight(run):
    balance_df = run(
        "zone_hourly_balance",
        [
            make_trip_between(at(22), at(23) - ONE_MICROSECOND),
            make_trip_between(at(23), at(0, day=8)),
        ],
    )
    expected_departures = [(42, at(22), 1, 0, -1, -1), (42, at(23), 1, 0, -1, -2)]
    assert_same_rows(
        balance_df,
        [
            *expected_departures,
            (137, at(22), 0, 1, 1, 1),
            (137, at(0, day=8), 0, 1, 1, 1),
        ],
    )


def test_next_pickup_matches_wait_of_exactly_one_hour_but_not_zero(run):
    arrivals = [
        make_trip_between(at(1), dropoff_time)
        for dropoff_time in (at(9) - ONE_MICROSECOND, at(9), at(9, 40), at(10))
    ]
    green_trip = make_trip_between(at(10, 5), at(11), pulocationid=137, taxi="GREEN")
    waits_df = run(
        "next_pickup_wait",
        [
            *arrivals,
            make_trip_between(at(10), at(11), pulocationid=137, dolocationid=7),
        ],
        [green_trip],
    )
    assert_same_rows(
        waits_df,
        [
            ("YELLOW", 137, 4, 2, 2400.0),
            ("YELLOW", 7, 1, 0, None),
            ("GREEN", 137, 1, 0, None),
        ],
    )


def test_column_profile_treats_nan_as_max_and_amounts_as_strings(run):
    distance_fare_pairs = [
        (nan, "12,5"),
        (-1.0, "12,50"),
        (-1.0, "\U0001f695" * 6),
        (None, None),
    ]
    profile_df = run(
        "column_profile",
        [
            make_bronze_trip(trip_distance=miles, fare_amount=fare)
            for miles, fare in distance_fare_pairs
        ],
    )
    expected = [
        ("bronze_yellow", "trip_distance", 1, 2, 2, -1.0, nan, None),
        ("bronze_yellow", "fare_amount", 1, 3, 1, None, None, 6),
        *(
            ("bronze_green", column, 0, 0, 0, None, None, None)
            for column in ("trip_distance", "fare_amount")
        ),
    ]
    assert_same_rows(
        profile_df.filter("column_name IN ('trip_distance', 'fare_amount')"), expected
    )


def test_deduplicates_within_each_dataset_by_exact_string_match(run):
    deduplicated_df = run(
        "dedupe_bronze",
        [make_bronze_trip(extra=raw_amount) for raw_amount in ("1", "1,0", None, None)],
        [make_bronze_trip()],
    )
    expected = [
        *(("bronze_yellow", *values) for values in [("1", 1), ("1,0", 1), (None, 2)]),
        ("bronze_green", "1", 1),
    ]
    assert_same_rows(deduplicated_df.select("dataset", "extra", "copies"), expected)


def test_rejected_rows_are_grouped_by_null_and_malformed_columns(run):
    later_date = date(2024, 2, 1)
    invalid_trips = [
        make_bronze_trip(vendorid=None, extra=None, mta_tax="", date=day)
        for day in (DAY, DAY, later_date)
    ]
    patterns_df = run(
        "reject_patterns",
        [
            *invalid_trips,
            make_bronze_trip(date=None),
            make_bronze_trip(total_amount="junk"),
        ],
    )
    expected = [
        ("extra,vendorid", "mta_tax", 3, 2, DAY, later_date),
        ("date", "", 1, 0, None, None),
    ]
    assert_same_rows(patterns_df.drop("dataset"), expected)


def test_fact_checks_pass_boundary_values_and_fail_out_of_range_values(run):
    boundary_trips = [
        make_trip_between(
            at(8), at(8, day=8), trip_distance=100.0, passenger_count=6.0
        ),
        make_fare_only_trip(0, store_and_fwd_flag="Y"),
    ]
    invalid_trips = [
        make_trip_between(
            at(8), at(8), trip_distance=0.0, passenger_count=0.0, store_and_fwd_flag="n"
        ),
        make_trip_between(
            at(8),
            at(8, day=8) + ONE_MICROSECOND,
            trip_distance=100.5,
            passenger_count=6.5,
            fare_amount="-8,55",
        ),
    ]
    violations = {
        "time_order": 1,
        "duration": 1,
        "distance": 2,
        "passengers": 2,
        "total": 1,
        "flag": 1,
        "date": 0,
    }
    expected = [
        (check_name, 4, count, 25.0 * count, count == 0)
        for check_name, count in violations.items()
    ]
    assert_same_rows(run("fact_checks", boundary_trips + invalid_trips), expected)


def test_money_audit_assigns_each_value_to_exactly_one_format(run):
    raw_amounts = [
        None,
        "",
        "1.234,50",
        "1000000000000",
        " 2,5 ",
        "-2,495",
        "7.",
        "999999999999",
    ]
    audit_df = run(
        "money_text_audit",
        [make_bronze_trip(extra=raw_amount) for raw_amount in raw_amounts],
    ).filter("column_name = 'extra'")
    expected_yellow = (
        "bronze_yellow",
        "extra",
        1,
        3,
        2,
        1,
        1,
        Decimal("-2.50"),
        999_999_999_999,
    )
    assert_same_rows(
        audit_df,
        [expected_yellow, ("bronze_green", "extra", 0, 0, 0, 0, 0, None, None)],
    )


def test_layer_reconciliation_rounds_both_amounts_from_raw_string(run):
    reconciliation_df = run(
        "layer_reconciliation",
        [
            make_fare_only_trip("0,495"),
            make_fare_only_trip("-1,5"),
            make_fare_only_trip("?"),
            make_fare_only_trip(1, date=None),
        ],
    )
    assert_same_rows(
        reconciliation_df.drop("dataset"),
        [(DAY, 3, 2, 1, -1, -2, -1), (None, 1, 0, 1, 0, 0, 0)],
    )


def test_mismatch_rate_excludes_null_and_malformed_totals(run):
    trips = [
        make_bronze_trip(total_amount=raw_amount)
        for raw_amount in ("21,04", "21,035", "18,54", "21,05", None, "?")
    ]
    expected = [
        (1, Decimal(difference), 1, 25.0, DAY, DAY) for difference in ("2.50", "-0.01")
    ]
    assert_same_rows(run("total_mismatch", trips).drop("dataset"), expected)


def test_each_reversal_cancels_at_most_one_original(run):
    netted_df = run(
        "net_reversals",
        [make_fare_only_trip(fare) for fare in (5, 5, -5, 8, -8, -8, -4, 9, 0)],
    )
    columns = ("amount", "originals", "reversals", "unmatched_reversals", "net_amount")
    assert_same_rows(
        netted_df.select(*columns),
        [(5, 2, 1, 0, 5), (8, 1, 2, 1, -8), (4, 0, 1, 1, -4)],
    )


def test_outliers_are_strictly_outside_iqr_bounds_even_when_iqr_is_zero(run):
    fares_by_zone = {
        1: [10] * 9 + ["10,01"],
        2: [7, "6,99", 10, 11, 11, 11, 11, 12, 15, "15,01"],
        3: [10] * 8 + [500, 0],
    }
    outliers_df = run(
        "fare_outliers",
        [
            make_fare_only_trip(fare, pulocationid=zone)
            for zone, fares in fares_by_zone.items()
            for fare in fares
        ],
    )
    expected = [
        (1, Decimal("10.01"), 10, 10),
        (2, Decimal("6.99"), 10, 12),
        (2, Decimal("15.01"), 10, 12),
    ]
    assert_same_rows(
        outliers_df.select("pickup_location_id", "fare_amount", "q1", "q3"), expected
    )


def test_daily_missing_check_fails_at_exactly_ten_percent_nulls(run):
    trips = [make_bronze_trip(extra=None), *[make_bronze_trip(extra="")] * 9]
    null_date_trips = [trip | {"date": None} for trip in [*trips, make_bronze_trip()]]
    checks_df = (
        run("daily_missing_checks", trips + null_date_trips)
        .filter("column_name = 'extra'")
        .drop("dataset", "column_name")
    )
    assert_same_rows(
        checks_df, [(DAY, 10, 1, 10.0, False), (None, 11, 1, 100 / 11, True)]
    )


def test_daily_volume_at_50_and_150_percent_of_baseline_is_normal(run):
    trip_counts = [3, 5, 2, 5, 6, 2, 6]
    trips = [
        make_bronze_trip(date=DAY + timedelta(weeks=week))
        for week, count in enumerate(trip_counts)
        for _ in range(count)
    ]
    daily_rows = collect_rows(
        run("daily_volume_anomalies", trips)
        .orderBy("full_date")
        .select("baseline", "status")
    )
    assert daily_rows == [
        *[(None, "unknown")] * 2,
        (4, "normal"),
        (3, "high"),
        (4, "normal"),
        (5, "low"),
        (3.5, "high"),
    ]


def test_vendor_gap_of_exactly_six_hours_is_not_reported(run):
    yellow_trips = [
        make_trip_between(at(0), None),
        make_trip_between(at(12) + ONE_MICROSECOND, None),
        make_trip_between(at(12) + ONE_MICROSECOND, None),
        make_trip_between(at(9), None, vendorid=2),
    ]
    gaps_df = run("vendor_silences", yellow_trips, [make_trip_between(at(6), None)])
    assert_same_rows(gaps_df, [(1, at(6), at(12) + ONE_MICROSECOND, 6 + 1e-6 / 3600)])


def test_orphan_key_check_ignores_superseded_and_deleted_records(run):
    deliveries = [
        make_delivery(1, 2, taxi="Yellow"),
        make_delivery(2, 2, taxi="Yellow", pulocationid=137, date=None),
    ]
    deliveries += [
        make_delivery(3, 2, payment_type=9),
        make_delivery(3, 3, dolocationid=7),
    ]
    deliveries += [make_delivery(4, 2, is_deleted=True, taxi="")]
    expected_counts = {"date": (1, 0, 0), "taxi": (0, 2, 1), "dolocationid": (0, 1, 1)}
    expected_counts |= dict.fromkeys(
        ("pulocationid", "payment_type", "passenger_count"), (0, 0, 0)
    )
    orphans_df = run("orphan_keys", [make_bronze_trip()], synced_trips=deliveries)
    assert_same_rows(
        orphans_df, [(column, 3, *counts) for column, counts in expected_counts.items()]
    )


def test_sync_lag_of_exactly_two_days_is_not_late(run):
    synced_at = datetime(2024, 4, 5)
    initial_deliveries = [
        make_delivery(lag_hours, 5, **{PICKUP: synced_at - timedelta(hours=lag_hours)})
        for lag_hours in (-1, 2, 48, 49)
    ]
    deliveries = [
        *initial_deliveries,
        initial_deliveries[0],
        make_delivery(7, 5) | {PICKUP: None},
        make_delivery(49, 6, is_deleted=True),
    ]
    expected = [
        ("yellow", synced_at, 5, 5, 2.0, 49.0, 1),
        ("yellow", datetime(2024, 4, 6), 1, 0, None, None, 0),
    ]
    assert_same_rows(run("sync_freshness", synced_trips=deliveries), expected)
