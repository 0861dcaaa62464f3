"""Tests for models on synthetic trips with known ground truth."""

import random
from datetime import date, datetime, timedelta

import pytest

from starmill.operators.clustering import assign_clusters
from starmill.operators.frequencies import predict_most_frequent_label
from starmill.plans import inputs
from starmill.plans.layout import DROPOFF, PICKUP
from starmill.plans.models import anomalies, demand, duration, features, tariff, tips
from starmill.plans.trips import complete_trips, has_plausible_duration_and_distance
from tests.builders import make_bronze_trip, make_bronze_feeds, make_df
from tests.comparison import assert_same_rows, collect_rows


def make_metered_trip(miles, minutes, hour=12, **overrides):
    """Build a trip with a base fare of 3, plus 2 per mile and 0.5 per minute."""
    pickup = datetime(2024, 1, 10, hour)
    timestamps = {PICKUP: pickup, DROPOFF: pickup + timedelta(minutes=minutes)}
    return (
        make_bronze_trip(
            **timestamps,
            trip_distance=miles,
            fare_amount=f"{3 + 2 * miles + minutes / 2:.2f}",
        )
        | overrides
    )


def test_fit_tariffs_recovers_coefficients_unless_underdetermined(spark):
    trips = [
        make_metered_trip(miles, minutes)
        for miles, minutes in [(1.0, 5), (2.0, 7), (3.5, 30), (8.0, 21)]
    ]
    trips += [
        make_metered_trip(0.1 * step, 3 * step, taxi="one speed")
        for step in range(1, 30)
    ]
    trips += [
        make_metered_trip(0.1, minutes, taxi="one distance") for minutes in range(1, 30)
    ]
    tariffs_df = tariff.fit_tariffs(
        complete_trips(
            make_bronze_feeds(
                spark, trips, [make_metered_trip(1.0, 5, taxi="one trip")]
            )
        )
    )
    underdetermined = [
        (taxi, count, *[None] * 4)
        for taxi, count in [("one speed", 29), ("one distance", 29), ("one trip", 1)]
    ]
    assert_same_rows(tariffs_df, [("YELLOW", 4, 3.0, 2.0, 0.5, 0.0), *underdetermined])


def test_saved_duration_model_generalizes_rush_hour_to_unseen_zones(spark, warehouse):
    pace_by_hour = {3: 2, 17: 6}
    trips = [
        make_metered_trip(miles / 2, pace * miles / 2, hour)
        for miles in range(2, 20)
        for hour, pace in pace_by_hour.items()
    ]
    duration.train(
        complete_trips(make_bronze_feeds(spark, trips)), warehouse.folder("model")
    )
    test_df = complete_trips(
        make_bronze_feeds(
            spark,
            [make_metered_trip(4.0, 0, hour, pulocationid=9) for hour in pace_by_hour],
        )
    )
    predictions_df = duration.predict(
        test_df.drop("dropoff_datetime", "fare_amount"), warehouse.folder("model")
    )
    minutes = [
        row[0]
        for row in collect_rows(
            predictions_df.orderBy("pickup_datetime").select("predicted_minutes")
        )
    ]
    assert minutes == pytest.approx([8, 24], rel=0.05)


def test_predictions_fall_back_to_fewer_features(spark):
    examples = (
        [("a", 1, "x")] * 3
        + [("a", 2, "y")] * 4
        + [("a", 3, "rare")]
        + [(None, 1, "z")] * 5
    )
    train_df = make_df(spark, examples, "coarse string, fine int, label string")
    test_df = make_df(
        spark, [("a", 1), ("a", 3), (None, 9), ("new", 2)], "coarse string, fine int"
    )
    predictions_df = predict_most_frequent_label(
        train_df, test_df, test_df.columns, "label", "guess"
    )
    assert_same_rows(
        predictions_df, [("a", 1, "x"), ("a", 3, "y"), (None, 9, "z"), ("new", 2, "z")]
    )


def test_forecast_follows_weekly_seasonality_and_ignores_spikes_and_future_data(spark):
    start = date(2024, 3, 25)
    pickups = []
    for day_offset in range(-28, 7):
        pickup_time = datetime(2024, 3, 25, 8) + timedelta(days=day_offset)
        baseline_count = 30 if pickup_time.weekday() < 5 else 10
        pickups += [(42, pickup_time)] * (
            300 if day_offset == -6 or day_offset >= 0 else baseline_count
        )
    trips_df = make_df(
        spark, pickups, "pickup_location_id int, pickup_datetime timestamp_ntz"
    )
    forecast_df = (
        demand.forecast_week(trips_df, start)
        .filter("forecast_trips > 0")
        .select("hour_start", "forecast_trips")
    )
    assert_same_rows(
        forecast_df,
        [
            (datetime(2024, 3, 25 + day, 8), 30.0 if day < 5 else 10.0)
            for day in range(7)
        ],
    )


def test_forecast_uses_old_history_and_ignores_outlier_dates(spark):
    history = [
        (42, datetime(2023, 10, 1, 8) + timedelta(days=days))
        for days in range(90)
        for _ in range(30)
    ]
    outliers = [
        (42, datetime(2001, 1, 1, 3) + timedelta(days=5 * days)) for days in range(400)
    ]
    trips_df = make_df(
        spark,
        history + outliers,
        "pickup_location_id int, pickup_datetime timestamp_ntz",
    )
    forecast_df = (
        demand.forecast_week(trips_df)
        .filter("forecast_trips > 0")
        .select("hour_start", "forecast_trips")
    )
    assert_same_rows(
        forecast_df, [(datetime(2024, 3, 25 + day, 8), 30.0) for day in range(7)]
    )


def test_training_converges_to_tolerance_or_raises(
    spark, sample_dir, warehouse, monkeypatch
):
    trips_df = inputs.trips(spark, sample_dir)
    objective_history = (
        tips.train(tips.get_card_trips(trips_df)).stages[-1].summary.objectiveHistory
    )
    assert objective_history[-5] - objective_history[-1] < 1e-4 * objective_history[0]
    monkeypatch.setattr(features, "MOST_ITERATIONS", 3)
    with pytest.raises(ArithmeticError, match="not converged"):
        tips.train(tips.get_card_trips(trips_df))
    with pytest.raises(ArithmeticError, match="not converged"):
        duration.train(
            trips_df.filter(has_plausible_duration_and_distance()),
            warehouse.folder("model"),
        )


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    points_df = make_df(
        spark,
        [([0.0, 1.0],), ([0.0, 1.0],), ([1.0, 0.0],), ([0.5, 0.5],)],
        "point array<double>",
    )
    sizes_df = (
        assign_clusters(points_df, "point", 4)
        .groupBy("cluster", "distance")
        .count()
        .drop("cluster")
    )
    assert_same_rows(sizes_df, [(0.0, 2), (0.0, 1), (0.0, 1)])


def test_injected_anomalies_score_highest_with_correct_reason(spark, warehouse):
    rng = random.Random(4)
    normal_trips = [
        make_metered_trip(miles, 4 * miles)
        for miles in (rng.choice([1.0, 2.0, 4.0]) for _ in range(600))
    ]
    injected_trips = {
        "fare": make_metered_trip(2.0, 8, fare_amount="400"),
        "duration": make_metered_trip(2.0, 900, fare_amount="11"),
        "distance": make_metered_trip(2.0, 8, trip_distance=float("nan")),
        "tip": make_metered_trip(2.0, 8, tip_amount="150"),
        "hour": make_metered_trip(2.0, 8, hour=4),
        "zones": make_metered_trip(2.0, 8, dolocationid=999),
    }
    labelled_trips = [
        trip | {"store_and_fwd_flag": reason} for reason, trip in injected_trips.items()
    ]
    trips_df = warehouse.replace(
        "trips", complete_trips(make_bronze_feeds(spark, normal_trips + labelled_trips))
    )
    scored_df = anomalies.score_trips(
        trips_df, warehouse.replace("model", anomalies.fit_anomaly_model(trips_df))
    )
    top_df = scored_df.orderBy(scored_df.anomaly_score.desc()).limit(
        len(injected_trips)
    )
    assert_same_rows(
        top_df.select("store_and_fwd_flag", "main_reason"),
        [(reason, reason) for reason in injected_trips],
    )
