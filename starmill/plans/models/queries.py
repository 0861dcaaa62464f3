"""Train and apply the models. Predictions are made on held-out trips."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import inputs
from starmill.plans.layout import PICKUP
from starmill.plans.models import anomalies, demand, duration, rate_codes, tariff, tips
from starmill.plans.models.features import TRAINING_CUTOFF, is_training_period
from starmill.plans.trips import (
    ROUTE,
    bronze_rows,
    has_plausible_duration_and_distance,
    trip_duration_seconds,
)
from starmill.sources.folders import VersionedFolder
from starmill.sources.scratch import create_scratch_folder
from starmill.sources.warehouse import Warehouse


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective base fare and per-mile and per-minute rates for each taxi colour."""
    return tariff.fit_tariffs(inputs.trips(spark, data_dir))


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a trip duration model, then score the held-out trips with the saved model."""
    plausible_trips = inputs.trips(spark, data_dir).filter(
        has_plausible_duration_and_distance()
    )
    is_training = is_training_period("pickup_datetime", TRAINING_CUTOFF)
    model_store = VersionedFolder(spark, create_scratch_folder(spark, "duration-model"))
    duration.train(plausible_trips.filter(is_training), model_store)
    actual_minutes = (trip_duration_seconds() / 60).alias("actual_minutes")
    return duration.predict(plausible_trips.filter(~is_training), model_store).select(
        "taxi",
        "pickup_datetime",
        *ROUTE,
        "trip_distance",
        actual_minutes,
        "predicted_minutes",
    )


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted tip probability and actual outcome for each held-out trip paid by card."""
    card_trips = tips.get_card_trips(inputs.trips(spark, data_dir))
    is_training = is_training_period("pickup_datetime", TRAINING_CUTOFF)
    return tips.predict(
        card_trips.filter(~is_training), tips.train(card_trips.filter(is_training))
    ).select(
        "taxi", "pickup_datetime", *ROUTE, "fare_amount", "tipped", "tip_probability"
    )


def ratecode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rate codes, and also predict the codes of held-out rows for evaluation."""
    return rate_codes.impute_rate_codes(
        bronze_rows(inputs.bronze(spark, data_dir))
    ).select(
        "dataset",
        PICKUP,
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "ratecodeid",
        "predicted_ratecodeid",
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly pickups for each borough."""
    return demand.forecast_week(inputs.trips(spark, data_dir))


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile."""
    return demand.cluster_zones_by_hourly_demand(inputs.trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the anomaly model and return each trip's anomaly score and top contributing feature."""
    trips = inputs.trips(spark, data_dir)
    model_df = Warehouse.scratch(spark).replace(
        anomalies.ANOMALY_MODEL_TABLE, anomalies.fit_anomaly_model(trips)
    )
    return anomalies.score_trips(trips, model_df).select(
        "taxi",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "anomaly_score",
        "main_reason",
    )
