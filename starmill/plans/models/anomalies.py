"""Compute trip anomaly scores and identify the top contributing feature."""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmill.functions.clock import to_calendar_date, month_start
from starmill.operators.frequencies import (
    AnomalyFeature,
    fit_surprisal_model,
    score_surprisal,
)
from starmill.plans.models.features import corridor, hour_slot, log_bucket
from starmill.plans.trips import trip_duration_seconds

ANOMALY_MODEL_TABLE = "normal_trip_model"

# Two buckets per doubling. In natural log units, a value 10x too large is penalized like one that is 10x rarer.
_BAND_WIDTH = log(2) / 2

# Each feature is conditioned on comparable trips: a normal fare for ten miles is anomalous for one mile.
ANOMALY_FEATURES = {
    "month": AnomalyFeature("month", given=["taxi"]),
    "hour": AnomalyFeature("hour_slot", given=["taxi"]),
    "zones": AnomalyFeature("corridor", given=["taxi"]),
    "distance": AnomalyFeature("distance_band", given=["corridor"], step=_BAND_WIDTH),
    "duration": AnomalyFeature(
        "duration_band", given=["distance_band"], step=_BAND_WIDTH
    ),
    "fare": AnomalyFeature(
        "fare_band", given=["distance_band", "ratecode_id"], step=_BAND_WIDTH
    ),
    "tip": AnomalyFeature(
        "tip_band", given=["fare_band", "payment_type"], step=_BAND_WIDTH
    ),
    "surcharges": AnomalyFeature(
        "surcharge_band", given=["taxi", "fare_band"], step=_BAND_WIDTH
    ),
}


def fit_anomaly_model(trips: DataFrame) -> DataFrame:
    """Fit the surprisal of each feature value. The model size doesn't grow with the number of trips."""
    return fit_surprisal_model(_add_features(trips), ANOMALY_FEATURES)


def score_trips(trips: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``main_reason``. A trip that is typical in every feature scores 0."""
    return score_surprisal(_add_features(trips), model_df, ANOMALY_FEATURES).select(
        *trips.columns,
        col("score").alias("anomaly_score"),
        col("reason").alias("main_reason")
    )


def _add_features(trips: DataFrame) -> DataFrame:
    pickup = col("pickup_datetime")
    fare = col("fare_amount")
    tip = col("tip_amount")
    return trips.withColumns(
        {
            "month": month_start(to_calendar_date(pickup)),
            "hour_slot": hour_slot(pickup),
            "corridor": corridor(),
            "distance_band": log_bucket(col("trip_distance")),
            "duration_band": log_bucket(trip_duration_seconds() / 60),
            "fare_band": log_bucket(fare),
            "tip_band": log_bucket(tip),
            "surcharge_band": log_bucket(col("total_amount") - fare - tip),
        }
    )
