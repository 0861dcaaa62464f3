"""Impute missing rate codes from each trip's fare, tax and airport features."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from starmill.functions.money import parse_money
from starmill.operators.frequencies import predict_most_frequent_label
from starmill.plans.layout import PICKUP
from starmill.plans.models.features import (
    TRAINING_CUTOFF,
    airport_id_or_zero,
    is_training_period,
)


def impute_rate_codes(
    bronze_df: DataFrame, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on labelled bronze rows before the cutoff and return all other rows with ``predicted_ratecodeid``.

    Airport zones, a waived tax, and flat or negotiated fares indicate special rates. The absolute fare is
    used because a reversal has the same rate code as the original trip.
    """
    abs_fare = F.abs(parse_money(col("fare_amount")))
    features = {
        "tax_waived": parse_money(col("mta_tax")).eqNullSafe(0),
        "whole_fare": abs_fare % 1 == 0,
        "dropoff_airport": airport_id_or_zero(col("dolocationid")),
        "pickup_airport": airport_id_or_zero(col("pulocationid")),
        "fare": abs_fare,
    }
    features_df = bronze_df.withColumns(features)
    is_training_row = isnotnull("ratecodeid") & is_training_period(
        PICKUP, training_cutoff
    )
    predictions = predict_most_frequent_label(
        features_df.filter(is_training_row),
        features_df.filter(~is_training_row),
        list(features),
        label="ratecodeid",
        name="predicted_ratecodeid",
    )
    return predictions.drop(*features)
