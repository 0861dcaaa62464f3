"""Estimate each taxi type's tariff by least squares, using moments computed in a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from starmill.plans.trips import (
    has_plausible_duration_and_distance,
    trip_duration_seconds,
)
from starmill.plans.vocabulary import STANDARD_RATE

MAX_FARE = 500

# Fractions of unexplained variance at or below these tolerances are treated as rounding error.
_COLLINEARITY_TOLERANCE = 1e-10
_PERFECT_FIT_TOLERANCE = 1e-13


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit a base fare and per-mile and per-minute rates to the standard-rate fares of each taxi type.

    The coefficients and ``rmse`` are null when distance and duration are collinear, as there is no unique fit.
    """
    fare = col("fare_amount")
    metered_trips = trips.filter(
        (col("ratecode_id") == STANDARD_RATE)
        & (fare > 0)
        & (fare <= MAX_FARE)
        & has_plausible_duration_and_distance()
    )
    moments = (
        metered_trips.select(
            "taxi",
            col("trip_distance").alias("miles"),
            (trip_duration_seconds() / 60).alias("minutes"),
            fare.cast("double").alias("fare"),
        )
        .groupBy("taxi")
        .agg(
            count("*").alias("trips"),
            (
                (F.min("miles") < F.max("miles"))
                & (F.min("minutes") < F.max("minutes"))
            ).alias("both_vary"),
            *[avg(name).alias(f"mean_{name}") for name in ("miles", "minutes", "fare")],
            *[
                var_pop(name).alias(f"var_{name}")
                for name in ("miles", "minutes", "fare")
            ],
            covar_pop("miles", "minutes").alias("miles_minutes"),
            covar_pop("miles", "fare").alias("miles_fare"),
            covar_pop("minutes", "fare").alias("minutes_fare"),
        )
    )

    variance_product = moments.var_miles * moments.var_minutes
    determinant = variance_product - moments.miles_minutes**2
    safe_determinant = when(
        moments.both_vary & (determinant > _COLLINEARITY_TOLERANCE * variance_product),
        determinant,
    )
    per_mile = (
        moments.miles_fare * moments.var_minutes
        - moments.minutes_fare * moments.miles_minutes
    ) / safe_determinant
    per_minute = (
        moments.minutes_fare * moments.var_miles
        - moments.miles_fare * moments.miles_minutes
    ) / safe_determinant
    base_fare = (
        moments.mean_fare
        - per_mile * moments.mean_miles
        - per_minute * moments.mean_minutes
    )
    residual_variance = (
        moments.var_fare
        - per_mile * moments.miles_fare
        - per_minute * moments.minutes_fare
    )
    # Three points are always coplanar, so the fit is exact.
    is_perfect_fit = (moments.trips == 3) | (
        residual_variance <= _PERFECT_FIT_TOLERANCE * moments.var_fare
    )
    return moments.select(
        "taxi",
        "trips",
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        when(
            safe_determinant.isNotNull(),
            when(is_perfect_fit, 0.0).otherwise(sqrt(residual_variance)),
        ).alias("rmse"),
    )
