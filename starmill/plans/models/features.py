"""Coarse-grained trip features whose combined cardinality doesn't grow with the number of trips."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    hour,
    isnotnull,
    log2,
    rint,
    signum,
    when,
)

from starmill.functions.clock import to_calendar_date, is_weekend, timestamp_ntz_literal
from starmill.plans.vocabulary import AIRPORT_ZONES, BOROUGH

# Models are trained on pickups before this timestamp and applied to the rest.
TRAINING_CUTOFF = datetime(2024, 3, 15)

# Large enough to hash a few hundred categories with very few collisions.
_NUM_HASHED_FEATURES = 1 << 15
# Iteration limit; training normally converges long before reaching it.
MOST_ITERATIONS = 2_000


def build_feature_hasher(
    categorical_columns: Sequence[str], numeric_columns: Sequence[str] = ()
) -> FeatureHasher:
    """Build a stage that hashes columns into ``features``. It needs no fitting and handles unseen categories."""
    return FeatureHasher(
        inputCols=[*categorical_columns, *numeric_columns],
        categoricalCols=list(categorical_columns),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )


def get_ridge_params(aggregated_df: DataFrame, prior_trips: float) -> dict[str, object]:
    """Return parameters for a linear model on aggregated rows weighted by ``trips``.

    The L2 penalty has the weight of ``prior_trips`` trips, so it shrinks the coefficients of rare categories and
    weakens as the data grows.
    """
    reg_param = prior_trips / aggregated_df.agg(F.sum("trips")).first()[0]
    return {
        "weightCol": "trips",
        "regParam": reg_param,
        "standardization": False,
        "tol": 1e-4,
    }


def fit_to_convergence(
    hasher: FeatureHasher, regression: Estimator, aggregated_df: DataFrame
) -> PipelineModel:
    """Fit a linear model on hashed features, raising ``ArithmeticError`` if it doesn't converge."""
    model = Pipeline(stages=[hasher, regression.setMaxIter(MOST_ITERATIONS)]).fit(
        aggregated_df
    )
    if model.stages[-1].summary.totalIterations >= MOST_ITERATIONS:
        raise ArithmeticError(
            f"The model has not converged after {MOST_ITERATIONS} iterations"
        )
    return model


def is_training_period(pickup_column: str, cutoff: datetime) -> Column:
    """Return whether the pickup time is non-null and before the training cutoff. The result is never null."""
    return isnotnull(pickup_column) & (
        col(pickup_column) < timestamp_ntz_literal(cutoff)
    )


def log_bucket(number: Column, bands_per_doubling: int = 2) -> Column:
    """Bucket a number on a signed log scale. Zero, NaN and each infinity get their own bucket."""
    number = number.cast("double")
    return signum(number) * (rint(log2(F.abs(number) + 1) * bands_per_doubling) + 1)


def hour_slot(moment: Column) -> Column:
    """Encode the hour of day as 0-23 on working days and 24-47 at weekends."""
    return hour(moment) + 24 * is_weekend(to_calendar_date(moment)).cast("int")


def airport_id_or_zero(zone: Column) -> Column:
    """Return the zone id if the zone is an airport, otherwise 0."""
    return when(zone.isin(*AIRPORT_ZONES), zone).otherwise(0)


def corridor() -> Column:
    """Build an origin-destination key, using the zone id for airports and the borough otherwise."""
    zones = [col("pickup_location_id"), col("dropoff_location_id")]
    areas = [
        when(zone.isin(*AIRPORT_ZONES), zone.cast("string")).otherwise(BOROUGH.of(zone))
        for zone in zones
    ]
    return concat_ws(">", *areas)
