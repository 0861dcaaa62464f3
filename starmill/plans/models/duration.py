"""Predict trip duration from features available at pickup time.

The model is a ridge regression on log minutes per mile, so distance, hour and zones have multiplicative
effects, and an unseen zone has no effect. Averaging in log space approximates the median, which suits
absolute error.
"""

from math import log

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit

from starmill.plans.models.features import (
    corridor,
    fit_to_convergence,
    build_feature_hasher,
    hour_slot,
    get_ridge_params,
    log_bucket,
)
from starmill.plans.trips import MAX_MINUTES, MIN_MINUTES, ROUTE, trip_duration_seconds
from starmill.sources.folders import VersionedFolder
from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import checkpoint

_CATEGORICAL_FEATURES = ("taxi", *ROUTE, "corridor", "hour_slot", "distance_band")
# Fallback prediction when the training set is empty.
_TYPICAL_MINUTES_PER_MILE = 5.0


def train(trips: DataFrame, target: VersionedFolder) -> None:
    """Fit the model to trips of plausible duration and distance, and publish it as the current version."""
    aggregated_df = checkpoint(
        trips.withColumns(_features())
        .groupBy(*_CATEGORICAL_FEATURES)
        .agg(
            avg("log_miles").alias("log_miles"),
            avg(F.log(trip_duration_seconds() / 60) - col("log_miles")).alias("label"),
            count("*").alias("trips"),
        )
    )
    if aggregated_df.isEmpty():
        prior = [(0.0, log(_TYPICAL_MINUTES_PER_MILE), 1)]
        aggregated_df = aggregated_df.unionByName(
            create_literal_df(
                aggregated_df.sparkSession,
                prior,
                "log_miles double, label double, trips long",
            ),
            allowMissingColumns=True,
        )
    regression = LinearRegression(
        solver="l-bfgs", **get_ridge_params(aggregated_df, prior_trips=1)
    )
    model = fit_to_convergence(
        build_feature_hasher(_CATEGORICAL_FEATURES, ["log_miles"]),
        regression,
        aggregated_df,
    )
    target.publish(lambda path: model.save(f"{path}/model"))


def predict(trips: DataFrame, source: VersionedFolder) -> DataFrame:
    """Add ``predicted_minutes`` using the saved model. Requires taxi colour, pickup time, zones and distance."""
    version = source.current()
    if version is None:
        raise LookupError("No duration model has been trained yet")
    scored_df = PipelineModel.load(f"{version.path}/model").transform(
        trips.withColumns(_features())
    )
    minutes = exp(col("prediction") + col("log_miles"))
    clamped_minutes = least(greatest(minutes, lit(MIN_MINUTES)), lit(MAX_MINUTES))
    return scored_df.select(*trips.columns, clamped_minutes.alias("predicted_minutes"))


def _features() -> dict[str, Column]:
    miles = col("trip_distance")
    return {
        "corridor": corridor(),
        "hour_slot": hour_slot(col("pickup_datetime")),
        "distance_band": log_bucket(miles),
        "log_miles": F.log(greatest(miles, lit(0.01))),
    }
