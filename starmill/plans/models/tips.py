"""Predict tip probability with logistic regression. Meters only record tips paid by card."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, hour

from starmill.plans.models.features import (
    fit_to_convergence,
    build_feature_hasher,
    get_ridge_params,
    log_bucket,
)
from starmill.plans.vocabulary import BOROUGH, CARD_PAYMENT
from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import checkpoint

_CATEGORICAL_FEATURES = (
    "taxi",
    "vendor_id",
    "ratecode_id",
    "pickup_location_id",
    "borough",
    "hour",
    "fare_band",
)


def get_card_trips(trips: DataFrame) -> DataFrame:
    """Return card-paid trips with a positive fare, adding a boolean ``tipped`` label."""
    paid_by_card = (col("payment_type") == CARD_PAYMENT) & (col("fare_amount") > 0)
    return trips.filter(paid_by_card).withColumn("tipped", col("tip_amount") > 0)


def train(training_df: DataFrame) -> PipelineModel:
    """Fit the model to the output of ``get_card_trips``."""
    weighted_examples = (
        training_df.withColumns(_features())
        .groupBy(*_CATEGORICAL_FEATURES, col("tipped").cast("double").alias("label"))
        .agg(count("*").alias("trips"))
    )
    # Add one row with null features per class so the fit is defined even if a class is missing.
    prior = create_literal_df(
        weighted_examples.sparkSession, [(0.0, 1), (1.0, 1)], "label double, trips long"
    )
    weighted_examples = checkpoint(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )
    regression = LogisticRegression(
        **get_ridge_params(weighted_examples, prior_trips=4)
    )
    return fit_to_convergence(
        build_feature_hasher(_CATEGORICAL_FEATURES), regression, weighted_examples
    )


def predict(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``tip_probability``. The tip and total amounts are not used as features."""
    predictions = model.transform(trips.withColumns(_features()))
    return predictions.select(
        *trips.columns, vector_to_array(col("probability"))[1].alias("tip_probability")
    )


def _features() -> dict[str, Column]:
    return {
        "borough": BOROUGH.of(col("pickup_location_id")),
        "hour": hour("pickup_datetime"),
        "fare_band": log_bucket(col("fare_amount"), bands_per_doubling=1),
    }
