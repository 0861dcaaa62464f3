"""Frequency-based models: fitting is a single aggregation, and inference is a few lookup joins.

They accept features of any type, treat null as a regular value, and have no limit on feature or label
cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    when,
)

from starmill.functions.logic import sum_columns, row_hash
from starmill.operators.joins import broadcast_if_small, lookup
from starmill.operators.profiling import count_row_occurrences
from starmill.sources.scratch import materialize

# Cap on the distance penalty added to a surprisal. NaN and infinite values get the full penalty.
_MAX_DISTANCE_PENALTY = 20.0


def predict_most_frequent_label(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    name: str,
    min_support: int = 3,
) -> DataFrame:
    """Add a prediction column ``name`` with the most frequent label among the matching training rows.

    ``features`` are ordered from most to least important. If no label has ``min_support`` training rows
    that match a row on all features, the model backs off by dropping the last feature, until none remain.
    The prediction is null only if the training set is empty.
    """
    counts = materialize(
        train_df.groupBy(*features, label).agg(count("*").alias("_examples"))
    )

    def get_top_labels(group_cols: Sequence[str]) -> DataFrame:
        label_counts = counts.groupBy(*group_cols, label).agg(
            F.sum("_examples").alias("_examples")
        )
        top_label = min_by(label, struct(-col("_examples"), label))
        return label_counts.groupBy(*group_cols).agg(
            top_label.alias("_label"), F.max("_examples").alias("_support")
        )

    predicted_df, prediction_cols = df, []
    for depth in range(len(features), 0, -1):
        # A struct join key is null-safe: null fields compare as equal.
        key = struct(*features[:depth])
        prediction_col = f"_guess_{depth}"
        rules = (
            get_top_labels(features[:depth])
            .filter(col("_support") >= min_support)
            .withColumn("_key", key)
        )
        predicted_df = lookup(
            predicted_df.withColumn("_key", key),
            rules,
            {"_key": "_key"},
            {prediction_col: "_label"},
            "left",
        )
        prediction_cols.append(prediction_col)
    fallback_label = lit(get_top_labels([]).first()["_label"])
    return predicted_df.select(
        *df.columns, coalesce(*prediction_cols, fallback_label).alias(name)
    )


@dataclass(frozen=True)
class AnomalyFeature:
    """A feature for anomaly scoring: the ``value`` column, conditioned on the ``given`` columns.

    For numeric values, ``step`` is the surprisal added per unit of distance from the mode.
    """

    value: str
    given: Sequence[str]
    step: float = 0.0

    def cell(self) -> Column:
        """Return a hash key for the combination of value and context."""
        return row_hash([*self.given, self.value])

    def position(self) -> Column:
        """Return the value scaled to surprisal units."""
        return col(self.value) * self.step if self.step else lit(0.0)


def fit_surprisal_model(
    df: DataFrame, features: Mapping[str, AnomalyFeature]
) -> DataFrame:
    """Compute the surprisal (``surprise``) for each feature (``aspect``) and ``cell``.

    Surprisal is the log ratio of the mode's frequency to the value's frequency within its context
    (Goldstein and Dengel, "Histogram-based Outlier Score", 2012), plus a penalty for distance from the mode.
    Frequency alone would rank a small one-off deviation above a large error that occurs daily.
    """
    cells = [
        struct(
            lit(name).alias("aspect"),
            row_hash(feature.given).alias("context"),
            feature.cell().alias("cell"),
            feature.position().alias("position"),
        )
        for name, feature in features.items()
    ]
    counts = materialize(
        count_row_occurrences(df.select(inline(array(*cells))), "rows")
    )
    modes = counts.groupBy("aspect", "context").agg(
        F.max(struct("rows", "position")).alias("peak")
    )
    distance = least(
        F.abs(col("position") - col("peak.position")), lit(_MAX_DISTANCE_PENALTY)
    )
    return counts.join(broadcast_if_small(modes), ["aspect", "context"]).select(
        "aspect",
        "cell",
        (log(col("peak.rows") / col("rows")) + distance).alias("surprise"),
    )


def score_surprisal(
    df: DataFrame, model: DataFrame, features: Mapping[str, AnomalyFeature]
) -> DataFrame:
    """Add an anomaly ``score`` and a ``reason`` column naming the top contributing feature.

    The score is the L2 norm of the surprisals, so one extreme feature outweighs several mild ones.
    Combinations missing from the stored ``model`` are assigned its maximum surprisal.
    """
    unseen_surprisal = lit(model.agg(F.max("surprise")).first()[0] or 0.0)
    scored_df, surprisals = df, {}
    for name, feature in features.items():
        feature_model = model.filter(col("aspect") == name)
        keyed_df = scored_df.withColumn("_cell", feature.cell())
        scored_df = lookup(
            keyed_df, feature_model, {"_cell": "cell"}, {f"_{name}": "surprise"}, "left"
        )
        surprisals[name] = coalesce(f"_{name}", unseen_surprisal)
    top_feature = array_max(
        array(
            *[
                struct(value.alias("surprise"), lit(name).alias("aspect"))
                for name, value in surprisals.items()
            ]
        )
    )
    score = sqrt(sum_columns(value * value for value in surprisals.values()))
    return scored_df.select(
        *df.columns,
        score.alias("score"),
        when(score > 0, top_feature["aspect"]).alias("reason"),
    )
