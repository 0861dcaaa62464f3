"""Measure drift in column distributions between an old and a new table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from starmill.functions.logic import safe_divide
from starmill.operators.ordered import add_running_totals
from starmill.operators.profiling import SLOT_TYPES, has_value, value_counts
from starmill.operators.shaping import union_with_source_label
from starmill.sources.parquet import create_literal_df

# For categorical columns: half the sum of absolute differences between each value's proportions.
TOTAL_VARIATION = "total_variation"
# For numeric columns: the maximum absolute difference between the empirical CDFs.
KOLMOGOROV_SMIRNOV = "kolmogorov_smirnov"


def compute_distribution_distances(
    old_df: DataFrame, new_df: DataFrame, metrics: Mapping[str, str]
) -> DataFrame:
    """Return one row per column in ``metrics``, with both non-null counts and the distance between distributions.

    Distances are exact and range from 0 to 1; they are null if either side has no non-null values.
    """
    combined = union_with_source_label(
        {"old": old_df, "new": new_df}, list(metrics), label="side"
    )
    counts = (
        value_counts(combined, list(metrics), by=["side"])
        .filter(has_value())
        .groupBy("column_name", *SLOT_TYPES)
        .agg(*[_side_row_count(side).alias(side) for side in ("old", "new")])
    )
    distances = (
        add_running_totals(counts, ["column_name"], list(SLOT_TYPES), ["old", "new"])
        .groupBy("column_name")
        .agg(
            F.sum("old").alias("old_values"),
            F.sum("new").alias("new_values"),
            (F.sum(_abs_proportion_diff("old", "new")) / 2).alias(TOTAL_VARIATION),
            F.max(_abs_proportion_diff("old_so_far", "new_so_far")).alias(
                KOLMOGOROV_SMIRNOV
            ),
        )
    )
    requested_metrics = create_literal_df(
        old_df.sparkSession, metrics.items(), "column_name string, measure string"
    )
    distance = coalesce(
        *[
            when(col("measure") == name, col(name))
            for name in (TOTAL_VARIATION, KOLMOGOROV_SMIRNOV)
        ]
    )
    return (
        requested_metrics.join(distances, "column_name", "left")
        .fillna(0, ["old_values", "new_values"])
        .select(
            "column_name",
            "measure",
            "old_values",
            "new_values",
            distance.alias("distance"),
        )
    )


def _side_row_count(side: str) -> Column:
    return F.sum(when(col("side") == side, col("row_count")).otherwise(0))


def _abs_proportion_diff(old_count_col: str, new_count_col: str) -> Column:
    return F.abs(
        safe_divide(col(old_count_col), col("old_in_group"))
        - safe_divide(col(new_count_col), col("new_in_group"))
    )
