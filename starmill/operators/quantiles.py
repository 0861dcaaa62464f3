"""Compute exact percentiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmill.operators.ordered import add_running_totals


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count: str,
) -> DataFrame:
    """Return each group's row count, in the ``count`` column, and one column per named percentile.

    Uses the nearest-rank method: percentile p of n values is the one at rank ``ceil(p * n / 100)``, so it is
    always an observed value. Keys and values must not be null. Equal values are counted before the shuffle,
    whereas Spark's ``percentile`` holds every distinct value of a group in one task's memory.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_n"))
    rank = col("_n_so_far")
    group_size = col("_n_in_group")
    percentile_aggs = [
        F.min(when(rank * 100 >= group_size * percentile, col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        add_running_totals(counts, keys, [value_col], ["_n"])
        .groupBy(*keys)
        .agg(F.sum("_n").alias(count), *percentile_aggs)
    )
