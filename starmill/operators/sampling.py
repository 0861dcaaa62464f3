"""Deterministic fixed-size random sampling, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    asc_nulls_first,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmill.functions.logic import row_hash
from starmill.operators.joins import broadcast_if_small, skew_aware_join
from starmill.operators.profiling import count_row_occurrences
from starmill.sources.scratch import materialize

_CELLS_PER_GROUP = 65_536


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, draw_col: str, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, or all rows of a smaller group.

    Sampling is uniform, and duplicate rows are separate candidates. The result contains the keys, the
    draw number as ``draw_col``, and the remaining columns. Keys must not be null.

    Each group's rows are hashed into buckets, which defines an order without a sort. Positions in that
    order are sampled using only the bucket sizes, and only the few selected buckets are shuffled.
    """
    bucket_keys = [*keys, "_cell"]
    bucketed_df = df.withColumn(
        "_cell", pmod(row_hash(df.columns), lit(_CELLS_PER_GROUP))
    )
    bucket_sizes = materialize(
        bucketed_df.groupBy(*bucket_keys).agg(count("*").alias("_size"))
    )
    draws = materialize(_draw(bucket_sizes, keys, sample_size, draw_col, seed))

    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*df.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = count_row_occurrences(
        skew_aware_join(bucketed_df, draws, bucket_keys, "left_semi"), "_copies"
    )
    end_offset = col("_end")
    return (
        candidates.withColumn("_end", F.sum("_copies").over(bucket_window))
        .join(broadcast_if_small(draws), bucket_keys)
        .filter(
            (col("_offset") >= end_offset - col("_copies"))
            & (col("_offset") < end_offset)
        )
        .select(
            *keys, draw_col, *[column for column in df.columns if column not in keys]
        )
    )


def _draw(
    bucket_sizes: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    draw_col: str,
    seed: int,
) -> DataFrame:
    """Sample positions in each group and map each one to a bucket and an offset within it."""
    positions = _sample_distinct_positions(
        col("_rows"), sample_size, [lit(seed), *map(col, keys)]
    )
    draws = (
        bucket_sizes.groupBy(*keys)
        .agg(F.sum("_size").alias("_rows"))
        .select(*keys, posexplode(positions).alias("_draw", "_position"))
    )
    # A group has a fixed number of buckets and draws, so these windows are bounded in size.
    group_window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    bucket_starts = bucket_sizes.withColumn(
        "_position", F.sum("_size").over(group_window.orderBy("_cell")) - col("_size")
    )
    position_window = group_window.orderBy("_position", asc_nulls_first("_draw"))
    bucket = last(
        when(isnull("_draw"), struct("_cell", "_position")), ignorenulls=True
    ).over(position_window)
    return (
        bucket_starts.unionByName(draws, allowMissingColumns=True)
        .withColumn("_home", bucket)
        .filter(isnotnull("_draw"))
        .select(
            *keys,
            "_home._cell",
            (col("_position") - col("_home._position")).alias("_offset"),
            (col("_draw") + 1).alias(draw_col),
        )
    )


def _sample_distinct_positions(
    population: Column, sample_size: int, salt: Sequence[Column]
) -> Column:
    """Sample a uniform subset of ``0..population-1`` in ``sample_size`` steps, using Floyd's algorithm."""

    def add_position(selected: Column, upper_bound: Column) -> Column:
        candidate = pmod(xxhash64(*salt, upper_bound), upper_bound + 1)
        return array_append(
            selected,
            when(array_contains(selected, candidate), upper_bound).otherwise(candidate),
        )

    upper_bounds = sequence(
        greatest(population - sample_size, lit(0)), population - 1, lit(1)
    )
    return aggregate(upper_bounds, array().cast("array<long>"), add_position)
