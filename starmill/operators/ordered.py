"""Row numbers, running totals and previous values over groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows
into similarly sized partitions, splitting large groups. Each partition is processed independently, and
state from earlier partitions is carried over through a summary with one or two rows per partition.

Group keys must not be null, and ``order`` must be unique within a group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import checkpoint

Order = Sequence[Column | str]


def add_row_numbers(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Prepend ``output_col`` with row numbers 1..n, sorted by ``order``."""
    partitioned_df, num_partitions = _range_partition(df, order)
    if num_partitions <= 1:
        return partitioned_df.select((col("_place") + 1).alias(output_col), *df.columns)
    range_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in range_stats), initial=1)
    offsets = [
        (range_id, start - min_id)
        for (range_id, min_id, _), start in zip(range_stats, starts, strict=False)
    ]
    offsets_df = broadcast(
        create_literal_df(df.sparkSession, offsets, "_range int, _shift long")
    )
    return partitioned_df.join(offsets_df, "_range").select(
        (col("_place") + col("_shift")).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, amount_cols: Sequence[str]
) -> DataFrame:
    """Add running totals and group totals of non-null amounts.

    For each amount column ``x``, adds ``x_so_far`` (the sum through the current row) and ``x_in_group``.
    """
    partitioned_df, num_partitions = _range_partition(df, [*keys, *order])
    local_window = Window.partitionBy("_range", *keys).orderBy("_place")
    totals = _repartition_by_range_id(partitioned_df, num_partitions).withColumns(
        _window_sums(amount_cols, local_window)
    )
    if num_partitions > 1:
        summary_window = Window.partitionBy(*keys).orderBy("_range")
        offsets = {
            f"{amount_col}_{suffix}": F.sum(amount_col).over(frame) - col(amount_col)
            for amount_col in amount_cols
            for suffix, frame in _window_frames(summary_window).items()
        }
        # At most two rows per partition: only its first and last groups can span other partitions.
        carryover_df = (
            partitioned_df.groupBy("_range", *keys)
            .agg(*[F.sum(amount_col).alias(amount_col) for amount_col in amount_cols])
            .withColumn(
                "_pieces", count("*").over(_window_frames(summary_window)["in_group"])
            )
            .withColumn(
                "_carried",
                struct(*[value.alias(name) for name, value in offsets.items()]),
            )
            .filter(col("_pieces") > 1)
            .select("_range", *keys, "_carried")
        )
        totals = totals.join(
            broadcast(carryover_df), ["_range", *keys], "left"
        ).withColumns(
            {
                name: col(name) + coalesce(col("_carried")[name], lit(0))
                for name in offsets
            }
        )
    return totals.drop("_range", "_place", "_carried")


def add_previous_value(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` strictly before each row in its group, if any."""
    partitioned_df, num_partitions = _range_partition(df, [*keys, *order])
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    local_window = preceding_frame.partitionBy("_range", *keys).orderBy("_place")
    result_df = _repartition_by_range_id(partitioned_df, num_partitions).withColumn(
        output_col, last(value, ignorenulls=True).over(local_window)
    )
    if num_partitions > 1:
        summary_window = preceding_frame.partitionBy(*keys).orderBy("_range")
        # At most one row per partition: only its first group can start in an earlier partition.
        carryover_df = (
            partitioned_df.groupBy("_range", *keys)
            .agg(max_by(value, when(value.isNotNull(), col("_place"))).alias("_last"))
            .select(
                "_range",
                *keys,
                last("_last", ignorenulls=True).over(summary_window).alias("_carried"),
            )
            .filter(isnotnull("_carried"))
        )
        result_df = result_df.join(
            broadcast(carryover_df), ["_range", *keys], "left"
        ).withColumn(output_col, coalesce(output_col, "_carried"))
    return result_df.drop("_range", "_place", "_carried")


def _range_partition(df: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Return the sorted rows, tagged with partition and row IDs, and the number of partitions.

    Range boundaries are sampled, so the checkpoint ensures that all consumers see the same partitioning.
    """
    id_cols = {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    partitioned_df = checkpoint(df.orderBy(*order).withColumns(id_cols))
    return partitioned_df, partitioned_df.rdd.getNumPartitions()


def _repartition_by_range_id(df: DataFrame, num_partitions: int) -> DataFrame:
    """Assign one task per range. Hash partitioning would give some tasks several ranges and others none."""
    return df.repartitionById(max(num_partitions, 1), "_range")


def _window_frames(window: WindowSpec) -> dict[str, WindowSpec]:
    return {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "in_group": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }


def _window_sums(amount_cols: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {
        f"{amount_col}_{suffix}": F.sum(amount_col).over(frame)
        for amount_col in amount_cols
        for suffix, frame in _window_frames(window).items()
    }
