"""Join a large, possibly skewed table to one that is usually, but not always, small."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from starmill.functions.logic import all_of
from starmill.sources.scratch import estimate_size_bytes, materialize

BROADCAST_LIMIT_SETTING = "starmill.broadcast.maxBytes"
_DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
# Compressed files can expand into a much larger hash table, so also check the row count unless they are tiny.
_MAX_BROADCAST_ROWS = 2_000_000
_SKIP_COUNT_MAX_BYTES = 64 * 1024

# A key or group with more rows than this is split across tasks.
ROWS_PER_TASK = 100_000
# No stage needs more tasks than this, so beyond it salt buckets grow instead. This also bounds the number of hot keys.
_MOST_PIECES = 1_000_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table is within the broadcast limits on size and row count."""
    size_bytes = estimate_size_bytes(table)
    if size_bytes > int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    ):
        return False
    return size_bytes <= _SKIP_COUNT_MAX_BYTES or table.count() <= _MAX_BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a stored table if it is small enough. Use when the other side of the join has no hot keys."""
    return broadcast(table) if is_broadcastable(table) else table


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without letting a hot key overload a task.

    A small ``table`` is broadcast, which avoids shuffling ``df``. Otherwise a pass over the join keys finds
    the hot keys, their rows in ``df`` are salted, and their rows in ``table`` are replicated per salt bucket.
    """
    if is_broadcastable(table):
        return df.join(broadcast(table), list(on), how)

    hot_key_cols = [f"_hot_{name}" for name in on]
    hot_counts = materialize(
        df.groupBy(*on)
        .count()
        .toDF(*hot_key_cols, "_rows")
        .filter(col("_rows") > rows_per_task)
    )
    total_hot_rows = hot_counts.agg(F.sum("_rows")).first()[0]
    if total_hot_rows is None:
        return df.join(table, list(on), how)
    bucket_size = max(rows_per_task, total_hot_rows / _MOST_PIECES)
    hot_keys = hot_counts.select(
        *hot_key_cols, ceil(col("_rows") / bucket_size).alias("_pieces")
    ).filter("_pieces > 1")

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        is_hot = all_of(col(name).eqNullSafe(col(f"_hot_{name}")) for name in on)
        return (
            side_df.join(broadcast(hot_keys), is_hot, "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    num_buckets = coalesce("_pieces", lit(1))
    # Salting by source partition ID spreads even duplicate rows and is stable across task retries.
    salted_df = add_salt(df, spark_partition_id() % num_buckets)
    replicated_df = add_salt(table, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add attributes from a stored dimension table that has one row per key. Null keys never match.

    ``on`` maps columns of ``df`` to the dimension's key columns, and ``take`` maps each output column to its
    source attribute. Both alias the dimension's columns, which supports role-playing dimensions.
    """
    lookup_df = dimension.select(
        *[col(source).alias(name) for name, source in {**on, **(take or {})}.items()]
    )
    return skew_aware_join(df, lookup_df, list(on), how)
