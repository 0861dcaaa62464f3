"""Select the latest rows of a table without sorting or shuffling the rest."""

from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    spark_partition_id,
)

from starmill.functions.clock import minute_number, minute_number_to_timestamp
from starmill.functions.logic import all_not_null, all_of
from starmill.operators.joins import ROWS_PER_TASK, skew_aware_join
from starmill.operators.ordered import add_running_totals
from starmill.sources.scratch import materialize

# Number of partial top-N results from a skewed minute that one task merges.
_FAN_IN = 16
# More predicates would cost more than they save. Any extra rows read are dropped by the quotas.
_MAX_PUSHDOWN_FILTERS = 40
_MINUTES_PER_DAY = 1440


def get_latest_rows(
    df: DataFrame,
    time_col: str,
    limit: int,
    *,
    per: Sequence[str] = (),
    tiebreakers: Sequence[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the latest ``limit`` rows by ``time_col``, overall or within each ``per`` group.

    Ties are broken by ``tiebreakers`` (by default all other columns), ascending with nulls last, so the
    result does not depend on partitioning. Duplicate rows count separately. Rows with a null timestamp or
    group key are excluded.

    A first pass over the time and group columns counts rows per minute and assigns each minute a quota. Only
    minutes with a positive quota are ranked, and their bounds are pushed down to the scan. A skewed minute,
    e.g. from a stuck clock, is first split into buckets that are each reduced to the quota.
    """
    if tiebreakers is None:
        tiebreakers = [
            name for name in df.columns if name != time_col and name not in per
        ]
    order = [desc(time_col), *map(asc_nulls_last, tiebreakers)]
    minute_keys = [*per, "_minute"]
    valid_df = df.filter(all_not_null([time_col, *per])).withColumn(
        "_minute", minute_number(col(time_col))
    )

    minute_counts = valid_df.groupBy(*minute_keys).agg(count("*").alias("_size"))
    quota = limit - col("_size_so_far") + col("_size")
    totals = add_running_totals(minute_counts, per, [desc("_minute")], ["_size"])
    quotas = materialize(
        totals.select(
            *minute_keys, "_size", "_size_in_group", quota.alias("_quota")
        ).filter("_quota > 0")
    )
    min_minute, max_size = quotas.agg(F.min("_minute"), F.max("_size")).first()
    pruned_df = valid_df.filter(
        (col(time_col) >= minute_number_to_timestamp(min_minute or 0))
        & all_of(_build_pushdown_filters(quotas, time_col) if per else ())
    )
    candidates = skew_aware_join(
        pruned_df, quotas.select(*minute_keys, "_quota"), minute_keys
    )

    num_buckets = ceil((max_size or 0) / rows_per_task)
    if num_buckets > 1:
        # Hashing the source partition ID spreads even duplicate rows and is stable across task retries.
        candidates = candidates.withColumn(
            "_piece",
            pmod(
                F.hash(time_col, *tiebreakers, spark_partition_id()), lit(num_buckets)
            ),
        )
    while num_buckets > 1:
        candidates = _limit_to_quota(
            candidates.withColumn("_piece", col("_piece") % num_buckets),
            [*minute_keys, "_piece"],
            order,
        )
        num_buckets = ceil(num_buckets / _FAN_IN)
    return _limit_to_quota(candidates, minute_keys, order).select(*df.columns)


def _build_pushdown_filters(quotas: DataFrame, time_col: str) -> Iterator[Column]:
    """Yield Parquet filters that skip rows before a day's first minute with a quota, for the largest groups' days."""
    day = floor(col("_minute") / _MINUTES_PER_DAY)
    days = quotas.groupBy(day).agg(
        F.min("_minute").alias("_first"), F.max("_size_in_group").alias("_rows")
    )
    for (cutoff,) in (
        days.orderBy(desc("_rows"), "_first")
        .limit(_MAX_PUSHDOWN_FILTERS)
        .select("_first")
        .collect()
    ):
        yield (
            col(time_col)
            < minute_number_to_timestamp(cutoff - cutoff % _MINUTES_PER_DAY)
        ) | (col(time_col) >= minute_number_to_timestamp(cutoff))


def _limit_to_quota(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        df.withColumn("_rank", rank).filter(col("_rank") <= col("_quota")).drop("_rank")
    )
