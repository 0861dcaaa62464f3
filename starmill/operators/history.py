"""Build SCD Type 2 version history, with validity intervals, from record snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lag, lead, lit, row_number, struct, when

from starmill.functions.logic import concat_matching_names
from starmill.operators.joins import ROWS_PER_TASK, skew_aware_join
from starmill.operators.ordered import add_previous_value, add_running_totals
from starmill.sources.scratch import materialize


def build_version_history(
    snapshots: DataFrame, key: str, time_col: str, *, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one version for each key's first snapshot and for each snapshot that differs from the previous one.

    The output columns are ``key``, ``version``, ``valid_from``, ``valid_to``, the value columns, and
    ``changed_columns``, which is null for version 1. Comparisons are null-safe. Snapshots with the same key
    and timestamp must be exact duplicates.

    Hot keys, with more than ``rows_per_task`` snapshots, are split across tasks. All other keys need a
    single shuffle.
    """
    value_cols = [name for name in snapshots.columns if name not in (key, time_col)]
    state = struct(*value_cols)
    hot_keys = materialize(
        snapshots.groupBy(key).count().filter(col("count") > rows_per_task).select(key)
    )
    if hot_keys.isEmpty():
        versions = _build_versions(snapshots, key, time_col, state)
    else:
        regular_df = skew_aware_join(snapshots, hot_keys, [key], "left_anti")
        skewed_df = skew_aware_join(snapshots, hot_keys, [key], "left_semi")
        versions = _build_versions(regular_df, key, time_col, state).unionByName(
            _build_skewed_versions(skewed_df, key, time_col, state)
        )

    previous_state = col("_before")
    changed_cols = concat_matching_names(
        {name: ~col(name).eqNullSafe(previous_state[name]) for name in value_cols}
    )
    return versions.select(
        key,
        col("version").cast("int"),
        col(time_col).alias("valid_from"),
        "valid_to",
        *value_cols,
        when(previous_state.isNotNull(), changed_cols).alias("changed_columns"),
    )


def _build_versions(
    snapshots: DataFrame, key: str, time_col: str, state: Column
) -> DataFrame:
    """Build versions with a window per key. Dropping unchanged snapshots also removes duplicates."""
    window = Window.partitionBy(key).orderBy(time_col)
    changes = snapshots.withColumn("_before", lag(state).over(window)).filter(
        _differs_from_previous(state)
    )
    return changes.withColumns(
        {"version": row_number().over(window), "valid_to": lead(time_col).over(window)}
    )


def _build_skewed_versions(
    snapshots: DataFrame, key: str, time_col: str, state: Column
) -> DataFrame:
    changes = add_previous_value(
        snapshots.distinct(), [key], [time_col], state, "_before"
    ).filter(_differs_from_previous(state))
    versions = add_running_totals(
        changes.withColumn("_one", lit(1)), [key], [time_col], ["_one"]
    )
    versions = versions.select(*changes.columns, col("_one_so_far").alias("version"))
    return add_previous_value(
        versions, [key], [desc(time_col)], col(time_col), "valid_to"
    )


def _differs_from_previous(state: Column) -> Column:
    return ~state.eqNullSafe(col("_before"))
