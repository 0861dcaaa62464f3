"""Apply incremental changes to tables, handling updated, duplicate and out-of-order rows.

All writes are idempotent, so retries and restarts are safe.
Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct

from starmill.functions.logic import all_of
from starmill.operators.bucketed import BucketedTable
from starmill.operators.joins import broadcast_if_small, skew_aware_join
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse

# Beyond this many partitions, listing them in an IN filter costs more than it saves.
_MAX_LISTED_PARTITIONS = 1_000


def get_latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Partial aggregation reduces the data shuffled."""
    value_cols = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        max_by(struct(*value_cols), version_col).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(*df.columns)


def filter_newer_rows(
    df: DataFrame,
    table: BucketedTable,
    version_col: str,
    remembered: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, excluding keys that the table already has at the same or a newer version.

    The ``replaces`` column holds the existing row's version and ``remembered`` columns, or null for a new key. Only
    the buckets for the incoming keys are read, and they aren't shuffled if the keys are small enough to broadcast.
    """
    latest = materialize(get_latest_per_key(df, table.key, version_col))
    existing = filter_by_increment_keys(table.rows_near(latest), latest, [table.key])
    previous = existing.select(
        table.key, struct(version_col, *remembered).alias("replaces")
    )
    is_newer = isnull("replaces") | (col(version_col) > col("replaces")[version_col])
    return materialize(
        latest.join(previous, table.key, "left")
        .filter(is_newer)
        .select(*df.columns, "replaces")
    )


def filter_by_increment_keys(
    existing: DataFrame, increment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``existing`` to a materialized increment, broadcasting its keys when small to avoid a shuffle."""
    return existing.join(
        broadcast_if_small(increment.select(*keys)), list(keys), "left_semi"
    )


def prune_partitions(
    existing: DataFrame, increment: DataFrame, partition_by: str
) -> DataFrame:
    """Filter ``existing`` to the partitions present in ``increment``, skipping the files of other partitions."""
    partitions = increment.select(partition_by).distinct()
    partition_values = (
        partitions.select(col(partition_by).cast("string"))
        .limit(_MAX_LISTED_PARTITIONS + 1)
        .collect()
    )
    if len(partition_values) > _MAX_LISTED_PARTITIONS:
        return skew_aware_join(
            existing, materialize(partitions), [partition_by], "left_semi"
        ).select(*existing.columns)
    return existing.filter(
        col(partition_by).cast("string").isin([value for (value,) in partition_values])
    )


def upsert(
    warehouse: Warehouse, table_name: str, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update rows whose keys match ``changes`` and insert new keys, in a single commit.

    Unchanged rows are copied to the table's next version, so this is meant for aggregate tables. Use a
    ``BucketedTable`` for tables that grow with the number of trips.
    """
    if not warehouse.exists(table_name):
        return warehouse.replace(table_name, changes)
    existing = warehouse.read(table_name)
    changes = materialize(changes)
    if changes.isEmpty():
        return existing
    unchanged = existing.join(
        broadcast_if_small(changes.select(*keys)), list(keys), "left_anti"
    )
    return warehouse.replace(
        table_name, unchanged.select(*existing.columns).unionByName(changes)
    )


def upsert_latest(table: BucketedTable, df: DataFrame, version_col: str) -> DataFrame:
    """Upsert the latest row per key and return the updated table. Older versions never overwrite newer ones."""
    table.upsert(filter_newer_rows(df, table, version_col).drop("replaces"))
    return table.read()


def insert_missing(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
) -> DataFrame:
    """Deduplicate ``df`` and append rows whose key isn't in the table yet. Rows with equal keys must be identical.

    The key must determine the non-null ``partition_by`` column. Only the key columns of the partitions
    present in ``df`` are then scanned, and only the matching keys are shuffled.
    """
    new_rows = df.dropDuplicates(list(keys))
    if warehouse.exists(table_name):
        new_rows = materialize(new_rows)
        existing = filter_by_increment_keys(
            prune_partitions(warehouse.read(table_name), new_rows, partition_by),
            new_rows,
            keys,
        )
        new_rows = new_rows.join(
            existing.select(*keys), list(keys), "left_anti"
        ).select(*df.columns)
    return warehouse.append(table_name, new_rows, partition_by=partition_by)


def add_to_totals(
    warehouse: Warehouse,
    table_name: str,
    deltas: DataFrame,
    keys: Sequence[str],
    tag: str,
) -> DataFrame:
    """Add the non-key columns of ``deltas`` to a table of totals, dropping keys whose totals are all zero.

    ``tag`` is committed with the new totals as an idempotency key, so replaying the latest update is a no-op.
    """
    if warehouse.tag(table_name) == tag:
        return warehouse.read(table_name)
    measures = [field for field in deltas.schema if field.name not in keys]
    combined = (
        deltas.unionByName(warehouse.read(table_name))
        if warehouse.exists(table_name)
        else deltas
    )
    totals = combined.groupBy(*keys).agg(
        *[
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
    )
    all_zero = all_of(col(field.name) == 0 for field in measures)
    return warehouse.replace(table_name, totals.filter(~all_zero), tag=tag)
