"""Build and extend the dimensions of a star schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
)

from starmill.functions.logic import all_of
from starmill.operators.joins import broadcast_if_small, skew_aware_join
from starmill.operators.ordered import add_row_numbers
from starmill.operators.shaping import union_tables


def members(
    tables: Iterable[DataFrame],
    source_cols: Sequence[Column | str],
    output_col: str,
    *,
    keep_null: bool = False,
) -> DataFrame:
    """Return the distinct values of ``source_cols`` across all tables, using one column-pruned scan per table."""
    columns = [
        col(source) if isinstance(source, str) else source for source in source_cols
    ]
    value = columns[0] if len(columns) == 1 else explode(array(*columns))
    values = union_tables(table.select(value.alias(output_col)) for table in tables)
    return (values if keep_null else values.filter(isnotnull(output_col))).distinct()


def with_surrogate_key(distinct_members: DataFrame, key: str) -> DataFrame:
    """Assign surrogate keys 1..n, ordering by all columns ascending with nulls last."""
    return add_row_numbers(
        distinct_members,
        [asc_nulls_last(name) for name in distinct_members.columns],
        key,
    )


def find_new_members(
    dimension: DataFrame, key: str, candidates: DataFrame
) -> DataFrame:
    """Return the distinct candidates missing from the dimension, with surrogate keys continuing from its maximum."""
    existing = dimension.select(
        *[col(name).alias(f"_known_{name}") for name in candidates.columns]
    )
    join_condition = all_of(
        col(name).eqNullSafe(col(f"_known_{name}")) for name in candidates.columns
    )
    new_members = candidates.distinct().join(
        broadcast_if_small(existing), join_condition, "left_anti"
    )
    max_key = dimension.agg(F.max(key)).first()[0] or 0
    return with_surrogate_key(new_members, key).withColumn(key, col(key) + max_key)


def cross_join_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Cross join ``df`` with a dimension whose surrogate keys run 1..n.

    Rows are exploded over the key range within their partitions and then equi-joined on the key, so the
    dimension may be of any size.
    """
    max_key = dimension.agg(F.max(key)).first()[0]
    key_range = sequence(lit(1).cast("long"), lit(max_key).cast("long"))
    return skew_aware_join(df.withColumn(key, explode(key_range)), dimension, [key])
