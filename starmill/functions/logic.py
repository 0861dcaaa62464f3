"""Helpers for combining columns and conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, try_divide, when


def quoted(name: str) -> str:
    """Quote an identifier so Spark reads it literally, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this keeps NaN and pushes down to Parquet."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names) or "true"
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise; null if any value is null."""
    return reduce(operator.add, columns)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, sorted and comma-separated; an empty string if none match."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double; null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or 0 if ``total`` is zero. Multiplying first makes 1 in 10 exactly 10."""
    return when(total == 0, 0.0).otherwise(safe_divide(part * 100, total))


def is_finite(number: Column) -> Column:
    """Check that a value is neither NaN nor infinite.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return F.abs(number) < float("inf")


def row_hash(column_names: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    hash_args = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in column_names
    )
    return expr(f"xxhash64({int(seed)}, {hash_args})")
