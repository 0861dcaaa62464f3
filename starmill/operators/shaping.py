"""Align tables to a common schema and union them. None of these operations shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmill.functions.logic import quoted


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by the target schema."""


def find_missing_columns(table: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the distinct lowercase names of the columns missing from the table, ignoring case."""
    return sorted(
        {name.lower() for name in columns} - {name.lower() for name in table.columns}
    )


def align_to_schema(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in the given order and casing."""
    if missing_cols := find_missing_columns(table, columns):
        raise MissingColumnsError(
            f"Cannot supply the columns {', '.join(missing_cols)}"
        )
    return table.select(*map(quoted, columns))


def with_constants(table: DataFrame, **constants: object) -> DataFrame:
    """Add or replace columns with literal values."""
    return table.withColumns({name: lit(value) for name, value in constants.items()})


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_with_source_label(
    tables: Mapping[str | int, DataFrame],
    columns: Sequence[str] | None = None,
    label: str = "dataset",
) -> DataFrame:
    """Union tables, optionally projected to ``columns``, with a leading ``label`` column naming the source."""
    return union_tables(
        (table if columns is None else align_to_schema(table, columns)).select(
            lit(name).alias(label), "*"
        )
        for name, table in tables.items()
    )
