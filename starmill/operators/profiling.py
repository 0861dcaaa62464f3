"""Profile multiple columns of a table in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from starmill.functions.logic import percent, quoted
from starmill.sources.parquet import create_literal_df

# When columns are unpivoted, each value goes into the slot column for its type, which preserves it exactly
# without a cast to string. All other slots are null.
SLOT_TYPES = {
    "whole": "long",
    "real": "double",
    "text": "string",
    "moment": "timestamp_ntz",
    "other": "string",
}


def get_slot_for_type(data_type: DataType) -> str:
    """Return the name of the slot column for a data type."""
    if isinstance(data_type, IntegralType):
        return "whole"
    if isinstance(data_type, NumericType):
        return "real"
    if isinstance(data_type, StringType):
        return "text"
    return "moment" if isinstance(data_type, DateType | TimestampNTZType) else "other"


def has_value() -> Column:
    """Return whether a ``value_counts`` row represents a non-null value."""
    return expr(" OR ".join(f"{quoted(slot)} IS NOT NULL" for slot in SLOT_TYPES))


def as_number() -> Column:
    """Return the value of a ``value_counts`` row as a double, or null if its column is not numeric."""
    return coalesce(col("real"), col("whole").cast("double"))


def value_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each value, including null, returning ``by``, ``column_name``, the slots and ``row_count``.

    Values are pre-aggregated before the shuffle and hash-partitioned by value, so neither a dominant value
    nor a high-cardinality column overloads a task.
    """
    slots = {
        field.name.lower(): get_slot_for_type(field.dataType) for field in rows.schema
    }

    def build_slot_sql(column: str) -> str:
        slot_values = {slots[column.lower()]: quoted(column)}
        return ", ".join(
            f"CAST({slot_values.get(slot, 'NULL')} AS {data_type})"
            for slot, data_type in SLOT_TYPES.items()
        )

    stack_args = ", ".join(
        f"{index}, {build_slot_sql(column)}" for index, column in enumerate(columns)
    )
    return (
        rows.select(
            *by,
            expr(f"stack({len(columns)}, {stack_args})").alias("_place", *SLOT_TYPES),
        )
        .groupBy(*by, "_place", *SLOT_TYPES)
        .agg(count("*").alias("row_count"))
        .select(
            *by,
            get(lit(list(columns)), "_place").alias("column_name"),
            *SLOT_TYPES,
            "row_count",
        )
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute exact statistics per column: null count, distinct count, top value count, and range or length."""
    names = [name.lower() for name in table.columns]
    row_count = col("row_count")
    # Add a zero count per column so that every column appears even if the table is empty.
    zero_counts = create_literal_df(
        table.sparkSession,
        [(name, 0) for name in names],
        "column_name string, row_count long",
    )
    return (
        value_counts(table, names)
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(has_value(), 0).otherwise(row_count)).alias("null_cells"),
            count_if(has_value()).alias("distinct_values"),
            F.max(when(has_value(), row_count).otherwise(0)).alias("top_value_rows"),
            F.min(as_number()).alias("min_number"),
            F.max(as_number()).alias("max_number"),
            F.max(length("text")).alias("max_length"),
        )
    )


def null_rates(rows: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``null_cells`` and ``missing_percent`` per group and ``column_name``.

    Rows are aggregated first, so only the result is unpivoted. Also supports streaming DataFrames.
    """
    non_null_counts = array(*[count(quoted(column)) for column in columns])
    group_counts = rows.groupBy(*by).agg(
        count("*").alias("row_count"), non_null_counts.alias("_filled")
    )
    column_counts = explode(map_from_arrays(lit(list(columns)), "_filled")).alias(
        "column_name", "_cells"
    )
    null_count = col("row_count") - col("_cells")
    return group_counts.select(*by, "row_count", column_counts).select(
        *by,
        "column_name",
        "row_count",
        null_count.alias("null_cells"),
        percent(null_count, col("row_count")).alias("missing_percent"),
    )


def count_row_occurrences(table: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count. Nulls compare as equal."""
    return table.groupBy(*map(quoted, table.columns)).agg(count("*").alias(count_col))


def compare_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per lowercase ``column_name``, with a column per table holding its type, or null if missing."""
    table_dtypes = [
        {name.lower(): data_type for name, data_type in table.dtypes}
        for table in tables.values()
    ]
    rows = [
        (name, *(dtypes.get(name) for dtypes in table_dtypes))
        for name in sorted(set().union(*table_dtypes))
    ]
    schema = ", ".join(f"{quoted(name)} string" for name in ("column_name", *tables))
    return create_literal_df(next(iter(tables.values())).sparkSession, rows, schema)
