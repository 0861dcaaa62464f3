"""Extend dimensions with stable surrogate keys, so that existing fact rows stay valid."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from starmill.operators.dimensions import find_new_members
from starmill.operators.ordered import add_row_numbers
from starmill.plans.star.dimensions import DIM_DATE, DIMENSIONS, get_dimension_builders
from starmill.plans.star.fact import FOREIGN_KEYS, SURROGATE_KEYS, Tables
from starmill.plans.trips import Feeds
from starmill.session import run_in_parallel
from starmill.sources.warehouse import Warehouse

# Bronze columns whose dimensions use sequential surrogate keys.
NUMBERED_COLUMNS = ("date", "taxi", "passenger_count")


def extend_dimensions(
    feeds: Feeds, warehouse: Warehouse, table_names: Collection[str] = tuple(DIMENSIONS)
) -> dict[str, DataFrame]:
    """Add new members from bronze to the stored dimensions and return the tables. New keys follow the current max."""
    builders = get_dimension_builders(feeds, table_names)

    def extend_dimension(name: str) -> DataFrame:
        existing_df = warehouse.read(name)
        incoming_df = builders[name]()
        key = SURROGATE_KEYS.get(name)
        new_df = (
            find_new_members(existing_df, key, incoming_df.drop(key))
            if key
            else incoming_df.subtract(existing_df)
        )
        return (
            existing_df
            if new_df.isEmpty()
            else warehouse.replace(name, existing_df.unionByName(new_df))
        )

    return run_in_parallel(warehouse.spark, extend_dimension, table_names)


def compare_surrogate_keys(before: Tables, after: Tables) -> DataFrame:
    """Return each member of the extended dimensions with its stable key and the key a full rebuild would assign."""

    def compare_dimension(column: str) -> DataFrame:
        table, natural_key = FOREIGN_KEYS[column]
        surrogate_key = SURROGATE_KEYS[table]
        previous_max_key = before[table].agg(F.max(surrogate_key)).first()[0] or 0
        return add_row_numbers(
            after[table], [asc_nulls_last(natural_key)], "rebuilt_id"
        ).select(
            lit(column).alias("dimension"),
            col(surrogate_key).alias("stable_id"),
            natural_key,
            (col(surrogate_key) > previous_max_key).alias("is_new"),
            "rebuilt_id",
        )

    comparisons = run_in_parallel(
        after[DIM_DATE].sparkSession, compare_dimension, NUMBERED_COLUMNS
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), comparisons.values()
    )
    natural_keys = [FOREIGN_KEYS[column][1] for column in NUMBERED_COLUMNS]
    return combined_df.select(
        "dimension", "stable_id", *natural_keys, "is_new", "rebuilt_id"
    )
