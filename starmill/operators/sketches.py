"""Approximate table statistics from fixed-size sketches, in one pass and without shuffling rows.

Each input partition produces a sketch. Sketches are merged in two stages, because a very large table has
too many for a single task.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmill.functions.logic import quoted

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
_MERGE_GROUPS = 100


def distinct_sketch(value: Column) -> Column:
    """Aggregate a column's non-null values, of any type, into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LOG_REGISTERS)


def merged_estimate(sketch: Column | str) -> Column:
    """Aggregate HyperLogLog sketches into an estimated distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_cardinalities(table: DataFrame) -> DataFrame:
    """Return the exact non-null count (``filled_cells``) and a ``distinct_estimate`` per ``column_name``."""
    summaries = [
        struct(
            lit(name.lower()).alias("column_name"),
            count(quoted(name)).alias("cells"),
            distinct_sketch(col(quoted(name))).alias("sketch"),
        )
        for name in table.columns
    ]
    sketches = (
        _group_for_merge(table)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
    )
    # Add a zero count per column so that every column appears even if the table is empty.
    names = explode(lit([name.lower() for name in table.columns])).alias("column_name")
    zero_counts = table.sparkSession.range(0, 1, 1, 1).select(
        names, lit(0).alias("cells")
    )
    return (
        sketches.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("filled_cells"),
            merged_estimate("sketch").alias("distinct_estimate"),
        )
    )


def frequent_items(df: DataFrame, item_col: str, min_share: float) -> DataFrame:
    """Return the non-null items whose count ``estimate`` is at least ``min_share`` of the exact ``total``.

    Estimates never undercount, and overcount by at most a tenth of that threshold.
    """
    max_items = ceil(2 / min_share)
    max_items_tracked = ceil(30 / min_share)
    sketches = _group_for_merge(df.filter(isnotnull(item_col))).agg(
        count("*").alias("rows"),
        call_function(
            "approx_top_k_accumulate", col(item_col), lit(max_items_tracked)
        ).alias("sketch"),
    )
    # Without a grouping key, an empty partition would emit an untyped sketch, which Spark fails to serialise.
    merged_df = sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total"),
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(max_items))
    estimates = merged_df.select(inline(top_items).alias(item_col, "estimate"), "total")
    return estimates.filter(col("estimate") >= min_share * col("total"))


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
