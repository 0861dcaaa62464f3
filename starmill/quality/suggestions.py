"""Suggest data quality rules by profiling known-good tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    when,
)

from starmill.functions.logic import is_finite, percent, safe_divide
from starmill.operators.ordered import add_running_totals
from starmill.operators.profiling import (
    has_value,
    null_rates,
    get_slot_for_type,
    value_counts,
)
from starmill.operators.shaping import union_with_source_label
from starmill.quality.checks import INVALID_PERCENT, MISSING_PERCENT
from starmill.quality.rule_tables import VALUE_LIST_TYPES, value_as_amount

SUGGESTED_SUITE = "suggested"

# A value is frequent if it accounts for at least this fraction of a column's non-null cells. The same
# fraction is trimmed from each tail of a numeric distribution as outliers.
_MIN_VALUE_FREQUENCY = 0.001
# A value list or range is suggested only if it covers this fraction of non-null cells. Lists must also be short.
_MIN_COVERAGE = 0.99
_MAX_ALLOWED_VALUES = 12


def suggest_rules(
    tables: Mapping[str, DataFrame], columns: Sequence[str], period: str
) -> DataFrame:
    """Build a rule table for ``evaluate_rules``, with each rule's observed metric as ``learned_value``.

    Every column gets a null threshold: its mean null rate plus three standard deviations of that rate across
    the values of ``period``. Low-cardinality columns get a list of allowed values. Monetary amounts and other
    numeric columns get a range. Lists and ranges tolerate twice the observed invalid rate, plus a small margin.
    """
    combined_df = union_with_source_label(tables, columns)
    value_columns = [
        name
        for name in columns
        if get_slot_for_type(combined_df.schema[name].dataType) in VALUE_LIST_TYPES
    ]
    rules = _suggest_null_rules(combined_df, columns, period).unionByName(
        _suggest_value_rules(combined_df, value_columns), allowMissingColumns=True
    )
    # There are at most two rules per column, so each table can be numbered in its own ID range.
    id_offset = (
        (array_position(lit(list(tables)), col("dataset")) - 1) * 2 * len(columns)
    )
    row_number = F.row_number().over(
        Window.partitionBy("dataset").orderBy("metric", "column_name")
    )
    return rules.select(
        (id_offset + row_number).alias("rule_id"),
        lit(SUGGESTED_SUITE).alias("suite"),
        "dataset",
        "metric",
        "column_name",
        lit("<=").alias("comparison"),
        least(ceil(col("threshold") * 10) / 10, lit(100.0)).alias("threshold"),
        "value_list",
        "valid_min",
        "valid_max",
        concat_ws(" ", "column_name", "expectation").alias("check_name"),
        "learned_value",
    )


def _suggest_null_rules(
    df: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    mean_null_rate = percent(F.sum("null_cells"), F.sum("row_count"))
    mean_square = safe_divide(
        F.sum(col("row_count") * col("missing_percent") ** 2), F.sum("row_count")
    )
    stddev = sqrt(greatest(mean_square - mean_null_rate**2, lit(0.0)))
    return (
        null_rates(df, ["dataset", period], columns)
        .groupBy("dataset", "column_name")
        .agg(
            lit(MISSING_PERCENT).alias("metric"),
            lit("is filled as often as usual").alias("expectation"),
            mean_null_rate.alias("learned_value"),
            (mean_null_rate + 3 * stddev).alias("threshold"),
        )
    )


def _suggest_value_rules(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    summary = _summarize_values(df, columns)
    non_null_count = col("filled")
    is_low_cardinality = (size("usual_values") <= _MAX_ALLOWED_VALUES) & (
        col("usual_cells") >= _MIN_COVERAGE * non_null_count
    )
    is_numeric = col("amount_cells") >= _MIN_COVERAGE * non_null_count
    # For amounts stored as text, a value list would match on formatting rather than numeric value.
    use_list = is_low_cardinality & ~(is_numeric & col("is_text"))
    use_range = is_numeric & ~use_list
    valid_count = when(use_list, col("usual_cells")).otherwise(col("central_cells"))
    invalid_percent = percent(non_null_count - valid_count, col("cells"))
    return summary.filter((non_null_count > 0) & (use_list | use_range)).select(
        "dataset",
        "column_name",
        lit(INVALID_PERCENT).alias("metric"),
        when(use_list, "holds its usual values")
        .otherwise("stays in its usual range")
        .alias("expectation"),
        when(use_list, col("usual_values")).alias("value_list"),
        when(use_range, col("lowest")).alias("valid_min"),
        when(use_range, col("highest")).alias("valid_max"),
        invalid_percent.alias("learned_value"),
        (2 * invalid_percent + 100 * _MIN_VALUE_FREQUENCY).alias("threshold"),
    )


def _summarize_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's frequent values and outlier-trimmed range, with the number of cells each covers."""
    row_count = col("row_count")
    amount = col("amount")

    def row_count_if(condition: Column) -> Column:
        return when(condition, row_count).otherwise(0)

    counts = (
        value_counts(df, columns, by=["dataset"])
        .withColumn("amount", when(is_finite(value_as_amount()), value_as_amount()))
        .withColumns(
            {
                "filled": row_count_if(has_value()),
                "amounts": row_count_if(amount.isNotNull()),
            }
        )
    )
    cumulative_counts = add_running_totals(
        counts,
        ["dataset", "column_name"],
        ["amount", *VALUE_LIST_TYPES],
        ["filled", "amounts"],
    )
    # A column has at most 1 / _MIN_VALUE_FREQUENCY frequent values, which bounds the collected list.
    is_frequent = has_value() & (
        row_count >= _MIN_VALUE_FREQUENCY * col("filled_in_group")
    )
    tail_count = _MIN_VALUE_FREQUENCY * col("amounts_in_group")
    count_at_or_above = col("amounts_in_group") - col("amounts_so_far") + row_count
    is_inlier = (
        amount.isNotNull()
        & (col("amounts_so_far") > tail_count)
        & (count_at_or_above > tail_count)
    )
    value_str = coalesce(*[col(slot).cast("string") for slot in VALUE_LIST_TYPES])
    return cumulative_counts.groupBy("dataset", "column_name").agg(
        F.sum(row_count).alias("cells"),
        F.sum("filled").alias("filled"),
        (count("text") > 0).alias("is_text"),
        sort_array(collect_list(when(is_frequent, value_str))).alias("usual_values"),
        F.sum(row_count_if(is_frequent)).alias("usual_cells"),
        F.sum("amounts").alias("amount_cells"),
        F.min(when(is_inlier, amount)).alias("lowest"),
        F.max(when(is_inlier, amount)).alias("highest"),
        F.sum(row_count_if(is_inlier)).alias("central_cells"),
    )
