"""Data quality checks stored as rows of a rule table, evaluated with joins to scale to any number of rules.

A rule has a ``rule_id``, ``suite``, ``dataset``, ``metric``, ``column_name``, ``comparison``, ``threshold``
and ``value_list``. Table and column names are case-insensitive. An invalid rule gets a null value and
fails without affecting the other rules.

A rule table may also have ``valid_min`` and ``valid_max``. Numbers and monetary amounts within these bounds
count as valid, in addition to the values in ``value_list``.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from starmill.functions.logic import quoted
from starmill.functions.money import parse_money
from starmill.operators.joins import broadcast_if_small, skew_aware_join
from starmill.operators.ordered import add_row_numbers
from starmill.operators.profiling import (
    SLOT_TYPES,
    as_number,
    has_value,
    null_rates,
    get_slot_for_type,
    value_counts,
)
from starmill.operators.shaping import find_missing_columns, union_with_source_label
from starmill.quality.checks import (
    INVALID_PERCENT,
    MISSING_PERCENT,
    REQUIRED_COLUMNS,
    Suite,
    evaluate_thresholds,
    status,
)
from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import materialize

Tables = Mapping[str, DataFrame]

# Column type categories that can be checked against a list of allowed values.
VALUE_LIST_TYPES = ("whole", "real", "text")

_RULE_FIELDS = (
    "dataset string, metric string, column_name string, comparison string, threshold double, "
    "value_list array<string>, valid_min double, valid_max double, check_name string"
)
_TARGET_KEYS = ["_table", "_column"]
_BOUND_COLUMNS = ["valid_min", "valid_max"]
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])[0-9]*+(?:\.[0-9]*+)?\z"
_NONZERO_FRACTION_PATTERN = r"\.0*+[1-9]"


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule table from a JSON file or a directory of JSON files, each containing a list of rules.

    The file name becomes the ``suite``. Rule IDs are assigned by suite, then by position in the file.
    """
    rules = spark.read.json(
        path, _RULE_FIELDS, multiLine=True, mode="FAILFAST", pathGlobFilter="*.json"
    )
    suite = regexp_replace("_metadata.file_name", r"\.json$", "").alias("suite")
    indexed_rules = materialize(
        rules.select(suite, "*", monotonically_increasing_id().alias("_line"))
    )
    return add_row_numbers(indexed_rules, ["suite", "_line"], "rule_id").drop("_line")


def suite_to_rule_table(
    spark: SparkSession, suite_name: str, suite: Suite
) -> DataFrame:
    """Convert a suite defined in code to a rule table that users can export, edit or combine with their own."""
    rules = [
        (dataset, check.metric, check.column, check.comparison, float(check.threshold))
        + ([str(value) for value in check.values], None, None, check.name)
        for dataset, checks in suite.items()
        for check in checks
    ]
    numbered_rules = [
        (rule_id, suite_name, *rule) for rule_id, rule in enumerate(rules, 1)
    ]
    return create_literal_df(
        spark, numbered_rules, f"rule_id long, suite string, {_RULE_FIELDS}"
    )


def evaluate_rules(
    rules: DataFrame, tables: Tables, suite: str | None = None
) -> DataFrame:
    """Evaluate one suite, or all by default, and return one row per rule with its ``value`` and ``passed``."""
    if suite is not None:
        rules = rules.filter(col("suite") == suite)
    resolved_rules = _resolve_rule_columns(rules, tables)
    null_counts = _compute_column_metrics(
        resolved_rules.filter(col("metric") == MISSING_PERCENT),
        tables,
        lambda table, columns: null_rates(table, [], columns),
        "row_count long, null_cells long",
    )
    required_columns = transform(array_compact("_list"), lambda name: lower(name))
    missing_column_count = when(
        isnotnull("_layout"), size(array_except(required_columns, "_layout"))
    )
    violation_count = (
        when(col("metric") == REQUIRED_COLUMNS, missing_column_count)
        .when(col("metric") == MISSING_PERCENT, col("null_cells"))
        .when(_is_valid_values_rule(), coalesce("_offending", lit(0)))
    )
    # Safe to broadcast: there is at most one row of null counts per column of the known tables.
    rules_with_null_counts = resolved_rules.join(
        broadcast(null_counts), _TARGET_KEYS, "left"
    )
    rule_metrics = rules_with_null_counts.join(
        _count_invalid_cells(resolved_rules, tables), "rule_id", "left"
    )
    return evaluate_thresholds(
        rule_metrics, violation_count, coalesce("_cells", "row_count", lit(0))
    ).select("rule_id", "suite", "dataset", "metric", "column_name", "value", "passed")


def summarize_suite_verdicts(report: DataFrame) -> DataFrame:
    """Return one verdict per suite in an ``evaluate_rules`` report, plus an overall verdict named ``*``."""
    scopes = explode(create_map(lit("suite"), "suite", lit("all"), lit("*"))).alias(
        "scope", "test"
    )
    # A placeholder row ensures the overall verdict is emitted even when there are no rules.
    placeholder_df = create_literal_df(
        report.sparkSession,
        [("all", "*", None)],
        "scope string, test string, passed boolean",
    )
    failure_count = count_if(~col("passed"))
    return (
        report.select(scopes, "passed")
        .unionByName(placeholder_df)
        .groupBy("scope", "test")
        .agg(
            status(failure_count).alias("status"),
            failure_count.alias("result"),
            count("passed").alias("checks"),
        )
    )


def find_invalid_values(rules: DataFrame, tables: Tables) -> DataFrame:
    """Return the values that violate each valid-values rule, with their row counts."""
    value_rules = _resolve_rule_columns(rules, tables).filter(_is_valid_values_rule())
    targets = value_rules.select("rule_id", *_TARGET_KEYS, *_BOUND_COLUMNS)
    return (
        skew_aware_join(
            _count_column_values(value_rules, tables), targets, _TARGET_KEYS
        )
        .filter(has_value() & ~_within_bounds())
        .join(
            broadcast_if_small(_parse_allowed_values(value_rules)),
            ["rule_id", "_value"],
            "left_anti",
        )
        .groupBy(
            "rule_id",
            as_number().alias("number_value"),
            col("text").alias("text_value"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )


def value_as_amount() -> Column:
    """Convert the value in a ``value_counts`` row to a number for range checks, parsing text as money."""
    return coalesce(as_number(), parse_money(col("text")).cast("double"))


def _resolve_rule_columns(rules: DataFrame, tables: Tables) -> DataFrame:
    """Add the target table's column names and the target column's type category to each rule; null if unknown."""
    spark = rules.sparkSession
    slots_by_table = {
        name.lower(): {
            field.name.lower(): get_slot_for_type(field.dataType)
            for field in table.schema
        }
        for name, table in tables.items()
    }
    table_schemas = create_literal_df(
        spark,
        [
            (name, list(column_slots), list(column_slots.values()))
            for name, column_slots in slots_by_table.items()
        ],
        "_table string, _layout array<string>, _slots array<string>",
    )
    default_bounds = dict.fromkeys(
        find_missing_columns(rules, _BOUND_COLUMNS), lit(None).cast("double")
    )
    normalized_rules = rules.drop("check_name").withColumns(
        {
            "_table": lower("dataset"),
            "_column": lower("column_name"),
            "_list": coalesce("value_list", array()),
            **default_bounds,
        }
    )
    slot = try_element_at(map_from_arrays("_layout", "_slots"), "_column")
    resolved_rules = normalized_rules.join(
        broadcast(table_schemas), "_table", "left"
    ).withColumn("_slot", slot)
    return materialize(resolved_rules.drop("value_list", "_slots"))


def _is_valid_values_rule() -> Column:
    return (col("metric") == INVALID_PERCENT) & col("_slot").isin(*VALUE_LIST_TYPES)


def _compute_column_metrics(
    resolved_rules: DataFrame,
    tables: Tables,
    metric_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    schema: str,
) -> DataFrame:
    """Compute metrics for the columns that rules reference, scanning each table once and only those columns."""
    columns_by_table = defaultdict(list)
    # Safe to collect: the result is bounded by the number of table columns, not the number of rules.
    for table, column in (
        resolved_rules.filter(isnotnull("_slot"))
        .select("_table", "_column")
        .distinct()
        .collect()
    ):
        columns_by_table[table].append(column)
    tables_by_name = {name.lower(): table for name, table in tables.items()}
    empty_df = create_literal_df(
        resolved_rules.sparkSession, [], f"column_name string, {schema}"
    )
    metrics_by_table = {
        name: metric_fn(tables_by_name[name], sorted(columns))
        for name, columns in columns_by_table.items()
    }
    metrics_df = union_with_source_label(
        metrics_by_table or {"": empty_df}, empty_df.columns, label="_table"
    )
    return metrics_df.withColumnRenamed("column_name", "_column")


def _count_column_values(value_rules: DataFrame, tables: Tables) -> DataFrame:
    """Count occurrences of each ``_value``, including null, in every column that has a valid-values rule."""
    schema = ", ".join(
        f"{quoted(slot)} {data_type}" for slot, data_type in SLOT_TYPES.items()
    )
    counts = _compute_column_metrics(
        value_rules, tables, value_counts, f"{schema}, row_count long"
    )
    return counts.withColumn("_value", struct(*VALUE_LIST_TYPES))


def _count_invalid_cells(resolved_rules: DataFrame, tables: Tables) -> DataFrame:
    """Count the total (``_cells``) and invalid non-null (``_offending``) cells for each valid-values rule.

    Rules without bounds are joined only to their allowed values, rather than to every value in the column.
    """
    rules = resolved_rules.filter(_is_valid_values_rule())
    row_count = col("row_count")
    counts = materialize(_count_column_values(rules, tables))
    non_null_values = counts.filter(has_value())
    targets = rules.select("rule_id", *_TARGET_KEYS, *_BOUND_COLUMNS)
    in_list_df = non_null_values.join(
        broadcast_if_small(_parse_allowed_values(rules)), [*_TARGET_KEYS, "_value"]
    ).filter(~_within_bounds())
    in_range_df = skew_aware_join(
        non_null_values,
        targets.filter(coalesce(*_BOUND_COLUMNS).isNotNull()),
        _TARGET_KEYS,
    ).filter(_within_bounds())
    valid_df = in_list_df.select("rule_id", row_count).union(
        in_range_df.select("rule_id", row_count)
    )
    non_null_count = F.sum(when(has_value(), row_count))
    column_totals = counts.groupBy(*_TARGET_KEYS).agg(
        F.sum(row_count).alias("_cells"), non_null_count.alias("_filled")
    )
    return (
        targets.join(broadcast(column_totals), _TARGET_KEYS)
        .join(
            valid_df.groupBy("rule_id").agg(F.sum(row_count).alias("_accepted")),
            "rule_id",
            "left",
        )
        .select(
            "rule_id",
            "_cells",
            (col("_filled") - coalesce("_accepted", lit(0))).alias("_offending"),
        )
    )


def _within_bounds() -> Column:
    """Check whether the value is within the rule's bounds; false rather than null if the rule has none."""
    return least(
        value_as_amount() >= col("valid_min"), value_as_amount() <= col("valid_max")
    ).eqNullSafe(True)


def _parse_allowed_values(rules: DataFrame) -> DataFrame:
    """Return each rule's distinct allowed values, cast to the type category of its target column."""
    entry, slot = col("_entry"), col("_slot")
    numeric_entry = when(entry.rlike(_PLAIN_DECIMAL_PATTERN), entry)
    parsed_by_slot = {
        "whole": when(~entry.rlike(_NONZERO_FRACTION_PATTERN), numeric_entry)
        .try_cast("decimal(38,0)")
        .try_cast("long"),
        "real": numeric_entry.try_cast("double"),
        "text": entry,
    }
    value = struct(
        *[
            when(slot == name, parsed_by_slot[name]).alias(name)
            for name in VALUE_LIST_TYPES
        ]
    )
    entries = rules.withColumn("_entry", explode("_list"))
    return entries.select(
        "rule_id", *_TARGET_KEYS, *_BOUND_COLUMNS, value.alias("_value")
    ).distinct()
