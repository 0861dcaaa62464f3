"""Data quality checks declared in code. All checks on a table run in one pass without shuffling its rows."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
)

from starmill.functions.logic import percent, quoted
from starmill.operators.shaping import find_missing_columns, union_tables
from starmill.sources.parquet import create_literal_df

REQUIRED_COLUMNS = "required_columns"
MISSING_PERCENT = "missing_percent"
INVALID_PERCENT = "invalid_percent"

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}

REPORT_COLUMNS = (
    "dataset",
    "check_name",
    "metric",
    "column_name",
    "value",
    "comparison",
    "threshold",
    "passed",
)


@dataclass(frozen=True)
class Check:
    """A check that compares a table metric against ``threshold`` using the ``comparison`` operator."""

    metric: str
    column: str
    comparison: str
    threshold: float
    name: str | None = None
    values: tuple = ()

    def __post_init__(self) -> None:
        if self.metric not in (REQUIRED_COLUMNS, MISSING_PERCENT, INVALID_PERCENT):
            raise ValueError(f"Unknown metric {self.metric!r}")
        if self.comparison not in COMPARISONS:
            raise ValueError(f"Unknown comparison {self.comparison!r}")


Suite = Mapping[str, Sequence[Check]]
TableAggregates = Callable[[DataFrame], Mapping[str, Column]]


def required_columns(columns: Iterable[str], name: str | None = None) -> Check:
    """Require all given columns to be present. Case, order, types and extra columns are ignored."""
    return Check(REQUIRED_COLUMNS, "*", "=", 0, name, tuple(columns))


def missing_percent(
    column: str, comparison: str, threshold: float, name: str | None = None
) -> Check:
    """Limit the percentage of nulls in a column. Empty strings and NaN do not count as null."""
    return Check(MISSING_PERCENT, column.lower(), comparison, threshold, name)


def invalid_percent(
    column: str,
    valid_values: Iterable,
    comparison: str,
    threshold: float,
    name: str | None = None,
) -> Check:
    """Limit the percentage of rows whose value is neither null nor in ``valid_values``."""
    non_null_values = tuple(value for value in valid_values if value is not None)
    return Check(
        INVALID_PERCENT, column.lower(), comparison, threshold, name, non_null_values
    )


def build_suite_for_datasets(datasets: Iterable[str], checks: Sequence[Check]) -> Suite:
    """Build a suite that applies the same checks to each dataset separately."""
    return dict.fromkeys(datasets, checks)


def merge_suites(*suites: Suite) -> Suite:
    """Merge suites so that a table they share is scanned only once."""
    datasets = dict.fromkeys(dataset for suite in suites for dataset in suite)
    return {
        dataset: [check for suite in suites for check in suite.get(dataset, ())]
        for dataset in datasets
    }


def run_suite(
    suite: Suite, tables: Mapping[str, DataFrame], facts: TableAggregates | None = None
) -> DataFrame:
    """Run the suite and return a report with ``REPORT_COLUMNS`` and one row per check.

    Values are unrounded, and an empty table scores 0%. A check on a missing column fails with a null
    value. ``facts`` can supply extra per-table aggregates, computed in the same pass and added to the report.
    """
    metrics_df = union_tables(
        _compute_check_metrics(dataset, tables[dataset], checks, facts)
        for dataset, checks in suite.items()
    )
    checks_df = create_literal_df(
        metrics_df.sparkSession,
        [
            (
                dataset,
                index,
                check.name,
                check.metric,
                check.column,
                check.comparison,
                float(check.threshold),
            )
            for dataset, checks in suite.items()
            for index, check in enumerate(checks)
        ],
        "dataset string, _place int, check_name string, metric string, column_name string, "
        "comparison string, threshold double",
    )
    extra_columns = [
        name
        for name in metrics_df.columns
        if name not in ("dataset", "_place", "_faults", "_rows")
    ]
    report = metrics_df.join(broadcast(checks_df), ["dataset", "_place"])
    return evaluate_thresholds(report, col("_faults"), col("_rows")).select(
        *REPORT_COLUMNS, *extra_columns
    )


def evaluate_thresholds(
    checks: DataFrame, violation_count: Column, row_count: Column
) -> DataFrame:
    """Add ``value`` and ``passed`` to rows that have a ``metric``, ``comparison`` and ``threshold``.

    ``violation_count`` counts missing columns or failing values, and is null if the metric could not be computed.
    """
    use_raw_count = violation_count.isNull() | (col("metric") == REQUIRED_COLUMNS)
    value = when(use_raw_count, violation_count.cast("double")).otherwise(
        percent(violation_count, row_count)
    )
    outcomes = [
        when(col("comparison") == symbol, compare(col("value"), col("threshold")))
        for symbol, compare in COMPARISONS.items()
    ]
    return checks.withColumn("value", value).withColumn(
        "passed", coalesce(*outcomes, lit(False))
    )


def verdict(report: DataFrame, scan_name: str) -> DataFrame:
    """Summarize a report in one row: scan name, status and the number of failed checks as ``result``."""
    failure_count = count_if(~col("passed"))
    return report.agg(
        lit(scan_name).alias("test"),
        status(failure_count).alias("status"),
        failure_count.alias("result"),
    )


def status(failure_count: Column) -> Column:
    """Return ``success`` if there are no failures, otherwise ``failed``."""
    return when(failure_count == 0, "success").otherwise("failed")


def _compute_check_metrics(
    dataset: str,
    table: DataFrame,
    checks: Sequence[Check],
    facts: TableAggregates | None,
) -> DataFrame:
    extra_aggs = facts(table) if facts else {}
    summary = table.agg(
        count("*").alias("_rows"),
        array(*[_faults(table, check) for check in checks])
        .cast("array<long>")
        .alias("_all"),
        *[value.alias(name) for name, value in extra_aggs.items()],
    )
    return summary.select(
        lit(dataset).alias("dataset"),
        posexplode("_all").alias("_place", "_faults"),
        "_rows",
        *extra_aggs,
    )


def _faults(table: DataFrame, check: Check) -> Column:
    if check.metric == REQUIRED_COLUMNS:
        return lit(len(find_missing_columns(table, check.values)))
    if find_missing_columns(table, [check.column]):
        return lit(None)
    if check.metric == MISSING_PERCENT:
        return count_if(isnull(quoted(check.column)))
    column = col(quoted(check.column))
    return count_if(column.isNotNull() & ~column.isin(*check.values))
