"""Named scans of user-defined rules. Each run is persisted and compared with the previous run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from starmill.operators.joins import skew_aware_join
from starmill.operators.shaping import find_missing_columns
from starmill.quality.checks import status
from starmill.quality.rule_tables import Tables, evaluate_rules
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse

SCAN_REPORTS_TABLE = "scan_reports"
SCAN_VERDICTS_TABLE = "scan_verdicts"

_RULE_KEYS = ["scan_name", "rule_id"]
_REPORT_COLUMNS = (
    "scan_name run_no rule_id check_name dataset metric column_name value comparison threshold passed change "
    "scan_status"
).split()


def run_scans(rules: DataFrame, tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Evaluate rules grouped by ``scan_name``, append one run per scan to the history, and return the report.

    The report has one row per rule, with the scan's 1-based ``run_no`` and its ``scan_status``. ``change`` compares
    the result with the scan's previous run: ``broke``, ``recovered``, ``same``, or ``first`` if the rule wasn't in it.
    A failed scan is recorded rather than raised as an error, and earlier runs are never modified.
    """
    default_columns = dict.fromkeys(
        find_missing_columns(rules, ["check_name"]), lit(None).cast("string")
    )
    rule_metadata = rules.withColumns(default_columns).select(
        "rule_id", "scan_name", "check_name", "comparison", "threshold"
    )
    results = materialize(evaluate_rules(rules, tables).join(rule_metadata, "rule_id"))

    history = (
        warehouse.refresh(SCAN_REPORTS_TABLE)
        if warehouse.exists(SCAN_REPORTS_TABLE)
        else _empty_run_history(results)
    )
    latest_runs = materialize(
        history.groupBy("scan_name").agg(F.max("run_no").alias("run_no"))
    )
    failure_count = count_if(~col("passed"))
    verdicts = materialize(
        results.groupBy("scan_name")
        .agg(
            status(failure_count).alias("scan_status"),
            failure_count.alias("failed_checks"),
            count("*").alias("checks"),
        )
        .join(latest_runs, "scan_name", "left")
        .withColumn("run_no", coalesce("run_no", lit(0)) + 1)
    )

    previous_results = skew_aware_join(
        history, latest_runs, ["scan_name", "run_no"], "left_semi"
    )
    passed_before = col("passed_before")
    passed = col("passed")
    change = (
        when(passed_before.isNull(), "first")
        .when(passed_before == passed, "same")
        .when(passed, "recovered")
        .otherwise("broke")
    )
    comparison_df = results.join(
        previous_results.select("scan_name", "rule_id", passed.alias("passed_before")),
        _RULE_KEYS,
        "left",
    )
    report = materialize(
        skew_aware_join(comparison_df, verdicts, ["scan_name"])
        .withColumn("change", change)
        .select(*_REPORT_COLUMNS)
    )
    warehouse.append(SCAN_REPORTS_TABLE, report)
    warehouse.append(SCAN_VERDICTS_TABLE, verdicts)
    return report


def _empty_run_history(results: DataFrame) -> DataFrame:
    return results.limit(0).withColumn("run_no", lit(0))
