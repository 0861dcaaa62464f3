"""Quality gate: run a suite or rule table, persist the results, and report whether the checks passed."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    md5,
    when,
)

from starmill.functions.logic import row_hash
from starmill.operators.shaping import union_with_source_label, with_constants
from starmill.quality.checks import REPORT_COLUMNS, Suite, run_suite, verdict
from starmill.quality.scans import run_scans
from starmill.session import run_in_parallel
from starmill.sources.scratch import checkpoint
from starmill.sources.warehouse import Warehouse

REPORTS_TABLE = "quality_reports"
VERDICTS_TABLE = "quality_verdicts"

# Checks declared in code, or a user-defined rule table.
Checks = Suite | DataFrame


@dataclass(frozen=True)
class TableScanResult:
    """Scan result for one table. The optional fingerprint depends on row contents but not on row order."""

    row_count: int
    failed_checks: int
    fingerprint: str | None


@dataclass(frozen=True)
class ScanResult:
    """Result of a scan: the report, per-table results, and whether the gate passed."""

    report: DataFrame
    tables: dict[str, TableScanResult]
    passed: bool


def run_gate(
    name: str,
    checks: Checks,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    *,
    fingerprints: bool = False,
) -> ScanResult:
    """Scan the tables and append the report and verdict to the warehouse's quality history tables.

    Failed checks are reported, not raised. A suite returns results for the tables it names. A rule table returns
    results for all ``tables``; the gate passes if it is empty and fails if a rule is invalid. Both history tables
    include a ``scan_id`` that sorts chronologically. Enabling ``fingerprints`` requires hashing every value.
    """
    scan_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    identity_aggs = partial(_table_identity_aggs, with_fingerprint=fingerprints)
    if isinstance(checks, DataFrame):
        stats = {
            dataset.lower(): table.agg(*_alias_columns(identity_aggs(table)))
            for dataset, table in tables.items()
        }
        stats_df = checkpoint(union_with_source_label(stats))
        rule_results = run_scans(
            with_constants(checks, scan_name=name), tables, warehouse
        ).select(*REPORT_COLUMNS)
        report = rule_results.withColumn("dataset", lower("dataset")).join(
            broadcast(stats_df), "dataset", "left"
        )
        results_df = report.unionByName(stats_df, allowMissingColumns=True)
    else:
        results_df = report = checkpoint(
            run_suite(checks, tables, identity_aggs)
        ).coalesce(1)

    audit_records = {
        REPORTS_TABLE: with_constants(report, test=name),
        VERDICTS_TABLE: verdict(report, name),
    }
    run_in_parallel(
        warehouse.spark,
        lambda table_name: warehouse.append(
            table_name, with_constants(audit_records[table_name], scan_id=scan_id)
        ),
        audit_records,
    )
    known_table = when(isnotnull("row_count"), col("dataset"))
    summaries = (
        results_df.groupBy(known_table, "row_count", "fingerprint")
        .agg(count_if(~col("passed")))
        .collect()
    )
    table_results = {
        table: TableScanResult(row_count, failed, digest)
        for table, row_count, digest, failed in summaries
        if table
    }
    return ScanResult(
        report.select(*REPORT_COLUMNS),
        table_results,
        passed=not any(failed for *_, failed in summaries),
    )


def _table_identity_aggs(
    table: DataFrame, *, with_fingerprint: bool
) -> dict[str, Column]:
    """Return the row count and optional fingerprint aggregates that identify the scanned data."""
    hash_total = F.sum(
        row_hash(sorted(table.columns, key=str.lower)).cast("decimal(20,0)")
    )
    fingerprint = (
        md5(concat_ws(":", count("*"), hash_total)) if with_fingerprint else lit(None)
    )
    return {"row_count": count("*"), "fingerprint": fingerprint.cast("string")}


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
