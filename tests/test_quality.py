"""Tests for data quality checks, verdicts, quality gates and rule suggestions."""

import json
from datetime import date
from math import nan

import pytest

from starmill.quality import checks
from starmill.quality.gate import REPORTS_TABLE, VERDICTS_TABLE, run_gate
from starmill.quality.rule_tables import (
    find_invalid_values,
    read_rule_files,
    evaluate_rules,
    summarize_suite_verdicts,
)
from starmill.quality.scans import SCAN_REPORTS_TABLE, SCAN_VERDICTS_TABLE, run_scans
from starmill.quality.suggestions import suggest_rules
from starmill.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows

RULES_SCHEMA = (
    "rule_id long, suite string, dataset string, metric string, column_name string, comparison string, "
    "threshold double, value_list array<string>"
)


def run_checks(table, *table_checks):
    return collect_rows(
        checks.run_suite({"t": table_checks}, {"t": table}).select("value", "passed")
    )


@pytest.mark.parametrize(("rows", "passed"), [(10, False), (11, True)])
def test_less_than_threshold_is_exclusive(spark, rows, passed):
    table = spark.range(rows).selectExpr("nullif(id, 0) AS X")
    assert run_checks(table, checks.missing_percent("x", "<", 10)) == [
        (100 / rows, passed)
    ]


def test_null_is_missing_but_not_invalid(spark):
    months_df = make_df(spark, [(0,), (1,), (12,), (13,), (None,)], "month int")
    table_checks = [
        checks.invalid_percent("month", [*range(1, 13), None], "=", 0),
        checks.invalid_percent("month", [], ">=", 80),
        checks.missing_percent("month", "<=", 20),
    ]
    assert run_checks(months_df, *table_checks) == [(40, False), (80, True), (20, True)]


def test_empty_string_and_nan_are_not_missing(spark):
    table = make_df(spark, [("", nan)], "text string, number double")
    assert (
        run_checks(
            table, *(checks.missing_percent(name, "=", 0) for name in table.columns)
        )
        == [(0, True)] * 2
    )


def test_checks_on_missing_column_fail_even_for_empty_table(spark):
    table_checks = [
        checks.required_columns(["ID", "fee", "FEE"]),
        checks.missing_percent("fee", "<", 10),
        checks.missing_percent("id", "<", 10),
    ]
    assert run_checks(spark.range(0), *table_checks) == [
        (1, False),
        (None, False),
        (0, True),
    ]


def test_check_rejects_unknown_comparison_operator():
    with pytest.raises(ValueError, match="Unknown comparison"):
        checks.missing_percent("x", "!=", 0)


def test_gate_persists_report_and_verdict_for_every_scan(spark, warehouse):
    suite = {"t": [checks.missing_percent("x", "=", 0)]}
    passing_scan, reordered_scan, failing_scan = (
        run_gate(
            "nightly",
            suite,
            {"t": make_df(spark, rows, "x int")},
            warehouse,
            fingerprints=True,
        )
        for rows in ([(1,), (2,)], [(2,), (1,)], [(1,), (None,)])
    )
    assert (passing_scan.passed, failing_scan.passed) == (True, False)
    assert (
        passing_scan.tables["t"].fingerprint
        == reordered_scan.tables["t"].fingerprint
        != failing_scan.tables["t"].fingerprint
    )
    verdicts = collect_rows(
        warehouse.read(VERDICTS_TABLE).orderBy("scan_id").drop("scan_id")
    )
    assert verdicts == [
        ("nightly", "success", 0),
        ("nightly", "success", 0),
        ("nightly", "failed", 1),
    ]
    assert_same_rows(
        warehouse.read(REPORTS_TABLE).select("value", "row_count"),
        [(0, 2), (0, 2), (50, 2)],
    )


def test_gate_prunes_unchecked_columns_when_not_fingerprinting(spark, warehouse):
    table = spark.range(3).selectExpr(
        "id AS x", "if(id < 0, id, raise_error('read')) AS unchecked"
    )
    scan = run_gate(
        "nightly", {"t": [checks.missing_percent("x", "=", 0)]}, {"t": table}, warehouse
    )
    assert scan.passed and scan.tables["t"].fingerprint is None


def test_gate_passes_without_rules_and_fails_on_violated_or_invalid_rule(
    spark, warehouse
):
    def run_gate_with_rules(*rules):
        scan = run_gate(
            "own", make_df(spark, rules, RULES_SCHEMA), {"t": spark.range(3)}, warehouse
        )
        return scan.passed, scan.tables["t"].row_count, scan.tables["t"].failed_checks

    assert run_gate_with_rules() == (True, 3, 0)
    assert run_gate_with_rules(
        (1, "s", "T", "missing_percent", "id", ">", 0.0, None)
    ) == (False, 3, 1)
    assert run_gate_with_rules(
        (1, "s", "misspelled", "missing_percent", "id", "=", 0.0, None)
    ) == (False, 3, 0)
    assert_same_rows(
        warehouse.read(VERDICTS_TABLE).select("result"), [(0,), (1,), (1,)]
    )


def test_scan_is_compared_with_previous_run_of_same_name(spark, warehouse):
    def run_named_scan(scan_name, rule_ids, value):
        rules = [
            (
                rule_id,
                "s",
                "t",
                "missing_percent",
                "x",
                "=",
                0.0,
                None,
                scan_name,
                "Filled",
            )
            for rule_id in rule_ids
        ]
        rules_df = make_df(
            spark, rules, f"{RULES_SCHEMA}, scan_name string, check_name string"
        )
        run_scans(rules_df, {"t": make_df(spark, [(value,)], "x int")}, warehouse)

    for scan_args in [
        ("a", [1], 1),
        ("b", [1], None),
        ("a", [1], None),
        ("a", [1, 2], 1),
        ("b", [1], None),
    ]:
        run_named_scan(*scan_args)
    history_df = warehouse.read(SCAN_REPORTS_TABLE).filter("check_name = 'Filled'")
    expected = [
        ("a", 1, 1, "first"),
        ("a", 2, 1, "broke"),
        ("a", 3, 1, "recovered"),
        ("a", 3, 2, "first"),
    ]
    expected += [("b", 1, 1, "first"), ("b", 2, 1, "same")]
    assert_same_rows(
        history_df.select("scan_name", "run_no", "rule_id", "change"), expected
    )
    verdicts_df = (
        warehouse.read(SCAN_VERDICTS_TABLE)
        .filter("scan_name = 'a'")
        .select("run_no", "scan_status")
    )
    assert_same_rows(verdicts_df, [(1, "success"), (2, "failed"), (3, "success")])


def test_value_in_both_allowed_list_and_range_is_counted_once(spark):
    rule = (1, "s", "t", "invalid_percent", "id", "=", 0.0, ["1", "1.0", "9"], 0.0, 2.0)
    rules_df = make_df(
        spark, [rule], f"{RULES_SCHEMA}, valid_min double, valid_max double"
    )
    assert_same_rows(
        evaluate_rules(rules_df, {"t": spark.range(10)}).select("value"), [(60.0,)]
    )


def test_evaluate_rules_filters_by_suite(spark):
    rules = [
        (1, "live", "T", "missing_percent", "ID", "=", 0.0, None),
        (2, "drafts", "t", "typo", "id", "=", 0.0, None),
    ]
    report_df = evaluate_rules(
        make_df(spark, rules, RULES_SCHEMA), {"t": spark.range(3)}, suite="live"
    )
    assert_same_rows(
        summarize_suite_verdicts(report_df),
        [("suite", "live", "success", 0, 1), ("all", "*", "success", 0, 1)],
    )


def test_suite_names_are_derived_from_rule_filenames(spark, tmp_path):
    base_rule = {
        "dataset": "t",
        "metric": "invalid_percent",
        "column_name": "id",
        "comparison": "=",
        "threshold": 0,
    }
    (tmp_path / "codes.json").write_text(
        json.dumps([base_rule | {"value_list": [0, 1]}, base_rule | {"valid_max": 3}])
    )
    (tmp_path / "drafts.json").write_text(json.dumps([{"dataset": "t"}], indent=2))
    (tmp_path / "notes.txt").write_text("not a rule file")
    report_df = evaluate_rules(
        read_rule_files(spark, str(tmp_path)), {"t": spark.range(4)}
    )
    expected = [
        (1, "codes", 50, False),
        (2, "codes", 0, True),
        (3, "drafts", None, False),
    ]
    assert_same_rows(report_df.select("rule_id", "suite", "value", "passed"), expected)
    assert read_rule_files(spark, str(tmp_path / "codes.json")).count() == 2


def test_large_integers_are_compared_without_precision_loss(spark):
    allowed_values = [f"{2**60}.0", f"{2**60 + 1}.5"]
    rules_df = make_df(
        spark,
        [(1, "ids", "t", "invalid_percent", "id", "=", 0.0, allowed_values)],
        RULES_SCHEMA,
    )
    invalid_df = find_invalid_values(rules_df, {"t": spark.range(2**60, 2**60 + 3)})
    assert_same_rows(invalid_df, [(1, 2.0**60, None, 2)])


def test_suggested_rules_pass_on_baseline_and_detect_data_drift(spark):
    schema = "day date, code int, fare string, note string"
    baseline_rows = [
        (
            date(2024, 1, 1 + n % 20),
            n % 3 if n % 49 else None,
            f"{5 + n % 40},5",
            f"n{n}",
        )
        for n in range(4000)
    ]
    # Synthetic data drift: a new code, fares in cents, and null notes.
    drifted_rows = [
        (day, 9, fare.replace(",", "") + "0", None)
        for day, _, fare, _ in baseline_rows[:200]
    ] + baseline_rows[200:]
    rules_df = materialize(
        suggest_rules(
            {"t": make_df(spark, baseline_rows, schema)},
            ["day", "code", "fare", "note"],
            "day",
        )
    )

    value_rules_df = rules_df.filter("metric = 'invalid_percent'")
    suggestions = sorted(
        collect_rows(
            value_rules_df.select("column_name", "value_list", "valid_min", "valid_max")
        )
    )
    assert suggestions == [
        ("code", ["0", "1", "2"], None, None),
        ("fare", None, 5.5, 44.5),
    ]

    def get_failed_rules(rows):
        return (
            evaluate_rules(rules_df, {"t": make_df(spark, rows, schema)})
            .filter("NOT passed")
            .select("metric", "column_name")
        )

    assert_same_rows(get_failed_rules(baseline_rows), [])
    expected = [
        ("invalid_percent", "code"),
        ("invalid_percent", "fare"),
        ("missing_percent", "note"),
    ]
    assert_same_rows(get_failed_rules(drifted_rows), expected)
