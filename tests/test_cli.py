"""Tests for the CLI, run in the shared test SparkSession."""

import json
from decimal import Decimal

import pytest

from starmill.cli import EXIT_CHECKS_FAILED, EXIT_SUCCESS, main
from tests.builders import (
    make_bronze_trip,
    format_csv_line,
    make_delivery,
    make_raw_trip,
    write_tables,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data(tmp_path):
    rule = {
        "dataset": "trips",
        "metric": "missing_percent",
        "comparison": "=",
        "threshold": 0.0,
    }
    rules = [
        rule | {"rule_id": 1, "suite": "live", "column_name": "taxi"},
        rule | {"rule_id": 2, "suite": "drafts"},
    ]
    return write_tables(
        tmp_path,
        raw_yellow=[make_raw_trip()],
        raw_green=[make_raw_trip()],
        bronze_yellow=[make_bronze_trip()] * 2,
        synced_trips=[make_delivery(1, 2), make_delivery(1, 3), make_delivery(2, 3)],
        quality_rules=rules,
    )


def test_raw_files_fail_validation_without_raw_flag(spark, data):
    args = [
        "refresh",
        "--yellow",
        f"{data}/raw_yellow.parquet",
        "--green",
        f"{data}/raw_green.parquet",
    ]
    args += [
        "--warehouse",
        f"{data}/warehouse",
        "--namespace",
        "from_raw",
        "--match-taxi",
    ]
    assert main(args) == EXIT_CHECKS_FAILED
    assert main([*args, "--raw"]) == EXIT_SUCCESS
    assert_same_rows(
        spark.table("from_raw.gold_map_analysis").select("taxi"),
        [("GREEN",), ("YELLOW",)],
    )


def test_backfill_stream_and_merge_succeed_after_refresh(spark, data, capsys):
    target_args = ["--warehouse", f"{data}/warehouse", "--namespace", "kept_current"]
    feed_args = [
        "--yellow",
        f"{data}/bronze_yellow.parquet",
        "--green",
        f"{data}/bronze_green.parquet",
    ]
    assert (
        main(["refresh", *feed_args, *target_args, "--cents", "--by-day"])
        == EXIT_SUCCESS
    )

    assert main(["backfill", "2024-01-07", *feed_args, *target_args]) == EXIT_SUCCESS
    assert_same_rows(
        spark.table("kept_current.gold_general_kpi").select("total_amount"),
        [(Decimal("21.04"),)],
    )

    spark.read.parquet(feed_args[1]).write.parquet(f"{data}/landing")
    assert (
        main(["stream", "fact", "--landing", f"{data}/landing", *target_args])
        == EXIT_SUCCESS
    )
    assert_same_rows(
        spark.table("kept_current.silver_fact_table").select("total_amount"),
        [(Decimal("21.04"),)] * 4,
    )

    assert main(["merge", f"{data}/synced_trips.parquet", *target_args]) == EXIT_SUCCESS
    assert "2 records exist" in capsys.readouterr().out


def test_follow_publishes_once_and_counts_each_record_once(spark, data):
    args = [
        "follow",
        f"{data}/synced_trips.parquet",
        "--warehouse",
        f"{data}/lake",
        "--namespace",
        "following",
    ]
    feed_args = [
        "--yellow",
        f"{data}/bronze_yellow.parquet",
        "--green",
        f"{data}/bronze_green.parquet",
    ]
    assert main([*args, *feed_args]) == main(args) == EXIT_SUCCESS
    assert spark.table("following.gold_general_kpi").count() == 4


def test_scan_exit_code_reflects_check_results(data):
    args = [
        "scan",
        "--rules",
        f"{data}/quality_rules.parquet",
        "--table",
        f"trips={data}/bronze_yellow.parquet",
    ]
    assert main([*args, "--suite", "live"]) == EXIT_SUCCESS
    assert main(args) == EXIT_CHECKS_FAILED
    with pytest.raises(SystemExit, match="no rule"):
        main([*args, "--suite", "misspelled"])


def test_scan_prints_and_stores_every_failed_check_by_name(
    spark, data, tmp_path, capsys
):
    rule = {
        "dataset": "trips",
        "metric": "missing_percent",
        "column_name": "taxi",
        "comparison": ">",
        "threshold": 0,
    }
    (tmp_path / "many.json").write_text(
        json.dumps([rule | {"check_name": f"Rule {number}"} for number in range(150)])
    )
    args = [
        "scan",
        "--rule-files",
        f"{data}/many.json",
        "--table",
        f"trips={data}/bronze_yellow.parquet",
    ]
    args += [
        "--name",
        "nightly",
        "--warehouse",
        f"{data}/lake",
        "--namespace",
        "scanned",
    ]
    assert main(args) == EXIT_CHECKS_FAILED
    assert capsys.readouterr().out.count("nightly: Rule ") == 150
    assert (
        spark.table("scanned.scan_reports").select("check_name").distinct().count()
        == 150
    )
    assert_same_rows(
        spark.table("scanned.scan_verdicts"), [("nightly", "failed", 150, 150, 1)]
    )


def test_failed_user_rules_block_downstream_layers_for_loaded_files(spark, tmp_path):
    trip = make_bronze_trip()
    for feed in ("yellow", "green"):
        (tmp_path / feed).mkdir()
    # The unmatched quote is intentional.
    lines = [
        format_csv_line(trip),
        '"' + format_csv_line(trip.values()),
        format_csv_line(trip.values()),
        "," * 20,
    ]
    (tmp_path / "yellow" / "a.csv").write_text("\n".join(lines))
    (tmp_path / "yellow" / "b.csv").write_text(
        "\r\n".join(format_csv_line(reversed(row)) for row in (trip, trip.values()))
    )
    target_args = ["--warehouse", str(tmp_path / "lake"), "--namespace", "from_files"]
    assert (
        main(
            [
                "load",
                "--yellow",
                str(tmp_path / "yellow"),
                "--green",
                str(tmp_path / "green"),
                *target_args,
            ]
        )
        == EXIT_SUCCESS
    )
    rejected_df = spark.table("from_files.quarantine_file_lines").selectExpr(
        "right(file, 5)", "line_no", "reason"
    )
    assert_same_rows(
        rejected_df,
        [("a.csv", 2, "line is malformed"), ("a.csv", 4, "line has no values")],
    )

    def write_cash_only_rule(dataset):
        rule = {
            "metric": "invalid_percent",
            "column_name": "payment_type",
            "value_list": [2],
            "comparison": "=",
        }
        (tmp_path / "cash.json").write_text(
            json.dumps([rule | {"dataset": dataset, "threshold": 0}])
        )
        return str(tmp_path / "cash.json")

    assert (
        main(
            [
                "refresh",
                *target_args,
                "--bronze-rules",
                write_cash_only_rule("bronze_yellow"),
            ]
        )
        == EXIT_CHECKS_FAILED
    )
    assert not spark.catalog.tableExists("from_files.silver_fact_table")
    assert (
        main(
            [
                "refresh",
                *target_args,
                "--silver-rules",
                write_cash_only_rule("silver_fact_table"),
            ]
        )
        == EXIT_CHECKS_FAILED
    )
    assert spark.table("from_files.silver_fact_table").count() == 2
    assert not spark.catalog.tableExists("from_files.gold_general_kpi")
    assert (
        main(
            [
                "refresh",
                *target_args,
                "--bronze-rules",
                write_cash_only_rule("bronze_green"),
            ]
        )
        == EXIT_SUCCESS
    )


def test_transform_reads_sql_from_file(spark, data, tmp_path):
    (tmp_path / "colours.sql").write_text("SELECT DISTINCT taxi FROM {{ trips }};\n")
    args = [
        "transform",
        f"{data}/colours.sql",
        "--table",
        f"trips={data}/bronze_yellow.parquet",
    ]
    args += [
        "--warehouse",
        f"{data}/warehouse",
        "--namespace",
        "own",
        "--output",
        "colours",
    ]
    assert main(args) == EXIT_SUCCESS
    assert_same_rows(spark.table("own.colours"), [("YELLOW",)])


def test_listed_query_writes_result_to_output_path(spark, data, capsys):
    assert main(["list"]) == EXIT_SUCCESS
    assert "dim_taxi " in capsys.readouterr().out
    assert (
        main(["query", "dim_taxi", "--data", data, "--output", f"{data}/result"])
        == EXIT_SUCCESS
    )
    assert_same_rows(spark.read.parquet(f"{data}/result"), [(1, "YELLOW")])
