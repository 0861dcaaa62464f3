"""Command-line interface. Exits with code 3 when a quality gate fails, so a scheduler can act on it."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from starmill import catalog
from starmill.operators.sql_slots import run_transform
from starmill.plans.deliveries import live_star
from starmill.plans.deliveries.daily_tables import backfill_kpi_day
from starmill.plans.deliveries.records import merge_increment
from starmill.plans.feeds.load import load_files
from starmill.plans.layout import BRONZE, BRONZE_TABLES, DELIVERY, RAW_GREEN, RAW_YELLOW
from starmill.plans.refresh.job import RefreshOptions, RefreshJob, load_raw_feeds
from starmill.plans.trips import CENT_SCALE, WHOLE_UNIT_SCALE
from starmill.quality.rule_tables import read_rule_files
from starmill.quality.scans import SCAN_REPORTS_TABLE, run_scans
from starmill.session import build_session
from starmill.sources.parquet import read_parquet_with_schema
from starmill.sources.warehouse import Warehouse
from starmill.streaming import meters, syncs
from starmill.streaming.landing import read_landing_stream

EXIT_SUCCESS = 0
EXIT_CHECKS_FAILED = 3

# Streaming jobs that read a single folder, each paired with its input schema.
_STREAMS = {
    "fact": (
        lambda stream_df, warehouse: meters.append_to_fact(
            {"landed": stream_df}, warehouse
        ),
        BRONZE,
    ),
    "latest-per-day": (meters.keep_latest_per_day, RAW_YELLOW),
    "zone-demand": (meters.track_zone_demand, RAW_YELLOW),
    "reversals": (meters.match_reversals, RAW_YELLOW),
    "dedupe": (syncs.drop_retries, DELIVERY),
    "null-rates": (syncs.monitor_null_rates, DELIVERY),
    "current-kpi": (syncs.track_current_kpi, DELIVERY),
    "late-trips": (syncs.divert_late_trips, DELIVERY),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmill", description="Quality-gated star schemas for taxi trips."
    )
    subparsers = parser.add_subparsers(required=True)

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse_args.add_argument(
        "--namespace",
        default="taxi",
        help="catalog database of the tables (default: taxi)",
    )
    feed_args = argparse.ArgumentParser(add_help=False)
    for feed in BRONZE_TABLES:
        feed_args.add_argument(
            f"--{feed}",
            help=f"Parquet path of the {feed} feed (default: the one last loaded)",
        )
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_binding,
        metavar="NAME=PATH",
        help="Parquet table; repeatable",
    )

    load = subparsers.add_parser(
        "load",
        parents=[warehouse_args],
        help="load folders of comma-separated files into bronze",
    )
    for feed in BRONZE_TABLES:
        load.add_argument(
            f"--{feed}",
            required=True,
            help=f"folder of the {feed} feed's files, each with its header",
        )
    load.set_defaults(command=_run_load)

    refresh = subparsers.add_parser(
        "refresh",
        parents=[warehouse_args, feed_args],
        help="check, model and publish the two feeds",
    )
    refresh.add_argument(
        "--raw",
        action="store_true",
        help="the feeds are meter files: prepare and load them first",
    )
    refresh.add_argument(
        "--cents",
        action="store_true",
        help="keep money to the cent, not in whole units",
    )
    refresh.add_argument(
        "--match-taxi",
        action="store_true",
        help="list each trip on the map under its own colour",
    )
    refresh.add_argument(
        "--by-day",
        action="store_true",
        help="partition the KPI table by day, for backfills",
    )
    refresh.add_argument(
        "--bronze-rules",
        help="JSON rules, a file or a folder, to replace the bronze gate's checks",
    )
    refresh.add_argument(
        "--silver-rules",
        help="the same for the silver gate; they may name the fact too",
    )
    refresh.set_defaults(command=_run_refresh)

    backfill = subparsers.add_parser(
        "backfill",
        parents=[warehouse_args, feed_args],
        help="rebuild one KPI day without repeats",
    )
    backfill.add_argument("day", type=date.fromisoformat, help="the day, as YYYY-MM-DD")
    backfill.set_defaults(command=_run_backfill)

    merge = subparsers.add_parser(
        "merge",
        parents=[warehouse_args],
        help="merge deliveries into the stored records",
    )
    merge.add_argument("deliveries", help="Parquet path of the delivered rows")
    merge.set_defaults(command=_run_merge)

    follow = subparsers.add_parser(
        "follow",
        parents=[warehouse_args, feed_args],
        help="carry whole syncs through to the gold tables",
    )
    follow.add_argument(
        "deliveries",
        help="Parquet path of the delivered rows; the feeds are read on the first run",
    )
    follow.set_defaults(command=_run_follow)

    stream = subparsers.add_parser(
        "stream",
        parents=[warehouse_args],
        help="handle the files that have landed in a folder",
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the job's Parquet files land"
    )
    stream.set_defaults(command=_run_stream)

    scan = subparsers.add_parser(
        "scan", parents=[table_args], help="judge tables by your own rules"
    )
    rules_group = scan.add_mutually_exclusive_group(required=True)
    rules_group.add_argument("--rules", help="Parquet path of a rule table")
    rules_group.add_argument(
        "--rule-files", help="a JSON file of rules, or a folder of them"
    )
    scan.add_argument("--suite", help="judge only this suite")
    scan.add_argument(
        "--name",
        help="run all rules as one scan of this name (default: check_<suite> for each suite)",
    )
    scan.add_argument(
        "--warehouse",
        help="folder in which to keep the report and verdict, and to find earlier runs",
    )
    scan.add_argument(
        "--namespace",
        default="taxi",
        help="catalog database of these tables (default: taxi)",
    )
    scan.set_defaults(command=_run_scan)

    transform = subparsers.add_parser(
        "transform",
        parents=[warehouse_args, table_args],
        help="store the result of a SELECT",
    )
    transform.add_argument(
        "sql_file", type=Path, help="file with one SELECT over {{ name }} slots"
    )
    transform.add_argument(
        "--output", required=True, help="name of the table to replace"
    )
    transform.set_defaults(command=_run_transform)

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of input tables"
    )
    query.add_argument(
        "name",
        choices=catalog.get_all_queries(),
        metavar="NAME",
        help="see the list command",
    )
    query.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query.add_argument(
        "--output",
        help="write the result as Parquet to this new path instead of showing its start",
    )
    query.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_list
    )
    return parser


def _run_load(options: argparse.Namespace) -> int:
    loaded_tables = load_files(
        {feed: getattr(options, feed) for feed in BRONZE_TABLES}, _warehouse(options)
    )
    for name, table in loaded_tables.items():
        print(f"{name} has {table.count()} rows")
    return EXIT_SUCCESS


def _run_refresh(options: argparse.Namespace) -> int:
    if options.raw and not (options.yellow and options.green):
        raise SystemExit("--raw needs both --yellow and --green")
    warehouse = _warehouse(options)
    spark = warehouse.spark
    rule_paths = {
        "bronze_checks": options.bronze_rules,
        "silver_checks": options.silver_rules,
    }
    rules_by_gate = {
        gate: _require_rules(read_rule_files(spark, path))
        for gate, path in rule_paths.items()
        if path
    }
    if options.raw:
        raw_feeds = read_parquet_with_schema(
            spark, options.yellow, RAW_YELLOW
        ), read_parquet_with_schema(spark, options.green, RAW_GREEN)
        feeds = load_raw_feeds(*raw_feeds, warehouse)
    else:
        feeds = _feeds(warehouse, options).values()
    refresh_options = RefreshOptions(
        CENT_SCALE if options.cents else WHOLE_UNIT_SCALE,
        match_taxi=options.match_taxi,
        kpi_by_day=options.by_day,
    )
    job = RefreshJob(*feeds, warehouse, refresh_options, **rules_by_gate)
    job.run().show(truncate=False)
    return EXIT_SUCCESS if job.published else EXIT_CHECKS_FAILED


def _run_backfill(options: argparse.Namespace) -> int:
    warehouse = _warehouse(options)
    kpi = backfill_kpi_day(_feeds(warehouse, options), options.day, warehouse)
    print(
        f"{options.day} now has {kpi.filter(kpi.full_date == options.day).count()} rows"
    )
    return EXIT_SUCCESS


def _run_merge(options: argparse.Namespace) -> int:
    warehouse = _warehouse(options)
    records = merge_increment(
        read_parquet_with_schema(warehouse.spark, options.deliveries, DELIVERY),
        warehouse,
    )
    print(f"{records.count()} records exist")
    return EXIT_SUCCESS


def _run_follow(options: argparse.Namespace) -> int:
    warehouse = _warehouse(options)
    if not live_star.has_applied_syncs(warehouse):
        live_star.publish(_feeds(warehouse, options), warehouse)
    decisions = live_star.apply_syncs(
        read_parquet_with_schema(warehouse.spark, options.deliveries, DELIVERY),
        warehouse,
    )
    held_count = decisions.filter("status = 'held'").count()
    print(f"{decisions.count() - held_count} syncs were accepted and {held_count} held")
    return EXIT_CHECKS_FAILED if held_count else EXIT_SUCCESS


def _run_stream(options: argparse.Namespace) -> int:
    warehouse = _warehouse(options)
    start_query, schema = _STREAMS[options.job]
    start_query(
        read_landing_stream(warehouse.spark, options.landing, schema), warehouse
    ).awaitTermination()
    return EXIT_SUCCESS


def _run_scan(options: argparse.Namespace) -> int:
    spark = build_session()
    rules = (
        spark.read.parquet(options.rules)
        if options.rules
        else read_rule_files(spark, options.rule_files)
    )
    selected_rules = _require_rules(
        rules if options.suite is None else rules.filter(col("suite") == options.suite)
    )
    scan_name = lit(options.name) if options.name else concat(lit("check_"), "suite")
    warehouse = _warehouse(options) if options.warehouse else Warehouse.scratch(spark)
    report = run_scans(
        selected_rules.withColumn("scan_name", scan_name),
        _tables(spark, options),
        warehouse,
    )
    failures = report.filter("NOT passed")
    for rule in failures.orderBy("scan_name", "rule_id").toLocalIterator():
        check_name = (
            rule.check_name or f"{rule.metric} of {rule.dataset}.{rule.column_name}"
        )
        print(
            f"{rule.scan_name}: {check_name} is {rule.value}, not {rule.comparison} {rule.threshold} ({rule.change})"
        )
    for scan in (
        report.select("scan_name", "run_no", "scan_status")
        .distinct()
        .orderBy("scan_name")
        .toLocalIterator()
    ):
        print(f"{scan.scan_name}, run {scan.run_no}: {scan.scan_status}")
    if options.warehouse:
        print(f"The whole report is in {warehouse.namespace}.{SCAN_REPORTS_TABLE}")
    return EXIT_SUCCESS if failures.isEmpty() else EXIT_CHECKS_FAILED


def _run_transform(options: argparse.Namespace) -> int:
    warehouse = _warehouse(options)
    spark = warehouse.spark
    statement = options.sql_file.read_text(encoding="utf-8")
    run_transform(statement, _tables(spark, options), warehouse, options.output).show(
        truncate=False
    )
    return EXIT_SUCCESS


def _run_query(options: argparse.Namespace) -> int:
    result = catalog.get_all_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
    return EXIT_SUCCESS


def _list(_: argparse.Namespace) -> int:
    for package in catalog.QUERY_PACKAGES:
        print(package.removeprefix("plans."))
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")
    return EXIT_SUCCESS


def _parse_binding(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.namespace, options.warehouse)


def _feeds(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, DataFrame]:
    paths = {table: getattr(options, feed) for feed, table in BRONZE_TABLES.items()}
    read_parquet = warehouse.spark.read.parquet
    return {
        table: read_parquet(path) if path else warehouse.read(table)
        for table, path in paths.items()
    }


def _require_rules(rules: DataFrame) -> DataFrame:
    if rules.isEmpty():
        raise SystemExit(
            "There is no rule to judge; are the path and the suite's name right?"
        )
    return rules


def _tables(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in options.table}
