"""Tests for the refresh job: table writes, quality gate failures and resuming incomplete runs."""

from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from starmill.plans.refresh import job
from starmill.plans.refresh.job import RefreshOptions, RefreshJob
from starmill.plans.star.dimensions import DIM_DATE, DIM_TAXI, DIMENSIONS
from starmill.plans.star.fact import (
    FACT,
    fact_rows,
    store_star,
    validate_and_store_star,
)
from starmill.plans.star.gold import GENERAL_KPI, MAP_ANALYSIS
from starmill.quality.checks import invalid_percent
from starmill.quality.gate import VERDICTS_TABLE
from starmill.sources.warehouse import Warehouse
from tests.builders import make_bronze_trip, make_bronze_feeds
from tests.comparison import assert_same_rows, collect_rows

SILVER_TABLES = (*DIMENSIONS, FACT)
GOLD_TABLES = (GENERAL_KPI, MAP_ANALYSIS)
GREEN = [make_bronze_trip(taxi="GREEN")]


def refresh(warehouse, yellow, *, stop_before_fact=False, **options):
    """Run a refresh with a new Warehouse instance to simulate a new process, and return the non-bronze table statuses."""
    reopened_warehouse = Warehouse(
        warehouse.spark, warehouse.namespace, warehouse.location
    )
    refresh_job = RefreshJob(
        *make_bronze_feeds(warehouse.spark, yellow, GREEN).values(),
        reopened_warehouse,
        RefreshOptions(**options)
    )
    report_df = refresh_job.run(stop_before_fact=stop_before_fact)
    return dict(
        collect_rows(
            report_df.filter("layer <> 'bronze'").select("table_name", "status")
        )
    )


def get_current_versions(warehouse, tables):
    return [warehouse.folder(table).current() for table in tables]


def test_failed_gate_preserves_previously_published_downstream_tables(warehouse):
    assert set(refresh(warehouse, [make_bronze_trip()]).values()) == {"written"}
    expected_kpi = [
        (date(2024, 1, 7), taxi, 13, 22, 2.0, 3, 0) for taxi in ("YELLOW", "GREEN")
    ]
    assert_same_rows(warehouse.read(GENERAL_KPI), expected_kpi)
    assert warehouse.read(MAP_ANALYSIS).count() == 4
    silver_versions = get_current_versions(warehouse, SILVER_TABLES)
    gold_versions = get_current_versions(warehouse, GOLD_TABLES)

    assert set(
        refresh(
            warehouse, [make_bronze_trip()] * 9 + [make_bronze_trip(taxi=None)]
        ).values()
    ) == {"skipped"}
    assert (
        get_current_versions(warehouse, SILVER_TABLES + GOLD_TABLES)
        == silver_versions + gold_versions
    )

    statuses = refresh(
        warehouse, [make_bronze_trip()] * 19 + [make_bronze_trip(taxi=None)]
    )
    assert statuses == dict.fromkeys(SILVER_TABLES, "written") | dict.fromkeys(
        GOLD_TABLES, "skipped"
    )
    assert_same_rows(warehouse.read(DIM_TAXI), [(1, "GREEN"), (2, "YELLOW"), (3, None)])
    assert warehouse.read(FACT).count() == 20
    assert get_current_versions(warehouse, GOLD_TABLES) == gold_versions

    assert collect_rows(
        warehouse.read(VERDICTS_TABLE).orderBy("scan_id").select("test", "result")
    ) == [
        ("check_bronze", 0),
        ("check_silver", 0),
        ("check_bronze", 1),
        ("check_bronze", 0),
        ("check_silver", 1),
    ]


def test_custom_suite_replaces_default_even_when_covering_one_feed(spark, warehouse):
    def refresh_publishes_fact(allowed_taxi_types):
        suite = {"bronze_yellow": [invalid_percent("taxi", allowed_taxi_types, "=", 0)]}
        feeds = make_bronze_feeds(
            spark, [make_bronze_trip(), make_bronze_trip(extra=None)], GREEN
        )
        RefreshJob(*feeds.values(), warehouse, bronze_checks=suite).run()
        return warehouse.exists(FACT)

    assert [refresh_publishes_fact(["BLUE"]), refresh_publishes_fact(["YELLOW"])] == [
        False,
        True,
    ]


def test_refresh_resumes_after_fact_write_failure_but_rebuilds_after_success(
    warehouse, monkeypatch
):
    def build_failing_fact(trips_df, dimensions):
        return fact_rows(trips_df, dimensions).withColumn(
            "vendor_id", expr("if(taxi_id = 1, 1, raise_error('lost'))")
        )

    yellow = [make_bronze_trip()] * 2
    with monkeypatch.context() as patch, pytest.raises(
        (PySparkException, Py4JJavaError), match="lost"
    ):
        patch.setattr(job, "fact_rows", build_failing_fact)
        refresh(warehouse, yellow)
    assert not warehouse.exists(FACT)
    dimension_versions = get_current_versions(warehouse, DIMENSIONS)

    assert refresh(warehouse, yellow) == dict.fromkeys(
        DIMENSIONS, "reused"
    ) | dict.fromkeys((FACT, *GOLD_TABLES), "written")
    assert get_current_versions(warehouse, DIMENSIONS) == dimension_versions
    assert set(refresh(warehouse, yellow).values()) == {"written"}
    assert warehouse.read(GENERAL_KPI).count() == 3


def test_incomplete_run_is_not_resumed_when_input_changes(warehouse):
    options = {"money_scale": 2, "match_taxi": True}
    refresh(warehouse, [make_bronze_trip()], stop_before_fact=True, **options)
    assert set(
        refresh(warehouse, [make_bronze_trip(pulocationid=7)], **options).values()
    ) == {"written"}
    assert_same_rows(
        warehouse.read(FACT).select("total_amount"), [(Decimal("21.04"),)] * 2
    )
    assert_same_rows(
        warehouse.read(MAP_ANALYSIS).select("taxi", "pickup_location_id"),
        [("YELLOW", 7), ("GREEN", 42)],
    )


def test_failed_strict_load_preserves_existing_star_schema(spark, warehouse):
    # The unparseable amounts are synthetic test data.
    passing_rows = [make_bronze_trip(total_amount="junk"), make_bronze_trip(extra=None)]
    assert collect_rows(
        validate_and_store_star(make_bronze_feeds(spark, passing_rows), warehouse)
    ) == [("written", 0, 0, 1)]
    versions_before = get_current_versions(warehouse, SILVER_TABLES)
    failing_rows = [
        *passing_rows,
        make_bronze_trip(extra="", tip_amount="1.234,50", vendorid=None),
    ]
    assert collect_rows(
        validate_and_store_star(make_bronze_feeds(spark, failing_rows), warehouse)
    ) == [("failed", 2, 1, None)]
    assert get_current_versions(warehouse, SILVER_TABLES) == versions_before


def test_date_dimension_deduplicates_same_date_in_different_formats(spark, warehouse):
    yellow_df, green_df = make_bronze_feeds(spark, [make_bronze_trip()], GREEN).values()
    feeds = {
        "bronze_yellow": yellow_df.withColumn("date", lit("2024-01-07")),
        "bronze_green": green_df.withColumn("DATE", lit("2024-01-07 00:00:00")).drop(
            "total_amount"
        ),
    }
    star = store_star(feeds, warehouse)
    assert_same_rows(star[DIM_DATE], [(1, date(2024, 1, 7), 1, 7, "Sunday")])
    assert star[FACT].count() == 2
