"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from starmill.operators.joins import BROADCAST_LIMIT_SETTING
from starmill.operators.latest import get_latest_rows
from starmill.plans import inputs
from starmill.plans.feeds.prepare import prepare_yellow_feed
from starmill.plans.refresh.suites import BRONZE_SUITE
from starmill.plans.reports import places, revenue
from starmill.plans.star import dimensions, gold
from starmill.plans.star.fact import FACT, fact_rows, store_star
from starmill.plans.trips import WHOLE_UNIT_SCALE, complete_trips
from starmill.quality.checks import run_suite
from starmill.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    return inputs.bronze(spark, odd_dir)


@pytest.fixture(scope="module")
def star(spark, feeds):
    return store_star(feeds, Warehouse.scratch(spark))


@pytest.fixture
def plan(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    set_conf("spark.sql.debug.maxToStringFields", 1_000)

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def test_fact_build_uses_single_scan_without_shuffle(plan, feeds, star):
    plan_text = plan(fact_rows(complete_trips(feeds), star))
    assert (
        plan_text.count("BroadcastHashJoin"),
        count_shuffles(plan_text),
        plan_text.count("bronze_yellow.parquet"),
    ) == (6, 0, 1)
    assert "Python" not in plan_text


def test_fact_is_unchanged_when_dimensions_exceed_broadcast_limit(
    plan, feeds, star, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = fact_rows(complete_trips(feeds, WHOLE_UNIT_SCALE), star)
    assert "Broadcast" not in plan(fact_df)
    assert_same_rows(fact_df, star[FACT])


def test_map_analysis_pairs_each_trip_with_each_taxi_type_without_shuffle(plan, star):
    map_df = gold.map_analysis(star)
    assert map_df.count() == star[FACT].count() * star[dimensions.DIM_TAXI].count()
    assert not re.search("Cartesian|NestedLoop", plan(map_df))
    assert count_shuffles(plan(map_df)) == 0


def test_quality_checks_share_one_scan_per_table(plan, feeds):
    plan_text = plan(run_suite(BRONZE_SUITE, feeds))
    assert plan_text.count("FileScan") == 2
    assert "hashpartitioning" not in plan_text


def test_dimension_scan_prunes_unused_columns(plan, feeds):
    plan_text = plan(dimensions.location_dimension(feeds))
    assert (
        re.findall(r"ReadSchema: (\S+)", plan_text)
        == ["struct<pulocationid:int,dolocationid:int>"] * 2
    )
    assert count_shuffles(plan_text) == 1


def test_dimensions_share_one_column_pruned_scan_per_feed(plan, feeds):
    plan_text = plan(dimensions.get_distinct_source_values(feeds))
    assert (plan_text.count("FileScan"), count_shuffles(plan_text)) == (2, 1)
    assert [
        schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan_text)
    ] == [6, 6]
    builders = dimensions.get_dimension_builders(feeds, dimensions.DIMENSIONS)
    assert not any("bronze_" in plan(build()) for build in builders.values())


def test_latest_rows_timestamp_filter_is_pushed_down(plan, spark, warehouse):
    timestamps_df = spark.range(3 * 1440).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, id) AS at"
    )
    stored_df = warehouse.replace("moments", timestamps_df).selectExpr(
        "at", "date(at) AS day"
    )

    def get_pushed_filters(df):
        return "".join(re.findall(r"PushedFilters: \[(.*?)], ReadSchema", plan(df)))

    assert "GreaterThanOrEqual(at,2024-01-03T23:50)" in get_pushed_filters(
        get_latest_rows(stored_df, "at", 10)
    )
    daily_filters = get_pushed_filters(
        get_latest_rows(stored_df, "at", 10, per=["day"])
    )
    assert (
        "Or(LessThan(at,2024-01-02T00:00),GreaterThanOrEqual(at,2024-01-02T23:50))"
        in daily_filters
    )


def test_pickup_cutoff_filter_is_pushed_down(plan, spark, odd_dir):
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan(
        prepare_yellow_feed(inputs.raw_yellow(spark, odd_dir))
    )


def test_amounts_are_validated_once_and_parsed_only_when_used(plan, feeds):
    revenue_plan = plan(revenue.aggregate_daily_metrics(complete_trips(feeds)))
    flows_plan = plan(places.pivot_borough_flows(complete_trips(feeds)))
    # Eight charge columns in each of two feeds. Each filter appears twice: as a Filter node and in its scan's description.
    assert (
        revenue_plan.count("RLIKE"),
        revenue_plan.count("replace("),
        count_shuffles(revenue_plan),
    ) == (32, 16, 1)
    assert "replace(" not in flows_plan


def test_busiest_routes_use_partial_window_group_limit(plan, feeds):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan(places.get_busiest_routes(complete_trips(feeds))),
    )
