"""Tests that results remain correct when stages are recomputed, as happens after executor loss."""

import pytest

from starmill.catalog import get_all_queries, build_duckdb_sql
from starmill.session import run_in_parallel
from tests.comparison import assert_matches_sql

# These queries depend on sampled range partition bounds, per-task row numbers, or persisted state.
ORDER_SENSITIVE_QUERIES = (
    "export_sorted_feed",
    "prepare_yellow",
    "dim_route",
    "peak_trips_in_progress",
    "next_pickup_wait",
    "merge_synced_trips",
)


@pytest.mark.usefixtures("many_partitions", "failing_executors")
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir):
    queries = get_all_queries()
    results = run_in_parallel(
        spark,
        lambda name: queries[name](spark, sample_dir).toArrow(),
        ORDER_SENSITIVE_QUERIES,
    )
    for name, result in results.items():
        assert_matches_sql(result, build_duckdb_sql(name), sample_dir)
