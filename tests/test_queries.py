"""Tests for every catalog query against sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from starmill.catalog import get_all_queries, build_duckdb_sql
from tests.comparison import assert_matches_sql
from tests.guarantees import PROPERTY_CHECKS

QUERIES = get_all_queries()

Results = dict[tuple[str, str], Future[pa.Table]]


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[Results]:
    """Run all selected cases concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    data_dirs = {tables: request.getfixturevalue(tables) for _, tables in cases}
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, tables): pool.submit(run_query, name, data_dirs[tables])
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(
    name: str, tables: str, results: Results, request: pytest.FixtureRequest
) -> None:
    result = results.pop((name, tables)).result()
    data_dir = request.getfixturevalue(tables)
    if name in PROPERTY_CHECKS:
        PROPERTY_CHECKS[name](result, data_dir)
    else:
        assert_matches_sql(result, build_duckdb_sql(name), data_dir)


def test_each_query_has_either_reference_sql_or_property_check() -> None:
    assert {name for name in QUERIES if build_duckdb_sql(name) is None} == set(
        PROPERTY_CHECKS
    )
