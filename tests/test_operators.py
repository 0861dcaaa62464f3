"""Tests for operators against brute-force results, with groups spanning multiple partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from math import ceil, nan

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from starmill.operators import joins
from starmill.operators.bucketed import BucketedTable
from starmill.operators.changes import add_to_totals, insert_missing, upsert_latest
from starmill.operators.dimensions import (
    find_new_members,
    cross_join_dimension,
    with_surrogate_key,
)
from starmill.operators.drift import (
    KOLMOGOROV_SMIRNOV,
    TOTAL_VARIATION,
    compute_distribution_distances,
)
from starmill.operators.history import build_version_history
from starmill.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    is_broadcastable,
    skew_aware_join,
)
from starmill.operators.latest import get_latest_rows
from starmill.operators.ordered import add_previous_value, add_running_totals
from starmill.operators.quantiles import exact_percentiles
from starmill.operators.sampling import sample_per_group
from starmill.operators.sketches import frequent_items
from starmill.operators.sql_slots import UnboundPlaceholderError, run_transform, select
from starmill.sources.scratch import estimate_size_bytes, materialize
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_rows() -> list[tuple[str, int, int]]:
    """Return ``(key, place, amount)`` rows, most of which share one hot key."""
    rng = random.Random(3)
    return [
        (rng.choice("abhhhhhhhhxyz"), position, rng.randint(-5, 9))
        for position in range(400)
    ]


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


def test_surrogate_keys_are_dense_with_nan_and_null_last(spark):
    values = [float(number) for number in range(-50, 150)] + [nan, None]
    shuffled_df = make_df(
        spark,
        [(value,) for value in random.Random(1).sample(values, len(values))],
        "x double",
    )
    assert_same_rows(with_surrogate_key(shuffled_df, "id"), enumerate(values, start=1))


def test_running_totals_carry_across_range_partitions(spark):
    rows = make_skewed_rows()
    totals_df = add_running_totals(
        make_df(spark, rows, "key string, place int, amount long"),
        ["key"],
        ["place"],
        ["amount"],
    )
    expected = [
        (
            *row,
            sum(other[2] for other in group[: index + 1]),
            sum(other[2] for other in group),
        )
        for group in group_rows_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert_same_rows(totals_df, expected)
    assert (
        totals_df.filter("key = 'h'").select(spark_partition_id()).distinct().count()
        > 3
    )


def test_previous_value_skips_all_null_range_partitions(spark):
    rows = make_skewed_rows()
    sparse_col = when(col("place") % 131 == 7, col("place"))
    result_df = add_previous_value(
        make_df(spark, rows, "key string, place int, amount long"),
        ["key"],
        ["place"],
        sparse_col,
        "before",
    )
    expected = [
        (
            *row,
            max(
                (other[1] for other in group[:index] if other[1] % 131 == 7),
                default=None,
            ),
        )
        for group in group_rows_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_join_splits_hot_keys_and_matches_plain_join(
    spark, set_conf, how
):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(0, 800, 1, 16).selectExpr(skewed_key_expr, "id")
    lookup_df = spark.range(300).selectExpr("int(id) AS key", "-id AS attribute")
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], how, rows_per_task=10)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    task_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < 100


def test_small_file_with_high_row_count_is_not_broadcastable(spark):
    assert is_broadcastable(materialize(spark.range(100_000)))
    many_rows_df = materialize(spark.range(2_500_000))
    assert estimate_size_bytes(many_rows_df) < 16 * 1024 * 1024
    assert not is_broadcastable(many_rows_df)


def test_exact_percentiles(spark):
    rows = make_skewed_rows()
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    result_df = exact_percentiles(
        make_df(spark, rows, "key string, place int, x long"),
        ["key"],
        "x",
        percentiles,
        count="n",
    )
    expected = []
    for group in group_rows_by_key(rows):
        values = sorted(row[2] for row in group)
        percentile_values = [
            values[ceil(percent * len(values) / 100) - 1]
            for percent in percentiles.values()
        ]
        expected.append((group[0][0], len(values), *percentile_values))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("partitions", "rows_per_task"), [(1, 1_000), (7, 3)])
def test_latest_rows_tie_breaking_is_independent_of_partitioning(
    spark, partitions, rows_per_task
):
    rng = random.Random(5)
    noon = datetime(2024, 1, 1, 12)
    rows = [
        (
            key,
            noon + timedelta(seconds=rng.choice([0] * 30 + [-90, 1, 70])),
            rng.choice([1, 2, 3, None]),
        )
        for key, size in {"under": 19, "exact": 20, "over": 21, "frozen": 150}.items()
        for _ in range(size)
    ]
    df = make_df(
        spark, [*rows, ("under", None, 1)], "key string, at timestamp_ntz, tie int"
    ).repartition(partitions)
    ranked = sorted(rows, key=lambda row: (row[0], noon - row[1], row[2] or 99))
    expected = [
        row
        for _, group in groupby(ranked, key=lambda row: row[0])
        for row in list(group)[:20]
    ]
    assert_same_rows(
        get_latest_rows(df, "at", 20, per=["key"], rows_per_task=rows_per_task),
        expected,
    )


@pytest.mark.parametrize("rows_per_task", [1_000, 50])
def test_version_history_is_independent_of_hot_key_splitting(spark, rows_per_task):
    snapshots = [
        (key, position, amount if amount > 5 else None)
        for key, position, amount in make_skewed_rows()
    ]
    df = make_df(spark, snapshots + snapshots[:80], "key string, at int, tip int")
    expected = []
    for group in group_rows_by_key(snapshots):
        version_starts = [
            next(run) for _, run in groupby(group, key=lambda row: row[2])
        ]
        for version, (key, valid_from, tip) in enumerate(version_starts, start=1):
            valid_to = (
                version_starts[version][1] if version < len(version_starts) else None
            )
            expected.append(
                (
                    key,
                    version,
                    valid_from,
                    valid_to,
                    tip,
                    "tip" if version > 1 else None,
                )
            )
    assert_same_rows(
        build_version_history(df, "key", "at", rows_per_task=rows_per_task), expected
    )


def test_sampling_treats_duplicates_as_separate_rows_and_is_independent_of_partitioning(
    spark,
):
    rows = [
        (day, value)
        for day in range(600)
        for value in ["copy"] * 6 + ["a", "b", "c", None]
    ]
    df = make_df(spark, rows, "day int, value string")
    sample = collect_rows(sample_per_group(df, ["day"], 3, "draw"))
    assert_same_rows(
        sample_per_group(df.repartition(5, "value"), ["day"], 3, "draw"), sample
    )
    assert Counter(draw for _, draw, _ in sample) == {1: 600, 2: 600, 3: 600}
    value_counts = Counter(value for _, _, value in sample)
    assert value_counts == pytest.approx(
        {"copy": 1080, "a": 180, "b": 180, "c": 180, None: 180}, abs=50
    )


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 = 0, -1, if(id % 50 = 1, -2, id)) AS x"
    )
    ((item, estimate, total),) = collect_rows(
        frequent_items(items_df, "x", min_share=0.05)
    )
    assert (item, total) == (-1, 60_000)
    assert 6_000 <= estimate <= 6_300


def test_distribution_distances(spark):
    baseline_df = make_df(
        spark,
        [(1, 1.0, 1), (1, 2.0, 1), (2, 3.0, 1), (2, nan, 1)],
        "code int, size double, gone int",
    )
    current_df = make_df(
        spark, [(2, 3.0, None), (3, nan, None), (None, None, None)], baseline_df.schema
    )
    measures = {
        "code": TOTAL_VARIATION,
        "size": KOLMOGOROV_SMIRNOV,
        "gone": TOTAL_VARIATION,
    }
    distances_df = compute_distribution_distances(
        baseline_df, current_df, measures
    ).drop("measure")
    assert_same_rows(
        distances_df, [("code", 4, 2, 0.5), ("size", 4, 2, 0.5), ("gone", 4, 0, None)]
    )


def test_new_members_continue_surrogate_key_sequence(spark):
    dimension_df = make_df(spark, [(1, "m"), (2, None)], "id long, name string")
    candidates_df = make_df(
        spark, [("z",), ("a",), ("a",), ("m",), (None,)], "name string"
    )
    assert_same_rows(
        find_new_members(dimension_df, "id", candidates_df), [(3, "a"), (4, "z")]
    )


@pytest.mark.usefixtures("many_partitions")
def test_hot_keys_use_larger_splits_when_split_limit_is_reached(
    spark, set_conf, monkeypatch
):
    set_conf(joins.BROADCAST_LIMIT_SETTING, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "_MOST_PIECES", 24)
    skewed_df = spark.range(0, 3000, 1, 8).selectExpr("id % 3 AS key")
    joined_df = skew_aware_join(
        skewed_df, spark.range(3).toDF("key"), ["key"], rows_per_task=10
    )
    task_counts = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .groupBy("key", "task")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in task_counts) == 3000
        and max(row["count"] for row in task_counts) <= 500
    )


def test_cross_join_dimension_pairs_each_row_with_every_member(spark):
    dimension_df = make_df(spark, [(1, "a"), (2, None)], "key long, name string")
    joined_df = cross_join_dimension(spark.range(2), dimension_df, "key").select(
        "id", "name"
    )
    assert_same_rows(joined_df, [(0, "a"), (0, None), (1, "a"), (1, None)])


def test_upsert_ignores_stale_rows_and_skips_write_on_replay(spark, warehouse):
    def upsert(*rows):
        table = BucketedTable(warehouse, "latest", "key")
        return upsert_latest(
            table, make_df(spark, rows, "key int, at int, value string"), "at"
        )

    upsert((1, 5, "kept"), (2, 1, "replaced"))
    increment = [(1, 4, "late"), (2, 2, None), (2, 2, None), (3, 1, "new")]
    assert_same_rows(upsert(*increment), [(1, 5, "kept"), (2, 2, None), (3, 1, "new")])
    version = warehouse.folder("latest").current()
    upsert(*increment)
    assert warehouse.folder("latest").current() == version


def test_only_missing_keys_are_inserted(spark, warehouse):
    for keys in ([1, 1, 12], [12, 13, 25], []):
        increment_df = make_df(
            spark, [(key, key // 10) for key in keys], "key int, tens int"
        )
        stored_df = insert_missing(warehouse, "once", increment_df, ["key"], "tens")
    assert_same_rows(stored_df, [(1, 0), (12, 1), (13, 1), (25, 2)])


def test_add_to_totals_is_idempotent_and_drops_keys_with_zero_total(spark, warehouse):
    for batch_id, deltas in [
        ("0", [("a", 1), ("b", 2)]),
        ("1", [("a", -1), ("b", 2)]),
        ("1", [("a", -1), ("b", 2)]),
    ]:
        totals_df = add_to_totals(
            warehouse,
            "totals",
            make_df(spark, deltas, "key string, n long"),
            ["key"],
            batch_id,
        )
    assert_same_rows(totals_df, [("b", 4)])


def test_transform_preserves_literal_braces_and_overwrites_output(spark, warehouse):
    statement = "WITH n AS (SELECT id FROM {{ args }}) SELECT id FROM n JOIN {{args}} USING (id) WHERE id RLIKE '1{2}';"
    run_transform("SELECT 1 AS one", {}, warehouse, "result")
    assert_same_rows(
        run_transform(statement, {"args": spark.range(20)}, warehouse, "result"),
        [(11,)],
    )


def test_transform_rejects_unbound_placeholders_and_non_query_statements(spark):
    with pytest.raises(UnboundPlaceholderError, match="green_table"):
        select(
            spark,
            "SELECT * FROM {{ yellow_table }}, {{ green_table }}",
            {"yellow_table": spark.range(1)},
        )
    with pytest.raises(ParseException):
        select(spark, "DROP TABLE trips", {})
