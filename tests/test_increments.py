"""Tests that incremental update cost scales with the size of the increment, not the target table."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from starmill.operators.bucketed import BUCKET_BYTES_SETTING, BucketedTable
from starmill.operators.changes import (
    prune_partitions,
    upsert_latest,
    filter_by_increment_keys,
)
from starmill.sources.folders import VersionedFolder
from starmill.sources.scratch import materialize
from tests.comparison import assert_same_rows

STRIDE = 100_000


def records(spark, count, version):
    return spark.range(count).select(
        (col("id") * STRIDE).alias("key"), lit(version).alias("version")
    )


@pytest.fixture
def table(spark, warehouse):
    bucketed_table = BucketedTable(warehouse, "records", "key")
    upsert_latest(bucketed_table, records(spark, 400, 1), "version")
    return bucketed_table


def test_single_record_upsert_reads_and_rewrites_only_one_bucket(spark, table):
    files_before = set(table.read().inputFiles())
    assert (
        len(files_before) == 16
        and len(table.rows_near(records(spark, 1, 2)).inputFiles()) == 1
    )
    merged_df = upsert_latest(table, records(spark, 1, 2), "version")
    assert len(files_before & set(merged_df.inputFiles())) == 15
    assert_same_rows(merged_df.groupBy("version").count(), [(1, 399), (2, 1)])
    assert len(table.superseded()) == 1


def test_interruption_before_commit_leaves_table_unchanged(
    spark, warehouse, table, monkeypatch
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedFolder, "publish", raise_interrupt)
        upsert_latest(table, records(spark, 500, 2), "version")
    reopened_table = BucketedTable(warehouse, "records", "key")
    assert_same_rows(reopened_table.read(), records(spark, 400, 1))
    assert_same_rows(
        upsert_latest(reopened_table, records(spark, 500, 2), "version"),
        records(spark, 500, 2),
    )


def test_bucket_count_grows_with_table_size(spark, warehouse, table, set_conf):
    set_conf(BUCKET_BYTES_SETTING, 400)
    upsert_latest(table, records(spark, 1, 2), "version")
    assert warehouse.folder("records").current().facts["buckets"] > 16
    merged_df = upsert_latest(table, records(spark, 3, 3), "version")
    assert_same_rows(merged_df.groupBy("version").count(), [(1, 397), (3, 3)])


def test_repeated_upserts_retain_only_last_two_writes(spark, warehouse, table):
    for version in (2, 3, 4):
        upsert_latest(table, records(spark, 400, version), "version")
    assert (
        len(list(Path(urlparse(warehouse.location).path).glob("records/buckets/*")))
        == 2
    )


def test_key_lookup_avoids_shuffle_and_scans_only_affected_partitions(
    spark, warehouse, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(1000).selectExpr("id AS key", "id % 10 AS day")
    stored_df = warehouse.replace("keys", df, partition_by="day")
    increment_df = materialize(df.filter("key = 7"))
    matched_df = filter_by_increment_keys(
        prune_partitions(stored_df, increment_df, "day"), increment_df, ["key"]
    )
    matched_df.explain()
    assert " Exchange" not in capsys.readouterr().out
    assert [file for file in matched_df.inputFiles() if "day=" in file] == [
        f for f in stored_df.inputFiles() if "day=7" in f
    ]
    assert_same_rows(matched_df, [(7, 7)])
