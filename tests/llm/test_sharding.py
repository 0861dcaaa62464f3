"""Tests for shard assignment by consistent hashing with a permutation-based slot table."""

import struct
from collections import Counter

import pytest
from xxhash import xxh64

from starmill.llm import queries
from starmill.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    build_slot_table,
    plan_shard_moves,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import read_rows


def compute_hash_slot(doc_id):
    """Return the slot for `doc_id`. Spark's xxhash64 hashes a long as eight bytes and returns the seed for null."""
    digest = (
        b"\x2a"
        if doc_id is None
        else xxh64(struct.pack("<q", doc_id), seed=42).digest()
    )
    return int.from_bytes(digest, signed=True) % TABLE_SLOTS


def test_documents_are_sharded_by_hash_slot(spark, corpus_dir):
    slot_table = build_slot_table(range(queries.NUM_SHARDS))
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    sharded_df = queries.document_shards(spark, corpus_dir).select(
        "doc_id", "text", "slot", "shard"
    )
    assert_same_rows(
        sharded_df,
        [
            (
                doc_id,
                text,
                compute_hash_slot(doc_id),
                slot_table[compute_hash_slot(doc_id)],
            )
            for doc_id, text in docs
        ],
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (7, 7), (10, 1009), (1000, TABLE_SLOTS)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_slot_table(range(shards), slots))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_slot_table_ignores_shard_order_and_duplicates():
    assert build_slot_table([3, 1, 2, 1], 101) == build_slot_table([1, 2, 3], 101)


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (2, 9), (1, 1)])
def test_rejects_invalid_shard_or_slot_count(shards, slots):
    with pytest.raises(ValueError, match="must be"):
        build_slot_table(range(shards), slots)


def test_removing_shard_moves_few_rows_from_other_shards(spark):
    df = spark.range(50_000).toDF("doc_id")
    old_table = build_slot_table(range(50))
    moves = plan_shard_moves(
        df, old_table, build_slot_table(set(range(50)) - {17})
    ).collect()
    removed_shard_size = assign_shards(df, old_table).filter("shard = 17").count()
    assert (
        sum(move.rows for move in moves if move.from_shard == 17) == removed_shard_size
    )
    assert sum(move.rows for move in moves if move.from_shard != 17) < 500


def test_shard_assignment_uses_broadcast_join_without_shuffle_or_python_udfs(
    spark, capsys
):
    assign_shards(
        spark.range(9).toDF("doc_id"), build_slot_table(range(4), 401)
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not any(
        node in plan for node in (" Exchange", "Python", "Arrow", "RDD")
    )


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 6000, 1, 6).selectExpr("sha2(string(id), 512) text")
    df = df.selectExpr("text", "if(crc32(text) % 3 = 0, 'hot', text) source")
    sharded_df = write_shards(
        df, str(tmp_path), build_slot_table(range(20), 2003), key=["source"]
    )
    assert (
        sharded_df.filter("source = 'hot'")
        .select("_metadata.file_name")
        .distinct()
        .count()
        >= 3
    )
