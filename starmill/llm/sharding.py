"""Assign documents to shards with a permutation-based lookup table, as in Maglev hashing (Eisenbud et al.).

Slot counts differ by at most one between shards, and adding or removing a shard reassigns few slots besides its
own. The table depends only on the list of shards. It is broadcast, so assigning a row costs one hash and one
lookup, with no shuffle and no Python UDF.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from starmill.functions.logic import quoted
from starmill.llm.support.files import require_empty_folder

# With at least 100 slots per shard, slot counts differ by at most 1% between shards.
TABLE_SLOTS = 65_537
MAX_SLOTS = 2_000_000


def build_slot_table(shards: Iterable[int], num_slots: int = TABLE_SLOTS) -> list[int]:
    """Build the slot-to-shard table. Round-robin, each shard takes the first free slot in its own permutation."""
    shard_ids = sorted(set(shards))
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime up to {MAX_SLOTS}")
    if not 0 < len(shard_ids) <= num_slots:
        raise ValueError(f"There must be between 1 and {num_slots} shards")
    preferences = {shard: _slot_permutation(shard, num_slots) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), num_slots):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(num_slots)]


def assign_shards(
    df: DataFrame, table: Sequence[int], key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Assignment depends only on the key, so null, empty and very long texts need no special handling. Rows with equal
    keys, including null keys, share a shard. Duplicate rows are preserved, and empty input gives empty output.
    """
    if not 0 < len(table) <= MAX_SLOTS:
        raise ValueError(f"A table has between 1 and {MAX_SLOTS} slots")
    # A single string literal is far cheaper to plan than one literal per slot.
    entries = split(lit(",".join(map(str, table))), ",").cast("array<int>")
    lookup_df = broadcast(
        df.sparkSession.range(1).select(posexplode(entries).alias("slot", "shard"))
    )
    slot = pmod(xxhash64(*map(quoted, key)), lit(len(table))).cast("int")
    other_columns = map(quoted, df.drop("slot", "shard").columns)
    return (
        df.withColumn("slot", slot)
        .drop("shard")
        .join(lookup_df, "slot")
        .select(*other_columns, "slot", "shard")
    )


def write_shards(
    df: DataFrame, path: str, table: Sequence[int], key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write Parquet partitioned by shard to the empty directory ``path``, and return the written rows.

    Spark splits a shard that is too large for one task into several files, so a hot key cannot overload a task.
    Rows within a file are sorted by slot, which gives a deterministic pseudo-random order.
    """
    spark = df.sparkSession
    folder = require_empty_folder(spark, path)
    sharded_df = assign_shards(df, table, key)
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", *map(quoted, key)
    )
    sorted_df.write.mode("append").partitionBy("shard").parquet(
        folder.path, compression="zstd"
    )
    return spark.read.schema(sharded_df.schema).parquet(folder.path)


def plan_shard_moves(
    df: DataFrame,
    old_table: Sequence[int],
    new_table: Sequence[int],
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Count the ``rows`` that switching slot tables would move, per ``from_shard`` and ``to_shard`` pair."""
    key_aliases = [f"key_{i}" for i in range(len(key))]
    before_df = assign_shards(
        df.select(*map(quoted, key)).toDF(*key_aliases), old_table, key_aliases
    )
    after_df = assign_shards(
        before_df.withColumnRenamed("shard", "from_shard"), new_table, key_aliases
    )
    moved_df = after_df.withColumnRenamed("shard", "to_shard").filter(
        "from_shard != to_shard"
    )
    return moved_df.groupBy("from_shard", "to_shard").agg(count("*").alias("rows"))


def _slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Iterate over slots using the shard's offset and stride. ``num_slots`` is prime, so any stride visits them all."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % num_slots
    stride = 1 + int.from_bytes(digest[8:16]) % (num_slots - 1)
    return ((offset + i * stride) % num_slots for i in range(num_slots))
